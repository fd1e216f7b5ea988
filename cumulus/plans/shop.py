"""The shop's ledger together with web activity: revenue by marketing channel and the monthly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cumulus.functions.channels import REFERRER_CHANNEL_RULES, classify_by_pattern
from cumulus.functions.dates import MICROS_PER_DAY, utc_date
from cumulus.sources.tables import read_table

TOUCH_DAYS = 30
OWN_SITE = "On Site"
#: For crediting sales, a marketplace of the shop's own counts as its site too.
SALES_CHANNEL_RULES = (*REFERRER_CHANNEL_RULES, (("tinmarket",), OWN_SITE))


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows with ``profit_cents``: the amount less the cost, an unknown cost counting as none."""
    return read_table(spark, data_dir, "shop_ledger").withColumn(
        "profit_cents", F.col("amount_cents") - F.coalesce("cost_cents", F.lit(0)))


def channel_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, revenue and profit by the channel that last brought the buyer within 30 days; refunds follow their sale.

    Touches and sales of a user are ordered by time together, and each sale
    looks back to the last touch, which needs no join of sales with touches.
    """
    rows = ledger(spark, data_dir)
    touches = (read_table(spark, data_dir, "web_events").where("user_id IS NOT NULL AND referrer IS NOT NULL")
               .select("user_id", F.col("event_time").alias("time"), classify_by_pattern("referrer", SALES_CHANNEL_RULES).alias("channel"))
               .where(F.col("channel") != OWN_SITE).groupBy("user_id", "time").agg(F.min("channel").alias("channel")))
    sales = rows.where("refund_of IS NULL")
    timeline = touches.withColumn("touch", F.struct("time", "channel")).select("user_id", "time", "touch", F.lit(None).cast("bigint").alias("sale_id"))
    timeline = timeline.unionByName(sales.where("user_id IS NOT NULL").select(
        "user_id", F.col("sale_time").alias("time"), F.lit(None).cast(timeline.schema["touch"].dataType).alias("touch"), "sale_id"))
    # A sale comes after a touch of the same instant.
    order = Window.partitionBy("user_id").orderBy("time", F.col("sale_id").isNotNull())
    last = F.last("touch", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    recent = F.unix_micros("time") - F.unix_micros("last.time") <= TOUCH_DAYS * MICROS_PER_DAY
    credited = timeline.withColumn("last", last).where(F.col("sale_id").isNotNull() & recent).select("sale_id", "last.channel")
    by_sale = sales.select("sale_id").join(credited, "sale_id", "left").select(
        F.col("sale_id").alias("of_sale"), F.coalesce("channel", F.lit("Direct")).alias("channel"))
    return (rows.join(by_sale, F.coalesce("refund_of", "sale_id") == F.col("of_sale"), "left")
            .groupBy(F.coalesce("channel", F.lit("Direct")).alias("channel"))
            .agg(F.count_if(F.col("refund_of").isNull()).alias("sales"), F.sum("amount_cents").alias("revenue_cents"),
                 F.sum("profit_cents").alias("profit_cents")))


def investor_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, user growth and engagement of every month from the first to the last with data."""
    month = lambda ts: F.trunc(utc_date(ts), "month")
    events, rows = read_table(spark, data_dir, "web_events"), ledger(spark, data_dir)
    money = rows.groupBy(month("sale_time").alias("month")).agg(F.sum("amount_cents").alias("revenue_cents"),
                                                                F.sum("profit_cents").alias("profit_cents"))
    days = events.where("user_id IS NOT NULL").select("user_id", utc_date("event_time").alias("day")).distinct()
    active = days.groupBy("user_id", F.trunc("day", "month").alias("month")).agg(F.count("*").alias("days"))
    by_user = Window.partitionBy("user_id").orderBy("month")
    active = active.withColumn("before", F.lag("month").over(by_user)).withColumn("after", F.lead("month").over(by_user))
    next_month = F.add_months("month", 1)
    users = active.groupBy("month").agg(
        F.count("*").alias("active_users"), F.count_if(F.col("before").isNull()).alias("new_users"),
        F.count_if(F.col("before") < F.add_months("month", -1)).alias("resurrected_users"), F.avg("days").alias("active_days_per_user"))
    churned = active.where(F.col("after").isNull() | (F.col("after") > next_month)).groupBy(next_month.alias("month")).agg(
        F.count("*").alias("churned_users"))
    span = events.agg(F.min("event_time").alias("a"), F.max("event_time").alias("b")).unionByName(
        rows.agg(F.min("sale_time").alias("a"), F.max("sale_time").alias("b"))).agg(
            month(F.min("a")).alias("a"), month(F.max("b")).alias("b"))
    months = span.where("a IS NOT NULL").select(F.explode(F.expr("sequence(a, b, INTERVAL 1 MONTH)")).alias("month"))
    joined = months.join(money, "month", "left").join(users, "month", "left").join(churned, "month", "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return joined.select("month", count("revenue_cents"), count("profit_cents"), count("active_users"), count("new_users"),
                         count("resurrected_users"), count("churned_users"), "active_days_per_user")
