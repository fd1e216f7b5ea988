"""The pricing-page experiment over ``web_events``: assignment, conversion, KPIs, significance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.functions.dates import utc_date
from cumulus.operators import experiments as ex
from cumulus.plans.shop import ledger
from cumulus.sources.tables import read_table

EXPERIMENT = "pricing_page_test"
# Variants with their share of the 10,000 buckets, and each variant's parameters.
VARIANT_WEIGHTS = (("control", 5000), ("treatment", 5000))
VARIANT_PARAMS = {"button_color": {"control": "blue", "treatment": "green"}}
EXPOSURE_URL = "/pricing"
GOAL_URL = "/signup"


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events")


def experiment_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's stable variant and its button colour."""
    units = _events(spark, data_dir).filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    return ex.experiment_assign(units, "user_id", EXPERIMENT, VARIANT_WEIGHTS, VARIANT_PARAMS)


def exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, variant, exposure_time): each user's first pricing-page hit with its variant."""
    ev = _events(spark, data_dir)
    first = ex.first_exposure(ev, "user_id", "event_time", F.col("url") == EXPOSURE_URL)
    assigned = ex.experiment_assign(first.select("user_id"), "user_id", EXPERIMENT, VARIANT_WEIGHTS)
    return first.join(assigned.select("user_id", "variant"), "user_id")


def experiment_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variant: exposed users, users signing up within 24 hours after exposure, rate."""
    return ex.experiment_conversion(exposures(spark, data_dir), _events(spark, data_dir), "user_id", "event_time",
                                    F.col("url") == GOAL_URL).select(
        "variant", "exposed_users", "converted_users", "conversion_rate")


def experiment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variant: hits in 7 days after exposure (mean, variance) and day 8-14 retention."""
    return ex.experiment_metrics(exposures(spark, data_dir), _events(spark, data_dir), "user_id", "event_time")


def experiment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift and test statistic of treatment against control for conversion and 7-day hits."""
    conv = experiment_conversion(spark, data_dir)
    kpis = experiment_kpis(spark, data_dir)
    return ex.proportion_test(conv, "control", "treatment").unionByName(
        ex.welch_test(kpis, "control", "treatment"))


def experiment_daily_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variant and date: exposed users who are new, retained, resurrected or churned."""
    events = _events(spark, data_dir)
    joined = exposures(spark, data_dir).select("user_id", "variant", utc_date("exposure_time").alias("joined"))
    start, end = joined.agg(F.min("joined")).first()[0], events.agg(utc_date(F.max("event_time"))).first()[0]
    active = events.where("user_id IS NOT NULL").select("user_id", utc_date("event_time").alias("d"))
    return ex.daily_growth(joined, active, "user_id", "d", start or end, end)


PROFIT_DAYS = 28


def exposed_user_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per exposed user: variant, sales in the 28 days after the exposure, and their profit less refunds."""
    rows = ledger(spark, data_dir)
    sales = rows.where("refund_of IS NULL AND user_id IS NOT NULL").join(exposures(spark, data_dir), "user_id").where(
        ex.within("sale_time", "exposure_time", PROFIT_DAYS * 86_400)).select("user_id", "sale_id", "profit_cents")
    refunds = rows.where("refund_of IS NOT NULL").groupBy(F.col("refund_of").alias("sale_id")).agg(F.sum("profit_cents").alias("refunded"))
    profit = sales.join(refunds, "sale_id", "left").groupBy("user_id").agg(
        F.count("*").alias("sales"), F.sum(F.col("profit_cents") + F.coalesce("refunded", F.lit(0))).alias("profit_cents"))
    return exposures(spark, data_dir).join(profit, "user_id", "left").select(
        "user_id", "variant", F.coalesce("sales", F.lit(0)).alias("sales"), F.coalesce("profit_cents", F.lit(0)).alias("profit_cents"))


def experiment_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per variant: exposed users, buyers, mean and variance of profit per user, and Welch's t against control."""
    kpis = exposed_user_profit(spark, data_dir).groupBy("variant").agg(
        F.count("*").alias("exposed_users"), F.count_if(F.col("sales") > 0).alias("buyers"),
        F.avg("profit_cents").alias("mean_profit_cents"), F.var_samp(F.col("profit_cents").cast("double")).alias("var_profit_cents"))
    test = ex.welch_test(kpis, "control", "treatment", "mean_profit_cents", "var_profit_cents").select(
        "variant", F.col("statistic").alias("t_statistic"))
    return kpis.join(test, "variant", "left")
