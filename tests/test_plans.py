"""Physical plans and layouts: bucketed joins without exchanges, checked broadcasts, sorted files."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cumulus.operators.joins import broadcast_star_join
from cumulus.plans import matches, web_activity, web_analytics
from cumulus.sources.ingest import ingest_partitioned
from tests.conftest import data_dir


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_bucketed_join_reads_buckets_without_exchange(spark, capsys):
    df = matches.matches_bucketed_join(spark, data_dir("sf0.01"))
    text = plan_text(df, capsys)
    assert "SortMergeJoin" in text
    assert "Exchange" not in text
    assert text.count("Bucketed: true") == 3


def test_small_dimensions_are_broadcast_by_size(spark, capsys, tmp_path):
    spark.range(10).withColumnRenamed("id", "k").write.parquet(f"{tmp_path}/dim")
    facts, dim = spark.range(1000).withColumn("k", F.col("id") % 10), spark.read.parquet(f"{tmp_path}/dim")
    assert "BroadcastHashJoin" in plan_text(broadcast_star_join(facts, [(dim, ["k"], "left")]), capsys)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10")
    try:
        assert "BroadcastHashJoin" not in plan_text(broadcast_star_join(facts, [(dim, ["k"], "left")]), capsys)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_sorted_layout_files_are_sorted_by_host_within_each_date(spark):
    out = web_analytics.events_sorted_layout(spark, data_dir("sf0.01"))
    files = sorted({r.f for r in out.select(F.col("_metadata.file_path").alias("f")).collect()})
    assert files
    for f in files:
        path = f.replace("file:", "")
        hosts = pq.read_table(path, columns=["host"]).column("host").to_pylist()
        assert hosts == sorted(hosts), f
        assert "event_date=" in os.path.dirname(path)
    assert out.count() == spark.read.parquet(os.path.join(data_dir("sf0.01"), "web_events.parquet")).count()


def test_layout_report_counts_rows_per_layout(spark):
    rep = {r.layout: r for r in web_analytics.layout_size_report(spark, data_dir("sf0.01")).collect()}
    assert set(rep) == {"unsorted", "sorted_within_files", "globally_sorted"}
    assert len({r.rows for r in rep.values()}) == 1
    assert all(r.total_bytes > 0 and r.files >= 1 for r in rep.values())


def test_loading_twice_leaves_table_and_quarantine_as_they_were(spark, tmp_path):
    columns = "url string, host string, event_time timestamp"
    at = lambda day: dt.datetime(2023, 1, day, 12)
    hits = spark.createDataFrame([(f"/{i}", None if i % 10 == 0 else "h", at(1 + i % 5)) for i in range(400)], columns)
    paths = f"{tmp_path}/events", f"{tmp_path}/quarantine"
    load = lambda df: ingest_partitioned(df.repartition(8), *paths, ["url", "host", "event_time"])
    first = load(hits)
    assert (first.count(), spark.read.parquet(paths[1]).count()) == (360, 40)
    assert len(first.inputFiles()) == 5  # one per date: files follow the data, not the tasks
    again = load(hits)
    assert (again.count(), spark.read.parquet(paths[1]).count()) == (360, 40)
    other = load(spark.createDataFrame([("/new", "h", at(2))], columns))
    assert other.groupBy("event_date").count().where("day(event_date) = 2").first()["count"] == 1
    assert other.count() == again.where("day(event_date) != 2").count() + 1


def test_daily_runs_skip_other_days(spark, capsys):
    text = plan_text(web_activity.hits_of_day(spark, data_dir("sf0.01"), dt.date(2023, 2, 1)), capsys)
    pushed = next(line for line in text.splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(event_time,2023-02-01" in pushed and "LessThan(event_time,2023-02-02" in pushed


def test_no_cartesian_products_in_pair_edges(spark, capsys):
    from cumulus.plans import games

    text = plan_text(games.player_player_edges(spark, data_dir("sf0.01")), capsys)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_csv_ingest_reads_header_and_empty_fields_as_null(spark, tmp_path):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from cumulus.sources.ingest import csv_ingest

    path = tmp_path / "hits.csv"
    path.write_text("url,user_id,host\n/a,1,h\n/b,,h\n,3,\n")
    schema = StructType([StructField("url", StringType()), StructField("user_id", LongType()),
                         StructField("host", StringType())])
    rows = [tuple(r) for r in csv_ingest(spark, str(path), schema).collect()]
    assert rows == [("/a", 1, "h"), ("/b", None, "h"), (None, 3, None)]


def test_table_load_refuses_to_replace_unless_asked(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    from cumulus.sources.sinks import table_load

    path = str(tmp_path / "t")
    df = spark.range(3)
    assert table_load(df, path).count() == 3
    with pytest.raises(AnalysisException):
        table_load(df, path)
    assert table_load(df, path, mode="append").count() == 6
    assert table_load(spark.range(1), path, mode="overwrite").count() == 1
