"""Test physical plan properties that affect scalability but are not visible in query results."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from staymix.operators.counts import live_counters
from staymix.operators.joins import lookup_join, tiled_join
from staymix.operators.ordering import top_n_per_group
from staymix.operators.stays import LiveWarmDays, history_windows
from staymix.plans.history.facts import describe_stays
from staymix.sources.scratch import store
from staymix.sources.tables import Tables
from staymix.streaming.activity import merge_sessions
from tests.support import make_bookings, executed_plan, make_warm_weather


def test_history_job_prunes_columns_pushes_down_filters_and_avoids_python_udfs(
    spark, folders
):
    tables = Tables(spark, folders["sample"])
    plan = executed_plan(history_windows(tables.bookings, tables.hotel_weather))
    bookings_scan, weather_scan = (
        re.search(rf"FileScan.*/{name}\..*", plan)[0]
        for name in ("bookings", "hotel_weather")
    )
    columns = re.findall(r"(\w+):", bookings_scan.partition("ReadSchema:")[2])
    assert columns == [
        "date_time",
        "srch_ci",
        "srch_co",
        "srch_children_cnt",
        "hotel_id",
    ]
    assert "StringContains(srch_ci,2016)" in bookings_scan
    assert "GreaterThan(avg_tmpr_c,0.0)" in weather_scan
    assert "StringContains(wthr_date,2016)" in weather_scan
    assert "partial_sum" in plan
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("job", [history_windows, describe_stays])
def test_uses_skew_join_when_weather_is_too_large_to_broadcast(cramped_spark, job):
    bookings = cramped_spark.range(30_000, numPartitions=8).selectExpr(
        "id",
        "if(id % 3 = 0, 1, id) AS hotel_id",
        "string(timestamp_seconds(id)) AS date_time",
        "'2016-10-06' AS srch_ci",
        "'2016-10-09' AS srch_co",
        "1 AS srch_children_cnt",
    )
    plan = executed_plan(
        job(store(bookings, "bookings"), make_warm_weather(cramped_spark))
    )
    assert "skew=true" in plan
    assert "Broadcast" not in plan


def test_lookup_join_handles_skew_with_aggregated_lookup(cramped_spark):
    df = cramped_spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )
    assert "skew=true" in executed_plan(
        lookup_join(df, df.groupBy("k").count(), "k", "left")
    )


def test_merge_sessions_splits_skewed_user_across_partitions(cramped_spark):
    cramped_spark.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
    visits = cramped_spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS user_id",
        "timestamp_millis(id) AS session_start",
        "timestamp_millis(id + 60000) AS session_end",
        "xxhash64(id) AS hotel_id",
        "1 AS bookings",
        "0 AS with_children",
    )
    merged = merge_sessions(store(visits, "visits"), timedelta(minutes=1))
    assert "skew=true" in executed_plan(merged)
    partition_sizes = (
        merged.withColumn("task", F.spark_partition_id())
        .filter("user_id = 0")
        .groupBy("task")
        .count()
    )
    hotel_counts = [row["count"] for row in partition_sizes.collect()]
    assert sum(hotel_counts) == 10_000
    assert max(hotel_counts) < 0.15 * sum(hotel_counts)


def test_tiled_join_splits_hot_key_across_partitions(cramped_spark):
    left, right = (
        cramped_spark.range(1000).selectExpr("int(id < 0) AS k", f"id AS {name}")
        for name in "ab"
    )
    partition_sizes = (
        tiled_join(left, right, "k", tile_rows=100)
        .groupBy(F.spark_partition_id())
        .count()
    )
    pair_counts = [row["count"] for row in partition_sizes.collect()]
    assert sum(pair_counts) == 1_000_000
    assert max(pair_counts) < 0.15 * sum(pair_counts)


def test_top_n_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("k", F.col("id") % 2)
    assert re.search(
        r"WindowGroupLimit .* 3, Partial",
        executed_plan(top_n_per_group(df, ["k"], ["id"], 3)),
    )


def test_micro_batch_prunes_weather_partitions_by_date(cramped_spark):
    weather = cramped_spark.range(100).selectExpr(
        "1L AS id",
        "'Inn' AS name",
        "string(date'2017-01-01' + int(id)) AS wthr_date",
        "5D AS avg_tmpr_c",
    )
    stays = LiveWarmDays(weather).count_stays(
        live_counters(make_bookings(cramped_spark, {})), "hotel_id"
    )
    assert re.search(r"PartitionFilters: \[.*week#\d+L = 2453", executed_plan(stays))
    assert stays.first().cnt_short_stay == 1
