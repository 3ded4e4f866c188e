"""Tests that physical plans and partitioning scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F

from pinglake.operators.ordered import with_previous
from pinglake.operators.rows import filter_days, union_all
from pinglake.operators.runs import Runs
from pinglake.plans import tables
from pinglake.plans.inputs import read_base
from pinglake.plans.metrics import build_metrics
from pinglake.queries import QUERIES
from pinglake.session import setting
from pinglake.sources.datasets import read_dataset
from pinglake.sources.landing import LandingArchive
from pinglake.streaming.hourly_merge import hourly_base_table
from tests.support import list_parquet_files, values


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with (
            setting(spark, "spark.sql.adaptive.enabled", "false"),
            setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
            setting(spark, "spark.sql.maxMetadataStringLength", "10000"),
        ):
            df.select("*").explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def hot_pings(spark):
    """Return two days of skewed pings, a third of which share one vehicle ID and line."""
    return spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS id_veiculo",
        "if(id % 3 = 0, 135, id % 50) AS linha",
        "TIMESTAMP_NTZ '2024-03-01' + id * INTERVAL 2 SECOND AS timestamp_gps",
        "date(timestamp_gps) AS data_gps",
    )


def test_metrics_prune_filter_and_partially_deduplicate_before_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(build_metrics(read_base(spark, data_dir)))
    assert "vista" not in plan
    assert re.search(r"PushedFilters: \[.*IsNotNull\(id_veiculo\)", plan)
    assert re.search(r"WindowGroupLimit .* Partial", plan)
    assert plan.count("Exchange hashpartitioning") == 3


def test_incremental_day_filter_is_pushed_down(spark, data_dir, plan_of):
    staged_df = read_dataset(spark, data_dir, "staged_pings")
    days = [19783, 0, 19782, 3_000_000]
    filtered_df = filter_days(staged_df, "timestamp_gps", days)
    assert plan_of(filtered_df).count("GreaterThanOrEqual(timestamp_gps") == 3
    expected_df = staged_df.where(
        F.unix_date(F.col("timestamp_gps").cast("date")).isin(days)
    )
    assert filtered_df.count() == expected_df.count() > 0


@pytest.mark.parametrize("name", ["csv_realign_by_header", "safe_typing"])
def test_parsing_avoids_python_udfs_and_shuffles(spark, data_dir, plan_of, name):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1k"):
        plan = plan_of(QUERIES[name](spark, data_dir))
    assert not re.search("Exchange|Python|Pandas|Arrow", plan)


def test_poll_flatten_avoids_shuffle_and_uses_udf_only_for_irregular_bodies(
    spark, data_dir, plan_of
):
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1k"):
        plan = plan_of(QUERIES["poll_flatten"](spark, data_dir))
    assert "Exchange" not in plan
    assert (
        plan.count("Python") == plan.count("ArrowEvalPython [flattened(CASE WHEN") == 1
    )


def test_layer_checks_share_one_deduplication(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["layer_checks"](spark, data_dir))
    assert "Window" not in plan and plan.count("staged_pings.parquet") == 1


def test_daily_run_reads_only_its_archive_partition(spark, data_dir):
    files_df = read_dataset(spark, data_dir, "landing_files")
    partitions = dict(LandingArchive(files_df).by_day())
    for day, partition in partitions.items():
        assert all(f"day={day}/" in path for path in partition.files(day).inputFiles())
    assert (
        union_all(partition.files(day) for day, partition in partitions.items()).count()
        == files_df.count()
    )


@pytest.mark.parametrize("name", ["vehicle_trips", "speed_episodes", "tracker_faults"])
def test_track_queries_scan_pings_once(spark, data_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, data_dir))
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "name", ["station_headways", "off_route_pings", "relationship_checks"]
)
def test_lookups_use_equi_joins(spark, data_dir, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(QUERIES[name](spark, data_dir))
    )


def test_with_previous_spreads_skewed_key_across_partitions(spark, hot_pings):
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        lagged_df = with_previous(hot_pings, ["id_veiculo"], "timestamp_gps")
        partition_sizes = values(
            lagged_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_runs_spread_skewed_key_across_partitions(spark, hot_pings):
    track_df = hot_pings.where("id_veiculo = 'hot'").withColumn(
        "linha", F.second("timestamp_gps")
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        runs_df = Runs("id_veiculo", "timestamp_gps", ["linha"]).summarise(
            track_df, F.lit(True)
        )
        partition_sizes = values(
            runs_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_skewed_day_and_line_is_written_by_multiple_tasks(spark, warehouse, hot_pings):
    df = hot_pings.where("linha = 135 AND data_gps = '2024-03-01'")
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"):
        warehouse.replace(tables.BASE, df.to(tables.BASE.schema))
    assert len(list_parquet_files(warehouse.path(tables.BASE))) > 1


def test_hourly_partition_is_written_as_one_file_unless_large(
    spark, warehouse, hot_pings
):
    table = hourly_base_table()
    df = hot_pings.withColumn("gps_hour", F.lit("2024-03-01T00")).to(table.schema)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        warehouse.replace(table, df)
    assert len(list_parquet_files(warehouse.path(table))) == 1
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k"):
        warehouse.replace(table, df)
    assert len(list_parquet_files(warehouse.path(table))) > 1
