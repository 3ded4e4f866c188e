"""Test poll-to-metrics jobs on real files with hand-computed results. Bad values are synthetic."""

from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pinglake.plans import collection, jobs, queries, tables, withdrawal
from pinglake.plans.base import build_base, preview_base
from pinglake.plans.staging import Reading
from pinglake.sources.csv_records import HEADER, BadRecordBudgetExceeded
from pinglake.sources.landing import last_run_start, get_run_date
from tests.support import (
    NOON,
    list_parquet_files,
    make_dataframe,
    write_landing_file,
    make_pings,
    make_poll,
    fetch_statement_rows,
    values,
    write_data_dir,
)

SUNDAY = date(2024, 1, 7)
MONDAY = date(2024, 1, 8)

RECORDS = f"""{HEADER}
v1,38,-22.9,-43.2,2024-01-07T05:30:00-03:00,0,ida,,P1,10,1,100.5,100,40,1,2024-01-07T08:30:10.9
v1,38,-22.9,-43.2,2024-01-07T05:30:00-03:00,10,ida,"A
B",P1,10,1,100.6,100,40,1,2024-01-07T08:31:10
v2,L50,-22.7,-43.1,2024-01-07T05:45:00-03:00,20,volta,T,P2,0,0,5.25,38.0,30,,2024-01-07T08:44:59.1
v3,38,-23.2,-43.2,2024-01-07T05:45:00-03:00,61,ida,T,P3,0,1,7,100,40,1,2024-01-07T08:46:00
v4,38,,-43.2,2024-01-07T05:45:00-03:00,30,ida,T,P4,0,1,7,100,40,1,2024-01-07T08:46:00
v5,38,-22.9,-43.2,2024-01-07T05:30:00.123-03:00,30,ida,T,P5,0,1,7,100,40,1,2024-01-07T08:46:00
v6,38,-22.9,-43.2,2024-01-07T14:00:00-03:00,NaN,ida,T,P6,0,1,9,90,30,1,2024-01-07T17:00:00
v7,38,-22.9,-43.2,2024-01-07T21:30:00-03:00,60.5
,38,-22.9,-43.2,2024-01-07T05:30:00-03:00,5,ida,T,P9,0,1,7,100,40,1,2024-01-07T08:46:00
v8,39,-23.1,-43.8,2024-01-07T05:00:00-03:00,-5,ida,T,P8,0,1,7,100,40,1,2024-01-07T08:01:00,more
"""
LANDED_AT = datetime(2024, 1, 7, 18)


def test_builds_all_layers_from_single_file(landing, warehouse):
    write_landing_file(landing, "2024/01/07/a.csv", RECORDS, LANDED_AT)
    metrics_df = jobs.build_layers(landing, warehouse)

    assert warehouse.read(tables.STAGING).count() == 10
    derived_cols = (
        "coordenadas_validas",
        "delay_segundos",
        "capacidade_total",
        "categoria_velocidade",
    )
    assert values(
        warehouse.read(tables.BASE), "id_veiculo", *derived_cols, "nome_dia_semana"
    ) == [
        ("v1", True, 70, 140, "lento", "Sunday"),
        ("v2", True, 0, None, "lento", "Sunday"),
        ("v3", False, 60, 140, "rapido", "Sunday"),
        ("v6", True, 0, 120, "desconhecido", "Sunday"),
        ("v7", True, None, None, "rapido", "Monday"),
        ("v8", True, 60, 140, "desconhecido", "Sunday"),
    ]
    assert values(
        metrics_df, *tables.METRICS_KEY, "velocidade_media", "pct_lentos"
    ) == [
        (SUNDAY, None, "pico_manha", 20.0, 100.0),
        (SUNDAY, 38, "pico_manha", 10.0, 100.0),
        (SUNDAY, 38, "pico_tarde", None, 0.0),
        (SUNDAY, 39, "pico_manha", -5.0, 0.0),
        (MONDAY, 38, "fora_pico", 60.5, 0.0),
    ]
    for table in (tables.BASE, tables.METRICS):
        assert warehouse.partitions(table) == ["2024-01-07", "2024-01-08"]
    failed_checks_df = jobs.check_warehouse(warehouse).filter("NOT passed")
    assert values(failed_checks_df, "layer", "column_name", "failures") == [
        ("staging", "etl_update_date", 1),
        ("staging", "id_veiculo", 1),
        ("staging", "latitude", 1),
        ("staging", "timestamp_gps", 1),
        ("trusted_base", "etl_update_date", 1),
        ("trusted_processed", "etl_update_date", 1),
    ]


def test_staging_applies_lenient_parsing_and_capture_time_zone(landing, warehouse):
    write_landing_file(landing, "2024/01/07/a.csv", RECORDS, LANDED_AT)
    read_options = Reading(lenient=True, capture_zone="America/Sao_Paulo")
    staged_df = jobs.load_staging(landing, warehouse, reading=read_options)
    by_vehicle = {row.id_veiculo: row for row in staged_df.collect()}
    assert by_vehicle["v2"].capacidade_pe == 38
    assert by_vehicle["v5"].timestamp_gps == datetime(2024, 1, 7, 8, 30, 0, 123000)
    assert by_vehicle["v5"].etl_update_date == datetime(2024, 1, 7, 11, 46)


def test_run_date_rolls_over_at_3am():
    assert last_run_start(SUNDAY) == datetime(2024, 1, 8, 2, 59, 59)
    assert get_run_date(last_run_start(SUNDAY)) == SUNDAY
    assert get_run_date(datetime(2024, 1, 8, 3)) == MONDAY


def test_staging_loads_only_run_date_files_landed_by_run_start(landing, warehouse):
    run_start = last_run_start(SUNDAY)
    write_landing_file(landing, "2024/01/07/a.csv", RECORDS, LANDED_AT)
    write_landing_file(
        landing, "2024/01/07/late.csv", RECORDS, run_start + timedelta(seconds=1)
    )
    write_landing_file(landing, "2024/01/08/other.csv", RECORDS, LANDED_AT)
    assert jobs.load_staging(landing, warehouse, run_start).count() == 10
    write_landing_file(landing, "2024/01/07/b.csv", RECORDS, run_start)
    assert jobs.load_staging(landing, warehouse, run_start).count() == 20
    assert jobs.load_staging(landing, warehouse, datetime(2025, 1, 1)).count() == 0


def test_exceeding_bad_record_budget_aborts_build_and_preserves_tables(
    landing, warehouse
):
    write_landing_file(landing, "2024/01/07/a.csv", RECORDS, LANDED_AT)
    jobs.build_layers(landing, warehouse)
    files_before = list_parquet_files(warehouse.root)
    write_landing_file(
        landing, "2024/01/08/bad.csv", HEADER + '\n"a"b' * 10_001, LANDED_AT
    )
    with pytest.raises(BadRecordBudgetExceeded):
        jobs.build_layers(landing, warehouse)
    assert list_parquet_files(warehouse.root) == files_before


def test_backfill_compacts_small_files_and_is_idempotent(landing, warehouse):
    for n in range(12):
        write_landing_file(landing, f"2024/01/06/{n}.csv", RECORDS, LANDED_AT)
    jobs.backfill_staging(landing, warehouse)
    history_df = jobs.backfill_staging(landing, warehouse)
    daily_counts_df = history_df.groupBy("capture_date").count()
    assert values(daily_counts_df) == [(date(2024, 1, 6), 12), (SUNDAY, 108)]
    assert len(history_df.inputFiles()) == 2


def test_batch_is_written_once_and_round_trips(spark, landing):
    edge_cases = [
        '"',
        ",",
        "a\r\nb",
        "\r",
        " a ",
        "\\",
        '\\"',
        "é🚌",
        "#",
        "x" * 6000,
        "pending",
    ]
    polls = [
        make_poll(20 - n, 60 * n, codigo=text, trajeto=text)
        for n, text in enumerate(edge_cases)
    ]
    polls = make_dataframe(spark, "feed_polls", polls)
    assert collection.collect_polls(polls, landing) == 1
    assert collection.collect_polls(polls, landing) == 0

    [path] = [path for path in Path(landing.root).rglob("*") if path.is_file()]
    assert path.match("staging/2024/03/01/20240301_120000_collector1_batch20.csv")
    expected = sorted((text, text) for text in edge_cases[:10])
    assert (
        values(collection.parse_landed_batches(landing.files()), "id_veiculo", "vista")
        == expected
    )
    spark_csv_df = spark.read.csv(
        str(path), header=True, multiLine=True, escape='"', lineSep="\n"
    )
    assert values(spark_csv_df, "id_veiculo", "vista") == expected
    assert values(spark_csv_df, "timestamp_gps")[0] == "2024-03-01T09:00:00-03:00"


def test_process_feed_is_idempotent(spark, landing, warehouse):
    malformed_poll = (99, 1, NOON, "<html>", None)
    polls_df = make_dataframe(
        spark,
        "feed_polls",
        [malformed_poll, *(make_poll(n, 60 * n) for n in range(25))],
    )
    for _ in range(2):
        assert values(
            jobs.process_feed(polls_df, landing, warehouse), "total_registros"
        ) == [20]
    assert landing.files().count() == 2
    assert values(warehouse.read(tables.REJECTED_POLLS), "poll_id", "payload") == [
        (99, "<html>")
    ]
    assert warehouse.read(tables.STAGING).count() == 20
    assert values(warehouse.read(tables.CHECK_RESULTS), "passed") == [True] * 17


def test_base_preview_returns_ten_distinct_rows(spark, odd_dir):
    preview_rows = queries.base_preview(spark, odd_dir).toArrow().to_pylist()
    base_rows = fetch_statement_rows(odd_dir, "base_build")
    assert (
        len({base_rows.index(row) for row in preview_rows}) == len(preview_rows) == 10
    )


@pytest.mark.parametrize("vehicles", ["", "AAB"])
def test_base_preview_returns_all_rows_when_below_limit(spark, vehicles):
    staged_df = make_dataframe(
        spark, "staged_pings", make_pings(*[{"id_veiculo": code} for code in vehicles])
    )
    assert values(preview_base(staged_df, 10), "id_veiculo") == sorted(set(vehicles))


def test_catalog_lists_every_column_of_all_layers(spark, odd_dir):
    catalog_df = queries.layer_catalog(spark, odd_dir)
    assert values(catalog_df, "layer", "column_name", "data_type") == sorted(
        (table.layer, field.name, field.dataType.simpleString())
        for table in jobs.LAYERS
        for field in table.columns
    )
    assert values(catalog_df.groupBy("layer", "table_rows").count()) == [
        ("staging", len(fetch_statement_rows(odd_dir, "finite_pings")), 16),
        ("trusted_base", len(fetch_statement_rows(odd_dir, "base_build")), 25),
        (
            "trusted_processed",
            len(fetch_statement_rows(odd_dir, "service_metrics")),
            22,
        ),
    ]
    assert values(catalog_df.filter("is_partition"), "column_name") == [
        "data",
        "data_gps",
    ]
    assert all(
        map(all, values(catalog_df, "table_name", "table_comment", "column_comment"))
    )


def test_staging_preview_returns_stored_rows(spark, odd_dir):
    preview_df = queries.staging_preview(spark, odd_dir)
    staged_rows = [
        tuple(map(row.get, preview_df.columns))
        for row in fetch_statement_rows(odd_dir, "finite_pings")
    ]
    preview_counts = Counter(values(preview_df))
    assert preview_counts.total() == 10 and preview_counts <= Counter(staged_rows)


def test_catalog_lists_date_partitions_after_each_run(spark, tmp_path):
    timestamps = [datetime(2024, 2, 27), datetime(2024, 3, 1), datetime(2024, 3, 2)]
    input_dir = write_data_dir(
        tmp_path, staged_pings=make_pings(*[{"timestamp_gps": ts} for ts in timestamps])
    )
    expected = [(run_no, "staging", None, run_no, 16) for run_no in (1, 2, 3)] + [
        (run_no, layer, ts.date(), 1, column_count)
        for run_no in (1, 2, 3)
        for layer, column_count in (("trusted_base", 25), ("trusted_processed", 22))
        for ts in timestamps[:run_no]
    ]
    catalog_df = queries.catalog_after_runs(spark, input_dir)
    catalog_df = catalog_df.drop("latest_etl", "table_name", "table_comment")
    assert Counter(values(catalog_df)) == Counter(expected)


def test_layer_failure_preserves_rows_and_skips_downstream_layers(spark, warehouse):
    def build_failing_base(staged_df):
        return build_base(staged_df).withColumn("linha", F.raise_error("made to fail"))

    jobs.refresh_layers(
        make_dataframe(spark, "staged_pings", make_pings({})), warehouse
    )
    updated_df = make_dataframe(
        spark, "staged_pings", make_pings({}, {"id_veiculo": "B", "linha": 20})
    )
    statuses = jobs.refresh_layers(
        updated_df,
        warehouse,
        [jobs.LAYER_BUILDERS[0], build_failing_base, jobs.LAYER_BUILDERS[2]],
    )
    assert list(statuses.values()) == ["replaced", "failed", "skipped"]
    assert [warehouse.read(table).count() for table in jobs.LAYERS] == [2, 1, 1]


def test_withdrawal_restores_previous_version_and_preserves_other_partitions(
    landing, warehouse
):
    def make_record(day: int, line: int, capture_time: str) -> str:
        gps_fields = f"-22.9,-43.2,2024-01-0{day}T09:00:00-03:00"
        return f"\nv,{line},{gps_fields}{',' * 11}2024-01-09T{capture_time}"

    valid_csv = HEADER + make_record(6, 1, "10:00:00") + make_record(7, 1, "10:00:00")
    bad_header_csv = (
        HEADER.upper() + make_record(7, 2, "11:00:00") + make_record(8, 2, "11:00:00")
    )
    write_landing_file(landing, "2024/01/09/good.csv", valid_csv, LANDED_AT)
    write_landing_file(landing, "2024/01/09/faulty.csv", bad_header_csv, LANDED_AT)
    assert values(jobs.build_layers(landing, warehouse), "linha") == [1, 2, 2]
    unaffected_files = {
        name for name in list_parquet_files(warehouse.root) if "2024-01-06" in name
    }

    withdrawal.withdraw_files(
        warehouse, withdrawal.files_with_wrong_header(landing.files())
    )
    metrics_df = warehouse.read(tables.METRICS)
    files_after = list_parquet_files(warehouse.root)
    assert values(metrics_df, "data", "linha") == [(date(2024, 1, 6), 1), (SUNDAY, 1)]
    assert [warehouse.read(table).count() for table in jobs.LAYERS] == [2, 2, 2]
    withdrawal.withdraw_files(
        warehouse, withdrawal.files_with_wrong_header(landing.files())
    )
    assert unaffected_files < files_after == list_parquet_files(warehouse.root)
