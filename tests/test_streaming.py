"""Tests for streaming queries under interruptions, retries and out-of-order pings."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from pinglake.plans import tables
from pinglake.sources.csv_records import HEADER
from pinglake.sources.datasets import SCHEMAS
from pinglake.sources.warehouse import Warehouse
from pinglake.streaming import alerts, layers, load_monitor, monitors, poll_windows
from pinglake.streaming.fresh_feed import FRESH_PINGS, start_fresh_feed
from pinglake.streaming.hourly_merge import apply_increment, hourly_base_table
from pinglake.streaming.live import start_live_monitors
from pinglake.streaming.replay import replay
from pinglake.streaming.runtime import (
    get_checkpoint_path,
    read_open_groups,
    start_foreach_batch,
    await_queries,
)
from tests.support import (
    NOON,
    after_noon,
    list_parquet_files,
    make_dataframe,
    write_landing_file,
    make_pings,
    make_poll,
    stopped_while_writing,
    values,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a table's file source and returns its stream."""

    def append_rows(name: str, rows: list):
        source_dir = str(tmp_path / name)
        make_dataframe(spark, name, rows).coalesce(1).write.mode("append").parquet(
            source_dir
        )
        return spark.readStream.schema(SCHEMAS[name]).parquet(source_dir)

    return append_rows


def make_ping_event(event_seconds: float, load_seconds: float, **overrides) -> dict:
    return {
        "timestamp_gps": after_noon(event_seconds),
        "loaded_at": after_noon(load_seconds),
        **overrides,
    }


def test_replay_delivers_rows_exactly_once_in_order(spark, warehouse):
    source_df = make_dataframe(
        spark, "n int, t timestamp_ntz", [(n, after_noon(n // 2)) for n in range(12)]
    )
    batches = []

    def collect_batch(batch_df, _):
        batches.append(values(batch_df, "n"))

    for stream in replay(source_df, "t"):
        await_queries(
            start_foreach_batch(stream, collect_batch, warehouse, "notes", None)
        )
    assert len(batches) == 3
    assert sum(batches, []) == list(range(12))


def test_replay_scan_count_is_independent_of_batch_count(spark, warehouse):
    source_df = make_dataframe(
        spark, "n int, t timestamp_ntz", [(n, after_noon(n)) for n in range(100)]
    ).coalesce(1)

    def run_replay(num_batches: int) -> tuple[int, list]:
        rows_read = spark.sparkContext.accumulator(0)
        delivered = []

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        streams = list(
            replay(source_df.mapInArrow(count_rows, source_df.schema), "t", num_batches)
        )
        assert len(streams) == num_batches

        def collect_batch(batch_df, _):
            delivered.extend(values(batch_df, "n"))

        await_queries(
            start_foreach_batch(
                streams[-1], collect_batch, warehouse, f"in{num_batches}", None
            )
        )
        return rows_read.value, delivered

    assert run_replay(3) == run_replay(20) == (300, list(range(100)))


def test_upsert_rewrites_only_hourly_partitions_with_superseded_rows(spark, warehouse):
    table = hourly_base_table()

    def upsert_batch(batch_id: int, *overrides: dict) -> set[str]:
        apply_increment(
            warehouse,
            make_dataframe(spark, "staged_pings", make_pings(*overrides)),
            batch_id,
        )
        return list_parquet_files(warehouse.path(table))

    def extract_hours(files: set[str]) -> list[str]:
        return sorted(path.partition("/")[0][-2:] for path in files)

    files_before = upsert_batch(
        0, *[{"timestamp_gps": after_noon(3600 * hour)} for hour in range(4)]
    )
    corrected_ping = {
        "timestamp_gps": after_noon(7200),
        "etl_update_date": after_noon(9000),
        "linha": 20,
    }
    files_after = upsert_batch(
        1, {}, {"timestamp_gps": after_noon(3601)}, corrected_ping
    )
    assert (
        extract_hours(files_before - files_after),
        extract_hours(files_after - files_before),
    ) == (["14"], ["13", "14"])
    assert values(warehouse.read(tables.METRICS), "linha", "total_registros") == [
        (10, 4),
        (20, 1),
    ]
    assert warehouse.read(tables.BASE).count() == 5


def test_buffered_polls_survive_restart_and_failed_batch(deliver, landing, warehouse):
    def run_feed_service(polls: list) -> None:
        await_queries(
            layers.start_feed_service(
                deliver("feed_polls", polls), landing, warehouse, None
            )
        )

    run_feed_service(
        [
            *(make_poll(n, 60 * n) for n in range(6)),
            (99, 1, after_noon(301), None, "timeout"),
        ]
    )
    assert landing.files().isEmpty()
    with stopped_while_writing(tables.BASE):
        run_feed_service([make_poll(n, 60 * n) for n in range(6, 13)])
    run_feed_service([make_poll(n, 60 * n) for n in range(13, 22)])

    assert values(landing.files(), "file_id") == [0, 10]
    assert warehouse.read(layers.STAGING).count() == 20
    assert values(warehouse.read(tables.METRICS), "total_registros") == [20]
    assert values(warehouse.read(layers.REJECTED_POLLS), "poll_id", "reason") == [
        (99, "timeout")
    ]


def test_pings_are_shuffled_once_from_polls_to_staging(
    deliver, landing, warehouse, monkeypatch, capsys
):
    def explain_and_write(writer, path, original_write=DataFrameWriter.parquet):
        if "csv_text" in writer._df.columns or path == warehouse.path(layers.STAGING):
            writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    poll_stream = deliver("feed_polls", [make_poll(n, 60 * n) for n in range(10)])
    await_queries(layers.start_feed_service(poll_stream, landing, warehouse, None))
    plans = capsys.readouterr().out
    assert plans.count("Exchange hashpartitioning(batch_id") == 1
    assert "REBALANCE" not in plans
    assert warehouse.read(layers.STAGING).count() == 10


def test_files_are_staged_exactly_once_regardless_of_directory(landing, warehouse):
    def run_file_loader() -> None:
        await_queries(layers.start_file_loader(landing.stream(), warehouse, None))

    # The malformed quoting is synthetic test data.
    write_landing_file(landing, "2024/03/01/a.csv", f'{HEADER}\nA,1\n"B"x,2\nC,3', NOON)
    run_file_loader()
    write_landing_file(landing, "2023/01/01/late.csv", f"{HEADER}\nD,4", after_noon(60))
    write_landing_file(landing, "2024/03/01/no_records.csv", HEADER, after_noon(60))
    with stopped_while_writing(layers.LEDGER):
        run_file_loader()
    run_file_loader()
    assert values(warehouse.read(layers.LOADED_PINGS), "id_veiculo") == ["A", "C", "D"]
    ledger_rows = values(warehouse.read(layers.LEDGER), "staged_rows", "bad_records")
    assert ledger_rows == [(0, 0), (1, 0), (2, 1)]


def test_old_and_empty_files_each_get_one_ledger_row(landing, warehouse):
    write_landing_file(landing, "2024/03/01/a.csv", f"{HEADER}\nA,1", NOON)
    await_queries(layers.start_file_loader(landing.stream(), warehouse, None))
    write_landing_file(
        landing,
        "2024/01/31/a copy+é%.csv",
        f"{HEADER}\nB,2\nC,3",
        after_noon(-30 * 86_400),
    )
    write_landing_file(landing, "2024/03/01/empty.csv", "", after_noon(60))
    await_queries(layers.start_file_loader(landing.stream(), warehouse, None))
    assert values(warehouse.read(layers.LEDGER), "staged_rows") == [0, 1, 2]


def test_file_backlog_is_loaded_oldest_first_in_bounded_batches(landing, warehouse):
    for age, vehicle_id in enumerate("ABCDE"):
        write_landing_file(
            landing,
            f"2024/03/01/{vehicle_id}.csv",
            f"{HEADER}\n{vehicle_id},1",
            after_noon(-age),
        )
    await_queries(
        layers.start_file_loader(landing.stream(2 * len(HEADER) + 10), warehouse, None)
    )
    loaded_rows = values(warehouse.read(layers.LOADED_PINGS), "increment", "id_veiculo")
    assert loaded_rows == [(0, "D"), (0, "E"), (1, "B"), (1, "C"), (2, "A")]
    assert values(warehouse.read(layers.LEDGER), "staged_rows") == [1] * 5


def test_load_monitor_writes_only_changed_partitions_and_recovers_from_failure(
    deliver, warehouse
):
    table = load_monitor.LOAD_HOURS

    def run_load_monitor(*overrides: dict) -> None:
        staged_stream = deliver("staged_pings", make_pings(*overrides))
        await_queries(load_monitor.start_load_monitor(staged_stream, warehouse, None))

    run_load_monitor(
        make_ping_event(0, 0),
        make_ping_event(0, 86_400),
        make_ping_event(0, 90_000),
        {"loaded_at": None},
    )
    first_day_path = f"{warehouse.path(table)}/load_day=2024-03-01"
    files_before = list_parquet_files(first_day_path)
    with stopped_while_writing(table):
        run_load_monitor(make_ping_event(0, 86_401))
    run_load_monitor({"loaded_at": None})
    assert files_before and list_parquet_files(first_day_path) == files_before
    hourly_counts = values(warehouse.read(table), "load_hour", "rows_loaded")
    assert hourly_counts == [
        (None, 2),
        (NOON, 1),
        (after_noon(86_400), 2),
        (after_noon(90_000), 1),
    ]


def test_fleet_board_moves_vehicle_to_new_partition_and_preserves_inactive_vehicles(
    deliver, warehouse
):
    table = monitors.FLEET_BOARD

    def update_fleet_board(*overrides: dict) -> None:
        await_queries(
            start_fresh_feed(
                deliver("staged_pings", make_pings(*overrides)), warehouse, None
            )
        )
        await_queries(monitors.start_fleet_board(warehouse, None))

    update_fleet_board(
        make_ping_event(0, 0, id_veiculo="retired"), make_ping_event(86_400, 86_400)
    )
    first_day_path = f"{warehouse.path(table)}/last_day=2024-03-01"
    files_before = list_parquet_files(first_day_path)
    with stopped_while_writing(table):
        update_fleet_board(make_ping_event(172_800, 172_800))
    await_queries(monitors.start_fleet_board(warehouse, None))
    assert files_before and list_parquet_files(first_day_path) == files_before
    board_rows = values(warehouse.read(table), "id_veiculo", "timestamp_gps", "pings")
    assert board_rows == [("A", after_noon(172_800), 2), ("retired", NOON, 1)]


def test_poll_window_is_written_only_after_watermark_closes_it(deliver, warehouse):
    def run_poll_windows(*polls: tuple) -> None:
        await_queries(
            *poll_windows.start_poll_windows(
                deliver("feed_polls", polls), warehouse, None
            )
        )

    run_poll_windows(make_poll(1, 0, dataHora=5), make_poll(2, 1199, dataHora=5))
    run_poll_windows(make_poll(3, 599, dataHora=5))
    assert warehouse.read(poll_windows.POLL_WINDOWS).isEmpty()
    run_poll_windows(make_poll(4, 1200, dataHora=5))
    assert values(warehouse.read(poll_windows.POLL_WINDOWS), "poll_id") == [3]
    assert warehouse.partitions(poll_windows.POLL_WINDOWS) == ["2024-03-01"]
    assert values(
        poll_windows.read_poll_windows(warehouse), "batch_stamp", "poll_id"
    ) == [
        ("20240301_120000", 3),
        ("20240301_121000", 2),
        ("20240301_122000", 4),
    ]
    assert warehouse.describe(poll_windows.POLL_WINDOWS)["description"]
    checkpoint_dir = Path(
        get_checkpoint_path(warehouse, poll_windows.POLL_WINDOWS.name)
    )
    assert "RocksDB" in (checkpoint_dir / "offsets" / "0").read_text()
    with pytest.raises(ValueError, match="another layout"):
        read_open_groups(
            warehouse, poll_windows.POLL_WINDOWS, tables.STAGING.schema, ["id_veiculo"]
        )


def test_fresh_feed_writes_no_duplicates_on_batch_retry(deliver, warehouse):
    staged_stream = deliver(
        "staged_pings",
        make_pings(
            make_ping_event(0, 90), make_ping_event(0, 60), make_ping_event(-1141, 60)
        ),
    )
    with stopped_while_writing(FRESH_PINGS, only="true"):
        await_queries(start_fresh_feed(staged_stream, warehouse, None))
    await_queries(
        start_fresh_feed(
            deliver("staged_pings", make_pings(make_ping_event(0, 1200))),
            warehouse,
            None,
        )
    )
    assert values(warehouse.read(FRESH_PINGS), "record_id", "loaded_at") == [
        (2, after_noon(60))
    ]


def test_batch_becomes_visible_to_monitor_atomically(deliver, warehouse):
    def write_partial_batch(
        self, table, df, original_write=Warehouse.replace_partitions
    ):
        is_second_day = F.dayofmonth("timestamp_gps") == 2
        line_or_error = F.when(is_second_day, F.col("linha")).otherwise(
            F.raise_error("stopped by the test")
        )
        original_write(self, table, df.withColumn("linha", line_or_error))

    staged_stream = deliver(
        "staged_pings",
        make_pings(make_ping_event(0, 10), make_ping_event(86_400, 86_410)),
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(Warehouse, "replace_partitions", write_partial_batch)
        await_queries(start_fresh_feed(staged_stream, warehouse, None))
    await_queries(monitors.start_sessions(warehouse, None))
    assert monitors.read_sessions(warehouse).isEmpty()
    await_queries(start_fresh_feed(staged_stream, warehouse, None))
    await_queries(monitors.start_sessions(warehouse, None))
    assert len(warehouse.partitions(FRESH_PINGS)) == 1
    assert values(monitors.read_sessions(warehouse), "started_at") == [
        NOON,
        after_noon(86_400),
    ]


def test_late_ping_retracts_alert_and_merges_sessions(deliver, warehouse):
    def run_monitors(*overrides: dict) -> tuple[list, list]:
        await_queries(
            *start_live_monitors(
                deliver("staged_pings", make_pings(*overrides)), warehouse, None
            )
        )
        alert_rows = values(
            alerts.read_silence_alerts(warehouse), "last_seen", "resumed_at"
        )
        return alert_rows, values(
            monitors.read_sessions(warehouse).filter("id_veiculo = 'A'"), "pings"
        )

    assert run_monitors(
        make_ping_event(0, 10), make_ping_event(601, 610, id_veiculo="B")
    ) == ([(NOON, None)], [1])
    assert run_monitors(make_ping_event(1000, 1010, linha=None)) == (
        [(NOON, after_noon(1000))],
        [1, 1],
    )
    assert run_monitors(make_ping_event(400, 1020)) == ([], [3])
    board_df = warehouse.read(monitors.FLEET_BOARD).filter("id_veiculo = 'A'")
    assert values(board_df, "timestamp_gps", "linha", "pings") == [
        (after_noon(1000), None, 3)
    ]
    first_window = monitors.read_line_speeds(warehouse).orderBy("window_start").first()
    assert first_window == (datetime(2024, 3, 1, 11, 40), 10, 2, 1, 0, 30.0)


def test_service_with_trigger_interval_keeps_running(deliver, warehouse):
    query = layers.start_metrics_service(
        deliver("staged_pings", make_pings({})), warehouse, "1 second"
    )
    try:
        query.processAllAvailable()
        deliver(
            "staged_pings", make_pings({"linha": 20, "etl_update_date": after_noon(99)})
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.read(tables.METRICS), "linha") == [20]
