"""End-to-end CLI tests, from poll files on disk to published tables."""

from datetime import datetime

import pytest

from pinglake.cli import build_parser, main
from pinglake.plans import tables
from pinglake.streaming import layers, monitors, poll_windows
from tests.support import make_dataframe, make_pings, make_poll, values


@pytest.fixture
def poll_files(tmp_path) -> list[str]:
    poll_dir = tmp_path / "polls"
    poll_dir.mkdir()
    for _, collector_id, polled_at, body, _ in (
        make_poll(n, 60 * n) for n in range(22)
    ):
        (
            poll_dir / f"{polled_at:%Y%m%d_%H%M%S}_collector{collector_id}.json"
        ).write_text(body)
    return ["--poll-files", str(poll_dir)]


@pytest.fixture
def folders(landing, warehouse) -> list[str]:
    return ["--landing", landing.root, "--warehouse", warehouse.root]


@pytest.fixture
def staged(spark, tmp_path) -> list[str]:
    path = str(tmp_path / "staged")
    make_dataframe(
        spark, "staged_pings", make_pings({"etl_update_date": None})
    ).write.parquet(path)
    return ["--staged", path]


def test_process_check_publish_show_and_withdraw(
    spark, poll_files, folders, warehouse, capsys
):
    assert main(["process", *poll_files, *folders]) == 0
    assert main(["check", "--warehouse", warehouse.root]) == 0
    assert main(["publish", "--warehouse", warehouse.root]) == 0
    assert values(
        spark.table("trusted_processed.service_metrics"), "total_registros"
    ) == [20]
    for query_name, row_count in {
        "staging_preview": 10,
        "base_preview": 10,
        "metrics_top10": 1,
    }.items():
        main(["show", query_name, "--warehouse", warehouse.root])
        assert (
            sum("2024-03-01" in line for line in capsys.readouterr().out.splitlines())
            == row_count
        )
    file_id = warehouse.read(tables.STAGING_FROM_FILES).first().file_id
    main(["withdraw", "--warehouse", warehouse.root, str(file_id)])
    assert values(
        spark.table("trusted_processed.service_metrics"), "total_registros"
    ) == [10]


@pytest.mark.parametrize(
    "command, table, rows",
    [
        (["backfill"], tables.STAGING_HISTORY, 20),
        (["build", "--by-header", "--lenient"], tables.BASE, 20),
        (["stage"], tables.STAGING, 0),
        (["daily"], tables.METRICS, 0),
        (["catch-up"], tables.METRICS, 0),
        (["stream-files", "--once"], layers.LEDGER, 2),
    ],
    ids=lambda value: value[0] if isinstance(value, list) else "",
)
def test_only_daily_runs_miss_late_arriving_files(
    poll_files, folders, landing, warehouse, command, table, rows
):
    main(["collect", *poll_files, "--landing", landing.root])
    assert main([*command, *folders]) == 0
    assert warehouse.read(table).count() == rows


def test_streaming_commands_process_poll_files(poll_files, folders, warehouse):
    main(["stream-feed", *poll_files, *folders, "--once"])
    main(["stream-windows", *poll_files, "--warehouse", warehouse.root, "--once"])
    assert values(warehouse.read(tables.METRICS), "total_registros") == [20]
    assert warehouse.read(poll_windows.POLL_WINDOWS).count() == 10


def test_streaming_commands_process_staged_pings(staged, warehouse):
    for command in ("stream-metrics", "stream-monitors"):
        main([command, *staged, "--warehouse", warehouse.root, "--once"])
    assert values(warehouse.read(tables.METRICS), "linha") == [10]
    assert values(warehouse.read(monitors.FLEET_BOARD), "id_veiculo") == ["A"]


def test_failed_check_returns_nonzero_exit_code(staged, warehouse, capsys):
    main(["load", *staged, "--warehouse", warehouse.root, "--load-no", "1"])
    assert main(["check", "--warehouse", warehouse.root]) == 1
    assert (
        "trusted_base: not_null(etl_update_date) fails 1 times"
        in capsys.readouterr().out
    )


def test_query_command_writes_result(spark, odd_dir, tmp_path):
    output = str(tmp_path / "result")
    main(["query", "metrics_top10", "--data", odd_dir, "--output", output])
    assert values(spark.read.parquet(output), "place") == list(range(1, 11))


def test_parser_converts_times_to_utc_and_defaults_to_one_minute_trigger(folders):
    parse = build_parser().parse_args
    daily_args = parse(["daily", *folders, "--started-at", "2024-02-29T23:30:00-03:00"])
    assert daily_args.started_at == datetime(2024, 3, 1, 2, 30)
    assert parse(["stream-files", *folders]).every == "1 minute"
