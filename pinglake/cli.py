"""Command-line interface with one subcommand per job, for schedulers and service managers."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pinglake.plans import incremental, jobs, stored, withdrawal
from pinglake.plans.collection import collect_polls
from pinglake.plans.staging import STRICT, Reading
from pinglake.queries import QUERIES
from pinglake.session import create_session
from pinglake.sources.datasets import SCHEMAS
from pinglake.sources.folders import create_file_reader
from pinglake.sources.landing import LandingFolders
from pinglake.sources.poll_files import read_poll_files
from pinglake.sources.warehouse import Warehouse
from pinglake.streaming import layers
from pinglake.streaming.live import start_live_monitors
from pinglake.streaming.poll_windows import start_poll_windows
from pinglake.streaming.runtime import DEFAULT_TRIGGER_INTERVAL, await_queries


class Commands:
    """Each public method is a subcommand. Its return value, if any, is the exit code."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark, self._options = spark, options

    def collect(self) -> None:
        """Land every complete batch of ten polls as a CSV file."""
        print(f"landed {collect_polls(self._polls(), self._landing)} new batches")

    def stage(self) -> None:
        """Overwrite the staging table with the files in the run date's folder."""
        jobs.load_staging(
            self._landing, self._warehouse, self._options.started_at, self._reading
        )

    def backfill(self) -> None:
        """Compact all landed files into the staging history."""
        jobs.backfill_staging(self._landing, self._warehouse, self._reading)

    def build(self) -> None:
        """Rebuild staging, base and metrics from all landed files."""
        jobs.build_layers(self._landing, self._warehouse, self._reading)

    def daily(self) -> None:
        """Rebuild staging and base from the run date's folder, and upsert newer metrics."""
        jobs.run_daily(
            self._landing, self._warehouse, self._options.started_at, self._reading
        )

    def catch_up(self) -> None:
        """Run the daily job for every folder after the last one that changed the metrics."""
        jobs.catch_up_daily_runs(self._landing, self._warehouse, self._reading)

    def load(self) -> None:
        """Merge one load of staged pings into base, and recompute the affected days."""
        incremental.apply_load(self._warehouse, self._staged(), self._options.load_no)

    def process(self) -> None:
        """Land the polls, then build and validate all layers."""
        jobs.process_feed(self._polls(), self._landing, self._warehouse, self._reading)

    def check(self) -> int:
        """Run the data quality checks on the stored layers; exit with 1 if any fails."""
        failed_checks = (
            jobs.check_warehouse(self._warehouse).filter("NOT passed").collect()
        )
        for row in sorted(failed_checks):
            print(
                f"{row.layer}: {row.check_name}({row.column_name}) fails {row.failures} times"
            )
        return 1 if failed_checks else 0

    def publish(self) -> None:
        """Register the stored layers, with their descriptions, in the session's catalog."""
        jobs.publish_layers(self._warehouse)

    def withdraw(self) -> None:
        """Remove the given landed files' data from the layers of a full build."""
        file_id_rows = [(file_id,) for file_id in self._options.file_ids]
        files_df = self._spark.createDataFrame(file_id_rows, "file_id bigint")
        withdrawal.withdraw_files(self._warehouse, files_df)

    def show(self) -> None:
        """Show a preview, the top ten or a summary of the stored layers, without building any."""
        stored.STORED_QUERIES[self._options.read](self._warehouse).show()

    def stream_feed(self) -> None:
        """Batch polls as they arrive, land each batch and keep all layers up to date."""
        polls = self._polls(as_stream=True)
        trigger_interval = self._options.every
        await_queries(
            layers.start_feed_service(
                polls, self._landing, self._warehouse, trigger_interval, self._reading
            )
        )

    def stream_windows(self) -> None:
        """Batch polls into ten-minute tumbling windows as they arrive."""
        polls = self._polls(as_stream=True)
        await_queries(*start_poll_windows(polls, self._warehouse, self._options.every))

    def stream_files(self) -> None:
        """Append each CSV file to staging as it lands."""
        files = self._landing.stream()
        trigger_interval = self._options.every
        await_queries(
            layers.start_file_loader(
                files, self._warehouse, trigger_interval, self._reading
            )
        )

    def stream_metrics(self) -> None:
        """Update base and metrics as staged pings arrive."""
        staged = self._staged(as_stream=True)
        await_queries(
            layers.start_metrics_service(staged, self._warehouse, self._options.every)
        )

    def stream_monitors(self) -> None:
        """Keep the fleet board, line speeds, sessions, alerts and load counts up to date."""
        staged = self._staged(as_stream=True)
        await_queries(
            *start_live_monitors(staged, self._warehouse, self._options.every)
        )

    def query(self) -> None:
        """Run a query over a data folder, and show its first rows or write the full result."""
        result_df = QUERIES[self._options.name](self._spark, self._options.data)
        if self._options.output:
            result_df.write.parquet(self._options.output)
        else:
            result_df.show()

    @property
    def _landing(self) -> LandingFolders:
        return LandingFolders(self._spark, self._options.landing)

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self._options.warehouse)

    @property
    def _reading(self) -> Reading:
        return Reading(**{name: getattr(self._options, name) for name in vars(STRICT)})

    def _polls(self, as_stream: bool = False) -> DataFrame:
        if self._options.poll_files:
            return read_poll_files(self._spark, self._options.poll_files, as_stream)
        return self._table("feed_polls", self._options.polls, as_stream)

    def _staged(self, as_stream: bool = False) -> DataFrame:
        return self._table("staged_pings", self._options.staged, as_stream)

    def _table(self, name: str, path: str, as_stream: bool) -> DataFrame:
        return (
            create_file_reader(self._spark, as_stream)
            .schema(SCHEMAS[name])
            .parquet(path)
        )


def _settings(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def _polls(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--polls", help="Parquet table of stored polls")
    source_group.add_argument("--poll-files", help="folder with one JSON file per poll")


def _staged(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--staged", required=True, help="Parquet table of typed pings")


def _landing(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--landing", required=True, help="folder that holds staging/yyyy/MM/dd"
    )


def _warehouse(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the layers"
    )


def _reading(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--by-header", action="store_true", help="find fields by header name"
    )
    parser.add_argument(
        "--lenient", action="store_true", help="also read 38.0 and time fractions"
    )
    parser.add_argument(
        "--capture-zone", help="zone of the capture times (default: UTC)"
    )
    parser.add_argument(
        "--bad-record-budget", type=int, help="most bad records in one folder"
    )
    parser.set_defaults(**vars(STRICT))


def _run_start(parser: argparse.ArgumentParser) -> None:
    now = datetime.now(UTC).isoformat()
    parser.add_argument(
        "--started-at", type=_utc, default=now, help="ISO time (default: now)"
    )


def _utc(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _load_no(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--load-no", type=int, required=True, help="number to store with the rows"
    )


def _file_ids(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "file_ids", type=int, nargs="+", metavar="FILE_ID", help="as in staging"
    )


def _read(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("read", choices=stored.STORED_QUERIES)


def _cadence(parser: argparse.ArgumentParser) -> None:
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        default=DEFAULT_TRIGGER_INTERVAL,
        help="cadence (default: %(default)s)",
    )
    trigger_group.add_argument(
        "--once",
        dest="every",
        action="store_const",
        help="work off what has arrived, then stop",
    )


def _query(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=QUERIES, metavar="NAME")
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output", help="new folder to write the result to, as Parquet"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name:30}{_get_docstring_summary(query)}" for name, query in QUERIES.items()
    )


_OPTIONS = {
    Commands.collect: (_polls, _landing),
    Commands.stage: (_landing, _warehouse, _run_start, _reading),
    Commands.backfill: (_landing, _warehouse, _reading),
    Commands.build: (_landing, _warehouse, _reading),
    Commands.daily: (_landing, _warehouse, _run_start, _reading),
    Commands.catch_up: (_landing, _warehouse, _reading),
    Commands.load: (_staged, _warehouse, _load_no),
    Commands.process: (_polls, _landing, _warehouse, _reading),
    Commands.check: (_warehouse,),
    Commands.publish: (_warehouse,),
    Commands.withdraw: (_warehouse, _file_ids),
    Commands.show: (_warehouse, _read),
    Commands.stream_feed: (_polls, _landing, _warehouse, _cadence, _reading),
    Commands.stream_windows: (_polls, _warehouse, _cadence),
    Commands.stream_files: (_landing, _warehouse, _cadence, _reading),
    Commands.stream_metrics: (_staged, _warehouse, _cadence),
    Commands.stream_monitors: (_staged, _warehouse, _cadence),
    Commands.query: (_query,),
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(prog="pinglake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, option_groups in _OPTIONS.items():
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(command=command)
        for add_options in (*option_groups, _settings):
            add_options(command_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("pinglake").setLevel(logging.INFO)
    settings = dict(setting.partition("=")[::2] for setting in options.conf)
    return options.command(Commands(create_session(settings=settings), options)) or 0
