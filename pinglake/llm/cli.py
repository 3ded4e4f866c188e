"""Command-line interface for corpus jobs. Each reads a data folder and writes one Parquet table."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pinglake.llm import queries
from pinglake.llm.chat import format_chats
from pinglake.llm.secret_scan import redact_secrets
from pinglake.llm.tables import read_table, get_tokenizer_path
from pinglake.session import create_session


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert conversations to training rows with formatted text, token ids and a loss mask."""
    return format_chats(
        read_table(spark, data_dir, "conversations"), get_tokenizer_path()
    )


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact documents by replacing each secret with the name of its type."""
    return redact_secrets(read_table(spark, data_dir, "documents"))


JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.quality_verdicts,
        queries.similar_documents,
        queries.benchmark_overlap,
        queries.license_labels,
        queries.secret_spans,
        redacted_documents,
        queries.token_counts,
        queries.training_mix,
        queries.shard_places,
        formatted_chats,
    )
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with a summary of each job in its help text."""
    summaries = [
        f"{name:20}{inspect.getdoc(job).splitlines()[0]}" for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="pinglake.llm",
        epilog="\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--output", required=True, help="new folder to write the result to"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Fails if the output folder already exists."""
    options = build_parser().parse_args(argv)
    spark = create_session(
        settings=dict(setting.partition("=")[::2] for setting in options.conf)
    )
    JOBS[options.job](spark, options.data).write.parquet(options.output)
