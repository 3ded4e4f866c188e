"""Replay a stored table as a stream to run the streaming jobs over historical data."""

import math
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions.times import timestamp_literal
from pinglake.session import new_scratch_path, setting
from pinglake.sources.folders import Folder, create_file_reader

MIN_INCREMENTS = 3

# Larger tables get more increments, which bounds the state that one micro-batch can add.
BYTES_PER_INCREMENT = 200_000_000_000

# One open file per increment lets a task write without first sorting and spilling its rows.
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters", str(
    MIN_INCREMENTS + 1
)


def replay(
    df: DataFrame, arrival_column: str, min_increments: int = MIN_INCREMENTS
) -> Iterator[DataFrame]:
    """Replay all rows, unchanged and in arrival order, in increments of roughly equal size.

    A single pass writes one directory per increment, and these are moved into the stream's source
    directory one at a time. After each move, yields the stream for the caller to run its jobs on.
    """
    spark = df.sparkSession
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    row_bytes = F.octet_length(F.concat_ws("", *string_columns)) + 8 * len(df.columns)
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    num_increments = max(min_increments, math.ceil(total_bytes / BYTES_PER_INCREMENT))
    quantiles = [n / num_increments for n in range(num_increments)]
    start_times = sorted(
        set(df.agg(F.percentile_approx(arrival_column, quantiles)).first()[0] or [])
    )

    pending_path = new_scratch_path(spark, "history")
    source_dir = Folder(spark, new_scratch_path(spark, "inbox"))
    increments = range(max(len(start_times), 1))
    with_increment = df.withColumn(
        "delivery", _assign_increment(F.col(arrival_column), start_times, increments)
    )
    with setting(spark, *_CONCURRENT_WRITERS_SETTING):
        with_increment.write.partitionBy("delivery").parquet(pending_path)
    source_dir.create()
    reader = create_file_reader(spark, as_stream=True).option(
        "recursiveFileLookup", "true"
    )
    for increment in increments:
        if (
            increment_dir := Folder(spark, f"{pending_path}/delivery={increment}")
        ).exists():
            increment_dir.move_into(source_dir)
        yield reader.schema(df.schema).parquet(source_dir.uri)


def _assign_increment(
    timestamp: Column, start_times: Sequence[datetime], increments: range
) -> Column:
    """Build a binary search expression that maps a timestamp to its increment number."""
    if len(increments) == 1:
        return F.lit(increments[0])
    lower = increments[: len(increments) // 2]
    upper = increments[len(increments) // 2 :]
    in_upper_half = timestamp >= timestamp_literal(start_times[upper[0]])
    return F.when(
        in_upper_half, _assign_increment(timestamp, start_times, upper)
    ).otherwise(_assign_increment(timestamp, start_times, lower))
