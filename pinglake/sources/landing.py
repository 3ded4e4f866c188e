"""The landing zone: CSV files in folders named staging/yyyy/MM/dd.

Jobs read it as rows of file_id, file_path, landed_at and csv_text, either directly from the files
or from an archive table.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.session import new_scratch_path
from pinglake.sources.csv_records import bad_record_count
from pinglake.sources.folders import Folder

# A run reads the folder for its start date at this fixed UTC offset, ignoring daylight saving time.
RUN_DATE_OFFSET = timedelta(hours=-3)

# Maximum micro-batch size when a stream catches up. This also bounds reprocessing after a failure.
BATCH_BYTES = 200_000_000_000

_PREFIX = "staging"


def get_run_date(started_at: datetime) -> date:
    """Return the date of the folder that a run reads, given its UTC start time."""
    return (started_at + RUN_DATE_OFFSET).date()


def last_run_start(day: date) -> datetime:
    """Return the latest start time, in whole seconds, at which a run reads this date's folder."""
    return datetime(day.year, day.month, day.day, 23, 59, 59) - RUN_DATE_OFFSET


def folder_name(day: date) -> str:
    """Return the relative folder path for a date."""
    return f"{_PREFIX}/{day.isoformat().replace('-', '/')}"


def folder_name_column(time: Column) -> Column:
    """Build the relative folder path from a date or timestamp column."""
    return F.concat(
        F.lit(f"{_PREFIX}/"), F.translate(time.cast("date").cast("string"), "-", "/")
    )


def folder_date() -> Column:
    """Extract the folder date from `file_path`."""
    return F.translate(
        F.substring("file_path", len(_PREFIX) + 2, 10), "/", "-"
    ).try_cast("date")


@dataclass(frozen=True)
class LandingArchive:
    """Landed files that are stored as the rows of a table."""

    rows: DataFrame

    def files(self, day: date | None = None) -> DataFrame:
        """Return the files in one day's folder, or in all folders if no day is given."""
        if day is None:
            return self.rows
        return self.rows.filter(F.col("file_path").startswith(f"{folder_name(day)}/"))

    def by_day(
        self, after: date | None = None
    ) -> Iterator[tuple[date, "LandingArchive"]]:
        """Yield each folder date later than `after`, with an archive of its files.

        A single pass partitions the files by day and counts `bad_records`.
        """
        spark = self.rows.sparkSession
        files = self.rows.withColumn("day", folder_date())
        scratch_folder = Folder(spark, new_scratch_path(spark, "archive"))
        files = files.filter(
            F.col("day") > F.lit((after or date.min).isoformat()).cast("date")
        )
        files = files.withColumn("bad_records", bad_record_count())
        files.write.partitionBy("day").parquet(scratch_folder.uri)
        reader = spark.read.schema(files.drop("day").schema)
        for name in scratch_folder.names():
            if name.startswith("day="):
                day = date.fromisoformat(name.removeprefix("day="))
                yield day, LandingArchive(
                    reader.parquet(f"{scratch_folder.uri}/{name}")
                )


@dataclass(frozen=True)
class LandingFolders:
    """Landed files under a root folder on a file system or object store."""

    spark: SparkSession
    root: str

    def files(self, day: date | None = None) -> DataFrame:
        """Read the files currently in one day's folder, or in all folders if no day is given."""
        folder = Folder(
            self.spark, f"{self.root}/{folder_name(day) if day else _PREFIX}"
        )
        return _as_landed_files(folder.texts("*.csv"))

    def by_day(
        self, after: date | None = None
    ) -> Iterator[tuple[date, "LandingFolders"]]:
        """Yield each folder date later than `after`, with this landing zone.

        No split is needed because `files` reads only the requested folder.
        """
        days = self.files().select(folder_date()).dropna().distinct().collect()
        return ((day, self) for (day,) in sorted(days) if day > (after or date.min))

    def stream(self, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream each file once as it lands in any folder, up to `batch_bytes` per micro-batch."""
        folder = Folder(self.spark, f"{self.root}/{_PREFIX}")
        return _as_landed_files(
            folder.texts("*.csv", as_stream=True, batch_bytes=batch_bytes)
        )

    def land(self, files: DataFrame) -> int:
        """Write each row's `csv_text` to its `file_path` and return the number of new files.

        Spark's writers cannot set file names, so tasks write the files directly. Each write is
        atomic and existing files are skipped, which makes retries and reruns idempotent.
        """
        root = _to_arrow_uri(Folder(self.spark, self.root).uri)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = fs.FileSystem.from_uri(root)
            landed_count = 0
            for batch in batches:
                for path, text in zip(batch["file_path"], batch["csv_text"]):
                    target = f"{base_path}/{path}"
                    if filesystem.get_file_info(target).is_file:
                        continue
                    folder = target.rpartition("/")[0]
                    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
                    filesystem.create_dir(folder)
                    with filesystem.open_output_stream(temp_path) as stream:
                        stream.write(text.as_buffer())
                    filesystem.move(temp_path, target)
                    landed_count += 1
            yield pa.record_batch({"landed": [landed_count]})

        counts = files.select("file_path", "csv_text").mapInArrow(
            write_files, "landed bigint"
        )
        return counts.agg(F.sum("landed")).first()[0] or 0


LandingZone = LandingArchive | LandingFolders


def _to_arrow_uri(hadoop_uri: str) -> str:
    scheme, _, rest = hadoop_uri.partition(":")
    return {"file": rest, "s3a": f"s3:{rest}"}.get(scheme, hadoop_uri)


def file_id(path: Column) -> Column:
    """Derive a landed file's ID from its batch ID suffix, falling back to a hash of its path."""
    path = F.substring_index(path, "/", -5)
    batch_id = F.regexp_extract(path, r"_batch(-?\d+)\.csv\z", 1).try_cast("bigint")
    return F.coalesce(batch_id, F.xxhash64(path)).alias("file_id")


def _as_landed_files(listing: DataFrame) -> DataFrame:
    return listing.select(
        file_id(F.col("path")),
        F.substring_index("path", "/", -5).alias("file_path"),
        F.col("modified_at").alias("landed_at"),
        F.col("text").alias("csv_text"),
    )
