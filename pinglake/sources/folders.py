"""Folder and file access for any file system configured on the cluster."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from pinglake.functions.times import from_event_time

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# By default a stream skips files that are a week older than the newest, such as a copied backfill.
_UNBOUNDED_MAX_FILE_AGE = "100000d"


def create_file_reader(
    spark: SparkSession, as_stream: bool
) -> DataFrameReader | DataStreamReader:
    """Create a batch or streaming reader. Streams read new files regardless of their age."""
    return (
        spark.readStream.option("maxFileAge", _UNBOUNDED_MAX_FILE_AGE)
        if as_stream
        else spark.read
    )


class Folder:
    """A folder on a Hadoop file system. The folder does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._to_path(path)
        self._system = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._system.makeQualified(location)

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._location.toString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def has(self, name: str) -> bool:
        return self._system.exists(self._to_path(self._location, name))

    def names(self) -> list[str]:
        """List the names of the files and subfolders directly inside this folder."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def any_file_in(self, subfolder: str) -> str | None:
        """Return the relative path of an arbitrary file in a subfolder, or None if it is empty."""
        entries = self._system.listStatus(self._to_path(self._location, subfolder))
        return f"{subfolder}/{entries[0].getPath().getName()}" if len(entries) else None

    def move_into(self, destination: "Folder") -> None:
        """Move this folder and its contents into `destination` with a single rename."""
        target = self._to_path(destination._location, self._location.getName())
        if not self._system.rename(self._location, target):
            raise OSError(f"cannot move {self.uri} into {destination.uri}")

    def write_text(self, name: str, text: str) -> None:
        stream = self._system.create(self._to_path(self._location, name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        if not self.has(name):
            return ""
        stream = self._system.open(self._to_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def texts(
        self, pattern: str, as_stream: bool = False, batch_bytes: int | None = None
    ) -> DataFrame:
        """Recursively read matching files as rows of `path`, `modified_at` and full UTF-8 `text`.

        A stream emits each file once, on arrival. With `batch_bytes`, it processes a backlog in
        micro-batches of that size, oldest files first. Empty files produce no rows.
        """
        reader = (
            create_file_reader(self._spark, as_stream)
            .format("binaryFile")
            .schema(_LISTING_SCHEMA)
        )
        reader = reader.options(recursiveFileLookup="true", pathGlobFilter=pattern)
        if batch_bytes:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        if as_stream:
            self.create()
        return reader.load(self.uri if self.exists() else []).select(
            "path",
            from_event_time(F.col("modificationTime")).alias("modified_at"),
            F.make_valid_utf8(F.col("content").cast("string")).alias("text"),
        )
