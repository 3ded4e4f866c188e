"""Read polls that collectors store as individual files, at any depth under a root folder.

Response files are named after their UTC capture time, e.g. `20240301_100531_collector7.json`. A
failed request stores its error message in a file with the `.error` extension instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pinglake.functions.casts import to_wall_time
from pinglake.sources.folders import Folder

_FILE_NAME_PATTERN = (
    r"\A(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)_collector(\d+)\.(?:json|error)\z"
)


def read_poll_files(
    spark: SparkSession, root: str, as_stream: bool = False
) -> DataFrame:
    """Read poll files as `feed_polls` rows, skipping files that do not match the naming pattern."""
    file_name = F.substring_index("path", "/", -1)
    text = F.col("text")
    captured_at = to_wall_time(
        F.regexp_replace(file_name, _FILE_NAME_PATTERN, "$1-$2-$3T$4:$5:$6")
    )
    return (
        Folder(spark, root)
        .texts("*.{json,error}", as_stream)
        .select(
            F.xxhash64(file_name).alias("poll_id"),
            F.regexp_extract(file_name, _FILE_NAME_PATTERN, 7)
            .try_cast("bigint")
            .alias("collector_id"),
            captured_at.alias("timestamp_captura"),
            F.when(file_name.endswith(".json"), text).alias("payload"),
            F.when(file_name.endswith(".error"), text).alias("fetch_error"),
        )
        .dropna(subset=["collector_id", "timestamp_captura"])
    )
