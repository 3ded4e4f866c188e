"""String normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pinglake.functions.casts import empty_to_null


def normalise(text: Column) -> Column:
    """Trim and uppercase a string so that variants of the same value compare equal."""
    # Without a collation, `upper` follows the JVM's locale.
    trimmed = F.collate(F.btrim(text, F.lit(" \t\r\n")), "UNICODE")
    return empty_to_null(F.upper(trimmed).cast("binary").cast("string"))
