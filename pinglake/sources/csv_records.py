"""Parse CSV landing files into records and serialize records to CSV.

Spark's CSV reader cannot number the records in a file or distinguish ragged records (accepted here)
from malformed quoting (rejected), so records are split with regular expressions instead. The
patterns never backtrack, which keeps time linear and stack depth constant for fields of any length.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pinglake.functions.casts import empty_to_null
from pinglake.operators.rows import with_column_evaluated_once
from pinglake.schema import LANDING_COLUMNS

BAD_RECORD_BUDGET = 10_000
HEADER = ",".join(LANDING_COLUMNS)

# Matches a quoted field up to its closing quote. Quoting can only begin at the start of a field.
_QUOTED_FIELD_PATTERN = r'(?<![^,\n])"(?:(?>[^"]+)|"")*+'
_RECORD_PATTERN = rf'(?:(?>[^"\r\n]+)|{_QUOTED_FIELD_PATTERN}"?|"|\r(?!\n))++'
_VALID_QUOTING_PATTERN = (
    rf'\A(?:(?>[^"]+)|{_QUOTED_FIELD_PATTERN}"(?=,|\r?\n|\z)|(?<=[^,\n])")*+\z'
)
_FIELD_AND_COMMA_PATTERN = rf'({_QUOTED_FIELD_PATTERN}"|(?>[^,]*)),'

_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class BadRecordBudgetExceeded(RuntimeError):
    """Raised when a landing folder has more malformed records than the budget allows."""


def to_csv_record() -> Column:
    """Serialize a row's landing columns to a CSV record, writing nulls as empty fields."""
    return F.to_csv(F.struct(*LANDING_COLUMNS), _WRITE_OPTIONS)


def scan_by_position(files: DataFrame) -> DataFrame:
    """Parse each valid record by position into a row with `record_no` and the 16 landing columns.

    The header is skipped without validation. Missing fields become null and extra fields are
    ignored. All input columns except `csv_text` are preserved.
    """
    return (
        _explode_valid_records(_with_records(files))
        .withColumns(_values_by_position())
        .drop("fields")
    )


def scan_by_header(files: DataFrame) -> DataFrame:
    """Parse records like `scan_by_position`, but map fields to columns by header name.

    `header_ok` is true if the header exactly matches the landing columns in name and order.
    """
    expected = F.lit(list(LANDING_COLUMNS))
    indices = F.transform(
        expected, lambda name: F.array_position("names", name).cast("int") - 1
    )
    indexed_files = (
        with_column_evaluated_once(
            _with_records(files), "names", _parse_header(F.get("records", 0))
        )
        .withColumns(
            {"header_ok": F.col("names").eqNullSafe(expected), "places": indices}
        )
        .drop("names")
    )
    values = {
        name: empty_to_null(F.get("fields", F.get("places", i)))
        for i, name in enumerate(LANDING_COLUMNS)
    }
    return (
        _explode_valid_records(indexed_files)
        .withColumns(values)
        .drop("fields", "places")
    )


def with_header_names(files: DataFrame) -> DataFrame:
    """Parse headers into `names` (null if quoting is malformed), dropping files without one."""
    header = F.regexp_extract("csv_text", _RECORD_PATTERN, 0)
    return with_column_evaluated_once(
        files.filter(header != ""), "names", _parse_header(header)
    )


@cache
def bad_record_count() -> Column:
    """Count a file's data records that have text after a closing quote or an unclosed quote."""
    text = F.col("csv_text")
    malformed = F.filter(
        _split_records(text), lambda record, i: (i > 0) & ~_has_valid_quoting(record)
    )
    return (
        F.when(_has_valid_quoting(text), 0).otherwise(F.size(malformed)).cast("bigint")
    )


def build_bad_record_report(
    files: DataFrame, budget: int = BAD_RECORD_BUDGET
) -> DataFrame:
    """Count files and valid, short, long and malformed records per folder."""
    record = F.col("record")
    field_count = F.col("width")
    records = (
        _with_records(files)
        .select(
            _folder(), F.size("records").alias("lines"), F.posexplode_outer("records")
        )
        .toDF("folder", "lines", "record_no", "record")
        .withColumn(
            "width", F.when(_has_valid_quoting(record), F.size(_parse_fields(record)))
        )
    )
    is_data_row = F.coalesce("record_no", F.lit(0)) > 0
    return (
        records.groupBy("folder")
        .agg(
            F.count_if(~is_data_row).alias("files"),
            F.count_if(F.col("lines") <= 1).alias("empty_files"),
            F.count_if(is_data_row & field_count.isNotNull()).alias("good_records"),
            F.count_if(is_data_row & (field_count < len(LANDING_COLUMNS))).alias(
                "short_records"
            ),
            F.count_if(is_data_row & (field_count > len(LANDING_COLUMNS))).alias(
                "long_records"
            ),
            F.count_if(is_data_row & field_count.isNull()).alias("bad_records"),
        )
        .withColumn("within_budget", F.col("bad_records") <= budget)
    )


def enforce_bad_record_budget(
    files: DataFrame, budget: int = BAD_RECORD_BUDGET
) -> None:
    """Raise if any folder exceeds the bad record budget, reusing `bad_records` if present."""
    counts = (
        F.col("bad_records") if "bad_records" in files.columns else bad_record_count()
    )
    folder_counts = files.groupBy(_folder()).agg(F.sum(counts).alias("bad_records"))
    worst = folder_counts.orderBy(F.desc("bad_records")).first()
    if worst and worst.bad_records > budget:
        raise BadRecordBudgetExceeded(
            f"{worst.folder} has {worst.bad_records} bad records; the budget is {budget}"
        )


def _folder() -> Column:
    return F.regexp_replace("file_path", r"/[^/]*\z", "").alias("folder")


def _split_records(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def _with_records(files: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        files, "records", _split_records(F.col("csv_text"))
    ).drop("csv_text")


def _explode_valid_records(files: DataFrame) -> DataFrame:
    record = F.col("record")
    return (
        files.select("*", F.posexplode("records").alias("record_no", "record"))
        .filter((F.col("record_no") > 0) & _has_valid_quoting(record))
        .withColumns(
            {
                "record_no": F.col("record_no").cast("bigint"),
                "fields": _parse_fields(record),
            }
        )
        .drop("records", "record")
    )


def _has_valid_quoting(text: Column) -> Column:
    """Check whether all quoting in a record or an entire file is well-formed."""
    return ~text.contains('"') | text.rlike(_VALID_QUOTING_PATTERN)


def _parse_fields(record: Column) -> Column:
    """Split a valid record into an array of unquoted fields."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    unquoted = F.transform(raw_fields, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def _parse_header(header: Column) -> Column:
    return F.when(_has_valid_quoting(header), _parse_fields(header))


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


@cache
def _values_by_position() -> dict[str, Column]:
    return {
        name: empty_to_null(F.get("fields", i))
        for i, name in enumerate(LANDING_COLUMNS)
    }
