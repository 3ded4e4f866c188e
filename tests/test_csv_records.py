"""Test CSV record parsing against a character-by-character reference parser.

The malformed files are synthetic.
"""

from random import Random

import pytest
from pyspark.sql import functions as F

from pinglake.schema import LANDING_COLUMNS
from pinglake.sources import csv_records
from pinglake.sources.csv_records import HEADER
from tests.support import NOON, make_dataframe, values

COLUMN_COUNT = len(LANDING_COLUMNS)


def make_landing_files_df(spark, *texts, folders: int = 1):
    paths = [f"staging/2024/03/0{1 + n % folders}/{n}.csv" for n in range(len(texts))]
    rows = [(n, path, NOON, text) for n, (path, text) in enumerate(zip(paths, texts))]
    return make_dataframe(spark, "landing_files", rows)


def parse_csv_reference(text: str) -> list[list[str] | None]:
    """Parse CSV text into a list of fields per record, with None for each malformed record."""
    records = []
    fields = [""]
    state = "start"
    is_malformed = False
    for char, next_char in zip(text + "\n", text[1:] + "  "):
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == "\n":
            if state != "start" or len(fields) > 1:
                records.append(None if is_malformed else fields)
            fields, state, is_malformed = [""], "start", False
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif (char, next_char) != ("\r", "\n"):
            fields[-1] += char
            state, is_malformed = "plain", is_malformed or state == "closed"
    return [*records, None] if state == "quoted" else records


def get_field(fields: list[str], index: int | None) -> str | None:
    return fields[index] or None if index is not None and index < len(fields) else None


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = Random(1)
    tokens = [
        *',,,,"""\n\n\r \\#é🚌\0\ufeff\uffff',
        "\r\n",
        "linha,",
        "placa,",
        '","',
        "," * 15,
    ]
    return ["".join(rng.choices(tokens, k=rng.randrange(40))) for _ in range(3000)]


def test_scan_by_position(spark, texts):
    expected = [
        (
            file_id,
            record_no,
            *[get_field(fields, index) for index in range(COLUMN_COUNT)],
        )
        for file_id, text in enumerate(texts)
        for record_no, fields in enumerate(parse_csv_reference(text))
        if record_no and fields
    ]
    records_df = csv_records.scan_by_position(make_landing_files_df(spark, *texts))
    assert values(records_df, "file_id", "record_no", *LANDING_COLUMNS) == expected


def test_scan_by_header(spark, texts):
    texts = [*texts, f"{HEADER}\r\nA,1", f"{HEADER},more\nA,1"]
    expected = []
    for file_id, text in enumerate(texts):
        header, *records = parse_csv_reference(text) or [None]
        column_indices = [
            header.index(c) if c in (header or []) else None for c in LANDING_COLUMNS
        ]
        header_ok = header == list(LANDING_COLUMNS)
        expected += [
            (
                file_id,
                record_no,
                header_ok,
                *[get_field(fields, index) for index in column_indices],
            )
            for record_no, fields in enumerate(records, start=1)
            if fields
        ]
    records_df = csv_records.scan_by_header(make_landing_files_df(spark, *texts))
    assert (
        values(records_df, "file_id", "record_no", "header_ok", *LANDING_COLUMNS)
        == expected
    )


def test_bad_record_count_excludes_header(spark, texts):
    counts_df = make_landing_files_df(spark, *texts).select(
        "file_id", csv_records.bad_record_count().alias("bad")
    )
    assert values(counts_df) == list(
        enumerate(parse_csv_reference(text)[1:].count(None) for text in texts)
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, texts):
    null_fields = [None] * (COLUMN_COUNT - 3)
    rows = [
        (n, text or None, text or None, *null_fields, "end")
        for n, text in enumerate(texts)
    ]
    csv_text = F.concat(F.lit(HEADER + "\n"), csv_records.to_csv_record()).alias(
        "csv_text"
    )
    files_df = make_dataframe(spark, "raw_pings", rows).select("record_id", csv_text)
    assert values(csv_records.scan_by_position(files_df).drop("record_no")) == rows


def test_long_field_is_not_truncated(spark):
    long_field = 'a "b",\n' * 100_000
    quoted = '"' + long_field.replace('"', '""') + '"'
    records_df = csv_records.scan_by_position(
        make_landing_files_df(spark, f"{HEADER}\n{quoted},10")
    )
    assert values(records_df, "id_veiculo", "linha") == [(long_field, "10")]


def test_bad_record_budget_is_enforced_per_folder(spark):
    half_budget_csv = HEADER + '\n"a"b' * 5000 + "\nshort"
    csv_records.enforce_bad_record_budget(
        make_landing_files_df(spark, half_budget_csv, half_budget_csv)
    )
    csv_records.enforce_bad_record_budget(
        make_landing_files_df(
            spark, half_budget_csv, half_budget_csv, half_budget_csv, folders=2
        )
    )
    with pytest.raises(
        csv_records.BadRecordBudgetExceeded, match="2024/03/01 has 10001 bad"
    ):
        csv_records.enforce_bad_record_budget(
            make_landing_files_df(spark, half_budget_csv, half_budget_csv + '\n"open')
        )
    report_df = csv_records.build_bad_record_report(
        make_landing_files_df(spark, half_budget_csv, half_budget_csv + '\n"open')
    )
    assert values(report_df, "short_records", "bad_records", "within_budget") == [
        (2, 10_001, False)
    ]
