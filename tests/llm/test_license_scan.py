import random

import pytest

from pinglake.llm.license_scan import LicenseRules, find_licenses
from pinglake.llm.license_texts import NOTICES, PHRASES
from pinglake.llm.queries import license_labels
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    plain_words,
    generate_text,
    read_parquet_rows,
    write_corpus,
)


def notices(
    spark, texts: list[str], rules: LicenseRules = LicenseRules()
) -> list[list[dict]]:
    rows = collect_sorted(find_licenses(make_documents(spark, texts), rules))
    return [
        [match for match in row["licenses"] if not match["is_phrase"]] for row in rows
    ]


def test_license_labels_query_finds_all_phrase_occurrences(spark, data_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        "MIT",
        "mit",
        "License",
        "apache",
        "General",
        "public",
        "license",
        "licensé",
        "é",
    ]
    texts = [
        rng.choice(" _\n.").join(rng.choices(fragments, k=n % 60)) for n in range(400)
    ]
    texts += [*EDGE_CASE_TEXTS, "general public", "general public license " * 3000]
    texts += [row["text"] for row in read_parquet_rows(data_dir, "documents")]
    rows = collect_sorted(
        license_labels(spark, write_corpus(tmp_path, documents=list(enumerate(texts))))
    )
    phrases = {label: plain_words(text) for label, text in PHRASES}
    for row, words in zip(rows, map(plain_words, texts), strict=True):
        labels_by_offset = {
            start: label
            for start in range(len(words))
            for label, phrase in phrases.items()
            if words[start : start + len(phrase)] == phrase
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(labels_by_offset))
        assert row["first_word"] == min(labels_by_offset, default=None)
        assert row["last_word"] == max(labels_by_offset, default=None)
        assert row["base_labels"] == ",".join(sorted(set(labels_by_offset.values())))
        assert set(labels_by_offset.values()) <= set(row["labels"].split(","))
        assert row["score"] == bool(row["labels"])


def test_distinguishes_similar_license_notices(spark):
    texts = [
        f"{generate_text(1, 7)} {text.upper()} {generate_text(2, 30)}"
        for _, text in NOTICES
    ]
    for (match,), (label, text) in zip(notices(spark, texts), NOTICES, strict=True):
        expected = label, 7, 7 + len(plain_words(text)), 1
        assert (
            match["label"],
            match["start"],
            match["end"],
            match["score"],
        ) == expected


def test_shifted_diagonals_are_merged_and_scored_by_edit_distance(spark):
    words = generate_text("terms", 60).split()
    variants = [
        [*words[:15], "a", "b", "c", *words[15:30], "d", *words[31:45], *words[47:]],
        words + words,
        [*words[:20], *["other"] * 15, *words[35:]],
        [*words[:20], *["other"] * 16, *words[36:]],
        words[:30],
        words[30:] + words[:30],
    ]
    rules = LicenseRules(phrases=(), notices=[("own", " ".join(words))])
    matches = notices(spark, list(map(" ".join, variants)), rules)
    assert [
        [(span["start"], span["end"], span["score"]) for span in spans]
        for spans in matches
    ] == [
        [(0, 61, pytest.approx(1 - 6 / 61))],
        [(0, 60, 1), (60, 120, 1)],
        [(0, 60, 0.75)],
        [],
        [],
        [],
    ]


def test_plan_has_no_python_udfs_or_nested_loop_joins(spark):
    plan = (
        find_licenses(make_documents(spark, ["a"]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "NestedLoop" not in plan
