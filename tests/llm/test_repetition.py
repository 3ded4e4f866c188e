from collections import Counter

from pinglake.llm.queries import quality_verdicts
from pinglake.llm.repetition import drop_low_quality, judge_quality
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    generate_text,
    spaced_words,
    read_parquet_rows,
)
from tests.support import values


def count_words_in_repeated_ngrams(words: list[str], width: int) -> int:
    ngrams = [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return len({start + offset for start in starts for offset in range(width)})


def assert_repetition_metrics(row: dict, text: str | None) -> None:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    n_repeat_words = count_words_in_repeated_ngrams(words, 8)
    n_covered_words = count_words_in_repeated_ngrams(words, 5)
    longest_repeat = row["longest_repeat"]
    assert not count_words_in_repeated_ngrams(words, max(longest_repeat + 1, 5))
    assert longest_repeat == 0 or count_words_in_repeated_ngrams(words, longest_repeat)
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    expected = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "covered_fraction": n_covered_words / max(len(words), 1),
        "base_failed": base_failed,
        "kept": not base_failed
        and 2 * n_covered_words <= len(words)
        and longest_repeat <= 200,
    }
    assert {name: row[name] for name in expected} == expected


def test_metrics_match_brute_force(spark):
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(n, n, vocabulary=1 + n % 4) for n in range(120)]
        + [generate_text(0, 50)] * 2
    )
    for row, text in zip(
        collect_sorted(judge_quality(make_documents(spark, texts))), texts, strict=True
    ):
        assert_repetition_metrics(row, text)


def test_quality_verdicts_query_computes_metrics_for_every_document(spark, data_dir):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(data_dir, "documents")
    }
    for row in collect_sorted(quality_verdicts(spark, data_dir)):
        assert_repetition_metrics(row, texts_by_id.pop(row["doc_id"]))
    assert not texts_by_id


def test_quality_thresholds_are_inclusive(spark):
    def make_repetitive_text(length: int, n_repeats: int, n_words: int) -> str:
        repeats = [
            f"{generate_text('refrain', length)} gap{n}" for n in range(n_repeats)
        ]
        return " ".join(
            [*repeats, generate_text("rest", n_words - n_repeats * (length + 1))]
        )

    at_limit = [
        generate_text(1, 20),
        make_repetitive_text(15, 2, 100),
        make_repetitive_text(5, 10, 100),
    ]
    past_limit = [
        generate_text(1, 19),
        make_repetitive_text(15, 2, 99),
        make_repetitive_text(5, 10, 99),
    ]
    texts = [
        *at_limit,
        make_repetitive_text(200, 2, 5000),
        *past_limit,
        make_repetitive_text(201, 2, 5000),
    ]
    assert values(drop_low_quality(make_documents(spark, texts)), "doc_id") == [
        0,
        1,
        2,
        3,
    ]


def test_repeats_are_maximal_and_may_overlap(spark):
    texts = ["x a b c d e f y a b c d e f z b c d e f", "la " * 300_000]
    short_doc, long_doc = collect_sorted(
        judge_quality(make_documents(spark, texts)).drop("text")
    )
    assert [tuple(repeat.values()) for repeat in short_doc["repeats"]] == [
        (1, 6),
        (8, 6),
        (15, 5),
    ]
    assert (long_doc["longest_repeat"], long_doc["n_repeat_words"]) == (
        299_999,
        300_000,
    )
