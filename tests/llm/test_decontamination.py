from collections import defaultdict
from hashlib import sha256

import pytest

from pinglake.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
)
from pinglake.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    plain_words,
    generate_text,
    read_parquet_rows,
)
from tests.support import make_dataframe, values

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_overlaps(texts: list, items: list[tuple]) -> list[tuple]:
    """Return (n_words, n_hit, item_ids, contaminated) for each text by looking up every n-gram."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 13])].add(item_id)
    widths = set(map(len, item_ids_by_ngram))
    overlaps = []
    for words in map(plain_words, texts):
        hit_positions, matched_ids = set(), set()
        for width in widths:
            for start in range(len(words) - width + 1):
                if (ngram := tuple(words[start : start + width])) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        overlaps.append(
            (
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids)),
                is_contaminated,
            )
        )
    return overlaps


@pytest.mark.parametrize(
    "rule", [ContaminationRule(), ContaminationRule(shard_bytes=500, block_bytes=1000)]
)
def test_overlap_matches_brute_force_across_shard_and_block_sizes(spark, rule):
    items = [(n, generate_text(f"item{n}", 6 + n, vocabulary=2)) for n in range(30)]
    items += [items[3], (30, None), (31, "?!"), (32, "One"), (None, "line, LINE")]
    texts = EDGE_CASE_TEXTS + [generate_text(n, 2 * n, vocabulary=2) for n in range(80)]
    overlap_df = find_contamination(
        make_documents(spark, texts), make_dataframe(spark, ITEMS_SCHEMA, items), rule
    )
    rows = collect_sorted(
        overlap_df.select("n_words", "n_hit", "item_ids", "contaminated", "doc_id")
    )
    assert [tuple(row.values())[:4] for row in rows] == brute_force_overlaps(
        texts, items
    )


def test_benchmark_overlap_query_matches_brute_force(spark, data_dir):
    docs = sorted(
        read_parquet_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    items = [tuple(row.values()) for row in read_parquet_rows(data_dir, "benchmark")]
    expected = [
        (
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for n_words, n_hit, item_ids, is_contaminated in brute_force_overlaps(
            [doc["text"] for doc in docs], items
        )
    ]
    rows = collect_sorted(benchmark_overlap(spark, data_dir))
    assert [tuple(row.values())[1:6] for row in rows] == expected
    assert any(row["contaminated"] for row in rows)


def test_matches_report_offsets_and_do_not_span_documents(spark):
    item_words = generate_text("item", 40).split()
    texts = [
        " ".join(words)
        for words in (
            ["A,", "b", *item_words[5:25], "c"],
            item_words[:12],
            item_words[12:24],
        )
    ]
    docs = make_documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    rows = collect_sorted(
        find_contamination(
            docs, make_dataframe(spark, ITEMS_SCHEMA, [(7, " ".join(item_words))])
        )
    )
    expected_match = {"start": 2, "length": 20, "item_id": "7", "item_start": 5}
    assert [row["matches"] for row in rows] == [[expected_match], [], []]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_text("item", 13)
    texts = [
        f"{item} {generate_text(1, 247)}",
        f"{item} {generate_text(1, 248)}",
        "la " * 100_000,
    ]
    benchmark = make_dataframe(spark, ITEMS_SCHEMA, [(1, item), (2, "la " * 40)])
    assert values(
        drop_contaminated(make_documents(spark, texts), benchmark), "doc_id"
    ) == [1]
