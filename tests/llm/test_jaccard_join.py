from itertools import combinations

import pytest

from pinglake.llm import jaccard_join
from pinglake.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    similarity_components,
)
from pinglake.llm.queries import similar_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    ascii_lower,
    generate_text,
    spaced_words,
    read_parquet_rows,
)
from tests.support import make_dataframe, values


def make_near_duplicate_texts() -> list[str | None]:
    """Build exact and near duplicates, a chain of overlapping texts, texts sharing a passage, and very short texts."""
    chain = generate_text("chain", 260).split()
    return [
        *EDGE_CASE_TEXTS,
        *["", "One", "one two", "ONE  two", "one two three four", "é É", "é é"],
        *[
            apply_random_edits(generate_text(n % 5, 40 + 30 * (n % 5)), n % 4, seed=n)
            for n in range(120)
        ],
        *[" ".join(chain[start : start + 100]) for start in range(0, 160, 7)],
        *[
            f"{generate_text('passage', 90)} {generate_text(f'own{n}', n)}"
            for n in range(30)
        ],
        *[generate_text(n, 15 + n, vocabulary=2) for n in range(50)],
    ]


def shingles(text: str | None, width: int) -> frozenset:
    words = spaced_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(
    shingle_sets: list[frozenset], threshold_percent: int
) -> dict[tuple[int, int], float]:
    similarities = {}
    for (a, b), (set_a, set_b) in combinations(enumerate(shingle_sets), 2):
        union = len(b) + len(set_b) - (overlap := len(b & set_b))
        if union and 100 * overlap >= threshold_percent * union:
            similarities[a, set_a] = overlap / union
    return similarities


def expected_components(texts: list, similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.width) for text in texts]
    labels = list(range(len(texts)))
    for a, b in brute_force_similar_pairs(shingle_sets, similarity.percent):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return list(zip(range(len(texts)), map(len, shingle_sets), labels))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85), SimilarityConfig(), SimilarityConfig(2, 40)]
)
def test_components_match_brute_force(spark, similarity):
    components_df = similarity_components(
        make_documents(spark, make_near_duplicate_texts()), similarity
    )
    assert values(components_df) == expected_components(
        make_near_duplicate_texts(), similarity
    )


def test_similar_documents_query_matches_brute_force(spark, data_dir):
    docs = sorted(
        read_parquet_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = expected_components(
        [doc["text"] for doc in docs], SimilarityConfig(4, 85)
    )
    components_df = similar_documents(spark, data_dir)
    assert values(components_df, "doc_id", "n_shingles", "component_id") == expected


def test_pairs_and_membership_cover_all_similarity_edges(spark):
    shingle_sets = [shingles(text, 4) for text in make_near_duplicate_texts()]
    edges = brute_force_similar_pairs(shingle_sets, 85)
    canonical_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    pairs, membership = find_similar_pairs(
        make_documents(spark, make_near_duplicate_texts()), SimilarityConfig(4, 85)
    )
    assert values(pairs) == [
        (a, b, jaccard)
        for (a, b), jaccard in edges.items()
        if {a, b} <= set(canonical_ids)
    ]
    degrees = [
        sum(doc_id in edge for edge in edges) for doc_id in range(len(shingle_sets))
    ]
    assert values(membership) == list(
        zip(range(len(shingle_sets)), canonical_ids, degrees)
    )


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_text(1, 23).split()
    words_b = generate_text(2, 23).split()
    texts = [
        " ".join(words) for words in (words_a, words_a[:20], words_b, words_b[:19])
    ]
    components_df = similarity_components(
        make_documents(spark, texts), SimilarityConfig(4, 85)
    )
    assert values(components_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_large_duplicate_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    texts = [
        apply_random_edits(generate_text(0, 200), n % 3, seed=n) for n in range(1500)
    ]
    assert values(drop_near_duplicates(make_documents(spark, texts)), "doc_id") == [0]
    assert sum(pair_counts) < 2 * len(texts)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a, b, c, d = (generate_text(seed, 100) for seed in "abcd")
    rows = [
        (5, a),
        (5, a),
        (5, b),
        (None, a),
        (None, c),
        (None, c),
        (9, d),
        (7, d + " more"),
    ]
    rows += [(1, None), (2, None), (2, None)]
    deduplicated_df = drop_near_duplicates(
        make_dataframe(spark, "doc_id bigint, text string", rows)
    )
    assert values(deduplicated_df) == [
        (None, c),
        (1, None),
        (2, None),
        *sorted([(5, a), (5, b)]),
        rows[7],
    ]
