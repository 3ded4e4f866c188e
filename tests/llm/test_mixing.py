import random
from collections import Counter
from dataclasses import replace

import pytest

from pinglake.llm.mixing import (
    MixtureRecipe,
    allocate_leaf_budgets,
    mix_documents,
    resample,
)
from pinglake.llm.tables import get_tokenizer_path
from pinglake.llm.token_counts import token_count
from tests.llm.corpus import generate_text
from tests.support import make_dataframe, values

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string"
RECIPE = MixtureRecipe(
    domain_of_source={"crawl": "web", "forum": "web", "novels": "books"},
    domain_weights={"web": 3, "books": 1},
    language_weights={"en": 2, "la": 0},
    source_weights={"crawl": 1.5},
    max_epochs=2,
)


def collect_leaf_budgets(
    spark, tokens_by_path: dict[tuple, int], recipe: MixtureRecipe
) -> dict[tuple, int]:
    rows = [(list(path), count) for path, count in tokens_by_path.items()]
    leaves_df = spark.createDataFrame(
        rows, "path array<string>, tokens bigint"
    ).coalesce(1)
    return {
        tuple(path): budget
        for path, budget in allocate_leaf_budgets(leaves_df, recipe).collect()
    }


def expected_budgets(
    tokens_by_path: dict, recipe: MixtureRecipe, budget: float, prefix: tuple = ()
) -> dict:
    """Recursively allocate the budget by weight, capping nodes at capacity and redistributing the excess."""
    if len(prefix) == 3:
        return {prefix: budget}
    capacity, shares = Counter(), {}
    for path, count in tokens_by_path.items():
        if path[: len(prefix)] == prefix:
            capacity[path[len(prefix)]] += count * recipe.max_epochs
    while unallocated := capacity.keys() - shares.keys():
        weights = {
            name: recipe.levels[len(prefix)].get(name, 1) for name in unallocated
        }
        rate = (budget - sum(shares.values())) / sum(weights.values())
        capped = {
            name: capacity[name]
            for name in weights
            if capacity[name] < rate * weights[name]
        }
        shares |= capped or {name: rate * weight for name, weight in weights.items()}
    subtree_budgets = [
        expected_budgets(tokens_by_path, recipe, share, (*prefix, name))
        for name, share in shares.items()
    ]
    return {
        path: share
        for leaf_budgets in subtree_budgets
        for path, share in leaf_budgets.items()
    }


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    recipe = MixtureRecipe(total_tokens=1200, max_epochs=1)
    paths = [
        ("web", "en", "a"),
        ("web", "en", "b"),
        ("web", "de", "a"),
        ("books", "en", "c"),
    ]
    for token_counts, expected in (
        ([50, 9000, 9000, 9000], [50, 250, 300, 600]),
        ([50, 50, 9000, 9000], [50, 50, 500, 600]),
        ([50, 50, 100, 9000], [50, 50, 100, 1000]),
        ([50, 50, 100, 300], [50, 50, 100, 300]),
    ):
        assert collect_leaf_budgets(
            spark, dict(zip(paths, token_counts)), recipe
        ) == dict(zip(paths, expected))


def test_integer_budgets_match_iterative_redistribution(spark):
    rng = random.Random(3)
    names_by_level = (
        ["web", "books", "other"],
        ["en", "de", None],
        ["crawl", "forum", "novels", None],
    )
    tokens_by_path = {
        tuple(map(rng.choice, names_by_level)): int(10 ** rng.uniform(2, 6))
        for _ in range(40)
    }
    budgets = collect_leaf_budgets(spark, tokens_by_path, RECIPE)
    total = sum(tokens_by_path.values())
    assert sum(budgets.values()) == total
    assert budgets == pytest.approx(
        expected_budgets(tokens_by_path, RECIPE, total), abs=3
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    languages = ["en", "en", "de", "la", None]
    sources = ["crawl"] * 5 + ["forum", "novels", None]
    random_docs = [
        (generate_text(n, n % 40), *map(rng.choice, (languages, sources)))
        for n in range(900)
    ]
    return [
        (doc_id, *row)
        for doc_id, row in enumerate([*random_docs, (None, "en", "crawl")])
    ]


@pytest.fixture(scope="module")
def draws(spark, rows) -> list:
    return mix_documents(make_dataframe(spark, DOCS_SCHEMA, rows), RECIPE).collect()


def test_each_leaf_fills_its_budget_in_epoch_and_draw_order(spark, rows, draws):
    all_draws = mix_documents(
        make_dataframe(spark, DOCS_SCHEMA, rows), replace(RECIPE, total_tokens=10**12)
    ).collect()
    assert len(all_draws) == 2 * sum(
        bool(text) and lang != "la" for _, text, lang, _ in rows
    )
    remaining_budget = Counter(
        {(row.lang, row.source): row.leaf_budget for row in draws}
    )
    expected = []
    assert sum(remaining_budget.values()) == sum(
        len((row[1] or "").split()) for row in rows
    )
    for row in sorted(all_draws, key=lambda row: (row.epoch, row.draw_order)):
        if used_tokens := min(row.n_tokens, remaining_budget[row.lang, row.source]):
            remaining_budget[row.lang, row.source] -= used_tokens
            expected.append((row.doc_id, row.epoch, used_tokens))
    assert not any(remaining_budget.values())
    assert sorted((row.doc_id, row.epoch, row.used_tokens) for row in draws) == sorted(
        expected
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, rows, draws):
    sampled_ids = sorted(row.doc_id for row in draws)
    shuffled_df = make_dataframe(spark, DOCS_SCHEMA, rows[::-1]).repartition(5)
    assert values(resample(shuffled_df, RECIPE), "doc_id") == sampled_ids
    assert (
        values(resample(shuffled_df, replace(RECIPE, seed=1)), "doc_id") != sampled_ids
    )


def test_duplicate_rows_are_sampled_together_with_custom_token_count(spark):
    docs = make_dataframe(spark, DOCS_SCHEMA, [(None, "Hello, world", "en", "a")] * 2)
    sampled_df = mix_documents(
        docs,
        MixtureRecipe(total_tokens=7),
        token_count(spark, get_tokenizer_path(), "text"),
    )
    assert values(sampled_df, "epoch", "used_tokens") == [
        (0, 3),
        (0, 3),
        (1, 1),
        (1, 1),
    ]


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixtureRecipe(source_weights={"crawl": -1})
