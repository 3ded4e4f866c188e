"""Contract tests for all operators: empty tables, nulls, duplicate rows and column name collisions."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pinglake.llm.chat import format_chats, compute_chat_digests
from pinglake.llm.decontamination import find_contamination
from pinglake.llm.jaccard_join import similarity_components
from pinglake.llm.license_scan import find_licenses
from pinglake.llm.mixing import MixtureRecipe, mix_documents
from pinglake.llm.repetition import judge_quality
from pinglake.llm.secret_scan import find_secrets
from pinglake.llm.sharding import assign_shards
from pinglake.llm.tables import SCHEMAS, get_tokenizer_path
from pinglake.llm.token_counts import count_tokens
from pinglake.llm.wrappers import extract_main_text
from tests.llm.corpus import generate_text, with_placeholder_columns
from tests.support import make_dataframe

LONG_TEXT = generate_text("long", 200_000)
EDGE_CASE_ROWS = {
    "documents": [
        (None,) * 5,
        (1, "", "", "", 0),
        (2, LONG_TEXT),
        *[(3, "MIT License", "en")] * 2,
    ],
    "pages": [
        (None,) * 3,
        (1, "", ""),
        (2, "//a.example", LONG_TEXT),
        *[(3, "//b", "<p>a")] * 2,
    ],
    "conversations": [
        (None,) * 4,
        (1, 0, "", ""),
        (2, 0, None, LONG_TEXT),
        *[(3, 0, "user")] * 2,
    ],
}
# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row key found salt set count digest leaf path host words before a.b".split()
)


def contamination(docs):
    return find_contamination(docs, docs.selectExpr("doc_id AS item_id", "text"))


# Each entry is (operator, input table, expected row count for EDGE_CASE_ROWS, a column it adds).
OPERATORS = {
    "mixing": (
        lambda docs: mix_documents(docs, MixtureRecipe(max_epochs=1)),
        "documents",
        3,
        "epoch",
    ),
    "quality": (judge_quality, "documents", 5, "kept"),
    "tokens": (
        lambda docs: count_tokens(docs, get_tokenizer_path()),
        "documents",
        5,
        "n_tokens",
    ),
    "chat": (
        lambda turns: compute_chat_digests(format_chats(turns, get_tokenizer_path())),
        "conversations",
        4,
        "n_turns",
    ),
    "contamination": (contamination, "documents", 5, "n_hit"),
    "sharding": (lambda docs: assign_shards(docs, 40), "documents", 5, "size"),
    "html": (extract_main_text, "pages", 5, "text"),
    "jaccard": (similarity_components, "documents", 5, "component_id"),
    "secrets": (find_secrets, "documents", 5, "secrets"),
    "licenses": (find_licenses, "documents", 5, "licenses"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_and_empty_inputs_produce_same_schema(spark, name):
    operator, table, n_rows, added_column = OPERATORS[name]

    def run_operator(rows: list):
        input_df = with_placeholder_columns(
            make_dataframe(spark, SCHEMAS[table], rows),
            [*INTERNAL_COLUMN_NAMES, added_column],
        )
        return operator(input_df).toArrow()

    with ThreadPoolExecutor() as pool:
        result, empty_result = pool.map(run_operator, [EDGE_CASE_ROWS[table], []])
    assert (result.num_rows, empty_result.num_rows) == (n_rows, 0)
    assert (
        result.schema.names == empty_result.schema.names
        and result.schema.types == empty_result.schema.types
    )
    assert (
        result.schema.names.count(added_column) == 1
        and "own" not in result[added_column].to_pylist()
    )
    passthrough_values = [
        result[column].to_pylist()
        for column in INTERNAL_COLUMN_NAMES
        if column in result.schema.names
    ]
    assert passthrough_values in ([], [["own"] * n_rows] * len(INTERNAL_COLUMN_NAMES))
