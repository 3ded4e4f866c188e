import random

import pytest
from tokenizers import Tokenizer

from pinglake.llm.queries import token_counts
from pinglake.llm.tables import get_tokenizer_path
from pinglake.llm.token_counts import count_tokens, count_bpe_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    read_parquet_rows,
)


def assert_token_counts(rows: list[dict], texts: list[str | None]) -> None:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    for row, text in zip(rows, texts, strict=True):
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected = len((text or "").encode()), n_tokens, n_tokens > 512
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == expected, text


def test_counts_match_tokenizers_library(spark):
    fragments = [
        *" \n\t\r\x1c\x85\xa0  　'<|.7é中😀",
        "  ",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    random_texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(3000)]
    unicode_sample = " ".join(
        chr(code_point) + "a" for code_point in range(1, 0xD800, 7)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        unicode_sample,
        " a" * 512,
        " a" * 513,
        " " * 5000,
    ]
    assert_token_counts(
        collect_sorted(
            count_tokens(make_documents(spark, texts), get_tokenizer_path())
        ),
        texts,
    )


def test_token_counts_query_covers_every_document(spark, data_dir):
    docs = sorted(
        read_parquet_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    assert_token_counts(
        collect_sorted(token_counts(spark, data_dir)), [row["text"] for row in docs]
    )


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert count_bpe_tokens("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 3
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert count_bpe_tokens("aaa", {("a", "a"): 0, ("a", "aa"): 1}) == 2


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents(spark, ["a"]), get_tokenizer_path("word_bpe_49k.json")
        )
