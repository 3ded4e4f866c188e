import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pinglake.llm.tables import get_tokenizer_path
from pinglake.llm.token_spans import read_vocabulary

MARKERS = ["<|open|>", "<|shüt|>"]
FRAGMENTS = [*MARKERS, "<|endoftext|>", "'s", "word", "12", *" \n\t\x85\xa0\x1c'.é😀語"]


@pytest.fixture(scope="module")
def assert_agreement():
    paths = [
        get_tokenizer_path(f"byte_bpe_50k.{extension}")
        for extension in ("json", "tiktoken")
    ]
    json_encoder, tiktoken_encoder = (
        read_vocabulary(path).encoder(MARKERS) for path in paths
    )

    def assert_same_encoding(text: str) -> None:
        assert np.array_equal(tiktoken_encoder(text), json_encoder(text))

    return assert_same_encoding


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_tiktoken_ids_and_offsets_match_json_tokenizer(assert_agreement, text):
    assert_agreement(text)


@pytest.mark.parametrize("length", [4095, 4096, 4097, 4098, 1_100_000])
@pytest.mark.parametrize("character", [" ", "x"])
def test_encoders_agree_on_long_character_runs(assert_agreement, character, length):
    assert_agreement(f"a{character * length}b{character * 4096}")
