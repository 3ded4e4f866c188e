"""Encode text into token ids along with each token's character span."""

import json
from base64 import b64decode
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Pre-tokenization regex for byte-level BPE. Whitespace is consumed 4,096 characters at a time where
# possible, which gives the same pre-tokens but avoids overflowing the regex stack on long runs.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
    r"|(?>(?>\s{64}){64})*\s+(?!\S)|\s+"
)
# Special token assigned the first id after the highest rank in a rank file.
_END_OF_TEXT = "<|endoftext|>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


class Tokens(NamedTuple):
    """Token ids and character spans. A token with a partial character spans the whole character."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


Encoder = Callable[[str], Tokens]


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer definition in the JSON format of the `tokenizers` library."""

    content: str

    def specials(self) -> list[str]:
        return [token["content"] for token in json.loads(self.content)["added_tokens"]]

    def encoder(self, extra_special_tokens: Sequence[str]) -> Encoder:
        """Build an encoder with `extra_special_tokens` appended to the vocabulary."""
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.add_special_tokens(list(extra_special_tokens))
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(text: str) -> Tokens:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            offsets = np.array(encoding.offsets, np.int64).reshape(-1, 2)
            return Tokens(np.array(encoding.ids, np.int32), *offsets.T)

        return encode


@dataclass(frozen=True)
class RankFile:
    """A byte-level BPE vocabulary in `tiktoken` format: one Base64 token and its rank per line."""

    content: str

    def specials(self) -> list[str]:
        return [_END_OF_TEXT]

    def encoder(self, extra_special_tokens: Sequence[str]) -> Encoder:
        """See `TokenizerFile.encoder`. Tokens are contiguous, so offsets follow from lengths."""
        lines = map(str.split, self.content.splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        special_tokens = dict.fromkeys([*self.specials(), *extra_special_tokens])
        special_ids = {
            name: rank
            for rank, name in enumerate(special_tokens, max(ranks.values()) + 1)
        }
        encoding = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_ids,
        )
        char_counts, starts_mid_char = np.zeros((2, encoding.n_vocab), np.int64)
        for token, rank in [
            *ranks.items(),
            *((name.encode(), n) for name, n in special_ids.items()),
        ]:
            char_counts[rank] = len(token.translate(None, _CONTINUATION_BYTES))
            starts_mid_char[rank] = token != token.lstrip(_CONTINUATION_BYTES)

        def encode(text: str) -> Tokens:
            ids = encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)
            ends = char_counts[ids].cumsum()
            return Tokens(ids, ends - char_counts[ids] - starts_mid_char[ids], ends)

        return encode


def read_vocabulary(path: str) -> TokenizerFile | RankFile:
    """Read a `.json` or `.tiktoken` vocabulary. The latter format encodes several times faster."""
    vocabulary_cls = RankFile if path.endswith(".tiktoken") else TokenizerFile
    return vocabulary_cls(Path(path).read_text(encoding="utf-8"))
