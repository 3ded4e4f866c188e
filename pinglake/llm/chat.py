"""Chat formatting with offset-aligned loss masks.

Each conversation is rendered in full and tokenized once. A binary search over the tokens' character
offsets then finds the tokens that belong to the turns the model is trained on.
"""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby, islice, starmap
from operator import itemgetter, or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from pinglake.llm.rows import null_to_empty, with_ranged_positions
from pinglake.llm.token_spans import Encoder, read_vocabulary
from pinglake.llm.words import SLICE_BYTES, concat_ranges, iter_batch_slices
from pinglake.operators.skew import join_lookup
from pinglake.session import materialize

_ENCODED_TYPE = pa.struct(
    {
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "loss_texts": pa.list_(pa.string()),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_tokens": pa.int64(),
        "n_loss_tokens": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `start`, role, `separator`, text and `end`.

    The three markers are single tokens, so no token crosses a text boundary. Roles and texts are
    escaped by doubling backslashes and inserting one after the first character of each marker and
    `reserved` string. Escaping is lossless and prevents a text from injecting a turn.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    # Whether the loss also covers the marker that ends a trained turn.
    train_end: bool = False

    def escaped(self, text: Column) -> Column:
        special_tokens = (self.start, self.separator, self.end, *self.reserved)
        first_char_patterns = [
            rf"\Q{token[0]}\E(?=\Q{token[1:]}\E)" for token in special_tokens
        ]
        needs_escaping = reduce(or_, map(text.contains, ("\\", *special_tokens)))
        escaped_text = F.regexp_replace(
            text, "|".join([r"\\", *first_char_patterns]), r"$0\\"
        )
        return F.when(needs_escaping, escaped_text).otherwise(text)

    def unescaped(self, text: Column) -> Column:
        unescaped_text = F.regexp_replace(text, r"(?s)\\(.)", "$1")
        return F.when(text.contains("\\"), unescaped_text).otherwise(text)

    def turns(self, formatted: Column | str) -> Column:
        """Parse a formatted conversation into the original `role` and `text` of each turn."""

        def parse_turn(turn: Column) -> Column:
            header = F.substring_index(turn, self.separator, 1)
            role = F.substr(header, F.lit(len(self.start) + 1))
            text = F.substr(turn, F.length(header) + len(self.separator) + 1)
            return F.struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        return F.transform(
            F.array_remove(F.split(formatted, rf"\Q{self.end}\E"), ""), parse_turn
        )


def format_chats(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
    bytes_per_part: int = 4 * 2**20,
) -> DataFrame:
    """Build training rows from turns (`conv_id`, `turn`, `role`, `text`), ignoring other columns.

    The vocabulary is a `tokenizers` `.json` file or a `.tiktoken` file of byte-level ranks; the
    markers get the ids that follow it. Each row has `conv_id`, `part`, the `formatted` text, its
    `token_ids`, their `loss_mask`, and `loss_texts`, the text of each span in the loss mask.

    A conversation becomes one row (part 0, `is_whole`) unless it exceeds `bytes_per_part`, with
    each turn counting as at least `bytes_per_part // turns_per_part` bytes. It is then split at
    turn boundaries into parts with increasing numbers, whose tokens concatenate to the full sequence.

    A null role or text is treated as empty, and null ids form one conversation. Turns are ordered
    by number (nulls last), then role and text. Duplicate rows are kept as separate turns.
    """
    vocabulary = read_vocabulary(tokenizer_path)
    template = replace(template, reserved=(*template.reserved, *vocabulary.specials()))
    broadcast_vocab = turns.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf(from_arrow_type(_ENCODED_TYPE))
    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = broadcast_vocab.value.encoder(
            [template.start, template.separator, template.end]
        )
        for texts, layouts in batches:
            for batch_slice in iter_batch_slices(
                pc.binary_length(texts).to_numpy(), SLICE_BYTES
            ):
                yield _encode_texts(
                    encoder,
                    texts[batch_slice].to_pylist(),
                    layouts[batch_slice].flatten(),
                )

    def render_turn(turn: Column) -> Column:
        start, separator, end = map(
            F.lit, (template.start, template.separator, template.end)
        )
        return F.concat(start, turn["role"], separator, turn["text"], end)

    def get_turn_layout(turn: Column) -> Column:
        header_length = (
            len(template.start) + F.length(turn["role"]) + len(template.separator)
        )
        loss_length = F.length(turn["text"]) + len(template.end) * template.train_end
        return F.struct(
            F.length(render_turn(turn)),
            header_length,
            F.when(turn["trained"], loss_length).otherwise(0),
        )

    formatted = F.array_join(F.transform("turns", render_turn), "")
    return (
        _split_conversations(turns, template, turns_per_part, bytes_per_part)
        .withColumn("formatted", formatted)
        .withColumn(
            "encoded", encode("formatted", F.transform("turns", get_turn_layout))
        )
        .select("conv_id", "part", "is_whole", "formatted", "encoded.*")
    )


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation digests to reconcile `format_chats` output with its source.

    `turns_sha256` hashes the role, a newline, the text and a newline for each of the `n_turns`.
    `loss_sha256` hashes the `loss_chars` in the loss mask, unescaped. `formatted_chars`, `n_tokens`
    and `n_loss_tokens` are totals. Unsplit conversations are hashed map-side. Only multi-part ones
    have their text shuffled; they are hashed part by part and never held fully in memory.
    """
    turns = template.turns("formatted")
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    loss_text = F.array_join(F.transform("loss_texts", template.unescaped), "")

    def digest_if_whole(text: Column) -> Column:
        return F.when(F.col("is_whole"), F.unhex(F.sha2(text, 256))).otherwise(
            text.cast("binary")
        )

    texts = {
        "turns_sha256": digest_if_whole(F.array_join(lines, "")),
        "loss_sha256": digest_if_whole(loss_text),
    }
    counts = {
        "n_turns": F.size(turns),
        "loss_chars": F.length(loss_text),
        "formatted_chars": F.length("formatted"),
        "n_tokens": F.size("token_ids"),
        "n_loss_tokens": F.size(F.array_remove("loss_mask", False)),
    }

    def to_struct(columns: dict[str, Column]) -> Column:
        return F.struct(*[column.alias(name) for name, column in columns.items()])

    parts = chats.select(
        "conv_id", "part", "is_whole", to_struct(texts), to_struct(counts)
    )
    return (
        parts.toDF("conv_id", "part", "is_whole", "texts", "counts")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))
    )


def _split_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int, bytes_per_part: int
) -> DataFrame:
    """Return one row per conversation and part, with its escaped `turns` in order."""
    min_turn_bytes = max(1, bytes_per_part // turns_per_part)
    part_capacity = min_turn_bytes * turns_per_part
    turn_size = F.greatest(
        F.octet_length(F.concat_ws("", "role", "text")), F.lit(min_turn_bytes)
    )
    turn = F.struct(
        F.col("turn").isNull().alias("is_loose"),
        F.col("turn").alias("number"),
        template.escaped(null_to_empty("role")).alias("role"),
        template.escaped(null_to_empty("text")).alias("text"),
        null_to_empty("role").isin(*template.trained_roles).alias("trained"),
    )
    turns = turns.select("conv_id", F.struct("conv_id"), turn_size, turn)
    turns = turns.toDF("conv_id", "chat", "size", "turn")
    chat_sizes = turns.groupBy("conv_id").agg(F.sum("size").alias("size"))
    oversized_chats = materialize(
        chat_sizes.where(F.col("size") > part_capacity).select(
            F.struct("conv_id").alias("chat")
        )
    )
    oversized_count = oversized_chats.count()
    unsplit_turns = join_lookup(
        turns, oversized_chats, ["chat"], oversized_count, "left_anti"
    )
    parts = unsplit_turns.withColumns(
        {"part": F.lit(0).cast("bigint"), "is_whole": F.lit(True)}
    )
    if oversized_count:
        split_turns = join_lookup(turns, oversized_chats, ["chat"], oversized_count)
        split_turns = with_ranged_positions(
            split_turns, "conv_id", "turn", weight=F.col("size")
        )
        split_turns = split_turns.withColumns(
            {
                "part": F.floor(F.col("position") / part_capacity),
                "is_whole": F.lit(False),
            }
        )
        parts = parts.unionByName(split_turns.select(*parts.columns))
    sorted_turns = F.sort_array(F.collect_list("turn"))
    return parts.groupBy("conv_id", "part", "is_whole").agg(sorted_turns.alias("turns"))


def _encode_texts(
    encode: Encoder, texts: list[str], turn_layouts: pa.StructArray
) -> pa.StructArray:
    """Tokenize each text separately, then concatenate them to locate all loss spans at once."""
    token_ids, token_starts, token_ends = zip(*map(encode, texts))
    text_offsets, token_offsets = (
        np.cumsum([0, *map(len, seqs)]) for seqs in (texts, token_ids)
    )
    base_offsets = np.repeat(text_offsets[:-1], np.diff(token_offsets))
    token_starts, token_ends = (
        np.concatenate(arrays) + base_offsets for arrays in (token_starts, token_ends)
    )

    turn_lengths, header_lengths, loss_lengths = (
        field.to_numpy() for field in turn_layouts.flatten()
    )
    loss_starts = (np.cumsum(turn_lengths) - turn_lengths + header_lengths)[
        loss_lengths > 0
    ]
    start_indices = np.searchsorted(token_ends, loss_starts, "right")
    end_indices = np.searchsorted(
        token_starts, loss_starts + loss_lengths[loss_lengths > 0], "left"
    )
    loss_mask = np.zeros(token_offsets[-1], bool)
    loss_mask[concat_ranges(start_indices, end_indices - start_indices)] = True
    joined_text = "".join(texts)
    loss_texts = [
        joined_text[start:end]
        for start, end in zip(token_starts[start_indices], token_ends[end_indices - 1])
    ]

    columns = [
        pa.ListArray.from_arrays(token_offsets, np.concatenate(token_ids)),
        pa.ListArray.from_arrays(token_offsets, loss_mask),
        pa.ListArray.from_arrays(
            np.searchsorted(loss_starts, text_offsets), pa.array(loss_texts, pa.utf8())
        ),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_ENCODED_TYPE))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
        hashers = defaultdict(hashlib.sha256)
        totals = Counter()
        for part in parts:
            if part["is_whole"]:
                precomputed_digests = {
                    name: value.hex() for name, value in part["texts"].items()
                }
                return {"conv_id": conv_id, **part["counts"], **precomputed_digests}
            totals.update(part["counts"])
            for name, text in part["texts"].items():
                hashers[name].update(text)
        hex_digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        return {"conv_id": conv_id, **totals, **hex_digests}

    rows = (row for batch in batches for row in batch.to_pylist())
    digests = starmap(digest_conversation, groupby(rows, itemgetter("conv_id")))
    while output_rows := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(output_rows, _DIGEST_SCHEMA)
