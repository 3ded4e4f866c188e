"""Detect and redact credentials using a trigram index.

The index is partitioned by document: each task indexes its own texts one batch at a time, so there
is no shuffle and common trigrams do not become hot keys. A rule's regex runs only on the candidates
selected by its trigram query, or on every text if the pattern has no required trigram.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from pinglake.llm.rows import pack_rows, unpack_rows
from pinglake.llm.trigrams import build_postings, build_trigram_query
from pinglake.llm.words import make_text_udf

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags capture `group` of `pattern` if it has at least `min_length` characters.

    Matches are found left to right without overlap, including those later rejected as too short.
    Character classes such as \\w and the (?i) flag are ASCII-only. With `spans_match`, the reported
    span is the full match, such as a name and its value; the length check and redaction still apply
    to the capture group.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    spans_match: bool = False


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        spans_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Additional credential types with publicly documented formats.
FORMAT_RULES = (
    SecretRule("bearer", r"(?i)\bbearer +([a-z0-9._~+/-]{20,}=*)", group=1),
    SecretRule("github", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("google", r"\bAIza[\w-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)@", group=1, min_length=3),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Scan each full `text` and add `secrets`: spans with `kind`, `start` and exclusive `end`.

    Offsets are in code points. Spans are sorted by start, then by rule order, and spans from
    different rules may overlap. Null or empty texts have no spans. Duplicate rows are each scanned.
    """
    return unpack_rows(pack_rows(docs, secrets=_find_secret_spans(rules)), "secrets")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES
) -> DataFrame:
    """Replace each secret in `text` with a `<kind>` placeholder. Null texts stay null.

    Overlapping secrets are merged into one placeholder that uses the first secret's kind.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array, secrets: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), secrets.to_pylist()), pa.string()
        )

    value_only_rules = [replace(rule, spans_match=False) for rule in rules]
    return docs.withColumn("text", redact("text", _find_secret_spans(value_only_rules)))


def _find_secret_spans(rules: Sequence[SecretRule]) -> Column:
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    trigrams = set().union(*[query.trigrams() for query in queries])

    def scan(texts: pa.Array) -> pa.Array:
        postings = build_postings(texts, trigrams)
        strings = texts.fill_null("").to_pylist()
        results = [[] for _ in strings]
        for rule, query in zip(rules, queries):
            pattern = re.compile(rule.pattern, re.ASCII)
            for text_idx in query.candidates(postings, len(strings)).tolist():
                for match in pattern.finditer(strings[text_idx]):
                    start, end = match.span(rule.group)
                    if end - start >= rule.min_length:
                        span = match.span() if rule.spans_match else (start, end)
                        results[text_idx].append((rule.kind, *span))
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in results], _SPANS_TYPE
        )

    return make_text_udf(scan, from_arrow_type(_SPANS_TYPE).simpleString())("text")


def _redact_text(text: str | None, secrets: list[dict]) -> str | None:
    parts, cursor = [], 0
    for secret in secrets:
        if secret["start"] >= cursor:
            parts += [text[cursor : secret["start"]], f"<{secret['kind']}>"]
        cursor = max(cursor, secret["end"])
    return "".join(parts) + text[cursor:] if parts else text
