import random
import re
from hashlib import sha256

import pyarrow as pa

from pinglake.llm.queries import secret_spans
from pinglake.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    find_secrets,
    redact_secrets,
)
from pinglake.llm.trigrams import FULL_SCAN, build_postings, build_trigram_query
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    read_parquet_rows,
    write_corpus,
)

# All credentials in this file are fake test data.
SECRET_SAMPLES = {
    "bearer": "Authorization: Bearer " + "z" * 24,
    "github": "ghp_" + "Z" * 36,
    "google": "AIza" + "Z" * 35,
    "jwt": "eyJzzzzzzzzz.eyJzzzzzzzzz.zzzzzzzzz",
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nzzzz\n-----END RSA PRIVATE KEY-----",
    "slack": "xoxb-000000-zzzzzz",
    "stripe": "sk_live_" + "z" * 20,
    "url_password": "https://someone:zzzz@db.example/",
}
FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "passwd",
        "ſecret",
        "toKen",
        "API_KEY",
        "apikey",
        "AKIA",
        "akia",
    ],
    *[" ", "=", ":", '"', "'", "😀", "\n", "abcde", "0123456789ab", "ZZZZZZZZ", "x"],
]


def find_reference_spans(text: str) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_rule = {
        ("assign", 2, 6): re.finditer(assignment_pattern, text, re.A | re.I),
        ("access", 0, 20): re.finditer("AKIA[A-Z0-9]+", text),
        ("hex", 0, 24): re.finditer("[0-9a-f]+", text),
    }
    spans = [
        (kind, *match.span())
        for (kind, group, min_length), matches in matches_by_rule.items()
        for match in matches
        if len(match[group]) >= min_length
    ]
    return [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]


def candidates(pattern: str, texts: list[str]) -> list[int]:
    query = build_trigram_query(pattern)
    return query.candidates(
        build_postings(pa.array(texts), query.trigrams()), len(texts)
    ).tolist()


def test_secret_spans_query_matches_full_scan(spark, data_dir, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, [1] * 16 + [4] * 4, k=60)) for _ in range(1500)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        'token=token = "abcdefg"',
        "AKIA" + "Z" * 15,
        "a" * 23,
        "a" * 24,
    ]
    texts += [row["text"] for row in read_parquet_rows(data_dir, "documents")]
    rows = collect_sorted(
        secret_spans(spark, write_corpus(tmp_path, documents=list(enumerate(texts))))
    )
    for row, text in zip(rows, texts, strict=True):
        spans = find_reference_spans(text or "")
        assert row["spans"] == ",".join(spans)
        assert row["base_sha256"] == sha256(row["spans"].encode()).hexdigest()
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == row["spans"].count(kind)
    assert all(
        any(row[f"n_{kind}"] for row in rows) for kind in ("assign", "access", "hex")
    )


def test_assignment_span_includes_key_but_min_length_applies_to_value(spark, tmp_path):
    texts = [f'😀 token = "{"a" * 24}"', "password=12345", "API_KEY:123456"]
    rows = collect_sorted(
        secret_spans(spark, write_corpus(tmp_path, documents=list(enumerate(texts))))
    )
    assert [row["spans"] for row in rows] == [
        "assign:2:35,hex:11:35",
        "",
        "assign:0:14",
    ]


def test_detects_and_classifies_each_secret_format(spark):
    texts = [f"see {text} now" for text in SECRET_SAMPLES.values()]
    rows = collect_sorted(find_secrets(make_documents(spark, texts)))
    assert [[secret["kind"] for secret in row["secrets"]] for row in rows] == [
        [kind] for kind in SECRET_SAMPLES
    ]


def test_only_rules_without_required_trigrams_use_full_scan():
    rules = BASE_RULES + FORMAT_RULES
    assert [
        rule.kind for rule in rules if build_trigram_query(rule.pattern) == FULL_SCAN
    ] == ["hex"]
    texts = ["abcd", "abc bcd", "ab", "cd", "xyz", "ABCD xyz", "abc"]
    assert candidates("abcd", texts) == [0, 1, 5]
    assert candidates("(abcd)+.*xy[zw]", texts) == [5]
    assert candidates("bcd|xyz", texts) == [0, 1, 4, 5]
    assert candidates("(bcd)?|xyz", texts) == list(range(7))


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(2)
    atoms = [
        *"abBé.^",
        "ab",
        "bab",
        "[ab]",
        "[^a]",
        "[a-c]",
        r"\b",
        r"\w",
        "(?=a)",
        "(?!b)",
    ]

    def generate_pattern(depth: int) -> str:
        if depth == 0:
            return rng.choice(atoms)
        inner = rng.choice(["", "", "|"]).join(
            generate_pattern(depth - 1) for _ in range(3)
        )
        quantifier = rng.choice(["", "", "", "?", "+", "{2}", "{0,2}", "{1,4}?"])
        return f"({rng.choice(['', '?:', '?i:'])}{inner}){quantifier}"

    texts = ["".join(rng.choices("aabbBcé ", k=n % 14)) for n in range(300)]
    for pattern in (generate_pattern(2) for _ in range(300)):
        matching_indices = {
            n for n, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
        }
        assert matching_indices <= set(candidates(pattern, texts)), pattern


def test_overlapping_secrets_are_redacted_together(spark):
    texts = [None, "clean", f'😀 token = "{"a" * 30}ZZ" and {"0" * 24}.']
    rows = collect_sorted(redact_secrets(make_documents(spark, texts)))
    assert [row["text"] for row in rows] == [
        None,
        "clean",
        '😀 token = "<assign>" and <hex>.',
    ]
