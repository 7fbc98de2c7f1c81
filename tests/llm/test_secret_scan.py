"""Secret scanning tests. Every credential here is synthetic or a published test value."""

import base64
import hashlib
import random
import re
import zlib

import pytest

from panelcast.llm import checksums
from panelcast.llm.queries import secret_spans
from panelcast.llm.queries_sql import GENERIC_SECRET_COUNTS
from panelcast.llm.secret_scan import GENERIC_RULES, find_secrets, mask_secrets
from panelcast.sources.tables import read_table
from tests.comparing import assert_same_table, run_in_duckdb
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, prose

ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def spans_by_plain_search(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts, *rules):
    rows = find_secrets(documents(spark, enumerate(texts)), *rules).collect()
    return [row.secrets for row in sorted(rows)]


def encode_in_base(digits, value, length):
    exponents = reversed(range(length))
    return "".join(
        digits[value // len(digits) ** exponent % len(digits)] for exponent in exponents
    )


def test_prefiltered_scan_matches_regex_reference(spark):
    parts = [
        "Token",
        "PASSWD",
        "api_key",
        "apikey",
        "secretoken",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
    ]
    parts += [
        "AKIA",
        "akia",
        "0123abcd",
        "ABCD0123",
        "abcdef",
        "İ",
        "🎁",
        "\n",
        "=token=",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(3000)]
    expected = list(map(spans_by_plain_search, texts))
    assert {kind for spans in expected for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert scan(spark, texts, GENERIC_RULES) == expected


def test_detects_secrets_only_with_valid_checksum_or_structure(spark):
    body = "MadeUpForATestMadeUpForATestXY"
    token = body + encode_in_base(checksums.BASE62, zlib.crc32(body.encode()), 6)
    key = bytes.fromhex("0488ade4") + bytes(74)
    key += hashlib.sha256(hashlib.sha256(key).digest()).digest()[:4]
    header = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode()
    valid = {
        "github": f"ghp_{token}",
        "npm": f"npm_{token}",
        "wallet": encode_in_base(checksums.BASE58, int.from_bytes(key), 111),
        "card": "Card number: 4111 1111 1111 1111",
        "jwt": f"{header}.madeUpClaims.madeUpSignatureXYZ",
        "private_key": "-----BEGIN EC PRIVATE KEY-----\nmade-up\n-----END EC PRIVATE KEY-----",
    }
    corrupted = [f"{secret[:18]}7{secret[19:]}" for secret in valid.values()]
    actual = scan(spark, [f"🎁 {secret} ." for secret in [*valid.values(), *corrupted]])
    assert (
        actual
        == [[(kind, 2, 2 + len(secret))] for kind, secret in valid.items()] + [[]] * 6
    )


@pytest.mark.parametrize(
    ("key", "is_valid"),
    [
        ("A12UEL5L", True),
        ("A12UEL5M", False),
        ("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw", True),
    ],
)
def test_bech32_checksums(key, is_valid):
    assert checksums.is_bech32(key) == is_valid


def test_masking_merges_overlapping_secrets_and_handles_long_text(spark):
    long_text = prose(1, 100_000)
    texts = [f"é password={'ab12' * 5}; AKIA{'Z' * 16}.", f"{long_text} {'0f' * 8}"]
    masked = sorted(mask_secrets(documents(spark, enumerate(texts))).collect())
    assert [row.text for row in masked] == [
        "é [SECRET]; [SECRET].",
        f"{long_text} [SECRET]",
    ]


def test_edge_case_rows_pass_through_unchanged(odd_docs, no_docs):
    assert sort_rows(find_secrets(odd_docs).collect()) == sort_rows(
        (i, []) for i, _ in EDGE_CASE_ROWS
    )
    assert sort_rows(mask_secrets(odd_docs).collect()) == sort_rows(odd_docs.collect())
    assert find_secrets(no_docs).collect() == mask_secrets(no_docs).collect() == []


def test_query_matches_regex_reference(spark, medium_dir):
    actual = secret_spans(spark, medium_dir).toArrow().sort_by("doc_id")
    expected_counts = run_in_duckdb(GENERIC_SECRET_COUNTS, medium_dir)
    assert_same_table(actual.select(expected_counts.column_names), expected_counts)
    docs = sorted(read_table(spark, medium_dir, "documents").collect())
    expected_spans = [
        ",".join("%s:%d:%d" % span for span in spans_by_plain_search(d.text))
        for d in docs
    ]
    assert any(expected_spans) and actual["spans"].to_pylist() == expected_spans
    expected_digests = [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected_spans
    ]
    assert actual["base_sha256"].to_pylist() == expected_digests
