"""Detect and mask credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex is then evaluated
only at its keyword offsets, and matches must pass the rule's validator, which for most token
formats verifies an embedded checksum. Scanning runs within each partition and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import checksums
from panelcast.llm.batches import make_text_udf

MASK = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret. Its matches are found left to right, without overlap.

    Attributes:
        keywords: Lowercase match prefixes. Non-ASCII characters in the text are treated as ``?``.
        is_valid: Match validator. Scanning resumes after the match even if it is rejected.
        run: Alphabet and minimum run length that trigger a match, for rules without keywords.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool
    run: tuple[str, int] | None = None


# Secrets detected by pattern and length alone.
GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    Rule("access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    Rule("hex", (), r"[0-9a-f]+", run=("0123456789abcdef", 16)),
)
# Published credential formats.
FORMAT_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        lambda match: checksums.has_crc32_suffix(match[0]),
    ),
    Rule(
        "npm",
        ("npm_",),
        r"npm_[A-Za-z0-9]{36}",
        lambda match: checksums.has_crc32_suffix(match[0]),
    ),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv", "tprv"),
        rf"[xyzt]prv[{checksums.BASE58}]{{107}}",
        lambda match: checksums.is_base58check(match[0]),
    ),
    Rule(
        "age",
        ("age-secret-key-1",),
        rf"AGE-SECRET-KEY-1[{checksums.BECH32.upper()}]{{58}}",
        lambda match: checksums.is_bech32(match[0]),
    ),
    Rule(
        "card",
        ("card", "visa", "amex"),
        r"(?i)(?:card|visa|amex)(?: number| no\.?)?[ :=#]{1,4}((?:\d[ -]?){12,18}\d)\b",
        lambda match: checksums.passes_luhn(match[1]),
    ),
    Rule(
        "jwt",
        ("eyj",),
        r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{16,}",
        lambda match: checksums.has_signing_header(match[0]),
    ),
    Rule(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!-))*+-----END \1-----",
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id`` and a ``secrets`` array of (``kind``, ``start``, ``end``) for each row.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by rule
    order; spans of different kinds may overlap. Null or empty text yields an empty array. Rows
    are scanned independently, so null ids and duplicate rows are preserved.
    """
    scanner = _SecretScanner(rules)
    scan_udf = make_text_udf(
        lambda texts: [scanner(text) for text in texts.to_pylist()],
        "array<struct<kind: string, start: long, end: long>>",
    )
    return docs.select("doc_id", scan_udf("text").alias("secrets"))


def mask_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace every secret in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping secrets share one mask. Null texts and texts without secrets are unchanged.
    """
    scanner = _SecretScanner(rules)

    def mask_text(text: str) -> str | None:
        parts, cursor = [], 0
        for _, start, end in scanner(text):
            if start >= cursor:
                parts += [text[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]]) if parts else None

    def mask_batch(texts: pa.Array) -> list[str | None]:
        return [mask_text(text) for text in texts.to_pylist()]

    return docs.withColumn(
        "text", F.coalesce(make_text_udf(mask_batch, "string")("text"), "text")
    )


class _SecretScanner:
    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.automaton = ahocorasick.Automaton()
        self.runs = []
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                entries = self.automaton.get(keyword, [])
                self.automaton.add_word(keyword, [*entries, (rule_id, len(keyword))])
            if rule.run:
                alphabet, min_length = rule.run
                in_alphabet = bytes(chr(code) in alphabet for code in range(256))
                self.runs.append((rule_id, in_alphabet, b"\1" * min_length))
        self.automaton.make_automaton()

    def __call__(self, text: str) -> list[tuple[str, int, int]]:
        # Encode as one byte per character so that lowercasing cannot shift offsets.
        ascii_bytes = text.encode("ascii", "replace")
        ascii_text = ascii_bytes.decode()
        spans = []
        resume_at = [0] * len(self.rules)
        for start, rule_id in sorted(self._hits(ascii_bytes)):
            if start >= resume_at[rule_id] and (
                match := self.patterns[rule_id].match(ascii_text, start)
            ):
                resume_at[rule_id] = match.end()
                if self.rules[rule_id].is_valid(match):
                    spans.append((self.rules[rule_id].kind, start, match.end()))
        return spans

    def _hits(self, ascii_bytes: bytes) -> Iterator[tuple[int, int]]:
        """Yield the start offset and rule index of each candidate match."""
        if len(self.automaton):
            for last_pos, entries in self.automaton.iter(ascii_bytes.lower().decode()):
                yield from (
                    (last_pos + 1 - length, rule_id) for rule_id, length in entries
                )
        for rule_id, in_alphabet, min_run in self.runs:
            alphabet_mask = ascii_bytes.translate(in_alphabet) + b"\0"
            end = 0
            while (start := alphabet_mask.find(min_run, end)) >= 0:
                yield start, rule_id
                end = alphabet_mask.index(0, start)
