"""Lexicon matching in text that may be obfuscated.

A term is a word or phrase; a trailing ``*`` makes it a prefix match. Terms and texts are normalized
the same way, then a single Aho-Corasick automaton matches all terms and exception phrases.

Accents can either obfuscate a word or distinguish two different words. An unaccented term therefore
also matches accented variants, while an accented term matches only that spelling.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import NormalizedTexts, fold, translate

# Digits, symbols and lowercase Cyrillic or Greek letters that resemble each Latin letter.
# A 1 or an uppercase I can represent either i or l, so both letters normalize to i.
HOMOGLYPHS = {
    "a": "4@аαɑ",
    "b": "8вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "3еε",
    "g": "69ɡ",
    "h": "нһη",
    "i": "1lіιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пν",
    "o": "0оο",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "5$ѕ",
    "t": "7тτ",
    "u": "υ",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "2ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# At the end of a word, these symbols are treated as punctuation rather than homoglyphs.
_TRAILING_SYMBOLS = r"[@$]+([^@$\pL\pN]|$)"
# Matches the Unicode name of a Latin small capital or a letter with an accent, stroke or hook.
_VARIANT_NAME = re.compile(
    r"LATIN (?:SMALL LETTER|LETTER SMALL CAPITAL) ([A-Z])(?: WITH .*)?"
)


class TermMatches(NamedTuple):
    """The text index, term index and start offset of each match, plus each text's word count."""

    text: np.ndarray
    term: np.ndarray
    start: np.ndarray
    n_words: np.ndarray


class TermMatcher:
    """Finds occurrences of ``terms``, excluding those contained in one of the ``exceptions``."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str] = ()) -> None:
        patterns = [*terms, *exceptions]
        normalized = deobfuscate_texts(pa.array(patterns, pa.string()))
        is_prefix = np.array([pattern.endswith("*") for pattern in patterns], bool)
        self.n_terms = len(terms)
        self.lengths = np.diff(normalized.offsets) - is_prefix
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        pattern_text = normalized.as_string()
        for index in np.flatnonzero(normalized.word_counts()).tolist():
            start = normalized.offsets[index]
            self.automaton.add_word(
                pattern_text[start : start + self.lengths[index]], index
            )
        self.automaton.make_automaton()

    def find(self, texts: pa.Array) -> TermMatches:
        normalized = deobfuscate_texts(texts)
        ends, pattern_ids = self._matches(normalized)
        starts = ends + 1 - self.lengths[pattern_ids]
        is_term = pattern_ids < self.n_terms
        order = np.lexsort((is_term, starts))
        max_exception_end = np.maximum.accumulate(np.where(is_term, -1, ends)[order])
        hits = order[ends[order] > max_exception_end]
        return TermMatches(
            normalized.text_at(starts[hits]),
            pattern_ids[hits],
            starts[hits],
            normalized.word_counts(),
        )

    def _matches(self, normalized: NormalizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Match with and without accents and return deduplicated end offsets and pattern ids."""
        unaccented = normalized._replace(
            codes=translate(normalized.codes, _strip_accents)
        )
        variants = (
            {normalized.as_string(), unaccented.as_string()}
            if len(self.automaton)
            else ()
        )
        matches = chain.from_iterable(map(self.automaton.iter, variants))
        ends, pattern_ids = np.fromiter(matches, np.dtype((int, 2))).T
        return np.divmod(
            np.unique(ends * len(self.lengths) + pattern_ids), len(self.lengths)
        )


def deobfuscate_texts(texts: pa.Array) -> NormalizedTexts:
    """Normalize case, styled letters, homoglyphs and leetspeak, and remove invisible characters."""
    trimmed = pc.replace_substring_regex(texts, _TRAILING_SYMBOLS, " ").to_pylist()
    return fold(
        [unicodedata.normalize("NFC", text) for text in trimmed], _deobfuscate_character
    )


def _deobfuscate_character(character: str) -> str:
    if unicodedata.category(character) in ("Cf", "Mn", "Mc", "Me"):
        return ""
    if character.lower() not in _HOMOGLYPH_TO_LATIN:
        character = unicodedata.normalize("NFKC", character)
    lowercase = character.lower()[0]
    return _HOMOGLYPH_TO_LATIN.get(lowercase) or (
        lowercase if lowercase.isalnum() else " "
    )


def _strip_accents(character: str) -> str:
    variant = _VARIANT_NAME.fullmatch(unicodedata.name(character, ""))
    base, *marks = unicodedata.normalize("NFD", variant[1] if variant else character)
    return (
        _deobfuscate_character(base)
        if all(map(unicodedata.combining, marks))
        else character
    )
