"""Pretrained tokenizers, broadcast to the executors once and applied to Arrow string arrays."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from importlib.metadata import version
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import SparkSession

from panelcast.llm.arrays import SPACE, utf8_bytes

# Each distinct word is encoded once per slice. Encoding uses about 15x the slice size in memory.
ENCODING_SLICE_BYTES = 1 << 22
MAX_FILE_BYTES = 1 << 26

# Pre-tokenization regex that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches all but Latin, Greek, Cyrillic and common punctuation, which are stable across Unicode
# versions.
_FALLBACK_CHARACTER_PATTERN = r"[^\x{0}-\x{52F}\x{2010}-\x{2027}]"
_LONG_WORD_BYTES = 512


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer that can be used inside Spark tasks.

    Attributes:
        encode: Returns each text's token IDs, with no added special tokens, truncation or padding.
        digest: Hash of the vocabulary file and the tokenizer library version.
    """

    encode: Callable[[pa.Array], pa.LargeListArray]
    digest: str


def load_tokenizer(
    spark: SparkSession, name: str, folder: str | None = None
) -> Tokenizer:
    """Load a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file.

    ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable. The tokenizer is broadcast,
    so the file only needs to exist on the driver.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    if path.suffix not in (".json", ".model") or path.stat().st_size > MAX_FILE_BYTES:
        raise ValueError(
            f"{path} is not a .json or .model file of up to {MAX_FILE_BYTES} bytes"
        )
    file_bytes = path.read_bytes()
    if path.suffix == ".model":
        library, encode = "sentencepiece", _encode_sentencepiece
        backends = [sentencepiece.SentencePieceProcessor(model_proto=file_bytes)]
    else:
        hf_tokenizer = tokenizers.Tokenizer.from_buffer(file_bytes)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        library, encode, backends = "tokenizers", _encode_texts, [hf_tokenizer]
        if tiktoken_encoding := _to_tiktoken_encoding(json.loads(file_bytes)):
            encode, backends = _encode_words, [hf_tokenizer, tiktoken_encoding]
    broadcast_backends = spark.sparkContext.broadcast(backends)
    digest = hashlib.sha256(
        f"{library} {version(library)}\n".encode() + file_bytes
    ).hexdigest()
    return Tokenizer(lambda texts: encode(texts, *broadcast_backends.value), digest)


def _encode_sentencepiece(
    texts: pa.Array, processor: sentencepiece.SentencePieceProcessor
) -> pa.LargeListArray:
    return _to_list_array(map(processor.encode, texts.to_pylist()))


def _encode_texts(texts: pa.Array, general: tokenizers.Tokenizer) -> pa.LargeListArray:
    return _to_list_array(
        general.encode(text.as_py(), add_special_tokens=False).ids for text in texts
    )


def _encode_words(
    texts: pa.Array, general: tokenizers.Tokenizer, ranked: tiktoken.Encoding
) -> pa.LargeListArray:
    """Return the same IDs as :func:`_encode_texts`, about 10x faster, for plain byte-level BPE.

    A space adjacent to a visible character always starts a new token, so texts are split there and
    each distinct word is encoded once. Words use the faster ``tiktoken`` encoding (``ranked``),
    except that long words and those with special tokens or fallback characters use ``general``.
    """
    data, offsets = utf8_bytes(texts)
    is_visible = (data > SPACE) & (data < 127)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1]
    is_visible[offsets[offsets < len(data)]] = False
    is_boundary[:-2] |= is_visible[1:]
    is_boundary[:-1] &= data == SPACE
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    )
    words = words.dictionary_encode()

    special_patterns = [
        re.escape(token.content)
        for token in general.get_added_tokens_decoder().values()
    ]
    needs_fallback = pc.or_(
        pc.match_substring_regex(
            words.dictionary, "|".join([_FALLBACK_CHARACTER_PATTERN, *special_patterns])
        ),
        pc.greater(pc.binary_length(words.dictionary), _LONG_WORD_BYTES),
    )
    ids = _to_list_array(
        (
            general.encode(word, add_special_tokens=False).ids
            if fallback
            else ranked.encode_ordinary(word)
        )
        for word, fallback in zip(
            np.asarray(words.dictionary), np.asarray(needs_fallback).tolist()
        )
    ).take(words.indices)
    return pa.LargeListArray.from_arrays(
        ids.offsets.take(bounds.searchsorted(offsets)), ids.values
    )


def _to_list_array(sequences: Iterable[list[int]]) -> pa.LargeListArray:
    ids, offsets = array("I"), array("q", [0])
    for sequence in sequences:
        ids.fromlist(sequence)
        offsets.append(len(ids))
    return pa.LargeListArray.from_arrays(np.asarray(offsets), np.asarray(ids))


def _to_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert a byte-level BPE with IDs in merge order to ``tiktoken``; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    # The vocabulary maps printable bytes to themselves and all others to code points from 256 up.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = sorted(set(range(256)) - set(printable))
    codepoint_to_byte = {256 + index: byte for index, byte in enumerate(non_printable)}
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, [*printable, *codepoint_to_byte]), *merged]
    vocabulary = model["vocab"]
    if not vocabulary.keys() >= set(tokens):
        return None
    if any(
        vocabulary[earlier] >= vocabulary[later] for earlier, later in pairwise(merged)
    ):
        return None
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): vocabulary[token]
        for token in tokens
    }
    # A token with a trailing space could span a word boundary just before a special token.
    if any(len(token) > 1 and token.endswith(b" ") for token in ranks):
        return None
    return tiktoken.Encoding(
        "merges", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
    )
