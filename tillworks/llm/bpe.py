"""Byte-pair encoding and decoding with the vocabulary and merges of a ``tokenizer.json``."""

from __future__ import annotations

import json
import re
import struct
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from tillworks.llm.vocabularies import TOKEN_ID_DTYPE, find_splittable_punctuation
from tillworks.llm.words import (
    WordCache,
    DictionaryEncodedWords,
    concat_segments,
    binary_to_numpy,
    get_offsets,
    apply_streamed,
)

# Maps a pair of adjacent symbols to (merge rank, merged symbol).
Merges = dict[tuple[int, int], tuple[int, int]]
TOMBSTONE = -1
UNSUPPORTED_OPTIONS = (
    "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
)


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges in O(n log n), lowest rank first, breaking ties from left to right.

    The symbols form a doubly linked list between two sentinels. The heap uses lazy deletion:
    entries invalidated by an adjacent merge stay in place and are skipped when popped.
    """
    get_rule = merges.get
    symbols = [TOMBSTONE, *symbols, TOMBSTONE]
    prev_pos = list(range(-1, len(symbols)))
    next_pos = list(range(1, len(symbols) + 1))
    heap = [
        (rule, pos) for pos, rule in enumerate(map(get_rule, pairwise(symbols))) if rule
    ]
    heapify(heap)
    while heap:
        rule, pos = heappop(heap)
        second_pos = next_pos[pos]
        if get_rule((symbols[pos], symbols[second_pos])) is not rule:
            continue
        merged = rule[1]
        left = prev_pos[pos]
        right = next_pos[second_pos]
        symbols[pos], symbols[second_pos] = merged, TOMBSTONE
        next_pos[pos], prev_pos[right] = right, pos
        if rule := get_rule((symbols[left], merged)):
            heappush(heap, (rule, left))
        if rule := get_rule((merged, symbols[right])):
            heappush(heap, (rule, pos))
    return [symbol for symbol in symbols if symbol != TOMBSTONE]


class Encoder:
    """Encodes texts as token ids, using the tokenizer file's normalizer and pre-tokenizer.

    Neither step may attach trailing whitespace to a word. No common tokenizer does this.
    """

    def __init__(self, path: str):
        config = _load_tokenizer_config(path)
        tokenizer = Tokenizer.from_file(path)
        model = config["model"]
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._ids = vocab = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._marks, self._memo = find_splittable_punctuation(tokenizer), WordCache(
            self._encode_runs
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        words = DictionaryEncodedWords.with_leading_spaces(texts, self._marks)
        return concat_segments(self._memo(words), words.index, words.bounds)

    def _encode_runs(self, runs: list[str]) -> list[bytes]:
        return [
            struct.pack(f"<{len(ids)}I", *ids) for ids in map(self._encode_run, runs)
        ]

    def _encode_run(self, run: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(run):
            if part in self._added:
                ids.append(self._added[part])
                continue
            normalized = (
                self._normalizer.normalize_str(part) if self._normalizer else part
            )
            for word, _ in self._splitter.pre_tokenize_str(normalized):
                char_ids = map(self._ids.get, [*word[:-1], word[-1] + self._word_end])
                known_ids = [char_id for char_id in char_ids if char_id is not None]
                ids += merge_symbols(known_ids, self._merges)
        return ids


class Decoder:
    """Decodes token ids to text by concatenating their vocabulary entries.

    Byte-level tokens are mapped back to the original bytes. If the tokenizer file specifies no
    decoder, the tokens are left unchanged and joined with spaces.
    """

    def __init__(self, path: str):
        config = _load_tokenizer_config(path)
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        id_to_token |= {
            token["id"]: token["content"] for token in config["added_tokens"]
        }
        self._spaced = config["decoder"] is None
        if self._spaced:
            pieces = {
                token_id: f" {token}".encode()
                for token_id, token in id_to_token.items()
            }
        else:
            char_to_byte = _build_char_to_byte_map()
            pieces = {
                token_id: b"".join(
                    char_to_byte.get(char) or char.encode() for char in token
                )
                for token_id, token in id_to_token.items()
            }
        # All ids beyond the vocabulary map to the extra empty piece at the end.
        self._pieces = pa.array(
            [pieces.get(token_id, b"") for token_id in range(max(pieces) + 2)]
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        offsets = get_offsets(packed_ids)
        ids = binary_to_numpy(packed_ids, TOKEN_ID_DTYPE)
        bounds = (offsets - offsets[0]) // TOKEN_ID_DTYPE.itemsize
        joined = concat_segments(
            self._pieces, np.minimum(ids, len(self._pieces) - 1), bounds
        )
        if self._spaced:
            return pc.binary_replace_slice(joined, 0, 1, b"").cast(pa.string())
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )


def _load_tokenizer_config(path: str) -> dict:
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model = config["model"]
    decoder = config["decoder"]
    if model["type"] != "BPE":
        raise ValueError(f"{path} is not a BPE tokenizer")
    if unsupported := [option for option in UNSUPPORTED_OPTIONS if model.get(option)]:
        raise ValueError(f"{path} uses unsupported options: {', '.join(unsupported)}")
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"{path} uses the unsupported decoder {decoder['type']}")
    return config


def _build_char_to_byte_map() -> dict[str, bytes]:
    """Map visible Latin-1 characters to their own byte, and U+0100 onwards to the other bytes."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = [byte for byte in range(256) if byte not in printable]
    codepoint_to_byte = {byte: byte for byte in printable} | dict(
        enumerate(non_printable, 256)
    )
    return {
        chr(codepoint): bytes([byte]) for codepoint, byte in codepoint_to_byte.items()
    }


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text``, adding ``ids`` (packed little-endian 32-bit integers) and ``n_tokens``.

    No special tokens are inserted and nothing is truncated or padded; a special token already in
    the text maps to its id. Null and empty texts produce no ids. Rows are encoded independently,
    including duplicates, with no shuffle. Existing ``ids`` and ``n_tokens`` columns are
    overwritten; all others pass through.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))
    ids = apply_streamed(lambda texts: encoder.value.encode(texts), "text", "binary")
    n_tokens = (octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long")
    return docs.withColumn("ids", ids).withColumn("n_tokens", n_tokens)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` to text, adding or replacing ``decoded`` without a shuffle.

    Null or empty ``ids`` decode to an empty string. Out-of-vocabulary ids are skipped.
    """
    decoder = encoded.sparkSession.sparkContext.broadcast(Decoder(tokenizer_path))
    decoded = apply_streamed(lambda ids: decoder.value.decode(ids), "ids", "string")
    return encoded.withColumn("decoded", decoded)
