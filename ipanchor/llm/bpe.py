"""Byte-pair encoding and decoding (Sennrich et al., 2016) with a pretrained vocabulary."""

from __future__ import annotations

import json
import re
import struct
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from heapq import heappop, heappush
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ipanchor.llm.arrays import Bytes
from ipanchor.llm.frames import annotate, broadcast_model, limit_arrow_batch_size

# Limits for each worker's word cache: maximum number of entries and maximum key length.
_MEMO_WORDS, _MEMO_KEY_LENGTH = 800_000, 40
# A heap entry packs the merge rank (high bits) and position in the word (low bits) into one integer.
_POSITION_BITS = 32
_POSITION_MASK = 2**_POSITION_BITS - 1
_PUNCTUATION_AFTER_LETTER = re.compile(rb"[.,;:!?](?<=[a-z].)")
# The normalizer and pre-tokenizer steps that a tokenizer file must define.
_EXPECTED_STEPS = (
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {"type": "Split", "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


def encode(docs: DataFrame, tokenizer_file: str, round_trip: bool = False) -> DataFrame:
    """Tokenize each text into ``n_tokens`` and ``token_ids`` columns, adding no special tokens.

    Token ids are packed into one binary value as little-endian uint32, the format that training
    data loaders read. ``round_trip`` also adds a ``decoded`` column in the same pass.

    Null or empty text yields no tokens. Nothing is truncated, and a word of n symbols takes
    O(n log n) time. Rows are encoded independently, so document ids and duplicates have no effect.
    """
    broadcast_vocab = broadcast_model(docs.sparkSession, Vocabulary(tokenizer_file))

    def encode_batch(texts: pa.Array) -> list:
        vocabulary = broadcast_vocab.value
        packed_ids = pa.array(
            map(vocabulary.encode, texts.cast(pa.binary()).to_pylist()), pa.binary()
        )
        columns = [pc.binary_length(packed_ids).to_numpy() // 4, packed_ids]
        return [*columns, vocabulary.decode(packed_ids)] if round_trip else columns

    schema = "n_tokens long, token_ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return annotate(docs, encode_batch, schema)


def decode(df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column of space-separated token strings.

    Null ``token_ids`` decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    broadcast_vocab = broadcast_model(df.sparkSession, Vocabulary(tokenizer_file))

    @F.arrow_udf("string")
    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        return broadcast_vocab.value.decode(packed_ids)

    return limit_arrow_batch_size(df).withColumn("decoded", decode_batch("token_ids"))


class MergeTable:
    """BPE merge rules, built from a mapping of symbol pair to ``(rank, merged symbol)``."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]):
        self._ranks = defaultdict(dict)
        self._products = [None]
        for (left, right), (_, merged_id) in sorted(
            merges.items(), key=lambda merge: merge[1]
        ):
            self._ranks[left][right] = len(self._products) << _POSITION_BITS
            self._products.append(merged_id)

    def apply(self, symbols: Sequence[int]) -> list[int]:
        """Apply merges until none remain: lowest rank first, then leftmost.

        Symbols are stored in a doubly linked list and candidate merges in a min-heap with lazy
        deletion. A merge leaves its neighbours' entries in the heap; when popped, they no longer
        match ``pending`` at their position and are skipped as stale.
        """
        ranks = self._ranks
        merged_ids = self._products
        size = len(symbols)
        # The trailing None is a sentinel for both ends of the list, at index size and at -1.
        tokens = [*symbols, None]
        pending = [0] * (size + 1)
        prev_pos = [*range(-1, size)]
        next_pos = [*range(1, size + 2)]
        for pos in range(size - 1):
            if rank := ranks[tokens[pos]].get(tokens[pos + 1]):
                pending[pos] = rank + pos
        heap = sorted(filter(None, pending))
        while heap:
            entry = heappop(heap)
            left = entry & _POSITION_MASK
            if pending[left] != entry:
                continue
            right = next_pos[left]
            predecessor = prev_pos[left]
            successor = next_pos[left] = next_pos[right]
            merged_id = tokens[left] = merged_ids[entry >> _POSITION_BITS]
            prev_pos[successor] = left
            tokens[right] = pending[predecessor] = pending[left] = pending[right] = None
            if rank := ranks[tokens[predecessor]].get(merged_id):
                pending[predecessor] = rank + predecessor
                heappush(heap, pending[predecessor])
            if rank := ranks[merged_id].get(tokens[successor]):
                pending[left] = rank + left
                heappush(heap, pending[left])
        return [token for token in tokens if token is not None]


class Vocabulary:
    """A word-level BPE model in the JSON format of the ``tokenizers`` library.

    The model applies NFC normalization and lowercasing, drops whitespace, pre-tokenizes with a
    regex, and merges the bytes of each pre-token. Any other configuration raises ``ValueError``.
    """

    def __init__(self, tokenizer_file: str):
        spec = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_word_level(spec):
            raise ValueError(f"{tokenizer_file} is not a plain word-level BPE model")
        model = spec["model"]
        added_tokens = spec["added_tokens"]
        token_to_id = spec["model"]["vocab"]
        splitter = spec["pre_tokenizer"]["pretokenizers"][0]
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._rules = Tokenizer.from_str(
            json.dumps(spec | empty_model | {"pre_tokenizer": splitter})
        )
        self._piece_pattern = regex.compile(splitter["pattern"]["Regex"])
        self._inner, self._final = (
            [token_to_id[char + suffix] for char in _bytes_to_unicode()]
            for suffix in ("", model["end_of_word_suffix"] or "")
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = MergeTable(
            {
                (token_to_id[a], token_to_id[b]): (rank, token_to_id[a + b])
                for rank, (a, b) in enumerate(pairs)
            }
        )
        self._special = {
            token["content"].encode(): _pack_token_ids([token["id"]])
            for token in added_tokens
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(
            b"(%s)" % (b"|".join(longest_first) or b"(?!)")
        )
        id_to_token = {token_id: token for token, token_id in token_to_id.items()}
        id_to_token |= {token["id"]: token["content"] for token in added_tokens}
        self._names = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 2)]
        )

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        parts = self._special_pattern.split(text)
        parts[::2] = [
            b"".join(map(self._ids.__getitem__, _words(part))) for part in parts[::2]
        ]
        parts[1::2] = [self._special[part] for part in parts[1::2]]
        return b"".join(parts)

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to text."""
        ids = Bytes(packed_ids)
        tokens = self._names.take(
            np.minimum(ids.data.view("<u4"), len(self._names) - 1)
        )
        bounds = ids.bounds // 4
        if tokens.null_count:
            bounds -= np.searchsorted(np.flatnonzero(tokens.is_null()), bounds)
            tokens = tokens.drop_null()
        return pc.binary_join(pa.ListArray.from_arrays(bounds, tokens), " ")

    @cached_property
    def _ids(self) -> _BoundedCache:
        return _BoundedCache(self._encode_word, _MEMO_WORDS)

    def _encode_word(self, word: bytes) -> bytes:
        if word.isalpha():
            return self._encode_piece(word.lower())
        return b"".join(
            [
                self._encode_piece(piece.encode())
                for piece in self._pieces(word.decode())
            ]
        )

    def _pieces(self, word: str) -> list[str]:
        """Pre-tokenize a word. Latin-1 is stable across Unicode versions and is handled directly.
        Other characters are normalized and classified by the ``tokenizers`` library's own tables.
        """
        if max(word) <= "\xff":
            return self._piece_pattern.findall(word.lower())
        normalized = self._rules.normalizer.normalize_str(word)
        return [
            piece for piece, _ in self._rules.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _encode_piece(self, piece: bytes) -> bytes:
        *leading_bytes, last_byte = piece
        symbols = [*map(self._inner.__getitem__, leading_bytes), self._final[last_byte]]
        return _pack_token_ids(self._merges.apply(symbols))


class _BoundedCache(dict):
    """A memoization cache that stores only short keys and is cleared when full."""

    def __init__(self, compute: Callable, size: int):
        self._compute, self._size = compute, size

    def __missing__(self, key: bytes) -> bytes:
        value = self._compute(key)
        if len(key) <= _MEMO_KEY_LENGTH:
            if len(self) >= self._size:
                self.clear()
            self[key] = value
        return value


def _words(text: bytes) -> list[bytes]:
    """Split at guaranteed pre-token boundaries, so most variants of a word share a cache entry.

    Lowercasing ASCII before NFC normalization is safe unless the text contains combining accents,
    whose UTF-8 lead byte is 0xCC or 0xCD.
    """
    if 0xCC not in text and 0xCD not in text:
        text = text.lower()
    return _PUNCTUATION_AFTER_LETTER.sub(rb" \g<0>", text).split()


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its own character if visible, else to the next unused one from U+0100."""
    fallback_chars = map(chr, count(256))
    return [
        c if c.isprintable() and c != " " else next(fallback_chars)
        for c in map(chr, range(256))
    ]


def _is_word_level(spec: dict) -> bool:
    model = spec["model"]
    steps = [
        *(spec["normalizer"] or {}).get("normalizers", []),
        *(spec["pre_tokenizer"] or {}).get("pretokenizers", []),
    ]
    unsupported_options = "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
    unsupported_flags = "single_word lstrip rstrip normalized".split()
    return (
        (model["type"], spec["decoder"], len(steps))
        == ("BPE", None, len(_EXPECTED_STEPS))
        and all(
            step | expected == step for step, expected in zip(steps, _EXPECTED_STEPS)
        )
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
        and regex.findall(steps[-2]["pattern"]["Regex"], "a \t\nbc,. 1")
        == ["a", "bc", ",.", "1"]
    )
