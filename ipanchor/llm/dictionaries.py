"""Train a pair of Zstandard dictionaries that differ only in words that indicate toxicity.

Toxic text consists mostly of ordinary words. Zstandard's built-in trainer selects frequent
substrings, so its dictionaries for the two classes differ mostly by chance, and that noise masks
the few discriminative words. This module selects content by contrasting the classes instead:

- The toxic dictionary contains the words that are far more frequent in toxic texts.
- The ordinary dictionary contains the ordinary words that share substrings with those. The toxic
  dictionary includes them too, so a benign lookalike compresses equally well with both.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from itertools import chain, compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from ipanchor.llm.arrays import Words, ngram_hashes

# Zstandard skips entropy coding below 64 literal bytes, so size differences come only from matches.
WINDOW_BYTES, _OVERLAP = 60, 12
_MIN_MATCH = 5
# Without compressible padding, a window would be stored raw and a single match would go undetected.
_PADDING = bytes(24)
_FILLER = b"\x01"

_STEM_BYTES = (4, 5, 6, 7, 8, 24)
_MIN_TEXTS, _STEM_ODDS, _WORD_ODDS = 3, 10, 4
_TOXIC_WORDS, _ORDINARY_WORDS = 2000, 40_000


class Dictionaries(NamedTuple):
    """The raw content of the two dictionaries."""

    toxic: bytes
    ordinary: bytes

    def gains(self, texts: Iterable[bytes]) -> list[np.ndarray]:
        """Return the bytes saved per text window by the toxic dictionary over the ordinary one."""
        toxic, ordinary = map(_build_compressor, self)
        results = []
        for text in texts:
            starts = range(0, max(1, len(text) - _OVERLAP), WINDOW_BYTES - _OVERLAP)
            windows = (
                text[start : start + WINDOW_BYTES] + _PADDING for start in starts
            )
            bytes_saved = (
                len(ordinary.compress(w)) - len(toxic.compress(w)) for w in windows
            )
            results.append(np.fromiter(bytes_saved, np.int8, len(starts)))
        return results


def train_dictionaries(texts: pa.Array, is_toxic: np.ndarray) -> Dictionaries:
    """Train on lowercase, space-delimited texts. A single class yields identical dictionaries."""
    vocabularies = _deduplicate_words(texts)
    toxic, ordinary = (
        list(compress(vocabularies, mask)) for mask in (is_toxic, ~is_toxic)
    )
    toxic_counts, ordinary_counts = (
        Counter(_iter_words(vocabs)) for vocabs in (toxic, ordinary)
    )
    stems = _find_toxic_stems(toxic, toxic_counts, ordinary_counts)
    max_ordinary_ratio = (
        ordinary_counts.total() / max(1, toxic_counts.total()) / _WORD_ODDS
    )
    toxic_words = [
        word
        for word, count in toxic_counts.most_common()
        if _extract_stems(word) & stems
        and ordinary_counts[word] <= count * max_ordinary_ratio
    ][:_TOXIC_WORDS]

    uncovered = set().union(*map(_matchable_strings, toxic_words))
    lookalikes = []
    for word, _ in ordinary_counts.most_common(_ORDINARY_WORDS):
        if (shared := _matchable_strings(word) & uncovered) and not _extract_stems(
            word
        ) & stems:
            lookalikes.append(word)
            uncovered -= shared
    # Pad so that shared words have the same match offsets, and encoding cost, in both dictionaries.
    common = _FILLER * 8 + _build_dictionary_content(lookalikes)
    toxic_only = _build_dictionary_content(toxic_words)
    return Dictionaries(
        common + toxic_only + _FILLER * 8, common + _FILLER * (len(toxic_only) + 8)
    )


def _deduplicate_words(texts: pa.Array) -> list[bytes]:
    """Return each text's distinct words, skipping any already seen between the same two neighbors.

    Duplicates, near-duplicates and boilerplate count once, so they cannot inflate toxic counts.
    """
    words = Words(texts)
    is_first = np.zeros(len(words.starts), bool)
    is_first[
        np.unique(ngram_hashes(np.pad(words.values(), 1), 3), return_index=True)[1]
    ] = True
    vocabularies = []
    for text, (start, stop) in zip(texts, pairwise(words.bounds)):
        new_words = compress(text.as_py().split(), is_first[start:stop].tolist())
        vocabularies.append(
            b" ".join(dict.fromkeys(word[: _STEM_BYTES[-1]] for word in new_words))
        )
    return vocabularies


def _iter_words(vocabularies: list[bytes]) -> Iterable[bytes]:
    return chain.from_iterable(map(bytes.split, vocabularies))


def _find_toxic_stems(
    toxic: list[bytes], toxic_counts: Counter, ordinary_counts: Counter
) -> set[bytes]:
    """Return word prefixes that are much more frequent in toxic texts than chance would explain.

    Each word form of a stem in a text counts separately, so a few texts can be enough to learn it.
    """
    doc_freq = Counter(stem for words in toxic for stem in _extract_stems(words))
    candidates = {stem for stem, count in doc_freq.items() if count >= _MIN_TEXTS}
    sizes = (toxic_counts.total(), ordinary_counts.total())
    stem_counts = {stem: [0, 0] for stem in candidates}
    for class_idx, word_counts in enumerate((toxic_counts, ordinary_counts)):
        for word, count in word_counts.items():
            for stem in _extract_stems(word) & candidates:
                stem_counts[stem][class_idx] += count

    def is_discriminative(counts: list[int]) -> bool:
        pooled_rate = sum(counts) / sum(sizes)
        log_likelihood_ratio = sum(
            n * math.log(n / size / pooled_rate) for n, size in zip(counts, sizes) if n
        )
        has_high_odds = counts[0] * sizes[1] > _STEM_ODDS * counts[1] * sizes[0]
        return has_high_odds and log_likelihood_ratio >= math.log(len(candidates) / 2)

    return {stem for stem, counts in stem_counts.items() if is_discriminative(counts)}


def _extract_stems(words: bytes) -> set[bytes]:
    terminated_words = [
        word + b" " for word in words.split() if len(word) >= _STEM_BYTES[0] - 1
    ]
    return {word[:length] for word in terminated_words for length in _STEM_BYTES}


def _matchable_strings(word: bytes) -> set[bytes]:
    """Return the substrings of the space-padded word that are long enough for a Zstandard match."""
    padded = b" %s " % word
    ends = range(_MIN_MATCH, len(padded) + 1)
    return {padded[start:end] for end in ends for start in range(end - _MIN_MATCH + 1)}


def _build_dictionary_content(words: list[bytes]) -> bytes:
    """Concatenate words with the most frequent last, where back-references are cheapest."""
    return b"".join(b" %s \n" % word for word in reversed(words))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=_MIN_MATCH,
        search_log=5,
        hash_log=14,
        chain_log=14,
        window_log=20,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
