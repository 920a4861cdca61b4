"""Detect verbatim and paraphrased benchmark contamination in a corpus.

Every document passage is embedded in a latent semantic space and compared with the benchmark
passages by cosine similarity. Each candidate is then verified by word overlap. Long verbatim
matches are also looked up by n-gram hash, so they are found regardless of cosine similarity.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ipanchor.llm import arrays
from ipanchor.llm.arrays import Terms
from ipanchor.llm.frames import annotate, sanitize_text, broadcast_model, unnest_row
from ipanchor.llm.latent import LatentSpace, fit_latent_space
from ipanchor.operators.joins import lookup
from ipanchor.operators.snapshots import checkpoint
from ipanchor.sources.tables import union_all

_LEAKS_TYPE = (
    "array<struct<item_id: long, overlap: double, has_answer: boolean, cosine: double>>"
)
# Tile size for the cosine similarity matrix: document passages by benchmark passages.
_TILE_ROWS, _TILE_COLUMNS = 512, 1024
# At most one in this many non-matching n-grams passes the prefilter and reaches the binary search.
_PREFILTER_SLOTS = 16


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for flagging a span of text as a leaked benchmark item.

    *Overlap* is the fraction of the item's words that appear in the span in the same order. A
    paraphrased item has lower overlap and is flagged only if its answer is also present. A long
    item can match partially: ``part_words`` consecutive words reaching ``min_overlap`` is enough.

    A verbatim match is sufficient on its own if it has at least ``quote_words`` words and covers
    either ``quote_share`` of the item or half of ``part_words``.
    """

    min_cosine: float = 0.45
    min_overlap: float = 0.8
    min_overlap_with_answer: float = 0.6
    part_words: int = 50
    # An item with no answer is a completion task, so its last words serve as the answer.
    closing_words: int = 4
    # Shorter items match by chance, so they require an exact match followed by an explicit answer.
    min_item_words: int = 8
    # The benchmark is broadcast in blocks of this size, with one corpus scan per block.
    block_bytes: int = 4 * 1024**2
    quote_words: int = 13
    quote_share: float = 0.25
    # Closing words get paraphrased with their item, so matching this fraction in order is enough.
    min_closing_overlap: float = 0.5


class Leak(NamedTuple):
    """The best match for a benchmark item within a document."""

    item_id: int | None
    overlap: float
    has_answer: bool
    cosine: float


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: LeakThresholds = LeakThresholds(),
    space: LatentSpace | None = None,
    answer_column: str | None = None,
) -> DataFrame:
    """Add a ``leaks`` array of benchmark matches, sorted by item id, and a ``contaminated`` flag.

    ``benchmark`` has columns ``(item_id, text)``. Matching ignores case and punctuation. ``space``
    is fitted on ``docs`` unless provided. Null and empty texts are never flagged, and an empty
    benchmark flags nothing. Each document is searched in full and independently, so document ids
    and duplicates do not matter. Duplicate items count once, and null item ids are reported as
    null. Short items without an answer are inconclusive; they are skipped and their count logged.
    """
    space = space or fit_latent_space(docs)
    answer = sanitize_text(answer_column) if answer_column else F.lit("")
    items_df = benchmark.select(
        "item_id", sanitize_text().alias("text"), answer.alias("answer")
    )
    blocks = _iter_item_blocks(items_df.distinct(), rules.block_bytes)
    indexes = (ItemIndex(block, space, rules) for block in blocks)
    first_index = next(indexes, None)
    leaks_df = _join_leaks_by_digest(docs, indexes)
    if first_index:
        searched_df = _search_index(
            leaks_df.withColumn("text", F.col("row.text")), first_index
        )
        leaks_df = searched_df.select("row", F.concat("leaks", "found").alias("leaks"))
    return unnest_row(
        leaks_df, leaks=F.sort_array("leaks"), contaminated=F.size("leaks") > 0
    )


def lcs_length(item: Sequence[int], words: Iterable[int]) -> int:
    """Return the length of the longest common subsequence, using a bit-parallel algorithm that
    stores a DP table row in one integer (Crochemore et al., 2001)."""
    match_masks = dict.fromkeys(item, 0)
    for pos, word in enumerate(item):
        match_masks[word] |= 1 << pos
    row = full_mask = (1 << len(item)) - 1
    for word in words:
        matched = row & match_masks.get(word, 0)
        row = (row + matched | row - matched) & full_mask
    return len(item) - row.bit_count()


class ItemIndex:
    """A search index over a block of benchmark items and their passage embeddings."""

    def __init__(self, items: Sequence[Row], space: LatentSpace, rules: LeakThresholds):
        self._space = space
        self._rules = rules
        self._ids = [item.item_id for item in items]
        terms, answers = (
            Terms(pa.array(item[c] for item in items)) for c in ("text", "answer")
        )
        self._words = _word_lists(terms)
        self._slack = 2 * space.settings.block_words
        self._answers = [
            answer or words[-rules.closing_words :]
            for answer, words in zip(_word_lists(answers), self._words)
        ]
        step = space.settings.block_words
        lengths = np.diff(terms.bounds)
        last_start = np.maximum(lengths - 2 * step, 0)
        counts = np.where(
            lengths >= max(1, rules.min_item_words), 1 - (-last_start // step), 0
        )
        self._item = np.repeat(np.arange(len(items)), counts)
        offsets = arrays.concat_ranges(np.zeros_like(counts), counts) * step
        self._offset = np.minimum(offsets, last_start[self._item])
        starts = terms.bounds[self._item] + self._offset
        stops = terms.bounds[self._item + 1]
        self._vectors = space.embed(terms.values(), starts, stops)
        # Lower the threshold for items shorter than a passage, which can only match part of one.
        coverage = np.minimum(1, lengths[self._item] / (2 * step))
        self._min_cosine = (rules.min_cosine * np.sqrt(coverage)).astype(np.float32)

        is_short = counts == 0
        has_answer = (lengths > 0) & (np.diff(answers.bounds) > 0)
        self._short: dict[int, dict[int, list[int]]] = {}
        for item in np.flatnonzero(is_short & has_answer).tolist():
            words = np.array(self._words[item], np.uint64)
            ngram = arrays.ngram_hashes(words, len(words)).item()
            self._short.setdefault(len(words), {}).setdefault(ngram, []).append(item)
        if n_skipped := np.count_nonzero(is_short & ~has_answer):
            logging.getLogger(__name__).warning(
                "%d items are too short to prove a leak", n_skipped
            )
        self._is_answered = has_answer
        self._quotes = _ExactMatchIndex(terms, rules)

    def search(self, texts: pa.Array) -> list[list[Leak]]:
        """Return the leaks found in each text."""
        terms = Terms(texts)
        hashes = terms.values()
        words = np.split(hashes, terms.bounds[1:-1])
        matches = [{} for _ in texts]
        for text_idx, item, start, offset, cosine in self._candidates(terms, hashes):
            best = matches[text_idx].get(item)
            if best and best.overlap == 1 and best.has_answer:
                matches[text_idx][item] = best._replace(
                    cosine=max(best.cosine, _round_cosine(cosine))
                )
            elif leak := self._verify(
                item, words[text_idx], start - offset, offset, cosine
            ):
                matches[text_idx][item] = max(leak, best or leak)
        for text_idx, item, item_start in self._quotes.search(terms, hashes):
            best = matches[text_idx].get(item)
            if not (best and best.overlap == 1 and best.has_answer):
                leak = self._evidence(
                    item, self._stretch(item, words[text_idx], item_start), 1.0
                )
                if not best or (leak.overlap, leak.has_answer) > (
                    best.overlap,
                    best.has_answer,
                ):
                    matches[text_idx][item] = leak
        for text_idx, item, end in self._short_quotes(terms, hashes):
            answer = self._answers[item]
            if _contains_sequence(
                _slice_words(words[text_idx], end, end + self._slack + len(answer)),
                answer,
            ):
                matches[text_idx][item] = Leak(self._ids[item], 1.0, True, 1.0)
        return [list(leaks.values()) for leaks in matches]

    def _candidates(self, terms: Terms, hashes: np.ndarray) -> Iterator[tuple]:
        """Yield (text index, item index, text offset, item offset, cosine) for similar passages."""
        starts, vectors = self._space.passages(terms, hashes)
        text_idx = terms.text_of(starts)
        starts = starts - terms.bounds[text_idx]
        for col_start in range(0, len(self._item), _TILE_COLUMNS):
            tile = slice(col_start, col_start + _TILE_COLUMNS)
            for row_start in range(0, len(starts), _TILE_ROWS):
                cosines = (
                    vectors[row_start : row_start + _TILE_ROWS] @ self._vectors[tile].T
                )
                hits = np.flatnonzero(cosines >= self._min_cosine[tile])
                row, column = np.divmod(hits, cosines.shape[1])
                passage = row_start + row
                query = col_start + column
                pairs = (
                    text_idx[passage],
                    self._item[query],
                    starts[passage],
                    self._offset[query],
                )
                yield from zip(*(arr.tolist() for arr in (*pairs, cosines.flat[hits])))

    def _short_quotes(
        self, terms: Terms, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, end offset in text) for each match of a short item."""
        for length, items_by_hash in self._short.items():
            ngrams = arrays.ngram_hashes(hashes, length)
            starts = np.flatnonzero(
                np.isin(ngrams, np.fromiter(items_by_hash, np.uint64))
            )
            for start, text_idx in zip(starts, terms.text_of(starts)):
                for item in items_by_hash[ngrams[start].item()]:
                    yield text_idx, item, start + length - terms.bounds[text_idx]

    def _verify(
        self, item: int, text: np.ndarray, item_start: int, offset: int, cosine: float
    ) -> Leak | None:
        """Verify a candidate at ``item_start``: the full item, then its part from ``offset``."""
        words = self._words[item]
        rules = self._rules
        context = self._stretch(item, text, item_start)
        min_threshold = min(rules.min_overlap, rules.min_overlap_with_answer)
        n_shared = sum(map(set(context).__contains__, words))
        if (
            n_shared / len(words) < min_threshold
            and n_shared / rules.part_words < rules.min_overlap
        ):
            return None
        leak = self._evidence(item, context, cosine)
        if leak.overlap >= (min_threshold if leak.has_answer else rules.min_overlap):
            return leak
        part_offset = max(0, min(offset, len(words) - rules.part_words))
        part = words[part_offset : part_offset + rules.part_words]
        start = item_start + part_offset
        part_context = _slice_words(
            text, start - self._slack, start + len(part) + self._slack
        )
        return (
            leak
            if lcs_length(part, part_context) / len(part) >= rules.min_overlap
            else None
        )

    def _stretch(self, item: int, text: np.ndarray, item_start: int) -> list[int]:
        """Return the words an item at ``item_start`` and its answer would span, plus a margin."""
        words = self._words[item]
        answer = self._answers[item]
        margin = self._slack + len(words) // 4
        return _slice_words(
            text, item_start - margin, item_start + len(words) + len(answer) + margin
        )

    def _evidence(self, item: int, context: list[int], cosine: float) -> Leak:
        """Score an item's overlap with ``context`` and check whether its answer is present."""
        words = self._words[item]
        answer = self._answers[item]
        n_matched = lcs_length(words, context)
        has_answer = _contains_sequence(context, answer)
        if not has_answer and not self._is_answered[item]:
            # Count only closing words that extend the match, not those that merely occur nearby.
            n_closing = n_matched - lcs_length(words[: -len(answer)], context)
            has_answer = n_closing / len(answer) >= self._rules.min_closing_overlap
        return Leak(
            self._ids[item], n_matched / len(words), has_answer, _round_cosine(cosine)
        )


class _ExactMatchIndex:
    """An index of item spans long enough to be verbatim leaks, sorted by leading n-gram hash."""

    def __init__(self, items: Terms, rules: LeakThresholds):
        self._words = items.values()
        self._bounds = items.bounds
        self._width = rules.quote_words
        lengths = np.diff(items.bounds)
        min_len = np.ceil(np.minimum(rules.quote_share * lengths, rules.part_words / 2))
        self._needed = np.maximum(
            min_len, max(rules.quote_words, rules.min_item_words)
        ).astype(int)
        starts = arrays.concat_ranges(
            items.bounds[:-1], np.maximum(lengths - self._needed + 1, 0)
        )
        ngrams = arrays.ngram_hashes(self._words, self._width)[starts]
        order = np.argsort(ngrams)
        self._grams = ngrams[order]
        self._starts = starts[order]
        self._item = items.text_of(self._starts)
        bits = (_PREFILTER_SLOTS * (len(ngrams) + 1)).bit_length()
        self._sieve = np.zeros(2**bits, bool)
        self._shift = 64 - bits
        self._sieve[ngrams >> self._shift] = True

    def search(self, terms: Terms, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """Return (text index, item index, implied item start in the text) for each exact match."""
        ngrams = arrays.ngram_hashes(hashes, self._width)
        starts = np.flatnonzero(self._sieve[(ngrams >> self._shift).view(np.int64)])
        low, high = (
            self._grams.searchsorted(ngrams[starts], side) for side in ("left", "right")
        )
        starts, low, high = (arr[low < high] for arr in (starts, low, high))
        hits = (starts, terms.text_of(starts), low, high)
        matches = set()
        for start, text_idx, first, stop in zip(*(arr.tolist() for arr in hits)):
            suffix = hashes[start : terms.bounds[text_idx + 1]]
            offset = start - terms.bounds[text_idx]
            for item, pos in zip(
                self._item[first:stop].tolist(), self._starts[first:stop].tolist()
            ):
                match = (text_idx, item, int(offset - pos + self._bounds[item]))
                size = self._needed[item]
                if match not in matches and np.array_equal(
                    suffix[:size], self._words[pos : pos + size]
                ):
                    matches.add(match)
        return matches


def _search_index(df: DataFrame, index: ItemIndex) -> DataFrame:
    index_bc = broadcast_model(df.sparkSession, index)
    return annotate(
        df, lambda chunk: [index_bc.value.search(chunk)], f"found {_LEAKS_TYPE}"
    )


def _join_leaks_by_digest(docs: DataFrame, indexes: Iterable[ItemIndex]) -> DataFrame:
    """Return each document as a ``row`` struct with its ``leaks`` from all ``indexes``.

    Each scan checkpoints only its matches, keyed by text digest, so the corpus is never rewritten
    and a task holds only one index at a time.
    """
    digest = F.sha2(sanitize_text(), 256).alias("digest")
    empty_leaks = F.array().cast(_LEAKS_TYPE)
    match_dfs = []
    for index in indexes:
        matched_df = _search_index(docs.select("text"), index).filter(
            F.size("found") > 0
        )
        match_dfs.append(
            checkpoint(matched_df.groupBy(digest).agg(F.max("found").alias("found")))
        )
    keyed_df = docs.select(F.struct("*").alias("row"), digest)
    if not match_dfs:
        return keyed_df.select("row", empty_leaks.alias("leaks"))
    leaks_df = (
        union_all(match_dfs)
        .groupBy("digest")
        .agg(F.expr("flatten(collect_list(found)) AS leaks"))
    )
    joined_df = lookup(keyed_df, leaks_df, ["digest"], "left")
    return joined_df.select("row", F.coalesce("leaks", empty_leaks).alias("leaks"))


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Hash-partition the items and collect one block of about ``block_bytes`` at a time."""
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("text", "answer")) + 8)).first()[0] or 0
    )
    n_blocks = -(-total_bytes // block_bytes)
    for i in range(n_blocks):
        if block := items.filter(
            F.pmod(F.xxhash64(*items.columns), n_blocks) == i
        ).collect():
            yield block


def _slice_words(words: np.ndarray, start: int, stop: int) -> list[int]:
    return words[max(start, 0) : max(stop, 0)].tolist()


def _contains_sequence(words: list[int], sequence: list[int]) -> bool:
    return any(words[i : i + len(sequence)] == sequence for i in range(len(words)))


def _round_cosine(cosine: float) -> float:
    return round(min(cosine, 1.0), 2)


def _word_lists(terms: Terms) -> list[list[int]]:
    return [words.tolist() for words in np.split(terms.values(), terms.bounds[1:-1])]
