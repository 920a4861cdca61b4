"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022).

A suffix array of the whole corpus does not fit on one machine. Instead, candidate excerpts are
partitioned into small shards so that equal substrings are always co-located, and a separate suffix
array is built for each shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipanchor.llm import arrays
from ipanchor.llm.arrays import Bytes
from ipanchor.llm.excerpts import (
    PACK_BYTES,
    SPANS_TYPE,
    PackedCorpus,
    WindowConfig,
    deduplicate_excerpts,
)
from ipanchor.llm.frames import materialize_and_clean_shuffle, unnest_row
from ipanchor.llm.suffix_sort import END_SENTINEL, build_suffix_arrays
from ipanchor.operators.joins import lookup
from ipanchor.operators.snapshots import snapshot

MIN_BYTES = 50
SHARD_BYTES = 96 * 1024

_TILE_BYTES, _FINE_TILE_BYTES = 512, 64
# Approximate factor by which anchors per pack increase when whole windows are used as anchors.
_FINE_DENSITY = 10
_SORT_BYTES = 512 * 1024


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_bytes: int = SHARD_BYTES,
    pack_bytes: int = PACK_BYTES,
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Returns every input row with ``n_bytes``, the maximal ``removed`` spans (zero-based UTF-8 byte
    offsets, end exclusive), and the remaining bytes as ``kept``. ``kept`` is binary because a span
    may split a character. Substrings are matched on the original input and never cross documents.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from comparison. ``shard_bytes`` and ``pack_bytes`` affect
    performance only, never the result.
    """
    windows = WindowConfig(
        Bytes, min_bytes, anchor=-(-3 * min_bytes // 5), tile=_TILE_BYTES
    )
    deduplicated = _remove_duplicate_spans(docs, windows, shard_bytes, pack_bytes)
    return unnest_row(deduplicated, n_bytes="n_units", removed="removed", kept="kept")


def _remove_duplicate_spans(
    docs: DataFrame, windows: WindowConfig, shard_bytes: int, pack_bytes: int
) -> DataFrame:
    """Remove duplicate spans, sharding the distinct excerpts by their ``home`` key.

    Many near-duplicates or a frequent anchor can skew a shard. Excerpts in oversized shards are
    reprocessed as a separate corpus, with the whole window as the anchor. A second-pass shard can
    only hold short runs of windows from one short tile, so its size is bounded for any corpus.
    """
    corpus = PackedCorpus(docs, windows, pack_bytes)
    excerpts = corpus.excerpts()
    distinct = materialize_and_clean_shuffle(deduplicate_excerpts(excerpts))
    fine_windows = WindowConfig(
        Bytes, windows.length, anchor=windows.length, tile=_FINE_TILE_BYTES
    )
    shard_sizes = distinct.groupBy("home").agg(
        F.sum(F.octet_length("text")).alias("bytes")
    )
    oversized = shard_sizes.filter(F.col("bytes") > shard_bytes).select("home")
    if windows == fine_windows or not (hot_keys := snapshot(oversized)).count:
        return corpus.without_repeats(
            excerpts, _find_duplicates_in_shards(distinct, windows.length)
        )

    skewed, regular = (
        lookup(distinct, hot_keys, ["home"], how) for how in ("left_semi", "left_anti")
    )
    deduplicated = _remove_duplicate_spans(
        skewed, fine_windows, shard_bytes, pack_bytes // _FINE_DENSITY
    )
    skewed_spans = materialize_and_clean_shuffle(
        deduplicated.select("row.digest", "row.doc_id", "removed")
    )
    return corpus.without_repeats(
        excerpts,
        skewed_spans.union(_find_duplicates_in_shards(regular, windows.length)),
    )


def _find_duplicates_in_shards(excerpts: DataFrame, length: int) -> DataFrame:
    sorted_excerpts = excerpts.repartition("home").sortWithinPartitions("home")
    schema = f"digest binary, doc_id long, removed {SPANS_TYPE}"
    return sorted_excerpts.mapInArrow(
        partial(_find_duplicates_in_batches, length), schema
    )


def _find_duplicates_in_batches(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shards in _rebatch_by_shard(batches):
        # After excerpt deduplication, many shards hold a single document and need no comparison.
        shard_starts, sizes = arrays.find_runs(shards["home"].to_numpy())
        ids = shards["doc_id"].to_numpy()
        is_multi_doc = np.repeat(
            np.minimum.reduceat(ids, shard_starts)
            < np.maximum.reduceat(ids, shard_starts),
            sizes,
        )
        single_doc = shards.filter(~is_multi_doc)
        multi_doc = shards.filter(is_multi_doc)
        spans = _find_duplicate_spans(multi_doc, length)
        for rows, removed in (
            (multi_doc, spans),
            (single_doc, pa.nulls(len(single_doc), spans.type)),
        ):
            yield rows.select(["digest", "doc_id"]).append_column("removed", removed)


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``home`` into similarly sized batches without splitting a shard."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        shard_starts, _ = arrays.find_runs(buffer["home"].to_numpy())
        bounds = shard_starts[
            arrays.find_runs(
                Bytes(buffer["text"]).offsets[shard_starts] // _SORT_BYTES
            )[0]
        ]
        for start, stop in zip(bounds, bounds[1:]):
            yield buffer[start:stop]
        buffer = buffer[bounds[-1] :]
    if buffer is not None:
        yield buffer


def _find_duplicate_spans(shards: pa.RecordBatch, length: int) -> pa.Array:
    """Return the spans of each excerpt that also occur in an excerpt with a smaller id.

    Suffixes that share their first ``length`` bytes form a contiguous run in the suffix array. All
    suffixes in a run are duplicates, except those from the document with the run's smallest id.
    """
    texts = Bytes(shards["text"])
    indices = np.arange(len(shards) + 1)
    symbols = np.insert(texts.data + np.uint16(1), texts.offsets[1:], END_SENTINEL)
    text_starts = texts.offsets + indices
    shard_starts, _ = arrays.find_runs(shards["home"].to_numpy())
    suffixes = build_suffix_arrays(
        symbols, text_starts[np.append(shard_starts, len(shards))]
    )

    text_idx = np.repeat(indices[:-1], np.diff(text_starts))[suffixes]
    has_full_window = suffixes + length < text_starts[text_idx + 1]
    text_idx, positions = (
        text_idx[has_full_window],
        (suffixes - text_idx)[has_full_window],
    )
    chunks = arrays.uint64_windows(texts.data)
    width = min(length, 8)
    offsets = {*range(0, length - width, 8), length - width}
    run_starts, sizes = arrays.find_runs(
        *(chunks[positions + offset] << 8 * (8 - width) for offset in offsets)
    )
    ids = shards["doc_id"].to_numpy()[text_idx]
    is_duplicate = np.zeros(len(texts.data), bool)
    is_duplicate[positions] = ids > np.repeat(
        np.minimum.reduceat(ids, run_starts), sizes
    )
    positions = np.flatnonzero(is_duplicate)
    return arrays.span_lists(
        texts,
        *arrays.merge_spans(texts.text_of(positions), positions, positions + length),
    )
