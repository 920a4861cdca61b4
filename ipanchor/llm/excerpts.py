"""Find candidate duplicate excerpts in a corpus and remove the confirmed duplicates.

Most text is unique, and exact substring matching is too expensive to run on all of it. Each text
window has an *anchor* (a minimizer): the minimum hash of the shorter n-grams inside it. Identical
windows share an anchor, so a window whose anchor appears in no other document cannot be a
duplicate and is filtered out. The remaining windows form *excerpts*. Anchors only select
candidates: a hash collision adds work but never causes a false match.

Documents are stored once, in compressed *packs* of a few megabytes. Results are joined back to
each text by pack and position, so ids may be null or duplicated and there are no hot keys to skew
the join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ipanchor.llm import arrays
from ipanchor.llm.arrays import Bytes
from ipanchor.llm.frames import limit_arrow_batch_size, materialize_and_clean_shuffle
from ipanchor.operators.joins import lookup
from ipanchor.operators.snapshots import checkpoint

SPANS_TYPE = "array<struct<start: long, end: long>>"
PACK_BYTES = 2 * 1024**2

_EXCERPT_SCHEMA = "doc_id long, text binary, digest binary, home long, pack long, start long, end long"
_PACK_ROWS = 20_000
_ANCHORS_PER_BUCKET = 500_000
_WINDOWS_PER_STEP = 2**15
_TILE_BITS = 16
# Anchors are shuffled as records packed into binary values, which is far cheaper than a row each.
# An anchor's bucket is derived from the high 32 bits of its hash, and its tag is the low 32 bits.
_POSTING_DTYPE = np.dtype([("tag", "<u4"), ("tile", "<u2")])
_ANCHOR_MATCH_DTYPE = np.dtype([("tag", "<u4"), ("home", "<i8")])


@dataclass(frozen=True)
class WindowConfig:
    """Sliding window settings: ``length`` ``units``, anchored by an n-gram of ``anchor`` units.

    If ``tile`` is set, an excerpt has at most that many windows and a single *home*: the tile where
    its anchors first occur. Identical windows then share a home, and a duplicated passage has few
    homes, so it is split into only a few long excerpts.
    """

    units: type[Bytes]
    length: int
    anchor: int
    tile: int | None = None

    def __post_init__(self):
        if not 1 <= self.anchor <= self.length:
            raise ValueError(
                "a window must hold its anchor, and an anchor at least one unit"
            )


class PackedCorpus:
    """Documents with ``doc_id`` and a string or binary ``text``, stored in compressed packs."""

    def __init__(
        self, docs: DataFrame, windows: WindowConfig, pack_bytes: int = PACK_BYTES
    ):
        rows = limit_arrow_batch_size(docs.select(F.struct("*").alias("row")))
        observation = Observation()
        packs_df = rows.mapInArrow(
            partial(_serialize_packs, pack_bytes), "rows binary, bytes long"
        )
        observed_df = packs_df.observe(observation, F.sum("bytes").alias("bytes"))
        self._packs = checkpoint(
            observed_df.selectExpr("monotonically_increasing_id() pack", "rows")
        )
        self._windows = windows
        self._row = rows.schema[0]
        self._bytes = observation.get["bytes"] or 0

    def excerpts(self) -> DataFrame:
        """Materialize excerpts covering every window that occurs in at least two documents.

        Columns: ``doc_id``, ``text``, ``digest``, ``home``, and the excerpt's location as ``pack``,
        ``start`` and ``end``. Documents with a null id produce no excerpts.
        """
        windows = self._windows
        estimated_anchors = 2 * self._bytes // (windows.length - windows.anchor + 2)
        buckets = 1 + estimated_anchors // _ANCHORS_PER_BUCKET
        schema = "bucket long, pack long, records binary"
        matches_df = (
            self._packs.mapInArrow(
                partial(_emit_anchor_postings, windows, buckets), schema
            )
            .repartition("bucket")
            .sortWithinPartitions("bucket", "pack")
            .mapInArrow(_find_shared_anchors, schema)
        )
        cogrouped = self._packs.groupBy("pack").cogroup(matches_df.groupBy("pack"))
        return materialize_and_clean_shuffle(
            cogrouped.applyInArrow(
                lambda pack, matches: _extract_excerpts(
                    windows, buckets, pack, matches
                ),
                _EXCERPT_SCHEMA,
            )
        )

    def without_repeats(
        self, excerpts: DataFrame, dedup_results: DataFrame
    ) -> DataFrame:
        """Return each document as ``row``, with ``n_units``, ``removed`` spans and ``kept`` bytes.

        ``dedup_results`` has one row per excerpt from ``deduplicate_excerpts``, with its
        ``digest``, its first ``doc_id``, and its spans ``removed`` from that document. The whole
        excerpt is removed from any later document that contains it.
        """
        joined_df = lookup(
            excerpts.select("digest", "doc_id", "pack", "start", "end"),
            dedup_results.selectExpr("digest", "doc_id AS first_id", "removed"),
            ["digest"],
        )
        shifted_spans = "transform(removed, s -> struct(start + s.start AS start, start + s.end AS end))"
        spans_df = joined_df.selectExpr(
            "pack",
            f"inline(IF(doc_id > first_id, array(struct(start, end)), {shifted_spans}))",
        )
        added_fields = StructType.fromDDL(
            f"n_units long, removed {SPANS_TYPE}, kept binary"
        )
        unit_type = self._windows.units
        return (
            self._packs.groupBy("pack")
            .cogroup(spans_df.groupBy("pack"))
            .applyInArrow(
                lambda pack, spans: _remove_spans(unit_type, pack, spans),
                StructType([self._row, *added_fields]),
            )
        )


def deduplicate_excerpts(excerpts: DataFrame) -> DataFrame:
    """Keep each ``text`` once with its lowest ``doc_id``, so duplicates are not processed again."""
    return excerpts.groupBy("digest", "home", "text").agg(
        F.min("doc_id").alias("doc_id")
    )


def digest(text: bytes) -> bytes:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join key."""
    return hashlib.sha256(text).digest()[:16]


def _serialize_packs(
    pack_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        texts = batch["row"].field("text")
        for row_slice in arrays.iter_batch_slices(texts, pack_bytes, _PACK_ROWS):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[row_slice])
            n_bytes = len(Bytes(texts[row_slice]).data)
            yield pa.record_batch(
                {"rows": [sink.getvalue().to_pybytes()], "bytes": [n_bytes]}
            )


def _deserialize_pack(rows: pa.Scalar) -> pa.StructArray:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(rows.as_buffer(), options=options).read_next_batch()[
        "row"
    ]


def _anchor_runs(
    windows: WindowConfig, buckets: int, rows: pa.StructArray, units: Bytes
) -> tuple[np.ndarray, ...]:
    """Return (bucket/tag key, text index, first start, last start) per same-anchor window run."""
    values, bounds = units.values(), units.bounds
    is_edge = np.zeros(len(values) + 1, bool)
    is_edge[bounds] = is_edge[
        np.maximum(bounds[1:] - windows.length + 1, bounds[:-1])
    ] = True
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, len(values) - windows.length + 1, _WINDOWS_PER_STEP):
        chunk = values[offset : offset + _WINDOWS_PER_STEP + windows.length - 1]
        ngrams = arrays.ngram_hashes(chunk, windows.anchor)
        minima = arrays.sliding_min(ngrams, windows.length - windows.anchor + 1)
        is_edge[offset : offset + len(minima)] |= np.append(
            True, minima[1:] != minima[:-1]
        )
        anchors.append(minima[is_edge[offset : offset + len(minima)]])

    hashes = arrays.mix64(np.concatenate(anchors))
    edges = np.flatnonzero(is_edge)
    first = edges[: len(hashes)]
    last = edges[1 : len(hashes) + 1] - 1
    keys = ((hashes >> 32) % buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64)
    text_idx = units.text_of(first)
    has_id = rows.field("doc_id").is_valid().to_numpy(zero_copy_only=False)
    is_valid = has_id[text_idx] & (first + windows.length <= bounds[text_idx + 1])
    return keys[is_valid], text_idx[is_valid], first[is_valid], last[is_valid]


def _emit_anchor_postings(
    windows: WindowConfig, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a pack's postings by bucket: one per anchor, or two if several of its texts share it."""
    for batch in batches:
        for pack, rows in zip(batch["pack"], map(_deserialize_pack, batch["rows"])):
            units = windows.units(rows.field("text"))
            keys, text_idx, start, _ = _anchor_runs(windows, buckets, rows, units)
            order = np.argsort(keys)
            run_starts, _ = arrays.find_runs(keys[order])
            first = np.minimum.reduceat(order, run_starts)
            last = np.maximum.reduceat(order, run_starts)
            posting_idx = np.repeat(first, 1 + (text_idx[first] != text_idx[last]))
            records = np.zeros(len(posting_idx), _POSTING_DTYPE)
            records["tag"] = keys[posting_idx]
            if windows.tile:
                records["tile"] = start[posting_idx] // windows.tile
            bucket, values = _serialize_by_key(keys[posting_idx] >> 32, records)
            yield pa.record_batch(
                {
                    "bucket": bucket,
                    "pack": pa.repeat(pack, len(bucket)),
                    "records": values,
                }
            )


def _find_shared_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pack, emit the home tiles of its anchors that have more than one posting.

    Each bucket is streamed, retaining only the first posting per anchor, so an anchor that occurs
    in every pack uses no more memory than any other.
    """
    chunks = (
        batch.slice(offset, count)
        for batch in batches
        for offset, count in zip(*arrays.find_runs(batch["bucket"].to_numpy()))
    )
    for bucket, bucket_chunks in groupby(chunks, lambda chunk: chunk["bucket"][0]):
        seen = np.empty(0, _POSTING_DTYPE)
        seen_packs = np.empty(0, np.int64)
        for chunk in bucket_chunks:
            new, new_packs = _deserialize_with_keys(
                chunk["records"], chunk["pack"], _POSTING_DTYPE
            )
            postings = np.concatenate([seen, new])
            packs = np.concatenate([seen_packs, new_packs])
            order = _stable_argsort(postings["tag"])
            run_starts, counts = arrays.find_runs(postings["tag"][order])
            seen = postings[order[run_starts]]
            seen_packs = packs[order[run_starts]]
            homes = np.where(counts > 1, seen_packs << _TILE_BITS | seen["tile"], -1)
            matches = np.empty(len(postings), _ANCHOR_MATCH_DTYPE)
            matches["tag"], matches["home"][order] = postings["tag"], np.repeat(
                homes, counts
            )
            shared = np.flatnonzero(matches["home"] != -1)
            shared = shared[np.argsort(packs[shared], kind="stable")]
            pack, values = _serialize_by_key(packs[shared], matches[shared])
            yield pa.record_batch(
                {
                    "bucket": pa.repeat(bucket, len(pack)),
                    "pack": pack,
                    "records": values,
                }
            )


def _extract_excerpts(
    windows: WindowConfig, buckets: int, pack: pa.Table, matches: pa.Table
) -> pa.Table:
    rows = _deserialize_pack(pack["rows"][0])
    units = windows.units(rows.field("text"))
    keys, text_idx, first, last = _anchor_runs(windows, buckets, rows, units)
    records, bucket = _deserialize_with_keys(
        matches["records"].combine_chunks(), matches["bucket"], _ANCHOR_MATCH_DTYPE
    )
    match_idx = pc.index_in(keys, pa.array(bucket << 32 | records["tag"]))
    shared = np.flatnonzero(match_idx.is_valid())
    home = records["home"][match_idx.drop_null().to_numpy()] * bool(windows.tile)

    run_starts, counts = arrays.find_runs(
        text_idx[shared], shared - np.arange(len(shared)), home
    )
    start, last_start = first[shared[run_starts]], last[shared[run_starts + counts - 1]]
    if windows.tile:
        # Split long runs, since repetitive text can map to the same home tile indefinitely.
        n_splits = 1 + (last_start - start) // windows.tile
        run_starts, start, last_start = (
            np.repeat(arr, n_splits) for arr in (run_starts, start, last_start)
        )
        start += windows.tile * arrays.concat_ranges(np.zeros_like(n_splits), n_splits)
        last_start = np.minimum(last_start, start + windows.tile - 1)
    end = last_start + windows.length
    data, (byte_starts, byte_ends) = units.data.tobytes(), units.byte_range(start, end)
    texts = [
        data[offset:stop]
        for offset, stop in zip(byte_starts.tolist(), byte_ends.tolist())
    ]
    return pa.table(
        {
            "doc_id": rows.field("doc_id")
            .take(text_idx[shared[run_starts]])
            .cast(pa.int64()),
            "text": pa.array(texts, pa.binary()),
            "digest": pa.array(map(digest, texts), pa.binary()),
            "home": home[run_starts],
            "pack": pa.repeat(pack["pack"][0], len(texts)),
            "start": start,
            "end": end,
        }
    )


def _remove_spans(unit_type: type[Bytes], pack: pa.Table, spans: pa.Table) -> pa.Table:
    rows = _deserialize_pack(pack["rows"][0])
    units = unit_type(rows.field("text"))
    start = spans["start"].to_numpy()
    end = spans["end"].to_numpy()
    text_idx, start, end = arrays.merge_spans(units.text_of(start), start, end)
    byte_starts, byte_ends = units.byte_range(start, end)
    keep_mask = np.ones(len(units.data), bool)
    keep_mask[arrays.concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    removed_bytes = arrays.lengths_to_offsets(byte_ends - byte_starts)[
        np.searchsorted(text_idx, np.arange(len(rows) + 1))
    ]
    return pa.table(
        {
            "row": rows,
            "n_units": np.diff(units.bounds),
            "removed": arrays.span_lists(units, text_idx, start, end),
            "kept": arrays.binary_array(
                units.data[keep_mask], units.offsets - removed_bytes
            ),
        }
    )


def _stable_argsort(tags: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of 32-bit values via a plain sort (several times faster)."""
    indexed_tags = tags.astype(np.uint64) << 32 | np.arange(len(tags), dtype=np.uint64)
    return (np.sort(indexed_tags) & 0xFFFFFFFF).view(np.int64)


def _serialize_by_key(
    keys: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Serialize each run of records with the same key into one key and one binary value."""
    run_starts, counts = arrays.find_runs(keys)
    offsets = arrays.lengths_to_offsets(counts) * records.itemsize
    return keys[run_starts], arrays.binary_array(records.view(np.uint8), offsets)


def _deserialize_with_keys(
    values: pa.Array, keys: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize binary values, returning the records and the key of each record."""
    raw = Bytes(values)
    return raw.data.view(dtype), np.repeat(
        keys.to_numpy(), np.diff(raw.offsets) // dtype.itemsize
    )
