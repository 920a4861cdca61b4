"""Deduplicate passages across documents using a compacted word-level De Bruijn graph.

Each word k-gram is an *edge* from the *node* for its first k - 1 words to the node for its last
k - 1, so a text is a *walk* through the graph. A *junction* is a node where the graph branches or
where a walk starts or ends. A *unitig*, the path between two junctions, is always traversed in
full, so it can be checked once instead of edge by edge (see Minkin et al., "TwoPaCo", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ipanchor.llm import arrays
from ipanchor.llm.arrays import Words
from ipanchor.llm.excerpts import (
    PACK_BYTES,
    PackedCorpus,
    WindowConfig,
    digest,
    deduplicate_excerpts,
)
from ipanchor.llm.frames import materialize_and_clean_shuffle, unnest_row
from ipanchor.operators.joins import lookup

MIN_WORDS = 50

_UNITIG_TRAVERSAL_SCHEMA = pa.schema(
    dict.fromkeys(["walk", "doc_id", "start", "end"], pa.int64())
    | {"unitig": pa.binary()}
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, pack_bytes: int = PACK_BYTES
) -> DataFrame:
    """Remove every n-gram of ``min_words`` words that also occurs in a document with a lower id.

    Words are split on ASCII whitespace and compared exactly; whitespace differences are ignored.
    Returns every row with its input columns, ``n_words``, the maximal ``removed`` spans (0-based
    word offsets, end exclusive), and the ``kept`` text with its original whitespace. Duplicates are
    detected on the input text, before any removal.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. ``pack_bytes`` affects only performance.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    corpus = PackedCorpus(
        docs, WindowConfig(Words, min_words, anchor=4 * min_words // 5), pack_bytes
    )
    excerpts = corpus.excerpts()
    walks = materialize_and_clean_shuffle(
        deduplicate_excerpts(excerpts).withColumn(
            "walk", F.monotonically_increasing_id()
        )
    )

    traversals = materialize_and_clean_shuffle(find_unitig_traversals(walks, min_words))
    doc_id_ranges = traversals.groupBy("unitig").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    shared_unitigs = doc_id_ranges.where("first_id < last_id").drop("last_id")
    duplicates = lookup(traversals, shared_unitigs, ["unitig"]).where(
        "doc_id > first_id"
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
        "passes"
    )
    removed_spans = (
        duplicates.groupBy("walk")
        .agg(sorted_spans)
        .select("walk", _merge_overlapping_spans("passes").alias("removed"))
    )
    deduplicated = corpus.without_repeats(
        excerpts, walks.join(removed_spans, "walk", "left")
    )
    return unnest_row(
        deduplicated,
        n_words="n_units",
        removed="removed",
        kept=F.col("kept").cast("string"),
    )


def find_unitig_traversals(walks: DataFrame, k: int) -> DataFrame:
    """Split ``(walk, doc_id, text)`` rows at graph junctions into one row per unitig traversal.

    ``start`` and ``end`` are the traversal's word offsets within its walk. The graph is built from
    hashes, but each ``unitig`` is identified by a cryptographic digest of the words at those
    offsets, so two traversals match only if their source text does.
    """
    visits = walks.select("walk", "text").mapInArrow(
        partial(_emit_node_visits, k), "node long, edges long, walk long, at int"
    )
    # A node has in-degree and out-degree 1 if and only if all its visits use the same two edges.
    branch_flags = visits.groupBy("node").agg(
        (F.min("edges") < F.max("edges")).alias("branches")
    )
    junctions = branch_flags.where("branches").select("node")
    junction_visits = lookup(visits.drop("edges"), junctions, ["node"], "left_semi")
    split_points = junction_visits.groupBy("walk").agg(
        F.collect_list("at").alias("cuts")
    )
    return (
        walks.join(split_points, "walk", "left")
        .select("walk", "doc_id", "text", "cuts")
        .mapInArrow(
            partial(_compact_unitigs, k), from_arrow_schema(_UNITIG_TRAVERSAL_SCHEMA)
        )
    )


def _merge_overlapping_spans(spans: str) -> Column:
    """Merge overlapping spans in a sorted array column. Spans must not be nested."""
    starts = f"filter({spans}, (s, i) -> (s.start <= get({spans}, i - 1).end) IS NOT TRUE).start"
    ends = f"filter({spans}, (s, i) -> (s.end >= get({spans}, i + 1).start) IS NOT TRUE).end"
    return F.expr(f"zip_with({starts}, {ends}, (a, b) -> struct(a AS start, b AS end))")


def _emit_node_visits(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per node visit in each walk, with a hash of its incoming and outgoing edges."""
    for batch in batches:
        for batch_slice in arrays.iter_batch_slices(
            batch["text"], PACK_BYTES, len(batch)
        ):
            words = Words(batch["text"][batch_slice])
            word_hashes = words.values()
            node_counts = np.diff(words.bounds) - k + 2
            positions = arrays.concat_ranges(words.bounds[:-1], node_counts)
            walk_offsets = arrays.lengths_to_offsets(node_counts)
            edges = np.pad(arrays.ngram_hashes(word_hashes, k), 1)
            in_edges = edges[positions]
            out_edges = edges[positions + 1]
            in_edges[walk_offsets[:-1]] = out_edges[walk_offsets[1:] - 1] = 0
            yield pa.record_batch(
                {
                    "node": arrays.ngram_hashes(word_hashes, k - 1)[positions].view(
                        np.int64
                    ),
                    "edges": (arrays.mix64(in_edges) + out_edges).view(np.int64),
                    "walk": np.repeat(
                        batch["walk"][batch_slice].to_numpy(), node_counts
                    ),
                    "at": (
                        positions - np.repeat(words.bounds[:-1], node_counts)
                    ).astype(np.int32),
                }
            )


def _compact_unitigs(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in arrays.iter_batch_slices(
            batch["text"], PACK_BYTES, len(batch)
        ):
            traversals = []
            for walk_id, doc_id, text, split_points in zip(
                *batch[batch_slice].to_pydict().values()
            ):
                words = text.split()
                normalized_text = b" ".join(words)
                offsets = [0, *accumulate(len(word) + 1 for word in words)]
                for start, last in pairwise(
                    sorted({0, len(words) - k + 1, *(split_points or ())})
                ):
                    unitig_text = normalized_text[
                        offsets[start] : offsets[last + k - 1] - 1
                    ]
                    traversals.append(
                        (walk_id, doc_id, start, last + k - 1, digest(unitig_text))
                    )
            yield pa.record_batch(list(zip(*traversals)), _UNITIG_TRAVERSAL_SCHEMA)
