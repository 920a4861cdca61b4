"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002; Manku et al., 2007)."""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipanchor.llm.frames import annotate, document_key
from ipanchor.operators.components import connected_components
from ipanchor.operators.joins import lookup
from ipanchor.operators.snapshots import checkpoint, snapshot, split
from ipanchor.sources.tables import union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Maximum bucket size for pairwise fingerprint comparison.
BUCKET_SIZE = 64

_SEED = 42
_SHINGLES_PER_CHUNK = 2**15


def assign_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and the group's ``component_id`` for each input row.

    Documents are linked when their fingerprints are within Hamming distance ``max_distance``. Each
    group is a connected component, identified by its smallest id. Null texts and texts with no
    words get fingerprint zero and are linked as usual. Rows with a null or duplicate id are grouped
    by their own text; a group containing only null ids has a null ``component_id``.
    """
    hashed = checkpoint(
        add_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    representatives = _find_group_representatives(
        hashed.withColumnRenamed("doc_id", "member"), max_distance
    )
    component_ids = representatives.withColumnRenamed("leader", "component_id")
    return lookup(hashed, component_ids, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``assign_simhash_groups`` group.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text; among rows with the same id and text, an arbitrary one is kept.
    """
    member = F.struct(F.col("doc_id").isNull(), document_key()).alias("member")
    hashed = checkpoint(
        add_fingerprints(docs.select(member, "text"), shingle_words).drop("text")
    )
    retained_keys = (
        _find_group_representatives(hashed, max_distance)
        .select("leader.document")
        .distinct()
    )
    rows = docs.select(document_key(), F.struct("*").alias("row")).dropDuplicates(
        ["document"]
    )
    return rows.join(retained_keys, "document", "left_semi").select("row.*")


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``: the bits that are set in over half the XXH64 hashes of the shingles.

    Shingles are ASCII-lowercased word n-grams, including duplicates. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return annotate(
        docs, partial(_compute_fingerprints, length=shingle_words), "fingerprint long"
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return all ``(src, dst)`` pairs of distinct fingerprints within ``max_distance`` bits.

    When split into ``max_distance + 2`` blocks, two such fingerprints match on at least two blocks,
    so each pair of blocks is a join key. Buckets larger than ``bucket_size`` are split in the same
    way on their unmasked bits before the join. No pair is missed, and the number of comparisons per
    fingerprint is bounded regardless of corpus or group size.
    """
    if not 0 <= max_distance <= 62:
        raise ValueError("max_distance must be from 0 to 62")
    bucket_keys, final_buckets = ["mask", "bits"], []
    initial_masks = F.lit(_refine_mask(0, max_distance)).cast("array<long>")
    masked = fingerprints.select("fingerprint", F.explode(initial_masks).alias("mask"))
    while masked is not None:
        keyed = masked.withColumn("bits", F.expr("fingerprint & mask"))
        # The join salts hot buckets and drops singleton buckets.
        with_counts = lookup(
            keyed, keyed.groupBy(*bucket_keys).count().filter("count > 1"), bucket_keys
        )
        oversized, small = split(
            with_counts,
            f"count > {bucket_size} AND bit_count(~mask) >= {max_distance + 2}",
        )
        final_buckets.append(small.rows)
        masked = (
            _split_oversized_buckets(oversized.rows, max_distance)
            if oversized.count
            else None
        )

    members = union_all(final_buckets)
    candidate_pairs = members.selectExpr(*bucket_keys, "fingerprint AS src").join(
        members.selectExpr(*bucket_keys, "fingerprint AS dst"), bucket_keys
    )
    matches = candidate_pairs.filter(
        f"src < dst AND bit_count(src ^ dst) <= {max_distance}"
    )
    return matches.select("src", "dst").distinct()


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to the minimum ``member`` of its group, as ``leader``."""
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    components = connected_components(
        snapshot(find_near_duplicate_pairs(distinct, max_distance))
    )
    labels = components.select("node AS fingerprint", "component")
    labelled = lookup(distinct, labels, ["fingerprint"], "left")
    linked, singletons = split(labelled, "component IS NOT NULL")
    representatives = linked.view(
        linked.rows.groupBy("component").agg(F.min("member").alias("leader"))
    )
    assigned = lookup(linked.rows, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    return assigned.union(singletons.rows.select("fingerprint", "member"))


def _split_oversized_buckets(oversized: DataFrame, max_distance: int) -> DataFrame:
    """Explode each row over its refined masks. The mask count depends only on ``max_distance``."""
    masks = oversized.agg(F.collect_set("mask")).first()[0]
    refinements = pa.table(
        {"mask": masks, "finer": [_refine_mask(m, max_distance) for m in masks]}
    )
    joined = oversized.join(
        F.broadcast(oversized.sparkSession.createDataFrame(refinements)), "mask"
    )
    return joined.select("fingerprint", F.explode("finer").alias("mask"))


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Extend ``mask`` with each pair of blocks of its unset bits, as signed 64-bit integers."""
    unset_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    num_blocks = max_distance + 2
    blocks = [sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]
    return [mask | block_a | block_b for block_a, block_b in combinations(blocks, 2)]


def _compute_fingerprints(texts: pa.Array, length: int) -> list[np.ndarray]:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        width = min(length, len(words))
        num_shingles = len(words) - width + 1
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, num_shingles, _SHINGLES_PER_CHUNK):
            shifted = (
                words[start + i : start + i + _SHINGLES_PER_CHUNK] for i in range(width)
            )
            hashes = map(
                xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED)
            )
            bits = np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * bit_counts > num_shingles
    return [np.packbits(majority_bits).view(">i8").astype(np.int64)]
