"""Test SimHash fingerprints and near-duplicate groups against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from ipanchor.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    add_fingerprints,
    assign_simhash_groups,
)
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_prose


def reference_fingerprint(text: str | None, length: int = 3) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + length] for i in range(max(1, len(words) - length + 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.fixture(scope="module")
def rows():
    """Return edge-case rows and successive one-word edits of a text, forming near-duplicate chains."""
    rng = random.Random(4)
    words = generate_prose(rng, 600).split()
    edited_rows = []
    for doc_id in rng.sample(range(60), 60):
        words[rng.randrange(len(words))] = "Edited"
        edited_rows.append((doc_id, " ".join(words)))
    return (
        edited_rows
        + make_edge_case_rows()
        + [(70, "ONE two"), (71, "one\tTWO"), (72, "É"), (73, "é")]
    )


def get_groups(rows: list[tuple]) -> list[set[int]]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            merged = groups[a] | groups[b]
            groups = [
                merged if n in merged else group for n, group in enumerate(groups)
            ]
    return groups


def test_groups_match_brute_force(spark, either_plan, rows):
    expected = [
        (
            doc_id,
            to_signed_int64(reference_fingerprint(text)),
            min({rows[n][0] for n in group} - {None}),
        )
        for (doc_id, text), group in zip(rows, get_groups(rows))
    ]
    assert (
        1
        < len({row[2] for row in expected[:60]})
        < len({row[1] for row in expected[:60]})
    )
    assert_same_rows(
        assign_simhash_groups(make_documents_df(spark, rows, clashing=True)), expected
    )


def test_dedup_keeps_exactly_one_row_per_group(spark, rows):
    rows = [*rows, (None, "only under a null id"), (None, "only under a null id")]
    representative_ids = [
        min({rows[n][0] for n in group} - {None}, default=None)
        for group in set(map(frozenset, get_groups(rows)))
    ]
    docs = make_documents_df(spark, rows, clashing=True)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"), [(doc_id,) for doc_id in representative_ids]
    )


def test_fingerprint_handles_shingle_count_above_counter_capacity(spark):
    text = generate_prose(random.Random(1), 70_000)
    result = add_fingerprints(
        make_documents_df(spark, [(1, text)]), shingle_words=2
    ).first()
    assert result.fingerprint == to_signed_int64(reference_fingerprint(text, 2))


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(2, 64), (2, 3), (3, 20), (0, 5)]
)
def test_finds_all_pairs_in_oversized_buckets(spark, distance, bucket_size):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 5)) for n in range(500)
    ]
    fingerprints = sorted(
        {to_signed_int64(base_fingerprint ^ mask) for mask in flip_masks}
    )
    result = find_near_duplicate_pairs(
        make_df(spark, zip(fingerprints), "fingerprint bigint"), distance, bucket_size
    )
    pairs = combinations(fingerprints, 2)
    assert_same_rows(
        result, [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance]
    )


def test_no_documents(spark):
    assert assign_simhash_groups(make_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
