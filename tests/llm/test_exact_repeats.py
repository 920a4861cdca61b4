"""Test suffix array, De Bruijn graph and line winnowing deduplication against brute force."""

from __future__ import annotations

import random
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ipanchor.llm.de_bruijn import remove_repeated_passages, find_unitig_traversals
from ipanchor.llm.lines import remove_repeated_lines
from ipanchor.llm.suffix_dedup import remove_repeated_bytes
from ipanchor.llm.suffix_sort import END_SENTINEL, build_suffix_arrays
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_near_duplicate_rows,
    find_duplicate_positions,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    positions_to_spans,
    generate_words,
)

_TEXTS = st.builds(
    list.__mul__, st.lists(st.integers(1, 3), max_size=12), st.integers(1, 4)
)


def remove_positions(sequence, positions):
    return [element for i, element in enumerate(sequence) if i not in positions]


def make_near_duplicates(count: int) -> list[tuple]:
    """Return `count` copies of one text as rows, each with a different word replaced."""
    words = generate_prose(random.Random(5), 160).split()
    return [
        (700 - n, " ".join([*words[:n], "changed", *words[n + 1 :]]))
        for n in range(count)
    ]


@given(st.lists(st.lists(_TEXTS, min_size=1, max_size=3), min_size=1, max_size=4))
@settings(deadline=None, database=None, max_examples=200)
def test_suffix_arrays_match_naive_sort(shards):
    terminated_shards = [
        [symbol for text in shard for symbol in (*text, END_SENTINEL)]
        for shard in shards
    ]
    symbols = sum(terminated_shards, [])
    bounds = np.cumsum([0, *map(len, terminated_shards)])
    sort_keys = [
        (symbol, pos * (symbol == END_SENTINEL)) for pos, symbol in enumerate(symbols)
    ]
    expected = [
        pos
        for span in pairwise(bounds)
        for pos in sorted(range(*span), key=lambda i: sort_keys[i:])
    ]
    assert (
        build_suffix_arrays(np.array(symbols, np.uint16), bounds).tolist() == expected
    )


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (50, {}),
        (50, {"shard_bytes": 1500, "pack_bytes": 5000}),
        (7, {"pack_bytes": 20_000}),
    ],
    ids=["production", "crowded_shards", "short_strings"],
)
def test_repeated_bytes_are_removed(spark, length, sizes):
    rows = (
        make_near_duplicate_rows(length)
        + make_near_duplicates(100)
        + make_edge_case_rows()
    )
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (
            doc_id,
            len(data),
            positions_to_spans(positions),
            bytes(remove_positions(data, positions)),
        )
        for (doc_id, data), positions in zip(
            encoded, find_duplicate_positions(encoded, length)
        )
    ]
    result = remove_repeated_bytes(
        make_documents_df(spark, rows, clashing=True), length, **sizes
    ).collect()
    assert {row["pack"] for row in result} == {"pack"}
    assert_same_rows(
        [
            (r.doc_id, r.n_bytes, list(map(tuple, r.removed)), bytes(r.kept))
            for r in result
        ],
        expected,
    )


@pytest.mark.parametrize(("length", "pack_bytes"), [(50, 2**21), (3, 5000)])
def test_repeated_passages_are_removed(spark, as_at_scale, length, pack_bytes):
    rows = (
        make_near_duplicate_rows(length)
        + make_near_duplicates(100)
        + make_edge_case_rows()
    )
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    expected = [
        (
            doc_id,
            len(words),
            positions_to_spans(positions),
            remove_positions(words, positions),
        )
        for (doc_id, words), positions in zip(
            tokenized, find_duplicate_positions(tokenized, length)
        )
    ]
    result = remove_repeated_passages(
        make_documents_df(spark, rows, clashing=True), length, pack_bytes
    )
    assert_same_rows(
        [
            (r.doc_id, r.n_words, list(map(tuple, r.removed)), r.kept.encode().split())
            for r in result.collect()
        ],
        expected,
    )


def test_match_requires_min_length_and_never_crosses_documents(spark):
    text = "".join(map(chr, range(40, 90)))
    rows = [(1, text[:25]), (2, text[25:]), (3, text), (4, text[:49]), (5, f"é{text}")]
    result = remove_repeated_bytes(
        make_documents_df(spark, rows).coalesce(1).sortWithinPartitions("doc_id")
    )
    removals = result.filter("size(removed) > 0").select("doc_id", "removed")
    assert removals.collect() == [(5, [(2, 52)])]


def test_unitigs_split_at_branches_and_walk_endpoints(spark):
    rows = [(1, 1, "a b c d e f g"), (2, 2, "x b  c d e y"), (3, 3, "e f g")]
    walks = make_df(spark, rows, "walk bigint, doc_id bigint, text string")
    result = find_unitig_traversals(
        walks.selectExpr("walk", "doc_id", "binary(text) AS text"), 3
    ).collect()
    traversals_by_unitig = {}
    for row in sorted(result):
        traversals_by_unitig.setdefault(bytes(row.unitig), []).append(
            (row.walk, row.start, row.end)
        )
    assert sorted(traversals_by_unitig.values()) == [
        [(1, 0, 3)],
        [(1, 1, 5), (2, 1, 5)],
        [(1, 3, 6)],
        [(1, 4, 7), (3, 0, 3)],
        [(2, 0, 3)],
        [(2, 3, 6)],
    ]


@pytest.mark.parametrize(("length", "gram"), [(3, 2), (5, 2), (1, 1)])
def test_repeated_line_runs_are_removed(spark, length, gram):
    rng = random.Random(length)
    line_pool = ["a", "b", " a\t", "c\r", "", "  ", "d", "é"]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(25))) for _ in range(80)]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - length + 1):
            run = tuple(
                lines[i].strip() for i in nonblank_indices[start : start + length]
            )
            if run in seen:
                removed.update(
                    range(
                        nonblank_indices[start],
                        nonblank_indices[start + length - 1] + 1,
                    )
                )
            seen.add(run)
        expected.append(
            (doc_id, sorted(removed), "\n".join(remove_positions(lines, removed)))
        )
    result = remove_repeated_lines(
        make_documents_df(spark, enumerate(texts)), length, gram
    )
    assert_same_rows(result.select("doc_id", "removed_lines", "text"), expected)


def test_one_or_two_repeated_lines_are_removed_at_fifty_word_threshold(
    spark, either_plan
):
    rng = random.Random(8)
    at_threshold, below_threshold, first_half, second_half, intra_doc_line = (
        " ".join(generate_words(rng, n)) for n in (50, 49, 25, 25, 60)
    )
    cases = [
        (at_threshold, at_threshold),
        (at_threshold, ""),
        (f"top\n {at_threshold}\r\nend", "top\nend"),
        (f"{at_threshold}\nend\nmore", "more"),
        (below_threshold, below_threshold),
        (below_threshold, below_threshold),
        (f"{first_half}\n{second_half}", f"{first_half}\n{second_half}"),
        (f"{first_half}\n\n{second_half}", ""),
        (f"{second_half}\n{first_half}", f"{second_half}\n{first_half}"),
        (f"{intra_doc_line}\n{intra_doc_line}", intra_doc_line),
    ]
    docs = make_documents_df(spark, enumerate(before for before, _ in cases))
    expected = list(enumerate(after for _, after in cases))
    assert_same_rows(remove_repeated_lines(docs).select("doc_id", "text"), expected)


@pytest.mark.parametrize(("length", "gram"), [(3, 2), (5, 2), (2, 1)])
def test_runs_of_long_and_short_lines_match_brute_force(spark, length, gram):
    rng = random.Random(length)
    line_pool = [
        " ".join(generate_words(rng, n))
        for n in (0, 0, 1, 2, 12, 13, 24, 25, 26, 49, 50, 120)
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(9))) for _ in range(150)]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line]
        for first, last in combinations_with_replacement(nonblank_indices, 2):
            run = tuple(filter(None, lines[first : last + 1]))
            if run in seen and (len(run) >= length or len(" ".join(run).split()) >= 50):
                removed.update(range(first, last + 1))
            seen.add(run)
        expected.append(
            (doc_id, sorted(removed), "\n".join(remove_positions(lines, removed)))
        )
    result = remove_repeated_lines(
        make_documents_df(spark, enumerate(texts)), length, gram
    )
    assert_same_rows(result.select("doc_id", "removed_lines", "text"), expected)


def test_line_dedup_handles_edge_case_rows(spark, either_plan):
    run = "one\ntwo\nthree"
    long_text = "\n".join(map(str, range(20_000)))
    cases = [
        (None, run, run),
        (1, None, None),
        (2, "", ""),
        (3, run, run),
        (3, run, run),
        (4, f"top\n{run}\nend", "top\nend"),
        (4, f"top\n{run}\nend", "top\nend"),
        (5, "one\ntwo", "one\ntwo"),
        (6, "same\n" * 5000 + "last", "same\nlast"),
        (7, long_text, long_text),
        (8, long_text + "\nmore", "more"),
    ]
    docs = make_documents_df(spark, [row[:2] for row in cases], clashing=True)
    result = remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "removed_lines"]
    expected = [(doc_id, after, "row") for doc_id, _, after in cases]
    assert_same_rows(result.select("doc_id", "text", "row"), expected)


@pytest.mark.parametrize(
    "remove", [remove_repeated_bytes, remove_repeated_passages, remove_repeated_lines]
)
def test_no_documents_or_no_duplicates(spark, remove):
    assert remove(make_documents_df(spark, [])).collect() == []
    assert remove(make_documents_df(spark, [(1, "alone")])).count() == 1
