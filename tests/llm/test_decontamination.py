"""Test decontamination with injected benchmark items and compare latent search to brute force."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ipanchor.llm import arrays, latent
from ipanchor.llm.decontamination import LeakThresholds, lcs_length, find_leaks
from ipanchor.llm.latent import fit_latent_space, randomised_svd
from tests.building import make_df
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    generate_words,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [generate_words(random.Random(n), 10 + 3 * n) for n in range(1, 31)]


def pad_with_random_words(rng: random.Random, words: list[str]) -> str:
    return " ".join(
        [*generate_words(rng, rng.randrange(60)), *words, *generate_words(rng, 30)]
    )


@pytest.fixture(scope="module")
def space(spark):
    rng = random.Random(100)
    rows = [(n, generate_prose(rng, 200)) for n in range(300)] + make_edge_case_rows()
    return fit_latent_space(make_documents_df(spark, rows, clashing=True))


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(n, " ".join(item)) for n, item in enumerate(BENCHMARK_ITEMS)]
    return make_df(
        spark, [*items, items[0], (90, None), (91, ""), (92, "ka")], BENCHMARK_SCHEMA
    )


def collect_leaks(leaks_df) -> set[tuple]:
    return {
        (row.doc_id, leak.item_id) for row in leaks_df.collect() for leak in row.leaks
    }


@given(
    st.lists(st.integers(0, 3), max_size=80), st.lists(st.integers(0, 4), max_size=80)
)
@settings(deadline=None, database=None)
def test_lcs_length_matches_dynamic_programming(item, text):
    row = [0] * (len(item) + 1)
    for word in text:
        prev_row, row = row, [0]
        for i, item_word in enumerate(item):
            row.append(
                prev_row[i] + 1 if word == item_word else max(row[i], prev_row[i + 1])
            )
    assert lcs_length(item, text) == row[-1]


def test_randomised_svd_matches_top_components_of_exact_svd(spark):
    rng = np.random.default_rng(0)
    topics = rng.choice(3, 600, p=[0.5, 0.3, 0.2])
    terms = np.array([10 * topic + rng.permutation(12)[:8] for topic in topics])
    matrix = np.zeros((len(terms), 40))
    np.put_along_axis(matrix, terms, 8**-0.5, axis=1)
    _, exact_values, exact_vectors = np.linalg.svd(matrix, full_matrices=False)

    passages = spark.createDataFrame(zip(terms.tolist()), "terms array<long>")
    sketch = rng.standard_normal((40, 10), np.float32)
    vectors, values = randomised_svd(
        passages, np.ones(40, np.float32), sketch, 3, power_steps=2
    )
    assert values == pytest.approx(exact_values[:3], rel=1e-3)
    assert np.abs(exact_vectors[:3] @ vectors) == pytest.approx(np.eye(3), abs=0.01)


def test_fit_uses_all_distinct_passages(spark, monkeypatch):
    passage_counts = []

    def svd_spy(passages, *args):
        passage_counts.append(passages.count())
        return randomised_svd(passages, *args)

    monkeypatch.setattr(latent, "randomised_svd", svd_spy)
    text = "array_join(transform(sequence(1, 50), n -> concat('w', id % 9000, 'x', n)), ' ')"
    fit_latent_space(
        spark.range(9500).selectExpr(f"{text} AS text"), latent.LatentSettings(rank=4)
    )
    assert passage_counts == [3 * 9000]


def test_fit_reads_input_once_and_counts_identical_partitions_separately(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = spark.range(0, 200, 1, 4).selectExpr("'ka ru mi' AS text")
    fitted_space = fit_latent_space(
        docs.mapInArrow(count_rows, docs.schema), latent.LatentSettings(rank=4)
    )
    weights = np.sort(np.linalg.norm(fitted_space.vectors[:-1], axis=1))
    assert rows_read.value == 200
    assert weights[:4] == pytest.approx(np.log1p([1 / 50] * 3 + [201 / 50]), rel=1e-5)


def test_gram_product_matches_dense_computation():
    rng = np.random.default_rng(1)
    terms = np.array(
        [[*rng.permutation(40)[:6], 50, 50] for _ in range(256)], np.uint16
    )
    idf = np.append(rng.random(50), 0).astype("f4")
    basis = rng.random((51, 5), "f4")
    matrix = np.zeros((256, 51), "f4")
    sums = np.ones_like(basis)
    np.put_along_axis(matrix, terms, idf[terms], axis=1)
    latent._add_gram_product(sums, terms, idf, matrix @ basis)
    normalized = arrays.normalize_rows(matrix)
    assert sums == pytest.approx(1 + normalized.T @ normalized @ basis, rel=1e-5)


def test_terms_follow_unicode_categories_and_cache_character_lookups(monkeypatch):
    code_points = [code for code in range(0, 0x20000, 3) if not 0xD800 <= code < 0xE000]
    texts = pa.array([None, "", *(f"{chr(code)}A{chr(code)}b" for code in code_points)])
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts.fill_null(""), r"[^\pL\pM\pN]", " ")
    )
    expected = arrays.Words(normalized)
    actual = arrays.Terms(texts)
    assert np.array_equal(actual.bounds, expected.bounds)
    for name in ("replace_substring_regex", "match_substring_regex"):
        monkeypatch.delattr(pc, name)
    assert np.array_equal(arrays.Terms(texts).values(), expected.values())


def test_recall_against_brute_force(spark, space, benchmark):
    rng, rows = random.Random(101), []
    for n in range(300):
        item, edit_rate = BENCHMARK_ITEMS[n % 30], (0, 0.1, 0.18, 0.6, 1)[n // 60]
        edit_positions = rng.sample(range(len(item)), int(edit_rate * len(item)))
        reworded = [
            generate_words(rng, 1)[0] if i in edit_positions else w
            for i, w in enumerate(item)
        ]
        rows.append((n, pad_with_random_words(rng, reworded)))
    expected = {
        (doc_id, n)
        for doc_id, text in rows
        for n, item in enumerate(BENCHMARK_ITEMS)
        if lcs_length(item, text.split()) >= 0.8 * len(item)
    }
    actual = collect_leaks(
        find_leaks(make_documents_df(spark, rows), benchmark, space=space)
    )
    assert len(expected) == 180 and actual <= expected
    assert {(n, n % 30) for n in range(60)} <= actual and len(actual) >= 0.95 * len(
        expected
    )


def test_detects_quote_of_either_half_of_item(spark, space, benchmark):
    rng = random.Random(106)
    long_items = [
        (n, item, len(item) // 2)
        for n, item in enumerate(BENCHMARK_ITEMS)
        if len(item) >= 26
    ]
    quotes = [
        (n, half)
        for n, item, midpoint in long_items
        for half in (item[:midpoint], item[midpoint:])
    ]
    docs = make_documents_df(
        spark, enumerate(pad_with_random_words(rng, half) for _, half in quotes)
    )
    assert collect_leaks(find_leaks(docs, benchmark, space=space)) == {
        *enumerate(n for n, _ in quotes)
    }


@pytest.mark.parametrize(("length", "needed"), [(50, 13), (80, 20), (200, 25)])
def test_quote_match_requires_min_length_in_one_document_and_ignores_cosine(
    spark, space, length, needed
):
    item = [f"w{n}" for n in range(length)]
    full_quotes = [item[start : start + needed] for start in range(length - needed + 1)]
    texts = [*full_quotes, item[: needed - 1], item[needed - 1 : 2 * needed - 2]]
    docs = make_df(
        spark, enumerate(map(" ".join, texts)), "doc_id bigint, text string"
    ).coalesce(1)
    items_df = make_df(spark, [(3, " ".join(item))], BENCHMARK_SCHEMA)
    result = find_leaks(docs, items_df, LeakThresholds(min_cosine=2), space)
    assert collect_leaks(result) == {(n, 3) for n in range(len(full_quotes))}


@pytest.mark.parametrize(("changed", "recall"), [(0.25, 0.9), (0.3, 0.85), (0.35, 0.8)])
def test_recall_of_heavily_reworded_items(spark, space, benchmark, changed, recall):
    # Synthetic paraphrases, generated by replacing words at random.
    rng, rows = random.Random(107), []
    for n in range(300):
        item = BENCHMARK_ITEMS[n % 30]
        edit_positions = rng.sample(range(len(item)), int(changed * len(item)))
        reworded = [
            generate_words(rng, 1)[0] if i in edit_positions else w
            for i, w in enumerate(item)
        ]
        rows.append((n, pad_with_random_words(rng, reworded)))
    actual = collect_leaks(
        find_leaks(make_documents_df(spark, rows), benchmark, space=space)
    )
    assert actual <= {(n, n % 30) for n in range(300)} and len(actual) >= recall * 300


def test_paraphrase_is_flagged_only_with_its_answer(spark, space):
    rng = random.Random(102)
    item = BENCHMARK_ITEMS[15]
    paraphrase = [word if i % 4 else "ka" for i, word in enumerate(item)]
    texts = [
        [*paraphrase, "Answer:", "Forty-two!"],
        paraphrase,
        ["forty", "two"],
        item[::-1],
    ]
    docs = make_documents_df(
        spark, [(n, pad_with_random_words(rng, text)) for n, text in enumerate(texts)]
    )
    items_df = make_df(
        spark,
        [(7, " ".join(item), "forty two")],
        f"{BENCHMARK_SCHEMA}, solution string",
    )
    assert collect_leaks(
        find_leaks(docs, items_df, space=space, answer_column="solution")
    ) == {(0, 7)}


def test_long_item_is_detected_from_fifty_word_quotes_but_not_twenty(spark, space):
    rng = random.Random(104)
    item = generate_words(rng, 403)
    quotes = [
        item[start : start + size]
        for size in (50, 20)
        for start in [*range(0, 353, 7), 353]
    ]
    docs = make_documents_df(
        spark,
        [(n, pad_with_random_words(rng, quote)) for n, quote in enumerate(quotes)],
    )
    result = find_leaks(
        docs, make_df(spark, [(3, " ".join(item))], BENCHMARK_SCHEMA), space=space
    )
    assert collect_leaks(result) == {
        (n, 3) for n, quote in enumerate(quotes) if len(quote) == 50
    }


def test_short_item_is_flagged_only_when_followed_by_its_answer(spark, space, caplog):
    # Synthetic quiz questions.
    quiz = [
        (1, "Who built Karumi?", "Old Tomo"),
        (2, "Where is Sashi?", None),
        (3, None, "Tomo"),
    ]
    texts = [
        "Quiz: WHO built Karumi? The answer is old Tomo.",
        "Old Tomo asks who built Karumi",
        "Old Tomo",
        f"Who built Karumi? {'ka ' * 30} Old Tomo",
        "Who built",
        "Karumi? Old Tomo. Where is Sashi?",
    ]
    docs = make_df(spark, enumerate(texts), "doc_id bigint, text string").coalesce(1)
    items_df = make_df(spark, quiz, f"{BENCHMARK_SCHEMA}, answer string")
    assert collect_leaks(
        find_leaks(docs, items_df, space=space, answer_column="answer")
    ) == {(0, 1)}
    assert "2 items are too short" in caplog.text


def test_finds_all_leaks_in_block_with_thousands_of_passages(spark, space):
    rng = random.Random(105)
    items = [generate_words(rng, 40) for _ in range(800)]
    docs = make_documents_df(
        spark, [(n, pad_with_random_words(rng, items[n])) for n in range(0, 800, 9)]
    )
    items_df = make_df(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    assert collect_leaks(find_leaks(docs, items_df, space=space)) == {
        (n, n) for n in range(0, 800, 9)
    }


def test_handles_edge_case_rows_and_multi_block_benchmark(
    spark, either_plan, space, benchmark
):
    uppercase_item = ",\n".join(BENCHMARK_ITEMS[0]).upper()
    long_text = f"{generate_prose(random.Random(103), 30_000)} {uppercase_item} {' '.join(BENCHMARK_ITEMS[29])}"
    docs = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            (1, long_text),
            (None, uppercase_item),
            (None, uppercase_item),
        ],
        True,
    )
    result = find_leaks(
        docs, benchmark, replace(LeakThresholds(), block_bytes=4000), space
    ).collect()
    assert len(result) == len(make_edge_case_rows()) + 3 and {
        row["row"] for row in result
    } == {"row"}
    flagged = [
        (r.doc_id or 0, [leak.item_id for leak in r.leaks])
        for r in result
        if r.contaminated
    ]
    assert sorted(flagged) == [(0, [0]), (0, [0]), (1, [0, 29])]


def test_no_documents_or_no_usable_items(spark, space, benchmark):
    assert find_leaks(make_documents_df(spark, []), benchmark).collect() == []
    for items_df in (benchmark.limit(0), benchmark.filter("item_id >= 90")):
        result = find_leaks(
            make_documents_df(spark, [(1, "ka")]), items_df, space=space
        )
        assert not result.first().contaminated
