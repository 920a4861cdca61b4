"""Test document quality rules against brute force and host filtering against hand-computed cases."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ipanchor.llm.quality import apply_quality_rules, extract_host, evaluate_hosts
from tests.building import make_df, get_physical_plan
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_near_duplicate_rows,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)

COUNT_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_counts(text: str) -> tuple:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def test_counts_match_brute_force(spark):
    unique_words = [f"w{n}" for n in range(60)]
    edge_cases = [
        "a a a",
        "a a a a",
        "a b c a b c",
        "#1\n#1\n #1\n\n\n<|>",
        "x\r\nx\nx\r",
    ]
    edge_cases += [
        " ".join(words)
        for words in (
            unique_words[:49],
            unique_words[:50],
            unique_words + unique_words[:20],
        )
    ]
    edge_cases += [" ".join(unique_words + unique_words[:21])]
    rows = (
        make_near_duplicate_rows(1)
        + make_edge_case_rows()
        + list(enumerate(edge_cases, 100))
    )
    result = apply_quality_rules(make_documents_df(spark, rows, clashing=True))
    expected = [(doc_id, *reference_counts(text or "")) for doc_id, text in rows]
    assert_same_rows(result.select("doc_id", *COUNT_COLUMNS), expected)
    assert result.filter(
        "kept = base_failed OR host_failure_rate IS NOT NULL"
    ).isEmpty()


def test_drops_all_pages_of_low_quality_host_but_keeps_small_sample_host(
    spark, either_plan
):
    rng, rows = random.Random(2), []
    host_stats = {f"fine{n}.example": (40, 2 + n % 7) for n in range(30)}
    host_stats |= {"spam.example": (100, 90), "tiny.example": (3, 2)}
    for host, (n_docs, n_failures) in host_stats.items():
        for n in range(n_docs):
            text = generate_prose(rng, 60) + " $$$" * 10 * (n < n_failures)
            rows.append((len(rows), text, None, f"https://www.{host}/{n}"))
    result = apply_quality_rules(make_documents_df(spark, rows))
    kept_counts = dict(result.groupBy("host").agg(F.count_if("kept")).collect())
    assert kept_counts == {host: n_docs for host, (n_docs, _) in host_stats.items()} | {
        "spam.example": 0
    }
    assert not any(
        keyword in get_physical_plan(result)
        for keyword in ("Python", "Arrow", "Cartesian")
    )


def test_prior_is_estimated_by_method_of_moments(spark):
    # Failure rates 0.1, 0.3 and 0.5 over ten documents each: mean 0.3, variance 0.04,
    # so alpha + beta = 170 / 19.
    rows = [
        (host, n < n_failures)
        for host, n_failures in zip("abc", (1, 3, 5))
        for n in range(10)
    ]
    hosts = evaluate_hosts(
        make_df(spark, rows, "host string, rule_failed boolean")
    ).rows
    rates = dict(hosts.select("host", "host_failure_rate").collect())
    assert rates == pytest.approx({"a": 70 / 360, "b": 0.3, "c": 146 / 360})


def test_extracts_host_from_names_and_urls(spark):
    expected_hosts = {
        "Src1": "src1",
        "HTTP://me@WWW.Example.org:80/a@b?c": "example.org",
        "news.example.org/x": "news.example.org",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        " ": None,
        None: None,
    }
    sources = make_df(spark, [(source,) for source in expected_hosts], "source string")
    assert (
        dict(sources.select("source", extract_host(F.col("source"))).collect())
        == expected_hosts
    )


def test_no_documents(spark):
    assert apply_quality_rules(make_documents_df(spark, [])).collect() == []
