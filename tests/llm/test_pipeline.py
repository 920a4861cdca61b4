"""Test the named queries, and the pipeline on a corpus with one injected case per stage."""

from __future__ import annotations

import hashlib
import random
import zlib

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ipanchor.llm import definitions, queries
from ipanchor.llm.frames import materialize_and_clean_shuffle
from tests.building import make_arrow_table
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    find_duplicate_positions,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    positions_to_spans,
)

CLEAN_DOC_COUNT = 120


def write_corpus(data_dir, rows, benchmark_items=()) -> str:
    tables = {
        "documents": make_arrow_table(rows, DOCUMENTS_SCHEMA),
        "benchmark": make_arrow_table(benchmark_items, "item_id bigint, text string"),
        "labels": make_arrow_table([], "doc_id bigint, toxic int"),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_its_own_cases_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(7)
    texts = [
        generate_prose(rng, 150, ("aa", "bb")[n % 2]) for n in range(CLEAN_DOC_COUNT)
    ]
    item = generate_prose(rng, 30)
    unique_text = generate_prose(rng, 80)
    injected_docs = {
        200: "".join(rng.choices("абвгдежзик  ", k=500)),
        201: texts[0],
        202: f"{unique_text}\n{texts[2]}",
        203: texts[4].replace("\n", " ").upper(),
        204: f"{generate_prose(rng, 50)} {item} {generate_prose(rng, 50)}",
    }
    rows = [
        (n, text, ("aa", "bb")[n % 2], "src", len(text)) for n, text in enumerate(texts)
    ]
    rows += [
        (n, text, None, None, len(text)) for n, text in injected_docs.items()
    ] + make_edge_case_rows()
    data_dir = write_corpus(tmp_path, rows, [(0, item)])

    docs, remaining_ids, removed_by_stage = (
        make_documents_df(spark, rows, clashing=True),
        {*range(CLEAN_DOC_COUNT), *injected_docs},
        [],
    )
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_and_clean_shuffle(stage(spark, docs, data_dir))
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        assert (
            docs.columns == columns
            and [rows_by_id[0][name] for name in CONFLICTING_COLUMNS]
            == CONFLICTING_COLUMNS
        )
        removed_by_stage.append(remaining_ids - rows_by_id.keys())
        remaining_ids &= rows_by_id.keys()
    assert removed_by_stage == [{200}, {201}, {203}, {204}]
    assert [rows_by_id[n].text for n in range(CLEAN_DOC_COUNT)] == texts
    assert (rows_by_id[202].text, rows_by_id[202].n_chars) == (
        unique_text,
        len(unique_text),
    )
    tokens = corpus_pipeline.tokenize(spark, docs, data_dir)
    assert_same_rows(corpus_pipeline.run_pipeline(spark, data_dir), tokens)


def test_rare_language_is_learned_when_all_its_ids_are_in_holdout_fold(spark, tmp_path):
    rng, (holdout_fold, n_folds) = random.Random(9), queries.LANGUAGE_HOLDOUT
    rare_ids = [
        n for n in range(100, 130) if zlib.crc32(b"%d" % n) % n_folds == holdout_fold
    ]
    rows = [(n, generate_prose(rng, 150), "aa") for n in range(40)]
    # A synthetic language made of random letters.
    rows += [(n, "".join(rng.choices("абвгдежзик  ", k=500)), "rare") for n in rare_ids]
    result = corpus_pipeline.keep_known_languages(
        spark, make_documents_df(spark, rows), str(tmp_path)
    )
    assert rare_ids and sorted(row.doc_id for row in result.collect()) == [
        *range(40),
        *rare_ids,
    ]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name):
    rows = [(1, None), (2, ""), (None, "a text"), (3, "twice over"), (3, "twice over")]
    docs = make_documents_df(spark, rows, clashing=True)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, write_corpus(tmp_path, []))
    expected = {"language_id": [None, 3, 3], "simhash_near_dedup": [1, None, 3]}
    assert_same_rows(
        result.select("doc_id"), zip(expected.get(name, [1, 2, None, 3, 3]))
    )


def test_no_documents(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, [])).collect() == []
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.host_quality, definitions.HOST_QUALITY),
        (queries.substring_dedup, definitions.SUBSTRING_DEDUP),
    ],
    ids=["host_quality", "substring_dedup"],
)
def test_query_matches_reference_sql(spark, small_dir, tmp_path, query, sql):
    rows = (
        pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
        + make_edge_case_rows()
    )
    data_dir = write_corpus(tmp_path, [row for row in rows if 905 not in row])
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql)
        actual = query(spark, data_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())


def test_suffix_array_dedup_digests_match_brute_force(spark, small_dir):
    docs = pd.read_parquet(f"{small_dir}/documents.parquet")
    rows = [(doc_id, text.encode()) for doc_id, text in zip(docs.doc_id, docs.text)]
    expected = []
    for (doc_id, data), positions in zip(rows, find_duplicate_positions(rows, 50)):
        deduplicated_hash = hashlib.sha256(
            bytes(byte for i, byte in enumerate(data) if i not in positions)
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(positions),
                len(positions_to_spans(positions)),
                deduplicated_hash.hexdigest(),
            )
        )
    assert_same_rows(queries.suffix_array_dedup(spark, small_dir), expected)


def test_personal_data_is_listed_by_kind_and_only_plain_spans_are_counted(
    spark, tmp_path
):
    # Synthetic identifiers.
    data_dir = write_corpus(tmp_path, [(1, "192.0.2.1 b [at] c.de a@b.cd"), (2, None)])
    plain_digest, empty_digest = (
        hashlib.sha256(s).hexdigest() for s in (b"email:22:28,ip:0:9", b"")
    )
    assert_same_rows(
        queries.personal_data(spark, data_dir),
        [
            (1, 1, 1, 0, 0, plain_digest, "email:10:21,email:22:28,ip:0:9"),
            (2, 0, 0, 0, 0, empty_digest, ""),
        ],
    )


def test_language_id_accuracy_on_holdout(spark, medium_dir):
    predictions = queries.language_id(spark, medium_dir).toPandas()
    predictions = predictions.merge(pd.read_parquet(f"{medium_dir}/documents.parquet"))
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.97
    assert predictions.rejected.mean() <= 0.01


def test_toxicity_recall_and_false_positive_rate_on_holdout(spark, large_dir):
    predictions = queries.toxicity_scores(spark, large_dir).toPandas()
    assert predictions.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{large_dir}/labels.parquet")
    )
    positive_rate_by_label = held_out.groupby("toxic").predicted.mean()
    assert positive_rate_by_label[1] >= 0.9 and positive_rate_by_label[0] <= 0.01


def test_every_verbatim_item_in_the_corpus_is_found(spark, medium_dir):
    docs, items = (
        pd.read_parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "benchmark")
    )
    doc_texts = zip(docs.doc_id, docs.text.str.split().str.join(" "))
    item_texts = list(zip(items.item_id, items.text.str.split().str.join(" ")))
    verbatim = {
        (doc_id, n)
        for doc_id, text in doc_texts
        for n, item in item_texts
        if item in text
    }
    rows = queries.benchmark_leaks(spark, medium_dir).collect()
    actual = {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
    assert verbatim and verbatim <= actual and len(actual) <= 1.5 * len(verbatim)
