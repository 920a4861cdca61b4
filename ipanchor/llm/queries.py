"""Corpus queries that run each operator on the full ``documents`` table with production config."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ipanchor.llm import (
    bpe,
    de_bruijn,
    decontamination,
    language,
    lines,
    pii,
    quality,
    simhash,
    suffix_dedup,
    toxicity,
)

WORD_VOCABULARY = "word_bpe_49k.json"
# The (fold index, number of folds) held out from each model's training data.
LANGUAGE_HOLDOUT = (1, 3)
TOXICITY_HOLDOUT = (0, 5)


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, smoothed host failure rate and filter result."""
    return quality.apply_quality_rules(read(spark, data_dir, "documents")).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split(),
        *"rule_failed host host_failure_rate host_blocked".split(),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read(spark, data_dir, "documents")
    return with_languages(docs).select(
        "doc_id",
        in_fold(*LANGUAGE_HOLDOUT).alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and output hashes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched ``benchmark`` items and max overlap."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.find_leaks(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "contaminated",
        F.col("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
        F.exists("leaks", lambda leak: leak["has_answer"]).alias("has_answer"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return counts and output hashes."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(F.regexp_replace("kept", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return de_bruijn.remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(*TOXICITY_HOLDOUT)
    model = toxicity.fit_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "top_gain"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.assign_simhash_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's unobfuscated PII spans, and all spans as text."""
    plain_spans = F.filter("pii", lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii.find_personal_data(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in pii.PII_KINDS],
        F.sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("pii")).alias("spans"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate blocks of lines spanning at least 3 lines or 50 words from each document."""
    return lines.remove_repeated_lines(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        "text",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    docs = read(spark, data_dir, "documents")
    return bpe.encode(docs, word_vocabulary(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def with_languages(docs: DataFrame) -> DataFrame:
    """Fit a language classifier on the training folds of ``docs`` and apply it to all rows."""
    model = language.fit_language_model(docs.filter(~in_fold(*LANGUAGE_HOLDOUT)))
    return language.identify_languages(docs, model)


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def word_vocabulary(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)


def _total_length(spans_col: str) -> Column:
    return F.expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )
