"""Convert raw documents to token ids in five stages, materializing each before the next starts.

Every stage takes a session, the previous stage's output, and the input table directory. All stages
but the last pass their input columns through, regardless of column names. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ipanchor.llm import bpe, decontamination, language, lines, queries, simhash
from ipanchor.llm.frames import materialize_and_clean_shuffle, unnest_row


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    The language model is fitted on the ``lang`` labels of all input documents. Rows with a null
    ``lang`` or id are still classified by their text, and duplicate rows get the same result.
    """
    classified = language.identify_languages(
        _select_with_row_struct(docs, "text"), language.fit_language_model(docs)
    )
    return unnest_row(classified.filter(~F.col("rejected")))


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences of at least 3 lines or 50 words, and update ``n_chars``.

    Documents left with no words are dropped. Rows whose text was already null or empty are kept, as
    are rows with a null id. Duplicate rows have the same lines removed.
    """
    deduplicated = lines.remove_repeated_lines(
        _select_with_row_struct(docs, "doc_id", "text", without_text=True)
    )
    is_unchanged = F.size("removed_lines") == 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("text")
        )
    return unnest_row(
        deduplicated.filter(is_unchanged | F.col("text").rlike(r"\S")), **updates
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id per SimHash group. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows contaminated by a ``benchmark`` item. Rows with null or empty text are kept."""
    benchmark = queries.read(spark, sf_dir, "benchmark")
    flagged = decontamination.find_leaks(
        _select_with_row_struct(docs, "text"), benchmark
    )
    return unnest_row(flagged.filter(~F.col("contaminated")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, packed ``token_ids`` and ``decoded`` text for each row.

    Null or empty text produces no tokens.
    """
    texts = docs.select("doc_id", "text")
    return bpe.encode(texts, queries.word_vocabulary(), round_trip=True).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", delete_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet and reading it back."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs


def _select_with_row_struct(
    docs: DataFrame, *columns: str, without_text: bool = False
) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct, so operators cannot overwrite input columns."""
    row = F.struct("*").withField("text", F.lit("")) if without_text else F.struct("*")
    return docs.select(*columns, row.alias("row"))
