"""Deduplicate runs of lines using winnowing fingerprints (Schleimer et al., 2003)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipanchor.llm.frames import (
    WORD_PATTERN,
    document_key,
    materialize_and_clean_shuffle,
    unnest_row,
)
from ipanchor.operators.joins import lookup

MIN_LINES = 3
NGRAM_LINES = 2
MIN_WORDS = 50

_WHITE_SPACE = " \t\v\f\r"


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    gram_lines: int = NGRAM_LINES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Remove duplicate runs of whole lines from ``text``, keeping the first occurrence.

    A run qualifies once it has ``min_lines`` lines or ``min_words`` words, so a single-line
    paragraph can qualify. Words are delimited by ASCII whitespace.

    Occurrences are ordered by ``doc_id``, then by position in the document. Lines are trimmed
    before comparison. Blank lines are ignored: they do not count toward a run or break it, and are
    removed only when they lie inside one. Duplicates are detected on the original input.

    Returns every row with its other columns, the original ``n_lines``, and the zero-based
    ``removed_lines``. Null and empty texts have no lines and are unchanged. Rows with a null id
    are also unchanged and are excluded from comparison. Rows with the same id and text are one
    document and get the same result; different texts with the same id are ordered by their hash.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must be from 1 to min_lines")
    eligible_df = docs.filter(F.col("doc_id").isNotNull())
    fingerprints_df = materialize_and_clean_shuffle(
        _winnow(eligible_df, min_lines, gram_lines, min_words)
    )
    lines_to_remove = F.array_sort(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("top", "bottom"))))
    )
    removals_df = (
        _find_duplicate_runs(fingerprints_df, min_lines)
        .groupBy("document")
        .agg(lines_to_remove.alias("removed"))
    )
    keyed_df = docs.select(document_key(), F.struct("*").alias("row"))
    joined_df = lookup(keyed_df, removals_df, ["document"], "left")

    text = F.col("row.text")
    removed = F.col("removed")
    lines = F.split(text, "\n")
    # Bind the lines in an outer lambda, or the text would be split again for every retained line.
    remaining_lines = F.transform(
        F.array(lines),
        lambda all_lines: F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), removed),
            lambda i: all_lines[i],
        ),
    )[0]
    return unnest_row(
        joined_df,
        text=F.when(removed.isNull(), text).otherwise(
            F.array_join(remaining_lines, "\n")
        ),
        n_lines=F.when(text != "", F.size(lines)).otherwise(0).cast("long"),
        removed_lines=F.coalesce(removed, F.array().cast("array<int>")),
    )


def _winnow(
    docs: DataFrame, min_lines: int, gram_lines: int, min_words: int
) -> DataFrame:
    """Select the minimum n-gram hash in each window of ``min_lines`` lines, with its context.

    Equal runs select the same n-gram, so a duplicate always shares a ``fingerprint`` with its
    original. ``around`` holds just enough context on each side to complete any run that contains
    the n-gram. A shorter run with ``min_words`` words is always selected, as its own n-gram.
    """
    window_size = min_lines - gram_lines + 1
    hashed_lines = F.transform(
        F.split("text", "\n"),
        lambda line, line_number: F.struct(
            F.xxhash64(F.btrim(line, F.lit(_WHITE_SPACE))).alias("hash"),
            line_number.alias("number"),
            F.regexp_count(line, F.lit(WORD_PATTERN)).alias("words"),
        ),
    )
    non_blank_lines = F.filter(
        hashed_lines, lambda line: line["hash"] != F.xxhash64(F.lit(""))
    )
    # Index lines individually, since every call to slice would copy the whole array.
    ngram_hash = (
        f"xxhash64({', '.join(f'lines[at + {n}].hash' for n in range(gram_lines))})"
    )
    window = f"transform(sequence(top, top + {window_size - 1}), at -> struct({ngram_hash} AS fingerprint, at))"
    window_starts = f"sequence(0, size(lines) - {min_lines})"
    min_positions = (
        f"array_distinct(transform({window_starts}, top -> array_min({window}).at))"
    )
    context_indices = f"sequence(greatest(at - {window_size - 1}, 0), least(at + {min_lines}, size(lines)) - 1)"
    context_lines = f"transform({context_indices}, n -> lines[n])"
    fingerprints = f"transform({min_positions}, at -> struct({ngram_hash} AS fingerprint, {context_lines} AS around))"
    exprs_by_length = {
        n: _runs_with_min_words_sql(n, min_words) for n in range(1, min_lines)
    } | {min_lines: fingerprints}
    guarded_exprs = [
        f"if(size(lines) >= {n}, {expr}, array())"
        for n, expr in exprs_by_length.items()
    ]
    return (
        # The explode prevents filter pushdown, which would evaluate the hashing twice.
        docs.select(document_key(), F.explode(F.array(non_blank_lines)).alias("lines"))
        .filter(F.size("lines") > 0)
        .selectExpr("document", f"inline(concat({', '.join(guarded_exprs)}))")
    )


def _runs_with_min_words_sql(length: int, min_words: int) -> str:
    """Build SQL for the ``fingerprint`` and lines of each ``length``-line run with enough words."""
    run_lines = [f"lines[at + {n}]" for n in range(length)]
    word_count = " + ".join(f"{line}.words" for line in run_lines)
    run_hash = f"xxhash64({', '.join(f'{line}.hash' for line in run_lines)})"
    run_starts = f"filter(sequence(0, size(lines) - {length}), at -> {word_count} >= {min_words})"
    context_lines = f"array({', '.join(run_lines)})"
    return f"transform({run_starts}, at -> struct({run_hash} AS fingerprint, {context_lines} AS around))"


def _find_duplicate_runs(fingerprints_df: DataFrame, min_lines: int) -> DataFrame:
    """Return the first (``top``) and last (``bottom``) line of each run that occurred earlier.

    Positions that share a fingerprint are extended to full runs, using every combination of
    preceding and following lines. Each is then joined only to the earliest position with the same
    extension, avoiding an all-pairs join. A longer match has a fingerprint in each of its windows,
    so its extensions overlap and cover it fully. A run selected by word count is not extended.
    """
    duplicate_keys_df = (
        fingerprints_df.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    run_starts = f"sequence(1, greatest(size(around) - {min_lines - 1}, 1))"
    extensions = f"explode(transform({run_starts}, top -> slice(around, top, {min_lines}))) AS lines"
    runs_df = materialize_and_clean_shuffle(
        lookup(fingerprints_df, duplicate_keys_df, ["fingerprint"], "left_semi")
        .selectExpr("document", "fingerprint", extensions)
        .selectExpr(
            "document",
            "fingerprint",
            "xxhash64(lines.hash) AS extension",
            "lines[0].number AS top",
            "element_at(lines, -1).number AS bottom",
        )
    )
    join_keys = ["fingerprint", "extension"]
    position = F.struct("document", "top")
    bounds_df = runs_df.groupBy(*join_keys).agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    first_occurrences_df = bounds_df.filter("first != last").drop("last")
    return lookup(runs_df, first_occurrences_df, join_keys).filter(
        position > F.col("first")
    )
