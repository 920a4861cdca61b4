"""Quality filters for documents, and host blocking based on failure rates.

Everything here is a Spark expression, aggregate or join. Words are never exploded into rows, so
only a few counts per document are materialized and only a few per host are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipanchor.llm.frames import WORD_PATTERN, materialize_and_clean_shuffle
from ipanchor.operators.joins import lookup
from ipanchor.operators.snapshots import Snapshot, snapshot


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules.

    A document that is too short or too repetitive fails the base rules and is rejected. Excess
    symbols or duplicate lines only count against its host: one such page may be code or a table,
    but a site full of them is spam.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    max_host_failure_rate: float = 0.5
    # Cap the prior's weight at this many documents, even if all hosts have similar failure rates.
    max_prior_weight: float = 1000.0


def apply_quality_rules(
    docs: DataFrame, host_column: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate each document on its own text and on the failure rate of its host.

    Returns one row per input row: ``doc_id``, ``host``, the counts from ``add_text_metrics``,
    ``base_failed``, ``rule_failed`` (any rule), ``host_failure_rate``, ``host_blocked``, and
    ``kept``, which is true if the base rules pass and the host is not blocked.

    ``host_column`` may hold hostnames or URLs. A null or empty text has no words and fails. A
    document without a host has a null rate and is evaluated on its text alone. Duplicate rows are
    each counted, and ``doc_id`` is only passed through, so it may be null. A rate equal to the
    threshold does not block the host.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_noisy = (F.col("n_symbols") > rules.max_symbols_per_word * n_words) | (
        F.col("n_dup_lines") > rules.max_dup_line_share * F.col("n_lines")
    )
    with_host_df = docs.select(
        "doc_id", extract_host(F.col(host_column)).alias("host"), "text"
    )
    evaluated_df = materialize_and_clean_shuffle(
        add_text_metrics(with_host_df).drop("text")
    ).withColumns({"base_failed": base_failed, "rule_failed": base_failed | is_noisy})
    hosts_df = evaluate_hosts(evaluated_df, rules).select(
        "host", "host_failure_rate", "host_blocked"
    )
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return lookup(evaluated_df, hosts_df, ["host"], "left").withColumns(
        {"host_blocked": is_blocked, "kept": ~F.col("base_failed") & ~is_blocked}
    )


def evaluate_hosts(
    evaluated_df: DataFrame, rules: QualityRules = QualityRules()
) -> Snapshot:
    """Compute each host's smoothed failure rate and whether the host is blocked.

    Returns ``documents``, ``failures``, ``host_failure_rate`` and ``host_blocked`` per host.

    Rates are shrunk toward a beta prior fitted to all hosts by the method of moments (Kleinman,
    1973). Hosts are weighted equally, so that a very large host does not dominate the prior.
    """
    host_stats = snapshot(
        evaluated_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"), F.count_if("rule_failed").alias("failures")
        )
    )
    rate = F.col("failures") / F.col("documents")
    mean = F.avg(rate)
    mean_inv_size = F.avg(1 / F.col("documents"))
    # Var(rate) = mean * (1 - mean) * (mean_inv_size + (1 - mean_inv_size) / (alpha + beta + 1)).
    overdispersion = F.try_divide(F.var_samp(rate), mean * (1 - mean)) - mean_inv_size
    fitted_weight = F.when(
        overdispersion > 0,
        F.greatest((1 - mean_inv_size) / overdispersion - 1, F.lit(1.0)),
    )
    weight = F.least(fitted_weight, F.lit(rules.max_prior_weight))
    prior = host_stats.rows.agg(
        F.struct(mean.alias("mean"), weight.alias("weight"))
    ).scalar()
    smoothed_rate = (F.col("failures") + prior["mean"] * prior["weight"]) / (
        F.col("documents") + prior["weight"]
    )
    host_rates_df = host_stats.rows.withColumn("host_failure_rate", smoothed_rate)
    is_blocked = F.col("host_failure_rate") > rules.max_host_failure_rate
    return host_stats.view(host_rates_df.withColumn("host_blocked", is_blocked))


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the counts used by the quality rules. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier one
    - ``n_repeat_words``: words inside any word trigram that occurs more than once
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _let(words, _count_repeat_words),
    }
    return docs.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )


def extract_host(source: Column) -> Column:
    """Return the lower-case host of a URL or hostname, without user, port or ``www.``, or null."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
    return F.nullif(F.regexp_extract(F.lower(F.trim(source)), pattern, 1), F.lit(""))


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams, sorting so that duplicates are adjacent."""
    num_trigrams = F.size(words) - 2
    all_trigrams = F.transform(
        F.slice(words, 1, num_trigrams),
        lambda word, i: F.concat_ws(" ", word, words[i + 1], words[i + 2]),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                *(F.get(sorted_trigrams, i + offset)["window"] for offset in (-1, 1))
            )

        starts = F.filter(sorted_trigrams, is_duplicate)["start"]
        word_positions = F.flatten(
            F.transform(starts, lambda i: F.array(i, i + 1, i + 2))
        )
        return F.size(F.array_distinct(word_positions))

    def count_if_duplicated(trigrams: Column) -> Column:
        indexed = F.transform(
            trigrams,
            lambda trigram, i: F.struct(trigram.alias("window"), i.alias("start")),
        )
        has_duplicates = F.size(F.array_distinct(trigrams)) < num_trigrams
        return F.when(
            has_duplicates, _let(F.sort_array(indexed), count_covered_words)
        ).otherwise(0)

    return F.when(num_trigrams > 1, _let(all_trigrams, count_if_duplicated)).otherwise(
        0
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    If referenced directly inside a lambda, it would be re-evaluated for every element.
    """
    return F.transform(F.array(value), body)[0]
