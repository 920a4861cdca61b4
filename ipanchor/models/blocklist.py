"""Learn which SSID substrings indicate mobile access points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipanchor.audits.dictionary import get_most_frequent_ssids
from ipanchor.audits.feed import MOBILITY_THRESHOLD_M
from ipanchor.functions.coordinates import POSITION_COLUMNS, has_valid_position
from ipanchor.functions.geodesy import great_circle_m
from ipanchor.functions.names import PLACEHOLDER_BSSIDS, contains_any
from ipanchor.keys import ACCESS_POINT_KEYS
from ipanchor.operators.joins import lookup
from ipanchor.operators.ranking import add_row_number
from ipanchor.operators.snapshots import checkpoint, snapshot
from ipanchor.settings import BLOCKED_WORDS
from ipanchor.sources.tables import union_all

# Shorter words match too many unrelated SSIDs by chance.
_MIN_WORD_LENGTH = 4
# Maximum length of the word prefix used as the join key. The full word is matched after the join.
_MAX_KEY_LENGTH = 32
# Two position fixes are not enough to distinguish movement from an outlier.
_MIN_FIXES = 3


def label_access_points(sightings: DataFrame, bssid_dictionary: DataFrame) -> DataFrame:
    """Return each access point's most frequent SSID, event count and ``travels`` mobility label.

    Position fixes come from connected devices and the access point's own measurements. It is mobile
    if they spread more than half a kilometre to both sides of their median, which makes the label
    robust to a single outlier. ``travels`` is null if there are too few fixes.
    """
    sightings = sightings.filter(~F.col("bssid").isin(*PLACEHOLDER_BSSIDS))
    position_dfs = [
        df.select(*ACCESS_POINT_KEYS, *POSITION_COLUMNS)
        for df in (sightings, bssid_dictionary)
    ]
    quartiles = [
        F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c)
        for c in POSITION_COLUMNS
    ]
    corners = [
        f"({c}[1] {sign} {_nearest_quartile_distance_sql(c)})"
        for sign in "-+"
        for c in POSITION_COLUMNS
    ]
    mobility_labels = (
        union_all(position_dfs)
        .filter(has_valid_position())
        .groupBy(*ACCESS_POINT_KEYS)
        .agg(F.count("*").alias("fixes"), *quartiles)
        .filter(F.col("fixes") >= _MIN_FIXES)
        .select(
            *ACCESS_POINT_KEYS,
            (great_circle_m(*corners) > MOBILITY_THRESHOLD_M).alias("travels"),
        )
    )
    return get_most_frequent_ssids(sightings).join(
        mobility_labels, ACCESS_POINT_KEYS, "left"
    )


def suggest_blocklist_words(
    access_points: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    min_mobile_count: int = 2,
    min_precision: float = 0.8,
) -> DataFrame:
    """Return ranked blocklist suggestions from the output of ``label_access_points``.

    SSIDs that are already blocked are ignored. Words are evaluated by substring match, as in the
    blocklist: ``access_points`` and ``events`` are totals over all matches. ``precision`` is the
    mobile fraction of the labelled (``judged``) access points, and ``confidence`` is its Wilson
    lower bound. ``explains`` counts the mobile access points for which the word is the best match;
    a word that only co-occurs with a better one is not suggested.
    """
    ssid_stats = checkpoint(
        access_points.filter(~contains_any("ssid", blocked_words))
        .groupBy("ssid")
        .agg(
            F.count("*").alias("access_points"),
            F.count("travels").alias("judged"),
            F.count_if("travels").alias("travelling"),
            F.sum("events").alias("events"),
        )
    )

    def score_and_filter_words(matches: DataFrame) -> DataFrame:
        totals = [F.sum(c).alias(c) for c in ssid_stats.columns if c != "ssid"]
        return (
            matches.groupBy("word")
            .agg(*totals, F.min("ssid").alias("example"))
            .withColumn("precision", F.try_divide("travelling", "judged"))
            .filter(
                (F.col("travelling") >= min_mobile_count)
                & (F.col("precision") >= min_precision)
            )
            .withColumn("confidence", _wilson_lower_bound("precision", "judged"))
        )

    # Candidates are whole alphabetic tokens. Each is then matched as a substring of every SSID.
    tokenized = ssid_stats.withColumn("runs", _extract_letter_runs("ssid"))
    candidates = score_and_filter_words(tokenized.withColumn("word", F.explode("runs")))
    word_keys = candidates.select(
        "word", F.left("word", F.lit(_MAX_KEY_LENGTH)).alias("part")
    )
    substrings = tokenized.select(
        *ssid_stats.columns, F.explode(_lookup_substrings("runs")).alias("part")
    )
    matches = snapshot(
        lookup(substrings, word_keys, ["part"])
        .filter("contains(ssid, word)")
        .drop("part")
    )

    word_stats = matches.view(score_and_filter_words(matches.rows))
    confidence = word_stats.select("word", "confidence")
    best_match_counts = (
        lookup(matches.rows.filter("travelling > 0"), confidence, ["word"])
        .groupBy("ssid", "travelling")
        .agg(
            F.expr("min_by(word, struct(-confidence, instr(ssid, word), word)) AS word")
        )
        .groupBy("word")
        .agg(F.sum("travelling").alias("explains"))
        .filter(F.col("explains") >= min_mobile_count)
    )
    order_by = [F.desc("confidence"), "word"]
    return add_row_number(
        word_stats.rows.join(best_match_counts, "word"), [], order_by, "place"
    )


def _extract_letter_runs(text_col: str) -> Column:
    """Extract the distinct alphabetic tokens of at least ``_MIN_WORD_LENGTH`` characters."""
    pattern = F.lit(rf"[\p{{L}}\p{{M}}]{{{_MIN_WORD_LENGTH},}}")
    return F.array_distinct(F.regexp_extract_all(text_col, pattern, 0))


def _lookup_substrings(tokens_col: str) -> Column:
    """Return the distinct token substrings used as join keys against candidate words."""
    return F.expr(
        f"""
        array_distinct(flatten(transform({tokens_col}, run -> flatten(transform(
            sequence({_MIN_WORD_LENGTH}, least(length(run), {_MAX_KEY_LENGTH})),
            n -> transform(sequence(1, length(run) - n + 1), at -> substring(run, at, n)))))))"""
    )


def _nearest_quartile_distance_sql(quartiles: str) -> str:
    """Build SQL for the median's distance to the nearer quartile; the other may be an outlier."""
    return f"least({quartiles}[1] - {quartiles}[0], {quartiles}[2] - {quartiles}[1])"


def _wilson_lower_bound(
    proportion_col: str, trials_col: str, z: float = 1.96
) -> Column:
    """Return the lower bound of a proportion's score interval, 95% by default (Wilson, 1927)."""
    p, n = F.col(proportion_col), F.col(trials_col)
    margin = z * F.sqrt(p * (1 - p) / n + z**2 / (4.0 * n * n))
    return (p + z**2 / (2 * n) - margin) / (1 + z**2 / n)
