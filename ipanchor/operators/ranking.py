"""Ranks and quantiles within groups that are too large for one task.

A window partitioned by country would sort a whole country on one core. These operators instead
range-partition the rows, process each range independently, and combine them using row offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipanchor.keys import order_keys_by_cardinality
from ipanchor.operators.snapshots import checkpoint


def add_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Add ``output_col``, a bigint row number within each group that begins at ``start``.

    ``order_by`` should have no ties, or the numbering is nondeterministic.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                "_range": _group_range_key(group_cols),
                "_index": F.monotonically_increasing_id(),
            }
        )
    )
    ranges = partitioned.groupBy("_range").agg(
        F.count("*").alias("weight"), F.min("_index").alias("first_index")
    )
    offsets = add_cumulative_weights(
        ranges, ["_range.group"], "_range.number"
    ).selectExpr("_range", f"below - first_index + {start} AS _shift")
    row_number = F.expr("_index + _shift").alias(output_col)
    return partitioned.join(offsets, "_range").select(*rows.columns, row_number)


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``output_col``."""
    # Up to this threshold, Spark applies the limit within each task before the shuffle.
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*order_keys_by_cardinality(group_cols)).orderBy(
                *order_by
            )
        )
        numbered = rows.withColumn(output_col, row_number)
    else:
        numbered = add_row_number(rows, group_cols, order_by, output_col)
    return numbered.filter(F.col(output_col) <= limit).withColumn(
        output_col, F.col(output_col).cast("bigint")
    )


def count_histogram(
    rows: DataFrame, group_cols: Sequence[str], count_col: str, weight: Column
) -> DataFrame:
    """Return one row per group and ``count_col`` value, with ``weight``, ``below`` and ``total``.

    Any rank by that count can be derived from these. Counts that sum to n have fewer than sqrt(2n)
    distinct values, so the histogram of even a trillion sightings fits in one small window.
    """
    histogram = rows.groupBy(*group_cols, count_col).agg(F.sum(weight).alias("weight"))
    return add_cumulative_weights(histogram, group_cols, count_col)


def quantile(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probability: float,
    output_col: str,
    lower: bool = False,
) -> DataFrame:
    """Compute the exact quantile of ``value_col`` for each group, ignoring nulls.

    A quantile between two values is linearly interpolated, or with ``lower`` is the lower value.
    """
    lower_value = F.expr(
        f"max({value_col}) FILTER (WHERE {_bin_contains_quantile_sql('floor', probability)})"
    )
    partitioned = checkpoint(
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("weight"))
        .repartitionByRange(*group_cols, value_col)
        .withColumn("_range", _group_range_key(group_cols))
    )
    ranges = partitioned.groupBy("_range").agg(F.sum("weight").alias("weight"))
    quantile_ranges = (
        add_cumulative_weights(ranges, ["_range.group"], "_range.number")
        .filter(
            f"{_bin_contains_quantile_sql('floor', probability)} OR {_bin_contains_quantile_sql('ceil', probability)}"
        )
        .selectExpr("_range", "below AS _range_below", "total AS _group_total")
    )
    return (
        add_cumulative_weights(
            partitioned.join(quantile_ranges, "_range"), ["_range"], value_col
        )
        .withColumns(
            {"below": F.expr("below + _range_below"), "total": F.col("_group_total")}
        )
        .groupBy(*group_cols)
        .agg(
            (
                lower_value
                if lower
                else interpolate_quantile(probability, value_col, value_col)
            ).alias(output_col)
        )
    )


def add_cumulative_weights(
    bins: DataFrame, group_cols: Sequence[str], order_by: str
) -> DataFrame:
    """Add ``below``, the cumulative ``weight`` of preceding bins, and ``total``, the group's sum.

    Each group is processed by a single task, so it must have few bins.
    """
    window = Window.partitionBy(*group_cols).orderBy(order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sum = F.sum("weight")
    return bins.withColumns(
        {
            "below": F.coalesce(weight_sum.over(preceding_window), F.lit(0)),
            "total": weight_sum.over(full_window),
        }
    )


def interpolate_quantile(probability: float, min_col: str, max_col: str) -> Column:
    """Return an aggregate that interpolates a quantile from bins with cumulative weights.

    ``min_col`` and ``max_col`` hold each bin's minimum and maximum. The result is exact if the
    quantile falls between two bins or in a bin of equal values. Otherwise it is an approximation
    within the correct bin.
    """
    index = _quantile_index_sql(probability)
    lower = f"max({max_col}) FILTER (WHERE {_bin_contains_quantile_sql('floor', probability)})"
    upper = f"min({min_col}) FILTER (WHERE {_bin_contains_quantile_sql('ceil', probability)})"
    return F.expr(f"{lower} + max({index} - floor({index})) * ({upper} - {lower})")


def _quantile_index_sql(probability: float) -> str:
    return f"{probability}D * (total - 1)"


def _bin_contains_quantile_sql(rounding: str, probability: float) -> str:
    """Return a SQL predicate for whether a bin contains the floor or ceil of the quantile index."""
    index = f"{rounding}({_quantile_index_sql(probability)})"
    return f"(below <= {index} AND {index} < below + weight)"


def _group_range_key(group_cols: Sequence[str]) -> Column:
    """Build a join key of group and partition id. As a struct, it also matches null groups."""
    return F.struct(
        F.struct(*group_cols).alias("group"), F.spark_partition_id().alias("number")
    )
