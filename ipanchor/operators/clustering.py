"""Exact density-based clustering of positions within groups of any size.

Every function takes rows with non-null ``keys`` and a valid ``latitude`` and ``longitude``, and
adds ``cluster``: the minimum position in the row's cluster, as ``struct<latitude, longitude>``.
This label is independent of row order and partitioning. Distances are great-circle metres. All
functions except ``cluster_small_groups`` scan their input several times, so materialize it first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ipanchor.functions.coordinates import POSITION_COLUMNS
from ipanchor.functions.geodesy import SPHERE, squared_distance
from ipanchor.functions.grid import grid_cell_id
from ipanchor.keys import order_keys_by_cardinality
from ipanchor.operators.cells import bounding_box_agg, cell_side, link_cells
from ipanchor.operators.components import connected_components
from ipanchor.operators.joins import lookup, materialized_lookup
from ipanchor.operators.proximity import join_within
from ipanchor.operators.ranking import top_n_per_group
from ipanchor.operators.snapshots import columnar_checkpoint, snapshot

SMALL_GROUP_THRESHOLD = 200


def cluster_positions(rows: DataFrame, keys: Sequence[str], link_m: float) -> DataFrame:
    """Run single-linkage clustering within each group, linking positions at most ``link_m`` apart.

    Nearly all groups are small enough to cluster in one task. Those with more than
    ``SMALL_GROUP_THRESHOLD`` rows are partitioned on a grid, so no task holds a whole large group.
    """
    large_groups = snapshot(
        rows.groupBy(*keys)
        .count()
        .filter(f"count > {SMALL_GROUP_THRESHOLD}")
        .drop("count")
    )
    if large_groups.count == 0:
        return cluster_small_groups(rows, keys, link_m)
    small_clustered = cluster_small_groups(
        lookup(rows, large_groups, keys, "left_anti"), keys, link_m
    )
    large_clustered = cluster_on_grid(
        materialized_lookup(rows, large_groups, keys, "left_semi"), keys, link_m
    )
    return small_clustered.unionByName(large_clustered)


def cluster_small_groups(
    rows: DataFrame, keys: Sequence[str], link_m: float
) -> DataFrame:
    """Cluster like ``cluster_positions`` in a single shuffle, for groups known to be small.

    Each group is collected into an array. Most lie entirely within ``link_m`` of their first member
    and form one cluster. Otherwise, each member in turn merges all existing clusters that have a
    point within ``link_m`` of it.
    """

    def within_distance_sql(other: str) -> str:
        return f"{squared_distance('m._point', f'{other}._point')} <= {SPHERE.chord(link_m) ** 2}D"

    payload_cols = [
        column for column in rows.columns if column not in (*keys, *POSITION_COLUMNS)
    ]
    member = F.struct(*POSITION_COLUMNS, SPHERE.point().alias("_point"), *payload_cols)
    is_near_sql = f"exists(c, m -> {within_distance_sql('newcomer')})"
    merge_sql = f"""
        aggregate(_members, slice(array(_members), 1, 0), (clusters, newcomer) -> array_append(
            filter(clusters, c -> NOT {is_near_sql}),
            array_append(flatten(filter(clusters, c -> {is_near_sql})), newcomer)))"""
    is_compact_sql = f"forall(_members, m -> {within_distance_sql('_members[0]')})"
    label_sql = "array_min(transform(_members, m -> struct(m.latitude, m.longitude)))"
    return (
        rows.groupBy(*order_keys_by_cardinality(keys))
        .agg(F.collect_list(member).alias("_members"))
        .selectExpr(
            *keys,
            f"explode(IF({is_compact_sql}, array(_members), {merge_sql})) AS _members",
        )
        .selectExpr("*", f"{label_sql} AS cluster")
        .selectExpr(*keys, "cluster", "inline(_members)")
        .select(*rows.columns, "cluster")
    )


def cluster_dense_positions(
    rows: DataFrame, keys: Sequence[str], link_m: float, min_points: int, weight: str
) -> DataFrame:
    """Run DBSCAN (Ester et al., 1996) within each group, counting each row as ``weight`` points.

    A core point has at least ``min_points`` within ``link_m``, itself included. Core points form
    the clusters and determine their labels. Any other point takes the smallest label among the
    core points within ``link_m``, or is dropped as noise. Also adds ``is_core``.
    """
    position_keys = [*keys, *POSITION_COLUMNS]
    site_keys = [*keys, *[f"site_{column}" for column in POSITION_COLUMNS]]

    def filter_sparse_groups(
        members: DataFrame, group_cols: Sequence[str]
    ) -> DataFrame:
        """Keep groups with total weight below ``min_points``; summing that many rows is enough."""
        top_rows = top_n_per_group(
            members, group_cols, POSITION_COLUMNS, min_points, "_place"
        )
        total_weight = F.sum(weight).over(Window.partitionBy(*group_cols))
        return top_rows.withColumn("_total", total_weight).filter(
            F.col("_total") < min_points
        )

    # All points in a cell are neighbours, so only points in sparse cells need a neighbour count.
    # Few such points can lie near any location, so this join stays linear at any density.
    sparse_points = snapshot(
        filter_sparse_groups(_assign_cells(rows, link_m), [*keys, "_cell"]).select(
            *rows.columns
        )
    )
    candidates = sparse_points.view(
        sparse_points.rows.select(*position_keys).distinct()
    )
    nearby_pairs = join_within(
        rows.select(*position_keys, weight), candidates, keys, link_m, SPHERE
    )
    neighbours = snapshot(
        filter_sparse_groups(nearby_pairs, site_keys)
        .select(*site_keys, *POSITION_COLUMNS)
        .distinct()
    )

    is_self_pair_sql = "site_latitude = latitude AND site_longitude = longitude"
    non_core = neighbours.view(
        neighbours.rows.filter(is_self_pair_sql).select(*position_keys)
    )
    core = materialized_lookup(rows, non_core, position_keys, "left_anti")
    core = columnar_checkpoint(cluster_positions(core, keys, link_m))

    non_self_pairs = neighbours.view(
        neighbours.rows.filter(f"NOT ({is_self_pair_sql})")
    )
    border_labels = (
        lookup(core, non_self_pairs, position_keys)
        .groupBy(*site_keys)
        .agg(F.min("cluster"))
    )
    border = lookup(
        sparse_points.rows,
        neighbours.view(border_labels.toDF(*position_keys, "cluster")),
        position_keys,
    )
    return core.withColumn("is_core", F.lit(True)).unionByName(
        border.withColumn("is_core", F.lit(False))
    )


def cluster_on_grid(rows: DataFrame, keys: Sequence[str], link_m: float) -> DataFrame:
    """Cluster like ``cluster_positions`` using grid cells, for groups of any size.

    All points in a cell share a cluster. Partial aggregation reduces even a dense cell to one
    summary row per task before the shuffle.
    """
    cell_keys = [*keys, "_cell"]
    points = _assign_cells(rows, link_m)
    cells = snapshot(
        points.groupBy(*order_keys_by_cardinality(cell_keys))
        .agg(
            bounding_box_agg("_point").alias("box"),
            F.min(F.struct(*POSITION_COLUMNS)).alias("smallest"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(link_cells(cells, points, keys, link_m))

    nodes = cells.rows.select(*cell_keys, "node", "smallest")
    cell_components = materialized_lookup(nodes, components, ["node"], "left")
    cell_components = cell_components.withColumn(
        "component", F.coalesce("component", "node")
    )
    labels = cells.view(
        cell_components.groupBy("component").agg(F.min("smallest").alias("cluster"))
    )
    labelled_cells = cells.view(
        lookup(cell_components, labels, ["component"]).select(*cell_keys, "cluster")
    )
    return lookup(points.drop("_point"), labelled_cells, cell_keys).drop("_cell")


def _assign_cells(rows: DataFrame, link_m: float) -> DataFrame:
    points = rows.withColumn("_point", SPHERE.point())
    return points.withColumn("_cell", grid_cell_id("_point", cell_side(link_m)))
