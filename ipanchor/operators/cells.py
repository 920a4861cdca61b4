"""Find exactly which pairs of grid cells contain points within the linking distance.

Comparing all points of two dense cells would be quadratic. Instead, each set of points is
summarized as a bounding box with one representative point (``witness``). A pair of boxes is pruned
if their bounds are too far apart, and linked if their representatives are within the distance.
The remaining pairs are subdivided and tested again, down to single points if necessary.

A cell is identified by its ``node``, and a box by its cell's node together with its own ``id``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ipanchor.functions.geodesy import SPHERE, squared_distance
from ipanchor.functions.grid import block_hash, neighbouring_block_hashes, cube_hash
from ipanchor.operators.joins import lookup
from ipanchor.operators.snapshots import Snapshot, checkpoint, snapshot, split

# A box is subdivided into individual points if it has at most this many, and otherwise into at
# most _SPLIT_FACTOR ** 3 smaller boxes. Either way, the number of children is bounded.
_SMALL_BOX_POINTS = 64
_SPLIT_FACTOR = 4

_EDGE_COLUMNS = ["src", "dst"]


def cell_side(link_m: float) -> float:
    """Return the side length of a cube whose diagonal is just under ``link_m``."""
    return SPHERE.chord(link_m) / math.sqrt(3) * (1 - 1e-6)


def bounding_box_agg(point_col: str, box_id: str = "0L") -> Column:
    """Aggregate points into a bounding box, as ``struct<id, points, low, high, witness>``."""

    def point_agg_sql(agg_func: str) -> str:
        return (
            "named_struct("
            + ", ".join(f"'{a}', {agg_func}({point_col}.{a})" for a in "xyz")
            + ")"
        )

    return F.expr(
        f"named_struct('id', {box_id}, 'points', count(*),"
        f" 'low', {point_agg_sql('min')}, 'high', {point_agg_sql('max')}, 'witness', {point_agg_sql('first')})"
    )


def link_cells(
    cells: Snapshot, points: DataFrame, keys: Sequence[str], link_m: float
) -> Snapshot:
    """Return edges ``(src, dst)`` between a group's cells with points at most ``link_m`` apart.

    Both inputs need ``keys`` and ``_cell``. ``cells`` also needs a unique ``node`` and the cell's
    ``box``; ``points`` also needs ``_point``.
    """
    max_distance = SPHERE.chord(link_m)
    side = cell_side(link_m)
    neighbours = _neighbouring_cells(cells.rows, keys, max_distance)
    linked, unresolved = split(_prune_box_pairs(neighbours, max_distance), "linked")
    edges = linked.select(*_EDGE_COLUMNS)
    box_points = None

    while unresolved.count:
        side /= _SPLIT_FACTOR
        boxes_to_split = unresolved.view(_distinct_boxes(unresolved.rows), copies=2)
        if box_points is None:
            box_points = _get_cell_points(
                boxes_to_split, cells, points, [*keys, "_cell"]
            )
        else:
            box_points = lookup(
                box_points.drop("parent"), boxes_to_split, ["node", "id"]
            )
        box_points = checkpoint(_subdivide_boxes(box_points, side))

        pairs = _expand_to_child_pairs(unresolved.rows, box_points)
        linked, unresolved = split(
            _prune_box_pairs(pairs, max_distance).distinct(), "linked"
        )
        edges = edges.union(linked.select(*_EDGE_COLUMNS))
        if unresolved.count:
            unresolved = snapshot(
                lookup(
                    unresolved.rows,
                    linked.select(*_EDGE_COLUMNS),
                    _EDGE_COLUMNS,
                    "left_anti",
                )
            )
    return edges


def _neighbouring_cells(
    cells: DataFrame, keys: Sequence[str], max_distance: float
) -> DataFrame:
    """Return candidate pairs of nearby cells. The number of cells per block is bounded."""
    # A cell is indexed by its low corner, which can be one cell side away from its nearest point.
    radius = max_distance + max_distance / math.sqrt(3)
    own_block = block_hash("box.low", radius).alias("_block")
    nearby_block = F.explode(
        neighbouring_block_hashes("box.low", "box.high", radius)
    ).alias("_block")
    src_cells = cells.select(
        own_block, *keys, F.col("node").alias("src"), F.col("box").alias("a")
    )
    dst_cells = cells.select(
        nearby_block, *keys, F.col("node").alias("dst"), F.col("box").alias("b")
    )
    return src_cells.join(dst_cells, ["_block", *keys]).filter("src < dst")


def _prune_box_pairs(pairs: DataFrame, max_distance: float) -> DataFrame:
    """Drop box pairs that are too far apart. Only pairs not yet ``linked`` keep their box ids."""
    is_linked_sql = (
        f"{squared_distance('a.witness', 'b.witness')} <= {max_distance**2}D"
    )
    box_exprs = [
        f"IF(linked, 0, {b}.{f}) AS {b}_{f}" for b in "ab" for f in ("id", "points")
    ]
    return (
        pairs.filter(_boxes_within_distance_sql("a", "b", max_distance))
        .withColumn("linked", F.expr(is_linked_sql))
        .selectExpr(*_EDGE_COLUMNS, "linked", *box_exprs)
    )


def _distinct_boxes(pairs: DataFrame) -> DataFrame:
    unpivot_sql = (
        "stack(2, src, a_id, a_points, dst, b_id, b_points) AS (node, id, points)"
    )
    return pairs.selectExpr(unpivot_sql).distinct()


def _get_cell_points(
    boxes: Snapshot, cells: Snapshot, points: DataFrame, cell_keys: Sequence[str]
) -> DataFrame:
    """Return the points of whole-cell boxes, joining via ``cells`` as points have no ``node``."""
    box_cells = cells.view(
        lookup(cells.rows.select(*cell_keys, "node"), boxes, ["node"])
    )
    return lookup(points.select(*cell_keys, "_point"), box_cells, cell_keys)


def _subdivide_boxes(box_points: DataFrame, side: float) -> DataFrame:
    """Assign each point to a child box: either the point itself or a smaller cube.

    If two child ids in a cell collide, those boxes are subdivided together, so no edge is lost.
    """
    is_small_box = F.col("points") <= _SMALL_BOX_POINTS
    child_hash = F.when(is_small_box, F.xxhash64("_point")).otherwise(
        cube_hash("_point", side)
    )
    return box_points.select(
        "node",
        F.col("id").alias("parent"),
        F.xxhash64("id", child_hash).alias("id"),
        "_point",
    )


def _expand_to_child_pairs(pairs: DataFrame, box_points: DataFrame) -> DataFrame:
    """Replace each unresolved pair of boxes with all pairs of their children.

    The children are joined as one short array per box and exploded only after the joins.
    """
    children = (
        box_points.groupBy("node", "parent", "id")
        .agg(bounding_box_agg("_point", "id").alias("box"))
        .groupBy("node", "parent")
        .agg(F.collect_list("box"))
    )
    return (
        pairs.join(children.toDF("src", "a_id", "a_parts"), ["src", "a_id"])
        .join(children.toDF("dst", "b_id", "b_parts"), ["dst", "b_id"])
        .selectExpr(*_EDGE_COLUMNS, "b_parts", "explode(a_parts) AS a")
        .selectExpr(*_EDGE_COLUMNS, "a", "explode(b_parts) AS b")
    )


def _boxes_within_distance_sql(box1: str, box2: str, max_distance: float) -> str:
    gaps = (
        f"greatest({box1}.low.{a} - {box2}.high.{a}, {box2}.low.{a} - {box1}.high.{a}, 0D)"
        for a in "xyz"
    )
    return (
        "(" + " + ".join(f"pow({gap}, 2)" for gap in gaps) + f") <= {max_distance**2}D"
    )
