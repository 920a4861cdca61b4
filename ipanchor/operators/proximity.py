"""Join positions that lie within a radius of each other."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipanchor.functions.geodesy import WGS84, EarthModel, squared_distance
from ipanchor.functions.grid import block_hash, neighbouring_block_hashes
from ipanchor.operators.joins import SkewSample, lookup
from ipanchor.operators.snapshots import Snapshot


def join_within(
    rows: DataFrame,
    sites: Snapshot,
    keys: Sequence[str],
    radius_m: float,
    earth_model: EarthModel = WGS84,
    *,
    distinct: bool = False,
    traffic: SkewSample | None = None,
) -> DataFrame:
    """Join each row to the sites that have the same ``keys`` and are at most ``radius_m`` away.

    Both sides need a valid ``latitude`` and ``longitude``. Site coordinates are returned as
    ``site_latitude`` and ``site_longitude``, along with ``distance`` in metres. Intended for radii
    of up to a few tens of kilometres. With ``distinct``, ``rows`` is deduplicated.

    Each row is compared only with sites whose radius overlaps its spatial block, so a name used
    nationwide costs no more per row than a name used once. Sites are replicated to neighbouring
    blocks, so pass the smaller side as ``sites``. Hot blocks are detected from ``traffic``, which
    also needs the keys and valid positions, or otherwise by sampling ``rows``.
    """

    def assign_blocks(positions: DataFrame) -> DataFrame:
        points = positions.withColumn("_point", earth_model.point())
        return points.withColumn("_block", block_hash("_point", radius_m)).drop(
            "_point"
        )

    replicated_sites = (
        sites.rows.withColumn("_site", earth_model.point())
        .withColumnsRenamed(
            {"latitude": "site_latitude", "longitude": "site_longitude"}
        )
        .withColumn(
            "_block", F.explode(neighbouring_block_hashes("_site", "_site", radius_m))
        )
    )
    candidates = lookup(
        assign_blocks(rows),
        sites.view(replicated_sites, copies=8),
        [*keys, "_block"],
        distinct=distinct,
        traffic=(traffic or rows).transform(assign_blocks),
    )
    squared_chord_sql = squared_distance("_point", "_site")
    # Recomputing the point is cheaper than shuffling it.
    return (
        candidates.withColumn("_point", earth_model.point())
        .filter(f"{squared_chord_sql} <= {earth_model.chord(radius_m) ** 2}D")
        .withColumn("distance", F.expr(earth_model.arc(f"sqrt({squared_chord_sql})")))
        .drop("_point", "_site", "_block")
    )
