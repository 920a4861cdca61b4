"""Link networks and IP addresses that belong to the same router or venue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ipanchor.functions.coordinates import POSITION_COLUMNS, has_valid_position
from ipanchor.functions.geodesy import WGS84, squared_distance
from ipanchor.functions.grid import block_hash, neighbouring_block_hashes
from ipanchor.functions.names import ascii_lower, has_text
from ipanchor.functions.spelling import piece_keys, probe_keys
from ipanchor.keys import COUNTRY_KEYS, IP_KEYS, NETWORK_KEYS
from ipanchor.operators.components import connected_components
from ipanchor.operators.joins import lookup
from ipanchor.operators.ranking import add_cumulative_weights
from ipanchor.operators.snapshots import Snapshot, checkpoint, snapshot, split
from ipanchor.sources.tables import union_all
from ipanchor.stages.dictionaries import explode_access_points

DENSE_BLOCK_THRESHOLD = 200

_BLOCK = [*COUNTRY_KEYS, "block"]
_GROUP = [*_BLOCK, "key"]


def similar_network_names(
    network_dictionary: DataFrame,
    radius_m: float = 250.0,
    max_edits: int = 3,
    crowded_block: int = DENSE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Find pairs of nearby networks with SSIDs at most ``max_edits`` apart, ignoring ASCII case.

    Candidate pairs are generated by spatial blocking. In blocks with more than ``crowded_block``
    entries, such as a high-rise or a default position, candidates must also share a selective SSID
    segment. Neither blocking step drops a true match.
    """
    is_complete = (
        has_text("country_code")
        & has_text("network_id")
        & has_text("ssid")
        & has_valid_position()
    )
    entries = checkpoint(
        network_dictionary.filter(is_complete)
        .select(*NETWORK_KEYS, ascii_lower("ssid").alias("name"), *POSITION_COLUMNS)
        .distinct()
        .select(*NETWORK_KEYS, "name", WGS84.point().alias("point"))
    )
    index_df = entries.withColumn("block", block_hash("point", radius_m))
    probe_df = entries.withColumn(
        "block", F.explode(neighbouring_block_hashes("point", "point", radius_m))
    )
    index_df, probe_df = _add_blocking_keys(
        index_df, probe_df, max_edits, crowded_block
    )
    entry = F.struct(F.length("name").alias("size"), "network_id", "name", "point")
    index_df = index_df.select(*_GROUP, entry.alias("a"))
    return (
        lookup(probe_df.select(*_GROUP, entry.alias("b")), index_df, _GROUP)
        .filter("a < b AND a.network_id != b.network_id")
        .selectExpr(
            *COUNTRY_KEYS,
            "least(a.network_id, b.network_id) AS network_a",
            "greatest(a.network_id, b.network_id) AS network_b",
            WGS84.arc(f"sqrt{squared_distance('a.point', 'b.point')}")
            + " AS distance_m",
            f"bigint(levenshtein(a.name, b.name, {max_edits})) AS edits",
        )
        .filter((F.col("distance_m") <= radius_m) & (F.col("edits") >= 0))
        .groupBy(*COUNTRY_KEYS, "network_a", "network_b")
        .agg(F.min("edits").alias("edits"), F.min("distance_m").alias("distance_m"))
    )


def network_families(network_dictionary: DataFrame) -> DataFrame:
    """One row per network, with the ``canonical_id`` of the family that similar names link it to.

    The member with the most access points names the family, and on a tie the smallest id. A
    family's access points are counted once however many members list them.
    """

    def node_id(id_column: str) -> Column:
        return F.to_json(F.array(*COUNTRY_KEYS, id_column))

    similar_pairs = similar_network_names(network_dictionary)
    edges = snapshot(
        similar_pairs.select(
            node_id("network_a").alias("src"), node_id("network_b").alias("dst")
        )
    )
    valid_networks = network_dictionary.filter(
        has_text("country_code") & has_text("network_id")
    )
    network_bssids = union_all(
        [
            explode_access_points(valid_networks).drop(*POSITION_COLUMNS),
            valid_networks.select(*NETWORK_KEYS),
        ]
    )
    network_bssids = network_bssids.withColumn("node", node_id("network_id"))
    network_bssids = checkpoint(
        lookup(network_bssids, connected_components(edges), ["node"], "left")
        .select(*NETWORK_KEYS, "bssid", F.coalesce("component", "node").alias("family"))
        .distinct()
    )
    members = snapshot(
        network_bssids.groupBy(*NETWORK_KEYS, "family").agg(
            F.count("bssid").alias("bssids")
        )
    )
    families = members.rows.groupBy("family").agg(
        F.expr("min_by(network_id, struct(-bssids, network_id)) AS canonical_id"),
        F.count("*").alias("family_networks"),
    )
    bssid_counts = network_bssids.groupBy("family").agg(
        F.count_distinct("bssid").alias("family_bssids")
    )
    family_stats = members.view(families.join(bssid_counts, "family"))
    return lookup(members.rows, family_stats, ["family"]).drop("family")


def ip_network_sites(anchors: DataFrame) -> DataFrame:
    """Return one row per site: a connected component of IPs and their anchor networks.

    Each IP has few anchors. Linking each of them to the IP's first anchor preserves the components
    and reduces the graph to network nodes only.
    """
    links = checkpoint(
        anchors.select(
            *IP_KEYS,
            "network_id",
            "events",
            F.to_json(F.array(*NETWORK_KEYS)).alias("node"),
        )
        .withColumn("first", F.min("node").over(Window.partitionBy(*IP_KEYS)))
        .groupBy(*NETWORK_KEYS, "node", "first")
        .agg(F.sum("events").alias("events"), F.expr("count_if(node = first) AS ips"))
    )
    edges = snapshot(
        links.filter("node != first").selectExpr("node AS src", "first AS dst")
    )
    return (
        lookup(links, connected_components(edges), ["node"], "left")
        .groupBy(*COUNTRY_KEYS, F.coalesce("component", "node").alias("site"))
        .agg(
            F.min("network_id").alias("site_id"),
            F.sum("ips").alias("ips"),
            F.count_distinct("network_id").alias("networks"),
            F.sum("events").alias("events"),
        )
        .drop("site")
    )


def _add_blocking_keys(
    index_df: DataFrame, probe_df: DataFrame, max_edits: int, dense_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Add a blocking ``key`` that an index name shares with every similar probe at least as long.

    Dense blocks are split by name length. Groups that are still dense are split repeatedly by name
    segments, as long as the segments are selective enough to be worthwhile.
    """

    def find_dense_groups(df: DataFrame, group_keys: list[str]) -> Snapshot:
        return snapshot(
            df.groupBy(*group_keys).count().filter(F.col("count") > dense_threshold)
        )

    sides, dense_groups = (index_df, probe_df), find_dense_groups(index_df, _BLOCK)
    if not dense_groups.count:
        return tuple(side.withColumn("key", F.lit(0)) for side in sides)
    length_exprs = [
        f"sequence(length(name) - {max_diff}L, length(name))"
        for max_diff in (0, max_edits)
    ]
    sides = [
        lookup(side, dense_groups, _BLOCK, "left").selectExpr(
            *side.columns,
            f"explode(IF(count IS NULL, array(0L), {length_expr})) AS key",
        )
        for side, length_expr in zip(sides, length_exprs)
    ]
    finished = [], []
    while (dense_groups := find_dense_groups(sides[0], _GROUP)).count:
        split_positions = snapshot(
            _choose_split_positions(
                lookup(sides[0], dense_groups, _GROUP, "left_semi"), max_edits
            )
        )
        if not split_positions.count:
            break
        for i, key_fn in enumerate((piece_keys, probe_keys)):
            to_split, unsplit = split(
                lookup(sides[i], split_positions, _GROUP, "left"), "cuts IS NOT NULL"
            )
            finished[i].append(unsplit.rows.drop("cuts"))
            refined_key = F.explode(key_fn("name", "cuts", "key", max_edits))
            sides[i] = to_split.rows.withColumn("key", refined_key).drop("cuts")
    return tuple(union_all([*parts, side]) for parts, side in zip(finished, sides))


def _choose_split_positions(index_df: DataFrame, max_edits: int) -> DataFrame:
    """Choose offsets that split each group's equal-length names into selective segments.

    Each character position is weighted by its collision entropy: the negative log probability that
    two names match there. A common substring, such as a brand, therefore has zero weight and never
    makes up a whole segment. Groups in which most pairs would still share a segment are omitted,
    since their names are nearly all similar anyway.
    """
    segment_ids = range(max_edits + 1)
    position_weights = (
        index_df.select(
            *_GROUP, F.posexplode(F.split("name", "")).alias("at", "letter")
        )
        .groupBy(*_GROUP, "at", "letter")
        .count()
        .groupBy(*_GROUP, "at")
        .agg(F.expr("ln(pow(sum(count), 2) / sum(pow(count, 2))) AS weight"))
    )
    segment_id = F.expr(
        f"least(floor(try_divide(below + weight / 2, total) * {max_edits + 1}), {max_edits})"
    )
    start_offsets = [F.count_if(F.col("piece") < n) for n in segment_ids]
    collision_prob = " + ".join(
        f"exp(-sum(IF(piece = {n}, weight, 0)))" for n in segment_ids
    )
    return (
        add_cumulative_weights(position_weights, _GROUP, "at")
        .withColumn("piece", segment_id)
        .groupBy(*_GROUP)
        .agg(
            F.array(*start_offsets, F.count("*")).alias("cuts"),
            F.expr(f"{collision_prob} < 0.5 AS pays"),
        )
        .filter("pays")
        .select(*_GROUP, F.col("cuts").cast("array<int>"))
    )
