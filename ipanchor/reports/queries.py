"""Report entry points. Each reads a directory of input tables and runs its stages with defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ipanchor.plans.job import ALL_STAGES, RESULT_STAGES, StageStore, store_stages
from ipanchor.plans.stages import StageFrames
from ipanchor.reports import address, coverage, funnel, located, profiles, tuning
from ipanchor.settings import DEFAULT_COUNTRY, DEFAULTS, NEWER_WINDOW
from ipanchor.sources.scratch import new_folder
from ipanchor.sources.tables import Sources, read_table
from ipanchor.stages import networks

# Match one router brand's networks, and IDs stored with literal quotes.
NETWORK_PATTERNS = ("LBN_Qelvo_%", '"LBN_%')
# Match two venue types.
NAME_PATTERNS = ("%Hotel%", "%Cafe%")
# A carrier gateway, the most frequently investigated IP.
GATEWAY_IP = "100.64.0.1"


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IPs remaining after each stored stage.

    The ratio to the previous stage shows which filter drops the most IPs in each country.
    """
    return funnel.stage_funnel(
        _build_stage_store(Sources.in_folder(spark, data_dir), through="6.1")
    )


def watchlist_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the watchlist IPs in each stored stage.

    Given a watchlist of known fixed IPs, this measures the recall of each stage.
    """
    sources = Sources.in_folder(spark, data_dir)
    return funnel.watchlist_overlap(_build_stage_store(sources), sources["watched_ips"])


def trace_watched_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the networks of the watchlist IPs and the last stage each reached.

    Includes each network's traffic share and lifetime, the usual reasons for being filtered out.
    """
    sources = Sources.in_folder(spark, data_dir)
    return funnel.trace_watched_ips(
        StageFrames(sources, reused=["5"]), sources["watched_ips"]
    )


def address_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last stage each IP reached and whether it was located.

    Start here when debugging an IP that has no position.
    """
    return funnel.address_outcomes(
        StageFrames(Sources.in_folder(spark, data_dir), reused=["5"])
    )


def main_place_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each IP's network count and the traffic share and size of its main place."""
    return funnel.main_place_profile(
        StageFrames(Sources.in_folder(spark, data_dir))["4"]
    )


def spread_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IPs dropped by stage 6, with the network pair that caused each drop."""
    return networks.spread_ips(StageFrames(Sources.in_folder(spark, data_dir))["5"])


def lifetime_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IPs and networks that stage 5 would retain under 18 parameter combinations.

    Shows the impact of changing the lifetime or device threshold without a run per candidate.
    """
    return tuning.lifetime_threshold_sweep(
        StageFrames(Sources.in_folder(spark, data_dir))["4.1"]
    )


def match_radius_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IPs that the final stage would measure at each of five match radii.

    A larger radius that adds few IPs only reduces position accuracy.
    """
    stages = StageFrames(Sources.in_folder(spark, data_dir))
    return tuning.match_radius_sweep(stages["6.1"], stages["1"])


def run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the located IPs between the default time window and the newer one.

    Check this before promoting a new run: many lost or moved IPs indicate bad input data.
    """
    sources = Sources.in_folder(spark, data_dir)
    earlier, later = StageFrames.overlapping(sources, DEFAULTS, NEWER_WINDOW)
    return tuning.run_drift(earlier["final"], later["final"])


def bid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of one day's bid requests covered by the stored anchors and final table.

    The difference between the two is the coverage added by the final stage.
    """
    sources = Sources.in_folder(spark, data_dir)
    return coverage.bid_coverage(
        _build_stage_store(sources, keep=RESULT_STAGES), sources["bids"]
    )


def unlocated_bid_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's top 100 unlocated IPs by bid request count.

    The stage that dropped each IP shows where coverage could be improved.
    """
    sources = Sources.in_folder(spark, data_dir)
    return coverage.unlocated_bid_ips(
        StageFrames(sources, reused=["5"]), sources["bids"]
    )


def shared_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the networks shared by more than three located IPs.

    These indicate venues with a dynamic IP or multiple internet connections.
    """
    return located.shared_networks(
        StageFrames(Sources.in_folder(spark, data_dir))["final"]
    )


def search_by_network_pattern(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = NETWORK_PATTERNS
) -> DataFrame:
    """Return the anchors and located IPs whose network ID matches any of ``patterns``.

    Useful for checking the results for a router brand or a type of malformed ID.
    """
    stages = StageFrames(Sources.in_folder(spark, data_dir), reused=["6.1"])
    return located.search_by_network_pattern(stages, patterns)


def search_by_name_pattern(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = NAME_PATTERNS
) -> DataFrame:
    """Return the anchors whose SSID matches any of ``patterns``, by descending device count."""
    anchors = StageFrames(Sources.in_folder(spark, data_dir))["6.1"]
    return located.search_by_name_pattern(anchors, patterns)


def rank_located_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all located IPs by maximum match distance and by device count.

    Incorrectly located IPs tend to appear at the top of one of the two rankings.
    """
    return located.rank_located_ips(
        StageFrames(Sources.in_folder(spark, data_dir))["final"]
    )


def accuracy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the accuracy radii against sightings that arrived after the time window.

    A well-calibrated radius contains about 75% of the held-out sightings.
    """
    sources = Sources.in_folder(spark, data_dir)
    return located.accuracy_backtest(
        StageFrames(sources)["final"], sources["sightings"]
    )


def locate_by_bssid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage 1 sightings with the measured positions of their access points.

    This locates sightings even when the device had no location fix.
    """
    sources = Sources.in_folder(spark, data_dir)
    return profiles.locate_by_bssid(
        StageFrames(sources)["1"], sources["bssid_dictionary"]
    )


def ip_name_profile(
    spark: SparkSession, data_dir: str, ip: str | None = None
) -> DataFrame:
    """Profile the SSIDs recently reported by each IP, optionally filtered to ``ip``.

    Many timestamps with a single position or device indicate cached or spoofed reports.
    """
    return profiles.recent_name_profile(
        _filter_by_ip(read_table(spark, data_dir, "sightings"), ip)
    )


def ip_name_profile_located(
    spark: SparkSession, data_dir: str, ip: str | None = None
) -> DataFrame:
    """Profile each IP's stage 1 SSIDs by access point position, optionally filtered to ``ip``.

    An SSID with many positions is a chain or a hotspot rather than a single place.
    """
    sources = Sources.in_folder(spark, data_dir)
    sightings = _filter_by_ip(StageFrames(sources)["1"], ip)
    return profiles.located_name_profile(sightings, sources["bssid_dictionary"])


def inspect_address(
    spark: SparkSession,
    data_dir: str,
    country: str = DEFAULT_COUNTRY,
    ip: str = GATEWAY_IP,
    output: str | None = None,
) -> DataFrame:
    """Summarize one IP's sightings per SSID, during and after the window, with dictionary matches.

    Writes the sightings to ``output`` for further analysis, replacing the IP's previous extract.
    """
    output_dir = output or new_folder(spark, "extracts")
    return address.inspect_address(
        Sources.in_folder(spark, data_dir), output_dir, country, ip
    )


def revisit_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of days between consecutive stage 1 sightings of an (IP, SSID) pair.

    Typical gap lengths indicate how long the time window needs to be.
    """
    return profiles.revisit_gap_histogram(
        StageFrames(Sources.in_folder(spark, data_dir))["1"]
    )


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct IP and device counts, both monthly and cumulative.

    Once the cumulative counts plateau, a longer time window is not worth the cost.
    """
    return profiles.monthly_reach(read_table(spark, data_dir, "sightings"))


def _filter_by_ip(sightings: DataFrame, ip: str | None) -> DataFrame:
    return located.inspect_stage(sightings, ips=[] if ip is None else [ip])


def _build_stage_store(
    sources: Sources, through: str = "final", keep: Sequence[str] = ALL_STAGES
) -> StageStore:
    store = StageStore(sources.spark, new_folder(sources.spark, "stages"))
    store_stages(sources, store, through=through, keep=keep)
    return store
