"""Registry of the queries, stored-run reports and streaming jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ipanchor.audits import queries as audit_queries
from ipanchor.models import queries as model_queries
from ipanchor.places import clusters, links
from ipanchor.places import queries as place_queries
from ipanchor.plans import queries as plan_queries
from ipanchor.plans.job import StageStore
from ipanchor.reports import coverage, funnel, located, tuning
from ipanchor.reports import queries as report_queries
from ipanchor.settings import Settings
from ipanchor.sources.tables import Sources
from ipanchor.stages import networks
from ipanchor.stages import queries as stage_queries
from ipanchor.streaming import jobs
from ipanchor.streaming import queries as stream_queries

_QUERY_MODULES = (
    plan_queries,
    stage_queries,
    report_queries,
    audit_queries,
    place_queries,
    stream_queries,
    model_queries,
)

# All public functions defined in the query modules. Each takes a session and an input directory.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


@dataclass(frozen=True)
class StoredRun:
    """Report inputs: stage tables, source tables, settings and the bid request date."""

    stages: StageStore
    inputs: Sources
    settings: Settings
    day: int = coverage.REPORT_DAY


REPORTS: dict[str, Callable[[StoredRun], DataFrame]] = {
    "funnel": lambda run: funnel.stage_funnel(run.stages, run.settings.countries),
    "sizes": lambda run: funnel.stage_sizes(run.stages, run.settings.countries),
    "outcomes": lambda run: funnel.address_outcomes(run.stages),
    "overlap": lambda run: funnel.watchlist_overlap(
        run.stages, run.inputs["watched_ips"], run.settings.countries
    ),
    "trace": lambda run: funnel.trace_watched_ips(
        run.stages, run.inputs["watched_ips"]
    ),
    "main-places": lambda run: funnel.main_place_profile(run.stages["4"], run.settings),
    "single-places": lambda run: clusters.single_place_ips(run.stages["4"]),
    "profiles": lambda run: networks.profile_networks(run.stages["4.1"]),
    "lifetimes": lambda run: tuning.lifetime_threshold_sweep(
        run.stages["4.1"], run.settings
    ),
    "radii": lambda run: tuning.match_radius_sweep(
        run.stages["6.1"], run.stages["1"], run.settings
    ),
    "spread": lambda run: networks.spread_ips(run.stages["5"], run.settings),
    "sites": lambda run: links.ip_network_sites(run.stages["6.1"]),
    "shared": lambda run: located.shared_networks(run.stages["final"]),
    "ranks": lambda run: located.rank_located_ips(run.stages["final"]),
    "backtest": lambda run: located.accuracy_backtest(
        run.stages["final"], run.inputs["sightings"], run.settings.last_hour
    ),
    "coverage": lambda run: coverage.bid_coverage(
        run.stages, run.inputs["bids"], run.day, run.settings.countries
    ),
    "unlocated": lambda run: coverage.unlocated_bid_ips(
        run.stages, run.inputs["bids"], run.day, run.settings.countries
    ),
}

STREAMS: dict[str, type[jobs.StreamJob]] = {
    "raw-sightings": jobs.RawSightings,
    "daily-activity": jobs.DailyActivity,
    "address-spells": jobs.AddressSpells,
    "network-profiles": jobs.NetworkProfiles,
    "bid-coverage": jobs.BidCoverage,
}
