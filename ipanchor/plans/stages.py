"""Pipeline stage definitions: execution order, input tables and settings."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipanchor.operators.joins import SkewSample
from ipanchor.operators.snapshots import columnar_checkpoint
from ipanchor.settings import DEFAULTS, Settings
from ipanchor.sources.tables import Sources
from ipanchor.stages import locations, networks, sightings


class StageTables(Protocol):
    """The stage outputs of one run, keyed by stage label."""

    def __getitem__(self, label: str) -> DataFrame: ...


@dataclass(frozen=True)
class Stage:
    """A single pipeline stage.

    ``inputs`` lists upstream stage labels and source table names. ``rules`` lists the settings the
    stage depends on; changing other settings does not invalidate its stored output. A stage with
    ``shares_traffic`` joins on feed keys and receives the run's skew sample of hot keys.
    """

    table: str
    transform: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    rules: tuple[str, ...] = ()
    shares_traffic: bool = False

    def source_tables(self) -> list[str]:
        """Return the inputs that are source tables rather than upstream stages."""
        return [name for name in self.inputs if name not in STAGES]

    def build(self, run: StageFrames) -> DataFrame:
        """Resolve the stage's inputs from ``run`` and apply its transform."""
        inputs = [
            run[name] if name in STAGES else run.sources[name] for name in self.inputs
        ]
        skew_kwargs = {"traffic": run.traffic} if self.shares_traffic else {}
        return self.transform(*inputs, run.settings, **skew_kwargs)


STAGES = {
    "1": Stage(
        "raw_sightings",
        sightings.select_sightings,
        inputs=("sightings",),
        rules=("first_hour", "last_hour"),
    ),
    "2": Stage(
        "without_outliers",
        sightings.drop_outliers,
        inputs=("1",),
        rules=("outlier_rank", "exact_counts"),
        shares_traffic=True,
    ),
    "3": Stage(
        "without_blocked",
        sightings.drop_datacenters_and_names,
        inputs=("2", "datacenters"),
        rules=("blocked_words",),
        shares_traffic=True,
    ),
    "3.1": Stage(
        "with_locations",
        sightings.require_locations,
        inputs=("3",),
        rules=("min_locations", "location_digits"),
        shares_traffic=True,
    ),
    "4": Stage(
        "with_networks",
        networks.attach_networks,
        inputs=("3.1", "network_dictionary"),
        shares_traffic=True,
    ),
    "4.1": Stage(
        "colocated_networks",
        networks.keep_colocated_networks,
        inputs=("4",),
        rules=(
            "max_networks",
            "place_link_m",
            "min_place_share",
            "max_place_diagonal_m",
        ),
        shares_traffic=True,
    ),
    "5": Stage(
        "lasting_networks",
        networks.keep_lasting_networks,
        inputs=("4.1",),
        rules=("network_link_m", "min_days", "min_devices", "last_seen"),
        shares_traffic=True,
    ),
    "6": Stage(
        "compact_networks",
        networks.drop_spread_ips,
        inputs=("5",),
        rules=("max_spread_m",),
    ),
    "6.1": Stage(
        "anchor_networks",
        networks.blank_split_names,
        inputs=("6",),
        rules=("name_link_m", "dominant_share"),
    ),
    "final": Stage(
        "located_ips",
        locations.locate_ips,
        inputs=("6.1", "1"),
        rules=(
            "max_names",
            "match_radius_m",
            "accuracy_quantile",
            "accuracy_step_m",
            "list_unobserved",
        ),
        shares_traffic=True,
    ),
}

# These stages never add IPs. The final stage rereads stage 1 and can reintroduce dropped ones.
NARROWING_STAGES = tuple(label for label in STAGES if label != "final")

# Stages that the next stage reads twice: once to evaluate the IPs and once to filter the rows.
# Stage 3 is also read twice, but it is only a filter and cheaper to recompute than to checkpoint.
_REUSED_STAGES = ("4",)
# For runs that reach this stage, repartitioning stage 1 by IP saves more than the shuffle costs.
_REPARTITION_STAGE = "4"
_SORT_COLUMNS = (
    "country_code",
    "ip",
    "network_id",
    "ssid",
    "bssid",
    "ifa",
    "timestamp_ms",
)


def stages_through(last_label: str) -> list[str]:
    """Return the stage labels up to and including ``last_label``."""
    labels = list(STAGES)
    return labels[: labels.index(last_label) + 1]


def sort_for_storage(label: str, df: DataFrame) -> DataFrame:
    """Sort a stage's output within partitions by IP, network and device.

    Adjacent rows then share most values, which compresses files and later shuffles better. Only
    stage 1 is repartitioned, with skewed IPs split across tasks; the others keep its partitioning.
    """
    sort_columns = [column for column in _SORT_COLUMNS if column in df.columns]
    if label == "1":
        # Presorting also shrinks this shuffle. observe() stops the optimizer removing the sort.
        df = df.sortWithinPartitions(*sort_columns).observe("gathered", F.count("*"))
        df = df.hint("rebalance", "ip")
    return df.sortWithinPartitions(*sort_columns)


class StageFrames:
    """The stage DataFrames of a run, built lazily and not written to tables.

    Stage 2 omits its count and rank columns, which no downstream stage reads. Stages listed in
    ``reused`` are checkpointed; use it for those that will be read more than once.
    """

    def __init__(
        self,
        sources: Sources,
        settings: Settings = DEFAULTS,
        reused: Iterable[str] = (),
    ):
        self.sources = sources
        self.settings = settings
        self._reused = set(reused)
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def overlapping(cls, sources: Sources, *settings: Settings) -> list[StageFrames]:
        """Create one run per ``settings`` entry, reading and shuffling shared sightings once."""
        selected_df = sources["sightings"].filter(
            reduce(or_, map(sightings.is_selected, settings))
        )
        feed_df = columnar_checkpoint(sort_for_storage("1", selected_df))
        runs = [cls(sources, run_settings) for run_settings in settings]
        for run in runs:
            run._frames["1"] = sightings.select_sightings(feed_df, run.settings)
        return runs

    def __getitem__(self, label: str) -> DataFrame:
        if label not in self._frames:
            # Mark inputs lazily to avoid checkpointing a stage that has no downstream consumer.
            self._reused.update(
                name for name in STAGES[label].inputs if name in _REUSED_STAGES
            )
            if label == _REPARTITION_STAGE:
                self._reused.add("1")
            stage_df = self._build(label)
            if label in self._reused:
                stage_df = columnar_checkpoint(sort_for_storage(label, stage_df))
            self._frames[label] = stage_df
        return self._frames[label]

    @cached_property
    def traffic(self) -> SkewSample:
        """The skew sample that identifies the run's hot keys."""
        return sightings.build_feed_skew_sample(self["1"])

    def _build(self, label: str) -> DataFrame:
        if label == "2":
            return sightings.exclude_outliers(
                self["1"], self.settings, traffic=self.traffic
            )
        return STAGES[label].build(self)
