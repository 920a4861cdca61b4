"""End-to-end job that materializes stages in order, each reading the previously stored table."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Sequence
from dataclasses import fields, replace
from functools import cache
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from ipanchor.plans.stages import STAGES, StageFrames, sort_for_storage, stages_through
from ipanchor.session import tasks_sized_for
from ipanchor.settings import COUNTRIES, DEFAULT_COUNTRY, DEFAULTS, Settings
from ipanchor.sources.store import PartitionedTable
from ipanchor.sources.tables import SchemaError, Sources
from ipanchor.stages.locations import locate_ips_by_network

log = logging.getLogger(__name__)

ALL_STAGES = tuple(STAGES)
# Stages that downstream consumers need. The six before 5 are each about as large as the feed.
RESULT_STAGES = ("6.1", "final")

_BY_NETWORK_TAG = {"form": "by_network"}


class StageStore:
    """The stage tables in one output directory, each partitioned by country.

    ``store["6.1"]`` reads a stage; ``store.only(["LBN"])["6.1"]`` reads one country's partition.
    """

    def __init__(
        self, spark: SparkSession, folder: str, countries: Sequence[str] | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.countries = countries

    def __getitem__(self, label: str) -> DataFrame:
        table = self.table(label)
        if label == "final":
            tags = table.tags(self.countries or table.partition_values())
            if by_network_countries := [
                c for c, tag in tags.items() if tag and tag | _BY_NETWORK_TAG == tag
            ]:
                raise SchemaError(
                    f"the final table of {', '.join(by_network_countries)} has a row per network, not per"
                    " address; resume the run to get that form back"
                )
        return table.read(self.countries)

    def in_any_form(self, label: str) -> DataFrame:
        """A stage as it is stored, even a final table that has a row per network."""
        return self.table(label).read(self.countries)

    def table(self, label: str) -> PartitionedTable:
        """Return the table for a stage."""
        return PartitionedTable(self.spark, f"{self.folder}/{STAGES[label].table}")

    def only(self, countries: Sequence[str]) -> StageStore:
        """Return a view of this store that reads only the given countries."""
        return StageStore(self.spark, self.folder, countries)

    def require(self, labels: Sequence[str], countries: Sequence[str]) -> None:
        """Raise ``FileNotFoundError`` unless each country's last run stored all these stages."""
        for label in labels:
            if missing := [
                c for c, tag in self.table(label).tags(countries).items() if not tag
            ]:
                raise FileNotFoundError(
                    f"stage {label} is not stored for {', '.join(missing)}"
                )

    def mixed_countries(self, countries: Sequence[str]) -> list[str]:
        """Return the countries whose stages were left inconsistent by an interrupted rerun."""
        tags = [self.table(label).tags(countries) for label in STAGES]

        def tags_match(upstream: dict, downstream: dict) -> bool:
            same_config = all(
                downstream["rules"][name] == v for name, v in upstream["rules"].items()
            )
            return same_config and downstream["run"] == upstream["run"]

        def is_consistent(country: str) -> bool:
            country_tags = [
                stage_tags[country] for stage_tags in tags if stage_tags[country]
            ]
            return all(tags_match(*pair) for pair in pairwise(country_tags))

        return [country for country in countries if not is_consistent(country)]

    def stored_settings(self, countries: Sequence[str]) -> list[Settings]:
        """Return the last run's settings, with one entry per group of countries that share them."""
        tags = [self.table(label).tags(countries) for label in STAGES]
        field_names = {field.name for field in fields(Settings)}
        groups = {}
        for country in countries:
            config = next(
                (t[country]["rules"] for t in reversed(tags) if t[country]), {}
            )
            settings = Settings(
                **{name: config[name] for name in field_names & config.keys()}
            )
            groups.setdefault(settings, []).append(country)
        return [
            replace(settings, countries=members) for settings, members in groups.items()
        ]

    def create_views(self) -> None:
        """Register each stored stage as a temporary view named after its table."""
        for label, stage in STAGES.items():
            if self.table(label).exists():
                self.in_any_form(label).createOrReplaceTempView(stage.table)


def run_job(
    sources: Sources,
    output_dir: str,
    settings: Settings = DEFAULTS,
    *,
    keep: Collection[str] = ALL_STAGES,
    resume: bool = False,
) -> DataFrame:
    """Locate the IPs for the configured countries and time window, and return the stored result.

    All countries run together. Their partitions are overwritten in every stage table, even if a
    country now has no rows; other countries' partitions are untouched. See ``store_stages`` for
    ``keep`` and ``resume``.
    """
    store = StageStore(sources.spark, output_dir)
    store_stages(sources, store, settings, keep=keep, resume=resume)
    return store.only(settings.countries)["final"]


def run_country(
    sources: Sources,
    output_dir: str,
    country: str = DEFAULT_COUNTRY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Call ``run_job`` for a single country."""
    return run_job(sources, output_dir, replace(settings, countries=(country,)))


def store_stages(
    sources: Sources,
    store: StageStore,
    settings: Settings = DEFAULTS,
    *,
    through: str = "final",
    keep: Collection[str] = ALL_STAGES,
    resume: bool = False,
) -> set[tuple[str, str]]:
    """Materialize the stages up to ``through`` and return the reused ``(country, stage)`` pairs.

    Stages before ``through`` are written only if listed in ``keep``. The others are computed on the
    fly, and their stale partitions from earlier runs are cleared for these countries.

    Each completed partition is tagged with its run id and the settings and input table versions
    that produced it. With ``resume``, each country reuses its stored stages up to the first one
    that is missing, belongs to another run, or was built from different settings or inputs. This
    recovers an interrupted run and allows tuning a downstream threshold without rereading the feed.
    """
    labels = stages_through(through)
    kept = [label for label in labels if label in keep or label == through]
    sources.require(
        *[name for label in labels for name in STAGES[label].source_tables()]
    )

    first_tags = store.table(kept[0]).tags(settings.countries) if resume else {}
    config = get_stage_config(kept[0], settings, sources)
    resumed_run_ids = {
        c: tag["run"] for c, tag in first_tags.items() if tag and tag["rules"] == config
    }
    run_ids = {
        country: resumed_run_ids.get(country, uuid.uuid4().hex)
        for country in settings.countries
    }
    for country in run_ids:
        log.info(
            "%s: %s", country, "resumed" if country in resumed_run_ids else "started"
        )

    @cache
    def get_stage_frames(*countries: str) -> StageFrames:
        scoped_settings = replace(settings, countries=countries)
        return _StoreBackedStages(sources, scoped_settings, store.only(countries), kept)

    reused, rebuilt = set(), set()
    with tasks_sized_for(sources["sightings"]):
        for label in labels:
            table, config = store.table(label), get_stage_config(
                label, settings, sources
            )
            tags = {
                country: {"run": run_id, "rules": config}
                for country, run_id in run_ids.items()
            }
            stale = [
                c
                for c, tag in table.tags(run_ids).items()
                if tag != tags[c] or c in rebuilt
            ]
            if label not in kept:
                table.clear(stale)
                continue
            reused |= {(country, label) for country in run_ids if country not in stale}
            if stale:
                stage_df = sort_for_storage(
                    label, STAGES[label].build(get_stage_frames(*stale))
                )
                table.replace(stage_df, {country: tags[country] for country in stale})
                rebuilt.update(stale)
                log.info("stage %s stored for %s", label, ", ".join(stale))
    for country in run_ids:
        log.info("%s: completed through stage %s", country, through)
    return reused


def by_network(
    store: StageStore, countries: Sequence[str], radius_m: float = 500.0
) -> DataFrame:
    """The last step in its form with a row per network, from the stored stages 1 and 6.1."""
    store.require(["1", "6.1"], countries)
    return locate_ips_by_network(
        store.only(countries)["6.1"], store.only(countries)["1"], radius_m
    )


def store_by_network(
    store: StageStore, countries: Sequence[str] = COUNTRIES, radius_m: float = 500.0
) -> DataFrame:
    """Replace the countries' final table, columns and all, by its form with a row per network.

    Jobs and reports that need one row per address refuse that form.
    """
    store = store.only(countries)
    by_network_df = by_network(store, countries, radius_m)
    tags = {
        c: tag and tag | _BY_NETWORK_TAG
        for c, tag in store.table("6.1").tags(countries).items()
    }
    store.table("final").replace(by_network_df, tags)
    return store.in_any_form("final")


def get_stage_config(
    label: str, settings: Settings, sources: Sources | None = None
) -> dict:
    """Return the settings and input versions of a stage and its upstream stages, in tag format."""
    stages = [STAGES[stage_label] for stage_label in stages_through(label)]
    config = {name: getattr(settings, name) for stage in stages for name in stage.rules}
    if sources is not None:
        config |= {
            name: sources.version(name)
            for stage in stages
            for name in stage.source_tables()
        }
    return json.loads(json.dumps(config))


class _StoreBackedStages(StageFrames):
    """Reads the materialized stages (``kept``) from a store and computes the others."""

    def __init__(
        self,
        sources: Sources,
        settings: Settings,
        store: StageStore,
        kept: Collection[str],
    ):
        super().__init__(sources, settings)
        self._store, self._kept = store, kept

    def __getitem__(self, label: str) -> DataFrame:
        return self._store[label] if label in self._kept else super().__getitem__(label)
