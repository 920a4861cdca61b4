"""Locate fixed IP addresses from the Wi-Fi networks that phones report, using Spark."""

from ipanchor.plans.job import StageStore, run_country, run_job
from ipanchor.plans.stages import STAGES, StageFrames
from ipanchor.settings import Settings
from ipanchor.sources.tables import Sources

__all__ = [
    "STAGES",
    "Settings",
    "Sources",
    "StageFrames",
    "StageStore",
    "run_country",
    "run_job",
]
