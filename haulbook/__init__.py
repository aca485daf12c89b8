"""Clean, aggregate, publish and analyse product deliveries on Apache Spark."""

from haulbook.operators.invariants import InvariantError
from haulbook.operators.totals import clean, summarize
from haulbook.plans.job import publish, run_job
from haulbook.settings import Settings, SettingsError, load_settings
from haulbook.sources.slices import SliceTable
from haulbook.sources.workspace import workspace

__all__ = [
    "InvariantError",
    "Settings",
    "SettingsError",
    "SliceTable",
    "clean",
    "load_settings",
    "publish",
    "run_job",
    "summarize",
    "workspace",
]
