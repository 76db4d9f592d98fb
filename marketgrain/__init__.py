"""Marketplace analytics on Spark: audited sources, a star schema, reports, dashboards, measures and live tables."""

from marketgrain.dashboard.scope import Filters, Scope
from marketgrain.errors import InputError, MissingInputError, RepeatedKeyError
from marketgrain.measures.conditions import Between
from marketgrain.measures.evaluation import evaluate
from marketgrain.measures.publishing import Slicers, publish_pages
from marketgrain.model.star import Model
from marketgrain.model.store import StoredModel
from marketgrain.plans.build import build_model
from marketgrain.plans.refresh import OutputFolder, full_refresh
from marketgrain.plans.statements import ModelSql
from marketgrain.reports.published import PublishedReports, publish_reports
from marketgrain.session import create_session
from marketgrain.sources.inputs import SourceFolder, Sources
from marketgrain.sources.scratch import scratch_space

__all__ = [
    "Between",
    "Filters",
    "InputError",
    "MissingInputError",
    "Model",
    "ModelSql",
    "OutputFolder",
    "PublishedReports",
    "RepeatedKeyError",
    "Scope",
    "Slicers",
    "SourceFolder",
    "Sources",
    "StoredModel",
    "build_model",
    "create_session",
    "evaluate",
    "full_refresh",
    "publish_pages",
    "publish_reports",
    "scratch_space",
]
