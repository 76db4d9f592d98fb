"""Restartable pipeline that refreshes every output from the source files."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from marketgrain.dashboard.offline import export_json
from marketgrain.model.store import StoredModel
from marketgrain.plans.build import build_model
from marketgrain.reports.published import publish_reports
from marketgrain.sources.files import read_manifest, update_manifest
from marketgrain.sources.inputs import SourceFolder

STAGES = ("model", "reports", "dashboard")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolder:
    """Output layout of a refresh, with one directory per stage."""

    path: str

    @property
    def model(self) -> str:
        """Directory for the stored model and its CSV export."""
        return f"{self.path}/model"

    @property
    def reports(self) -> str:
        """Directory for the published reports."""
        return f"{self.path}/reports"

    @property
    def dashboard(self) -> str:
        """Directory for the offline dashboard's JSON."""
        return f"{self.path}/dashboard"


def full_refresh(
    spark: SparkSession,
    source: SourceFolder,
    output: OutputFolder,
    *,
    through: str = STAGES[-1],
    force: bool = False,
) -> list[str]:
    """Run the model, reports and dashboard stages up to and including ``through``. Return the stages that ran.

    Each completed stage records its input version in a manifest: the source fingerprint or the upstream stage's run ID.
    A stage is skipped while that version is unchanged, unless ``force`` is set. After a failure, the refresh resumes
    at the interrupted stage and rewrites it in full.
    """
    stage_runners = {
        "model": lambda: build_model(spark, source, output.model),
        "reports": lambda: publish_reports(
            StoredModel(spark, output.model), output.reports
        ),
        "dashboard": lambda: export_json(
            StoredModel(spark, output.model), output.reports, output.dashboard
        ),
    }
    input_version = source.fingerprint(spark)
    executed_stages: list[str] = []
    for stage in STAGES[: STAGES.index(through) + 1]:
        stage_dir = getattr(output, stage)
        if force or read_manifest(spark, stage_dir).get("made_from") != input_version:
            logger.info("Refreshing the %s in %s", stage, stage_dir)
            update_manifest(spark, stage_dir, made_from=None)
            stage_runners[stage]()
            update_manifest(
                spark, stage_dir, made_from=input_version, run=uuid.uuid4().hex
            )
            executed_stages.append(stage)
        input_version = read_manifest(spark, stage_dir)["run"]
    return executed_stages
