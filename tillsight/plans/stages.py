"""End-to-end pipeline from raw workbooks to narrative reports, resumable at each of its five stages."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillsight import schemas
from tillsight.defaults import CHURN_WINDOW_DAYS
from tillsight.models.tuning import NUM_TRIALS
from tillsight.operators.prompts import LanguageModel
from tillsight.plans import outputs
from tillsight.plans.churn import train_and_score
from tillsight.plans.features import build_features
from tillsight.plans.ingest import ingest_workbooks
from tillsight.plans.insights import build_insight_reports
from tillsight.plans.segments import segment_customers
from tillsight.sources.files import create_marker, list_names
from tillsight.sources.tables import MissingInputError, get_completion_time, read_table

log = logging.getLogger(__name__)

# Stages in execution order, each mapped to the output table and schema that the next stage reads.
STAGE_TABLES = {
    "ingest": (outputs.CLEAN_TRANSACTIONS, schemas.LINE_SCHEMA),
    "features": (outputs.CUSTOMER_FEATURES, schemas.CUSTOMER_FEATURES_SCHEMA),
    "segments": (outputs.SEGMENTED_CUSTOMERS, schemas.SEGMENTED_CUSTOMER_SCHEMA),
    "churn": (outputs.SCORED_CUSTOMERS, schemas.SCORED_CUSTOMER_SCHEMA),
    "insights": (outputs.INSIGHT_DOCUMENTS, None),
}
STAGES = tuple(STAGE_TABLES)


@dataclass(frozen=True)
class StagedRun:
    """A pipeline run that writes to ``output``. Only ingest needs ``files``, and only insights needs ``replies``.

    Marker files in ``_stages`` record every stage start and end. A stage counts as finished when it has
    ended since it or any upstream stage last started, and its output table is still complete.
    """

    spark: SparkSession
    output: str
    files: DataFrame | None = None
    replies: DataFrame | LanguageModel | None = None
    window_days: int = CHURN_WINDOW_DAYS
    tune: bool = False
    trials: int = NUM_TRIALS

    def run_all(self, *, restart: bool = False) -> DataFrame:
        """Resume from the first unfinished stage, or rerun all if ``restart``, and return the scored customers."""
        for stage in STAGES[0 if restart else len(self.finished_stages()) :]:
            self.run_stage(stage)
        return self._table_of("churn")

    def run_stage(self, stage: str) -> None:
        """Run one stage on the previous stage's output, invalidating all downstream stages."""
        if stage not in STAGES:
            raise ValueError(
                f"Unknown stage {stage!r}; the stages are {', '.join(STAGES)}"
            )
        source = self._input_of(stage)
        log.info("Starting the stage %s", stage)
        self._note(stage, "started")
        self._jobs()[stage](source)
        self._note(stage, "ended")

    def finished_stages(self) -> tuple[str, ...]:
        """Return the stages before the first unfinished one, which can be skipped on resume."""
        ended = self._ended_stages()
        unfinished_indices = (
            index
            for index, stage in enumerate(STAGES)
            if stage not in ended or not self._has_table(stage)
        )
        return STAGES[: next(unfinished_indices, None)]

    def _jobs(self) -> dict[str, Callable[[DataFrame], object]]:
        return {
            "ingest": lambda files: ingest_workbooks(files, self.output),
            "features": lambda transactions: build_features(
                transactions, self.output, self.window_days
            ),
            "segments": lambda features: segment_customers(features, self.output),
            "churn": lambda segmented: train_and_score(
                segmented, self.output, tune=self.tune, trials=self.trials
            ),
            "insights": lambda scored: build_insight_reports(
                scored, self.replies, self.output, self.window_days
            ),
        }

    def _input_of(self, stage: str) -> DataFrame:
        if stage == "insights" and self.replies is None:
            raise MissingInputError(
                "The stage insights needs a table of replies or a language model"
            )
        if stage != "ingest":
            return self._table_of(STAGES[STAGES.index(stage) - 1])
        if self.files is None:
            raise MissingInputError("The stage ingest needs the workbook files")
        return self.files

    def _has_table(self, stage: str) -> bool:
        return (
            get_completion_time(self.spark, f"{self.output}/{STAGE_TABLES[stage][0]}")
            is not None
        )

    def _table_of(self, stage: str) -> DataFrame:
        table, schema = STAGE_TABLES[stage]
        if not self._has_table(stage):
            raise MissingInputError(
                f"{self.output}/{table} is missing or half-written; run the stage {stage} first"
            )
        return read_table(self.spark, f"{self.output}/{table}", schema)

    def _notes(self) -> list[str]:
        return list_names(self.spark, f"{self.output}/_stages")

    def _note(self, stage: str, event: str) -> None:
        create_marker(
            self.spark,
            f"{self.output}/_stages/{len(self._notes()):08d}-{stage}-{event}",
        )

    def _ended_stages(self) -> set[str]:
        ended: set[str] = set()
        for _, stage, event in (marker.split("-") for marker in self._notes()):
            ended = (
                ended | {stage}
                if event == "ended"
                else ended & set(STAGES[: STAGES.index(stage)])
            )
        return ended
