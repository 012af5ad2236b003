"""The daily batch job: extract responses to the landing zone, load bronze, build silver and gold, and run checks."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import date

from tillhouse.ingest.bronze import load_bronze
from tillhouse.ingest.entities import ENTITIES
from tillhouse.ingest.extract import extract_all
from tillhouse.periods import or_today
from tillhouse.plans.build import build_models
from tillhouse.quality.suite import SuiteResult, run_suite
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.journal import CommitLog
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class DailyBatch:
    """Refreshes a warehouse for one run date. Safe to run and retry from any scheduler.

    Stage progress is recorded in the warehouse. If the previous run had the same run date and did not
    finish, the next one resumes at the unfinished stage; otherwise it starts from the beginning.
    ``on_progress`` is called with the name of each completed stage and each loaded bronze table.
    """

    def __init__(
        self,
        responses: Dataset,
        zone: LandingZone,
        warehouse: Warehouse,
        on_progress: Callable[[str], None] = lambda step: None,
    ) -> None:
        self._responses = responses
        self._zone = zone
        self._warehouse = warehouse
        self._on_progress = on_progress
        self._journal = CommitLog(warehouse.spark, f"{warehouse.root}/daily_runs")

    def run(self, run_date: date | None = None) -> SuiteResult:
        """Refresh the warehouse and run the quality checks. The run succeeded only if the result has ``passed``."""
        self.refresh(run_date)
        return run_suite(self._warehouse)

    def refresh(self, run_date: date | None = None) -> list[str]:
        """Run extract, load and build for ``run_date`` (default: today), and return the stages executed.

        Errors propagate, so no stage runs after a failed one.
        """
        run_date = or_today(run_date)
        stages = {
            "extract": lambda: extract_all(
                self._responses, ENTITIES, self._zone, [run_date]
            ),
            "load": lambda: load_bronze(
                self._zone, self._warehouse, run_date, on_loaded=self._on_progress
            ),
            "build": lambda: build_models(self._warehouse, as_of=run_date),
        }
        pending_stages = self._unfinished_stages(run_date) or list(stages)
        self._record(run_date, pending_stages)
        for stage_number, stage in enumerate(pending_stages, start=1):
            log.info("Run date %s: starting %s", run_date, stage)
            stages[stage]()
            self._record(run_date, pending_stages[stage_number:])
            self._on_progress(stage)
        return pending_stages

    def _unfinished_stages(self, run_date: date) -> list[str]:
        last_entry = self._journal.latest()
        return (
            last_entry["due"]
            if last_entry and last_entry["run_date"] == run_date.isoformat()
            else []
        )

    def _record(self, run_date: date, pending_stages: list[str]) -> None:
        self._journal.add({"run_date": run_date.isoformat(), "due": pending_stages})
