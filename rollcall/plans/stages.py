"""Resumable, staged pipeline from crawled pages to the report."""

import logging
import uuid
from dataclasses import dataclass, field
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rollcall import schemas
from rollcall.analytics.report import DEFAULT_REPORT_SETTINGS, ReportSettings
from rollcall.functions.urls import DEFAULT_SITE
from rollcall.plans import collect
from rollcall.plans.combine import build_ballot_facts
from rollcall.plans.report import build_report
from rollcall.sources import files
from rollcall.sources.archive import Archive
from rollcall.sources.tables import empty_table, read_table
from rollcall.workspace import run_concurrently

log = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A stage's output schema, upstream stages (``needs``) and source tables (``reads``)."""

    schema: StructType
    needs: tuple[str, ...] = ()
    reads: tuple[str, ...] = ()


STAGES = {
    "votings": Stage(schemas.VOTINGS, (), ("voting_pages",)),
    "members": Stage(schemas.MEMBERS, ("votings",), ("member_pages",)),
    "voting_prints": Stage(
        schemas.VOTING_PRINTS, ("votings",), ("search_pages", "print_pages")
    ),
    "elections": Stage(schemas.ELECTIONS, (), ("election_sheets",)),
    "ballot_facts": Stage(
        schemas.BALLOT_FACTS, ("votings", "members", "elections", "voting_prints")
    ),
    "report": Stage(schemas.REPORT, ("ballot_facts",)),
}

# Stages in the same list are independent and run concurrently.
_RUN_ORDER = [
    ["votings", "elections"],
    ["members", "voting_prints"],
    ["ballot_facts"],
    ["report"],
]


@dataclass(frozen=True)
class CrawlToReportPipeline:
    """Processes the pages and sheets in ``crawl``, writing each stage to ``<output>/<stage>``.

    A stage's ``_FINISHED`` marker is cleared before it starts and populated after its last write.
    It records the settings, the upstream run IDs, and a fingerprint of the input files (count,
    size and latest modification time). A stage is therefore rerun if it was only partially
    written or its inputs have changed.
    """

    crawl: Archive
    output: str
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS
    site: str = DEFAULT_SITE
    # Input file fingerprints, cached before any stage of the current run reads the files.
    _fingerprints: dict[str, Any] = field(
        default_factory=dict, init=False, compare=False
    )

    def run(self) -> DataFrame:
        """Run all incomplete or stale stages and return the report."""
        self._fingerprints.clear()
        for names in _RUN_ORDER:
            run_concurrently(
                self.crawl.spark, *(partial(self._resume, name) for name in names)
            )
        return self.table("report")

    def run_stage(self, name: str) -> None:
        """Run one stage, even if it is up to date. Its upstream stages must be finished."""
        inputs = {upstream: self.table(upstream) for upstream in STAGES[name].needs}
        files.write_marker(self.crawl.spark, self._marker(name), {})
        metadata = {"run": uuid.uuid4().hex, "made_from": self._made_from(name)}
        metadata["rows"] = n_rows = self._build(name, inputs).count()
        files.write_marker(self.crawl.spark, self._marker(name), metadata)
        log.info("stage %s wrote %d rows", name, n_rows)

    def is_finished(self, name: str) -> bool:
        """Return whether the stage completed with the current settings and inputs."""
        is_current = self._receipt(name).get("made_from") == self._made_from(name)
        return is_current and all(map(self.is_finished, STAGES[name].needs))

    def table(self, name: str) -> DataFrame:
        """Read the output table of a finished stage."""
        if not self.is_finished(name):
            raise RuntimeError(f"stage {name} has not been finished")
        if self._receipt(name)["rows"] == 0:
            return empty_table(self.crawl.spark, STAGES[name].schema)
        return read_table(
            self.crawl.spark, f"{self.output}/{name}/{name}", STAGES[name].schema
        )

    def _resume(self, name: str) -> None:
        if self.is_finished(name):
            log.info("stage %s is already finished", name)
        else:
            self.run_stage(name)

    def _build(self, name: str, inputs: dict[str, DataFrame]) -> DataFrame:
        crawl = self.crawl
        output = f"{self.output}/{name}"
        builders = {
            "votings": lambda: collect.build_votings(crawl["voting_pages"], output),
            "members": lambda votings: collect.build_members(
                votings, crawl["member_pages"], output
            ),
            "voting_prints": lambda votings: collect.build_voting_prints(
                votings, crawl["search_pages"], crawl["print_pages"], output, self.site
            ),
            "elections": lambda: collect.build_elections(
                crawl.spark, crawl.path("election_sheets"), output
            ),
            "ballot_facts": lambda **tables: build_ballot_facts(
                output=output, **tables
            ),
            "report": lambda ballot_facts: build_report(
                ballot_facts, output, self.settings
            ),
        }
        return builders[name](**inputs)

    def _marker(self, name: str) -> str:
        return f"{self.output}/{name}/_FINISHED"

    def _receipt(self, name: str) -> dict[str, Any]:
        return files.read_marker(self.crawl.spark, self._marker(name)) or {}

    def _fingerprint(self, table: str) -> Any:
        if table not in self._fingerprints:
            self._fingerprints[table] = files.fingerprint(
                self.crawl.spark, self.crawl.path(table)
            )
        return self._fingerprints[table]

    def _made_from(self, name: str) -> dict[str, Any]:
        settings = {"voting_prints": self.site, "report": repr(self.settings)}
        run_ids = {
            upstream: self._receipt(upstream).get("run")
            for upstream in STAGES[name].needs
        }
        inputs = {table: self._fingerprint(table) for table in STAGES[name].reads}
        return {
            "data": self.crawl.folder,
            "settings": settings.get(name),
            **run_ids,
            **inputs,
        }
