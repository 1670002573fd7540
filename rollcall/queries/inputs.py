"""Common input DataFrames for queries."""

from pyspark.sql import DataFrame

from rollcall.analytics.crawl import PAGE_PARSERS
from rollcall.extract.election_sheets import extract_candidates
from rollcall.operators.records import current_members, current_votings
from rollcall.sources.archive import TABLES, Archive
from rollcall.streaming.feeds import read_parquet_stream


class QueryInputs(Archive):
    """A data directory with accessors that deduplicate records and apply corrections."""

    def votings(self) -> DataFrame:
        """Return the latest record for each voting."""
        return current_votings(self["votings"])

    def members(self) -> DataFrame:
        """Return the latest record for each member."""
        return current_members(self["members"])

    def elections(self) -> DataFrame:
        """Return the elected candidates."""
        return extract_candidates(self["election_sheets"])

    def crawl(self) -> dict[str, DataFrame]:
        """Return the fetch tables, keyed by page type."""
        return {kind: self[f"{kind}_pages"] for kind in PAGE_PARSERS}

    def stream(self, name: str) -> DataFrame:
        """Read a table's Parquet files as a streaming DataFrame."""
        return read_parquet_stream(self.spark, self.path(name), TABLES[name])
