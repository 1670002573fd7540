"""A data directory with one Parquet table per input dataset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rollcall import schemas
from rollcall.sources.tables import read_table

TABLES = {
    "votings": schemas.VOTINGS,
    "members": schemas.MEMBERS,
    "voting_prints": schemas.VOTING_PRINTS,
    "election_sheets": schemas.ELECTION_SHEETS,
    "export_files": schemas.EXPORT_FILES,
    "voting_pages": schemas.VOTING_PAGES,
    "member_pages": schemas.MEMBER_PAGES,
    "search_pages": schemas.SEARCH_PAGES,
    "print_pages": schemas.PRINT_PAGES,
}


@dataclass(frozen=True)
class Archive:
    """Reader for the tables at ``<folder>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLES[name])
