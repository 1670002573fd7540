"""Helpers for writing a job's output tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from rollcall.sources.tables import write_table
from rollcall.workspace import run_concurrently

log = logging.getLogger(__name__)


def _write_and_log(rows: DataFrame, path: str) -> DataFrame:
    written = write_table(rows, path)
    if log.isEnabledFor(logging.INFO):
        log.info("wrote %d rows to %s", written.count(), path)
    return written


def write_tables(output_dir: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Overwrite the ``<output_dir>/<name>`` tables concurrently, log row counts and read them back."""
    spark = next(iter(tables.values())).sparkSession
    writes = (
        partial(_write_and_log, rows, f"{output_dir}/{name}")
        for name, rows in tables.items()
    )
    return dict(zip(tables, run_concurrently(spark, *writes)))
