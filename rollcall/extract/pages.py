"""Validate, deduplicate and parse fetched pages."""

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rollcall import schemas
from rollcall.extract.markup import Element, parse
from rollcall.operators.records import first_per_key
from rollcall.operators.sizing import repartition_if_small

USABLE = "usable"

# Soft 404 marker: the site returns this text with HTTP 200 for pages that do not exist.
_ERROR_TEXT = "unexpected error"

# Maximum number of pages a task holds as Python objects at a time.
_PAGE_BATCH_SIZE = 256


class PageExtractor(NamedTuple):
    """A function that extracts raw strings from a page, paired with its Spark return type."""

    find: Callable[[Element], Any]
    kind: DataType


def classify_fetch() -> Column:
    """Classify a fetch as ``usable``, ``bad_status``, ``empty`` or ``error_page``."""
    html = F.col("html")
    return (
        F.when(~F.col("status").eqNullSafe(200), "bad_status")
        .when(html.isNull() | (html == ""), "empty")
        .when(html.contains(_ERROR_TEXT), "error_page")
        .otherwise(USABLE)
    )


def is_usable() -> Column:
    """Check whether a fetch returned a valid page."""
    return classify_fetch() == USABLE


def filter_valid_pages(pages: DataFrame) -> DataFrame:
    """Keep only fetches that returned a valid page."""
    return pages.where(is_usable())


def deduplicate_fetches(
    pages: DataFrame, key: str, filter_keys: DataFrame | None = None
) -> DataFrame:
    """Keep the latest usable fetch per ``key``, falling back to the latest with ``usable`` false.

    If ``filter_keys`` is given, only matching keys are kept, so no other pages are parsed.
    """
    flagged = pages.withColumn("usable", is_usable())
    flagged = flagged.withColumn("html", F.when(F.col("usable"), F.col("html"))).drop(
        "status"
    )
    deduplicated = first_per_key(flagged, [key], F.desc("usable"), F.desc("fetched_at"))
    if filter_keys is not None:
        deduplicated = deduplicated.join(
            filter_keys.select(key).distinct(), key, "left_semi"
        )
    return repartition_if_small(deduplicated)


def extract_page_parts(fetches: DataFrame, **extractors: PageExtractor) -> DataFrame:
    """Replace ``html`` with one column per extractor, parsing each page only once."""
    passthrough_schema = fetches.drop("html").schema
    passthrough_cols = passthrough_schema.names
    extract_fns = [extractor.find for extractor in extractors.values()]
    schema = schemas.struct(
        **{name: extractor.kind for name, extractor in extractors.items()}
    )
    arrow_type = to_arrow_type(schema)
    output_cols = passthrough_cols + schema.names

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _PAGE_BATCH_SIZE):
                chunk = batch.slice(start, _PAGE_BATCH_SIZE)
                pages = (parse(html or "") for html in chunk["html"].to_pylist())
                rows = [
                    tuple(extract(page) for extract in extract_fns) for page in pages
                ]
                cols = (
                    chunk.select(passthrough_cols).columns
                    + pa.array(rows, arrow_type).flatten()
                )
                yield pa.RecordBatch.from_arrays(cols, output_cols)

    return fetches.mapInArrow(parse_batches, schemas.struct(passthrough_schema, schema))


def reject_reason(**failure_conditions: Column) -> Column:
    """Return ``fetch`` for an unusable fetch, otherwise the name of the first failed check."""
    reason = F.when(~F.col("usable"), "fetch")
    for name, condition in failure_conditions.items():
        reason = reason.when(condition, name)
    return reason.alias("reject_reason")


def any_null(*columns: Column | str) -> Column:
    """Check whether any of the columns is null."""
    return F.array_contains(F.array(*map(F.isnull, columns)), True)


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Keep the parsed rows that passed validation and drop ``reject_reason``."""
    return parsed.where(F.isnull("reject_reason")).drop("reject_reason")


def select_rejected(parsed: DataFrame, kind: str) -> DataFrame:
    """Return ``kind``, ``page_key`` (the first input column) and ``reason`` for rejected pages."""
    return parsed.where(F.isnotnull("reject_reason")).select(
        F.lit(kind).alias("kind"),
        F.col(parsed.columns[0]).cast("string").alias("page_key"),
        F.col("reject_reason").alias("reason"),
    )
