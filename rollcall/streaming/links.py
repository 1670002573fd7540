"""Streaming job that links votings to prints using incoming search pages."""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollcall.extract.pages import filter_valid_pages
from rollcall.extract.print_pages import with_listing
from rollcall.functions.dates import ntz_to_instant, time_cell
from rollcall.operators.prints import VOTE_KEY, filter_results_with_print
from rollcall.schemas import LONG, TEXT, TIME, struct
from rollcall.sources.partitioned import BucketedTable
from rollcall.streaming.feeds import StreamJob
from rollcall.workspace import materialize

MAX_TIME_GAP = timedelta(days=7)

# Spark adds days to a timestamp in the session time zone, so pad the join bound to cover any DST
# shift. The exact limit is applied to the wall-clock timestamps after the join.
_JOIN_TIME_BOUND = MAX_TIME_GAP + timedelta(hours=3)
_WATERMARK_DELAY = "1 hour"


def _keep_weekly_endpoints(
    stream: DataFrame, time_col: str, event_time_col: str
) -> DataFrame:
    """Keep each week's first and last of the rows differing only in ``time_col``, per Arrow batch.

    Any seven-day range containing one of these rows also contains a weekly endpoint, so no link is
    lost or delayed. This prevents a frequently fetched record from skewing the join on a single
    key. The result is watermarked on the new column ``event_time_col``.
    """
    key_schema = stream.drop(time_col).schema
    keys = key_schema.names

    def aggregate_endpoints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by([*keys, "week"], use_threads=False)
            ranges = grouped.aggregate(
                [(time_col, "min"), (time_col, "max")]
            ).drop_columns("week")
            yield from ranges.rename_columns([*keys, "first", "last"]).to_batches()

    with_week = stream.withColumn("week", time_cell(F.col(time_col), MAX_TIME_GAP))
    ranges = with_week.mapInArrow(
        aggregate_endpoints, struct(key_schema, first=TIME, last=TIME)
    )
    timestamps = F.explode(F.array_distinct(F.array("first", "last")))
    endpoints = ranges.select(*keys, timestamps.alias(time_col))
    with_event_time = endpoints.withColumn(
        event_time_col, ntz_to_instant(F.col(time_col))
    )
    return with_event_time.withWatermark(event_time_col, _WATERMARK_DELAY)


def _get_earliest_links(links: DataFrame) -> DataFrame:
    linked_at = F.min("linked_at").alias("linked_at")
    return links.groupBy("bucket", "voting_id", "print_no").agg(linked_at)


class PrintLinks(StreamJob):
    """Maintains ``links``: each voting's prints and the time each link was first observed.

    A voting record joins to search results with the same ``VOTE_KEY`` fetched within seven days of
    the scrape. Both streams must arrive in event-time order; watermarks then evict state that is
    too old to match.
    """

    @property
    def _links(self) -> BucketedTable:
        schema = struct(voting_id=LONG, print_no=TEXT, linked_at=TIME)
        return BucketedTable(self.spark, f"{self.output}/links", schema, "voting_id")

    def writers(
        self, scrapes: DataFrame, search_pages: DataFrame
    ) -> dict[str, DataStreamWriter]:
        records = scrapes.select("voting_id", *VOTE_KEY, "scraped_at").dropna()
        searches = with_listing(
            filter_valid_pages(search_pages).select("fetched_at", "html")
        )
        results = filter_results_with_print(
            searches.select("fetched_at", F.inline_outer("listing"))
        )
        votings = _keep_weekly_endpoints(records, "scraped_at", "scraped")
        listings = _keep_weekly_endpoints(results, "fetched_at", "fetched")
        time_condition = listings.fetched.between(
            votings.scraped - _JOIN_TIME_BOUND, votings.scraped + _JOIN_TIME_BOUND
        )
        key_conditions = [votings[name] == listings[name] for name in VOTE_KEY]
        matches = votings.join(listings, [*key_conditions, time_condition]).select(
            "voting_id", "print_no", "scraped_at", "fetched_at"
        )
        return {"links": matches.writeStream.foreachBatch(self._store)}

    def _store(self, matches: DataFrame, _: int) -> None:
        in_range = matches.filter(
            F.abs(F.col("fetched_at") - F.col("scraped_at")) <= MAX_TIME_GAP
        )
        links = in_range.withColumn("linked_at", F.greatest("scraped_at", "fetched_at"))
        incoming = materialize(_get_earliest_links(self._links.with_bucket(links)))
        self._links.update(
            self._links.partitions_of(incoming),
            lambda existing: _get_earliest_links(existing.unionByName(incoming)).hint(
                "rebalance", "bucket"
            ),
        )

    def result(self) -> DataFrame:
        return self._links.read().drop("bucket")
