"""Tests for history queries when one record is scraped many times within a single second."""

import random
from itertools import groupby, pairwise

import pytest

from rollcall import schemas
from rollcall.analytics import quality
from tests.comparing import assert_rows
from tests.samples import make_ballot, make_dataframe, offset_time, make_member, voting

pytestmark = pytest.mark.usefixtures("many_small_tasks")

BURST_TIMESTAMPS = [offset_time(microseconds=i) for i in range(1500)]


def make_value_runs(*values):
    """Return one value per scrape: short runs around one spanning several window partitions."""
    rng = random.Random(1)
    return [
        values[0] if 300 < i < 1200 else rng.choice(values)
        for i in range(len(BURST_TIMESTAMPS))
    ]


@pytest.fixture
def slice_sizes(monkeypatch):
    """Record the row count of each partition that history queries pass to a window operator."""
    sizes = []

    def spy_on(name):
        operator = getattr(quality, name)

        def spy(df, by, order, part, *args, **kwargs):
            sizes.extend(row["count"] for row in df.groupBy(part).count().collect())
            return operator(df, by, order, part, *args, **kwargs)

        monkeypatch.setattr(quality, name, spy)

    spy_on("runs")
    spy_on("with_previous")
    return sizes


def test_ballot_corrections_split_burst_across_window_partitions(spark, slice_sizes):
    scrapes = list(zip(BURST_TIMESTAMPS, make_value_runs("[Z]", "[P]", None)))
    rows = [
        voting(7, scraped_at=time, ballots=[make_ballot("1", code)])
        for time, code in scrapes
    ]
    corrections_df = quality.ballot_corrections(
        make_dataframe(spark, [voting(1), *rows, *rows[:50], voting(9)])
    )
    assert_rows(
        corrections_df[
            "voting_id", "previous_scraped_at", "old_code", "scraped_at", "new_code"
        ],
        [(7, *old, *new) for old, new in pairwise(scrapes) if old[1] != new[1]],
    )
    assert max(slice_sizes) < len(BURST_TIMESTAMPS) / 4


def test_bio_history_splits_burst_across_window_partitions(spark, slice_sizes):
    scrapes = list(zip(BURST_TIMESTAMPS, make_value_runs("Strana A", "", None)))
    rows = [make_member("7", scraped_at=time, party=party) for time, party in scrapes]
    other_members = [make_member(member_id, party="Strana B") for member_id in "19"]
    history_df = quality.bio_history(
        make_dataframe(spark, [*rows, *rows[:50], *other_members], schemas.MEMBERS)
    )
    versions = [list(group) for _, group in groupby(scrapes, lambda scrape: scrape[1])]
    end_times = [version[0][0] for version in versions[1:]] + [None]
    assert_rows(
        history_df[
            "member_id", "version", "valid_from", "party", "valid_to", "n_scrapes"
        ],
        [
            ("7", i + 1, *version[0], end_times[i], len(version))
            for i, version in enumerate(versions)
        ]
        + [
            (row["member_id"], 1, row["scraped_at"], row["party"], None, 1)
            for row in other_members
        ],
    )
    assert max(slice_sizes) < len(BURST_TIMESTAMPS) / 4
