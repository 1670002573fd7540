"""Brute-force Python reference implementations of the queries that read pages or export files."""

import json
import re
from copy import copy

from rollcall import schemas
from rollcall.queries.report import BUILD_REPORT_SQL
from tests import naive_pages as read
from tests.samples import SITE, search_url

_KEYS = {
    "voting": "voting_id",
    "member": "member_id",
    "search": "url",
    "print": "print_no",
}
_NULL_PRINT = dict.fromkeys(schemas.PRINT.names)


def is_usable(fetch):
    return (
        fetch["status"] == 200
        and fetch["html"]
        and "unexpected error" not in fetch["html"]
    )


def get_latest_by_key(rows, key, timestamp_col="scraped_at"):
    return {row[key]: row for row in sorted(rows, key=lambda row: row[timestamp_col])}


def _get_join_key(row):
    return row["session_no"], row["vote_no"]


def _print_url(print_no):
    return f"{SITE}zakony/cpt&ID={print_no}"


def _with_scraped_at(rows, timestamp_col):
    return [row | {"scraped_at": row[timestamp_col]} for row in rows]
