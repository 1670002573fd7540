"""Tests for column expressions against hand-computed expected values."""

import unicodedata
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rollcall.functions import dates, numbers, people, text, urls, votes
from rollcall.schemas import DATE, INT, TEXT, TIME, struct
from tests.samples import SITE, make_dataframe

DST_GAP_TIME = datetime(2024, 3, 31, 2, 30)

CASES = {
    "vote_label": (
        votes.vote_label,
        TEXT,
        {"[?]": "zdrzal", "[X]": "neplatny", "[z]": None},
    ),
    "outcome": (
        votes.outcome,
        TEXT,
        {
            "Návrh prešiel": "ano",
            "NÁVRH NEPREŠIEL": "nie",
            "Parlament nebol uznášaniaschopný": "nie",
            "nebol, no prešiel": "ano",
            "Hlasovanie zrušené": None,
            unicodedata.normalize("NFD", "prešiel"): None,
        },
    ),
    "title_count": (
        people.title_count,
        TEXT,
        {
            "doc. Ing., PhD.": 3,
            "M. A., MSc., Ph.D.": 3,
            "Ing.\xa0Ing.": 2,
            "Mgr. art.": 1,
            "Dis. art.": 1,
            "Dis. art": 0,
            "ing. CSc. Ing.PhD.": 0,
            "": 0,
            None: 0,
        },
    ),
    "normalize_party": (people.normalize_party, TEXT, {"A – B–C – D": "A - B–C - D"}),
    "region_name": (
        people.region_name,
        TEXT,
        {"Horný kraj": "Horný", " kraj": "", "": None},
    ),
    "last_token": (
        text.last_token,
        TEXT,
        {"9. obdobie, 26\n": "26", "a b ": "b", " ": None},
    ),
    "words": (
        text.words,
        TEXT,
        {"Zákon č.12/A_b – ŠKOLA": ["zákon", "č", "12", "a", "b", "škola"]},
    ),
    "fold_name": (text.fold_name, TEXT, {"Ľubomír ŽIAK": "lubomir ziak", "Łø": "łø"}),
    "first_number": (
        numbers.first_number,
        TEXT,
        {"9. obdobie, 26": 9, "x": None, "9" * 20: None},
    ),
    "whole_number": (
        lambda col: numbers.whole_number(col, INT),
        TEXT,
        {
            "-007": -7,
            "+1": None,
            "1\n": None,
            "1.0": None,
            "١": None,
            "2147483648": None,
        },
    ),
    "decimal_number": (
        numbers.decimal_number,
        TEXT,
        {"-1.25": -1.25, "1.": None, "1e3": None},
    ),
    "clip": (lambda col: numbers.clip(col, 0, 150), INT, {-3: 0, 7: 7, 156: 150}),
    "percent": (
        lambda col: numbers.percent(F.lit(1), col),
        INT,
        {64: 1.562, 8000: 0.012, 0: None},
    ),
    "parse_date": (
        dates.parse_date,
        TEXT,
        {
            "29. 02.\xa0\t1980": date(1980, 2, 29),
            "29. 2. 1981": None,
            "1.2.1980": None,
            "1. 1. 0000": None,
        },
    ),
    "parse_time": (
        dates.parse_time,
        TEXT,
        {
            "05. 03. 2024 9:7": datetime(2024, 3, 5, 9, 7),
            "31. 3. 2024 2:30": DST_GAP_TIME,
            "31. 2. 2024 9:07": None,
            "5. 3. 2024 24:00": None,
        },
    ),
    "time_text": (
        dates.time_text,
        TIME,
        {DST_GAP_TIME.replace(minute=7): "31. 3. 2024 2:07"},
    ),
    "age_years": (
        lambda col: dates.age_years(F.lit(date(1980, 2, 29)), col),
        DATE,
        {date(2025, 2, 28): 44, date(2025, 3, 1): 45, date(2024, 2, 29): 44},
    ),
    "hour_of": (dates.hour_of, TIME, {DST_GAP_TIME: datetime(2024, 3, 31, 2)}),
    "time_cell": (
        lambda col: dates.time_cell(col, timedelta(minutes=30)),
        TIME,
        {
            datetime(1970, 1, 1, 0, 30): 1,
            datetime(1969, 12, 31, 23, 59, 59, 999_999): -1,
        },
    ),
    "instant_round_trip": (
        lambda col: dates.instant_to_utc_ntz(dates.ntz_to_instant(col)),
        TIME,
        {ts: ts for ts in (DST_GAP_TIME, datetime(2024, 10, 27, 2, 30, 0, 1))},
    ),
    "print_url": (urls.print_url, TEXT, {"77": f"{SITE}zakony/cpt&ID=77"}),
    "search_url": (
        lambda col: F.substring_index(
            urls.search_url(F.lit(26), col), "CisSchodze=", -1
        ),
        TIME,
        {
            datetime(
                2024, 1, 1
            ): "26&DatumOd=2023-12-31%2023:59:00&DatumDo=2024-01-01%2000:01:00",
            DST_GAP_TIME: "26&DatumOd=2024-03-31%2002:29:00&DatumDo=2024-03-31%2002:31:00",
        },
    ),
    "member_id_from_link": (
        urls.member_id_from_link,
        TEXT,
        {
            "?a&PoslanecID=12&x=9": "12",
            "?PoslanecID=7": "7",
            "?PoslanecID=&x": "",
            "?id=1": None,
        },
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    expression, input_type, expected = CASES[name]
    expected = {None: None} | expected
    input_df = make_dataframe(
        spark, [{"value": value} for value in expected], struct(value=input_type)
    )
    assert (
        dict(input_df.select("value", expression(F.col("value"))).collect()) == expected
    )
