"""Builders for small test inputs. All names, parties and pages are synthetic."""

import json
from datetime import date, datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rollcall import schemas
from rollcall.sources.archive import TABLES

SITE = "https://snem.example/web/Default.aspx?sid="
BASE_TIME = datetime(2024, 3, 5, 9, 7)

HEADER = [
    "Názov politického subjektu",
    "Meno",
    "Priezvisko",
    "Počet platných prednostných hlasov",
    "Podiel platných prednostných hlasov v %",
    "Poradie po zohľadnení prednostného hlasovania",
    "Poradie na hlasovacom lístku",
]


def offset_time(**offset):
    return BASE_TIME + timedelta(**offset)


def make_ballot(member_id, code="[Z]", club="Klub A", name=None):
    name = f"Člen {member_id}" if name is None else name
    return {
        "vote_code": code,
        "member_id": member_id,
        "member_name": name,
        "club": club,
    }


def voting(voting_id, **overrides):
    return {
        "voting_id": voting_id,
        "scraped_at": offset_time(hours=1),
        "voted_at": BASE_TIME,
        "session_label": "Schôdza č. 26",
        "session_no": 26,
        "vote_no": voting_id,
        "title": "Návrh zákona",
        "result_text": "Návrh prešiel",
        "ballots": [make_ballot("1"), make_ballot("2", "[P]", "Klub B")],
    } | overrides


def make_member(member_id, **overrides):
    return {
        "member_id": member_id,
        "scraped_at": BASE_TIME,
        "first_name": "Eva",
        "last_name": f"Vzorová{member_id}",
        "party": "Strana – A",
        "birth_date": date(1980, 3, 5),
        "memberships": ["Klub A"],
    } | overrides


def make_voting_print(vote_no, print_no, **overrides):
    return {
        "session_no": 26,
        "vote_no": vote_no,
        "voted_at": BASE_TIME,
        "print_no": print_no,
        "print_url": f"{SITE}zakony/cpt&ID={print_no}",
        "print_title": "Zákon A",
    } | overrides


def make_sheet(file_name, *candidates, header=HEADER):
    rows = [["Tabuľka"], [], header, *candidates]
    return [
        {"file_name": file_name, "row_no": i, "cells": row}
        for i, row in enumerate(rows, 1)
    ]


def make_export_file(file_name, kind, body, saved_at=BASE_TIME):
    text = body if isinstance(body, str) else json.dumps(body, indent=4)
    return {"file_name": file_name, "saved_at": saved_at, "kind": kind, "body": text}


def make_fetch(html, fetched_at=BASE_TIME, status=200, **key):
    return {
        "url": "page",
        "fetched_at": fetched_at,
        "status": status,
        "html": html,
    } | key


def search_url(session_no, voted_at):
    start, end = (voted_at + timedelta(minutes=offset) for offset in (-1, 1))
    return (
        f"{SITE}schodze/hlasovanie/vyhladavanie_vysledok&Text=&CPT=&CisSchodze={session_no}"
        f"&DatumOd={start:%Y-%m-%d%%20%H:%M:%S}&DatumDo={end:%Y-%m-%d%%20%H:%M:%S}"
    )


def _fields(values):
    return "".join(
        f"<strong>{label}</strong><span>{value}</span>\n"
        for label, value in values.items()
    )


def make_ballot_cell(member_id, code="[Z]", name="Vzorová, Eva"):
    return (
        f'<td>{code} <a href="?PoslanecID={member_id}&amp;x=9">{escape(name)}</a></td>'
    )


def make_club_heading(club):
    return f'<td class="hpo_result_block_title">{club}</td>'


def make_voting_page(*rows, time="5. 3. 2024 9:07", number=12, result="Návrh prešiel"):
    rows = rows or (
        make_club_heading("Klub A"),
        make_ballot_cell(1) + make_ballot_cell(2, "[?]"),
    )
    tallies = {
        "Prítomní": 3,
        "Hlasujúcich": 3,
        "[Z] Za hlasovalo": 2,
        "[P] Proti hlasovalo": 0,
        "[?] Zdržalo sa hlasovania": 1,
        "[N] Nehlasovalo": 0,
        "[0] Neprítomní": 4,
    }
    return f"""
        <div class="voting_stats_summary_panel">
          <div class="grid_4 alpha"><a id="x__schodzaLink">Schôdza č. 26</a></div>
          <div class="grid_4"><span>{time}</span></div>
          <div class="grid_4 omega"><span>{number}</span></div>
          <div class="grid_12 alpha omega"><span>Návrh zákona A &amp; B</span></div>
          <div id="x__votingResultCell"><span>{result}</span></div>
        </div>
        <div id="_sectionLayoutContainer_ctl01_ctl00__resultsTablePanel">{_fields(tallies)}</div>
        <table id="_sectionLayoutContainer_ctl01__resultsTable">
          {"".join(f"<tr>{row}</tr>" for row in rows)}
        </table>"""


def make_member_page(last_name="Nová Vzorová", birth_date="5. 3. 1980"):
    bio = {
        "Meno": "Eva",
        "Titul": "Ing., PhD.",
        "Priezvisko": last_name,
        "Kandidoval(a) za": "Strana – A",
        "Narodený(á)": birth_date,
        "Národnosť": "slovenská",
        "Bydlisko": "Nitra",
        "Kraj": "Nitriansky kraj",
        "E-mail": '<a href="mailto:eva@example.org">eva@example.org</a>',
        "WWW": "",
    }
    return f"""
        <div class="mp_personal_data">{_fields(bio)}</div>
        <div class="mp_foto"><img src="photo/1.jpg"></div>
        <div class="box"><ul><li>Klub A</li><li>Výbor <i>B</i></li></ul></div>"""


def make_search_page(*results):
    rows = "".join(
        f'<tr class="tab_zoznam_alt"><td>{session_no}</td><td></td><td>{vote_no}</td>'
        f"<td><a>{print_no}</a></td><td></td><td></td></tr>"
        for session_no, vote_no, print_no in results
    )
    pager = '<tr class="tab_zoznam_nonalt"><td>1 2 3</td></tr>'
    return f'<table class="tab_zoznam">{pager}{rows}</table>'


def make_print_page(print_no, title="Zákon A"):
    details = {
        "Číslo": print_no,
        "Typ": "Návrh zákona",
        "Dátum doručenia": "1. 2. 2024",
        "Názov": title,
        "Dokumenty": '<a href="doc?id=1&amp;a">Text <b>návrhu</b></a><a>bez odkazu</a>',
    }
    return f'<div class="parliamentary_press_details">{_fields(details)}</div>'


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(spark, rows, schema=schemas.VOTINGS):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_folder(data_dir, **tables):
    """Write each input table as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
