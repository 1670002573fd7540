"""Generate a small edge-case dataset with many nulls, ties, duplicates and boundary values.

All of the data is synthetic, including the malformed pages and files.
"""

import json
import random
import unicodedata
from datetime import date, datetime, timedelta

from rollcall import schemas
from tests import samples

_MEMBER_ID_POOLS = (
    ["9", "10", "11", "12", "13", "14", "15", "16", "17", "18", "007", ""],
    ["20", "21", "22", "23", "24", "25", "26", "ž", "😀", "￮"],
)
_CLUBS = ["Klub A", "Klub Ž", "Nezaradení"]
_DAYS = [
    datetime(2023, 12, 31, 23, 0),
    datetime(2024, 1, 1),
    datetime(2024, 2, 28, 23, 30),
    datetime(2024, 2, 29, 10, 0),
    datetime(2024, 3, 1, 10, 0),
    datetime(2024, 3, 29, 10, 0),
    datetime(2024, 3, 31, 1, 59),
    datetime(2024, 9, 30, 22, 0),
    datetime(2024, 10, 27, 2, 0),
    datetime(2024, 12, 31),
    datetime(2025, 1, 1),
    datetime(2025, 2, 7, 20, 0),
]
_MINUTES = [0, 0, 1, 30, 31, 60, 91, 121]
_DELAYS = [timedelta(hours=hours) for hours in (-1, 0, 1, 1, 2, 30, 72, 72.001, 2000)]
_RESULTS = ["Návrh prešiel"] * 4 + ["Návrh neprešiel"] * 4
_EDGE_CASE_RESULTS = [
    "NÁVRH NEPREŠIEL",
    "Snem NEBOL schopný uznášať sa",
    "prešiel, hoci nebol",
    unicodedata.normalize("NFD", "Návrh prešiel"),
    "",
    None,
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    ' a, "b" \\ ',
    "a\r\nb\rc\n",
    "#null",
    "\\",
    '"',
    "\xa0x ",
]
_WORDS = "Zákon o lesoch vodách cestách ŠKOLÁCH daniach mostoch č 12 2024".split()
_NAMES = [
    "Nová",
    "Nova",
    "NOVÁK",
    "Stará Nová",
    " Malý\xa0Veľký ",
    "Velky",
    "Li",
    " ",
    "",
    None,
]
_PARTIES = ["Strana – A", "Strana – A", "Strana B", "", None]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, *edge_cases, odds=0.12):
        return self.choice(edge_cases) if self.random() < odds else default

    def moment(self):
        return self.choice(_DAYS) + timedelta(minutes=self.choice(_MINUTES))

    def title(self):
        return self.mostly(
            " ".join(self.sample(_WORDS, self.randint(7, 11))), *_EDGE_CASE_TEXTS
        )

    def with_copies(self, rows):
        rows = rows + self.sample(rows, len(rows) // 8)
        return self.sample(rows, len(rows))


def _ballots(rng, member_ids, voted_at):
    club_votes = {
        club: rng.mostly(rng.choice(["[Z]", "[Z]", "[P]"]), "[?]", "[0]")
        for club in _CLUBS
    }
    ballots = []
    for i, member_id in enumerate(member_ids):
        club = _CLUBS[(i + (i == 1 and voted_at.month > 3)) % 3]
        code = rng.mostly(
            club_votes[club], "[?]", "[N]", "[0]", "[0]", "[X]", "[z]", "", None
        )
        if i == 2 and voted_at.month != 3:
            code = rng.mostly("[0]", None, odds=0.03)
        ballot = samples.make_ballot(rng.mostly(member_id, None, odds=0.02), code)
        ballot["club"] = rng.mostly(club, None, "", *_CLUBS, odds=0.04)
        ballot["member_name"] = rng.mostly(
            ballot["member_name"], None, "", "Iné meno", odds=0.4
        )
        ballots.append(ballot)
    extra_ballots = [
        None,
        samples.make_ballot(member_ids[0], "[?]", name="Dvojník"),
        samples.make_ballot("99"),
    ]
    for extra_ballot in extra_ballots:
        if rng.random() < 0.15:
            ballots.insert(rng.choice([0, 3, 99]), extra_ballot)
    return rng.mostly(ballots, None, [], [None], ballots[:2], odds=0.08)


def _votings(rng):
    rows = []
    for voting_id in rng.sample(range(5_000_004_000, 5_000_004_400), 220):
        voted_at = rng.moment()
        session_no = rng.randint(25, 27)
        vote_no = rng.randint(1, 40)
        for delay in rng.sample(sorted(set(_DELAYS)), rng.mostly(1, 2, 4, odds=0.3)):
            row = samples.voting(
                voting_id,
                scraped_at=voted_at + delay,
                voted_at=rng.mostly(voted_at, None, rng.moment()),
                session_label=rng.mostly(
                    f"č. {session_no}", "9. obdobie, 26", *_EDGE_CASE_TEXTS
                ),
                session_no=rng.mostly(session_no, None, -1),
                vote_no=rng.mostly(vote_no, None),
                title=rng.title(),
                result_text=rng.choice(_RESULTS + _EDGE_CASE_RESULTS),
                ballots=_ballots(rng, _MEMBER_ID_POOLS[voting_id % 2], voted_at),
            )
            for name in schemas.TALLIES.names:
                row[name] = rng.mostly(
                    rng.randint(0, 9), None, -3, 78, 79, 156, odds=0.3
                )
            rows.append(row)
    single_ballot_voting = samples.voting(
        -5, ballots=[samples.make_ballot("loner", "[0]")]
    )
    return rng.with_copies(
        [*rows, single_ballot_voting, samples.voting(7, ballots=None)]
    )


def _generate_members(rng):
    rows = []
    for member_id in [*_MEMBER_ID_POOLS[0][1:], *_MEMBER_ID_POOLS[1], "500", "501"]:
        bio = samples.make_member(
            member_id,
            first_name=rng.mostly(rng.choice(["Eva", "Ján", "Iva"]), "", None),
            last_name=rng.choice(_NAMES),
            titles=rng.choice(
                ["doc. Ing.,PhD.", "M. A.\xa0MSc.", "Ing. Ing.", "ing.", "", None]
            ),
            party=rng.choice(_PARTIES),
            birth_date=rng.choice(
                [date(1984, 2, 29), date(1974, 3, 1), date(2030, 1, 1), None]
            ),
            region=rng.choice(
                ["Horný kraj", "Horný", "Ž kraj kraj", " kraj", "A Kraj", "", None]
            ),
        )
        for scraped_at in sorted({rng.moment() for _ in range(rng.randint(1, 9))}):
            memberships = rng.choice(
                [["A", "B"]] * 4 + [["B", "A"], ["A", None, "A", ""], [], None]
            )
            changes = {"memberships": memberships, "www": rng.mostly("", None)}
            rows.append(bio | changes | {"scraped_at": scraped_at})
    return rng.with_copies(rows)


def _generate_voting_prints(rng):
    dates = [
        "1. 2. 2024",
        "01.\xa0 2. 2023",
        "31. 2. 2020",
        "1. 2. 20",
        " 1. 1. 2000",
        "",
        None,
    ]
    attachment = {"link": 'a"b\\', "description": "x,\ny"}
    attachment_lists = [
        None,
        [],
        [attachment],
        [None, {"link": None, "description": ""}, attachment],
    ]
    rows = [
        samples.make_voting_print(
            rng.randint(1, 40),
            rng.mostly(str(rng.randint(1, 25)), "", "007"),
            session_no=rng.randint(25, 28),
            print_type=rng.choice(_EDGE_CASE_TEXTS),
            print_date=rng.choice(dates),
            print_title=rng.title(),
            attachments=rng.choice(attachment_lists),
        )
        for _ in range(80)
    ]
    return rng.with_copies(
        rows + [row | {"voted_at": rng.moment()} for row in rows[:10]]
    )


def _generate_sheets(rng):
    def generate_candidate():
        numbers = [rng.randint(0, 900), "1.25", rng.randint(1, 9), rng.randint(1, 30)]
        return [
            rng.mostly(rng.choice(["Strana - A", "Strana B"]), *_PARTIES),
            rng.mostly(rng.choice(["Eva", "Ján", "Jan"]), "", None),
            rng.choice(_NAMES),
            *(
                rng.mostly(str(n), "", None, " 1", "1,5", "1.", "-2", "9" * 12)
                for n in numbers
            ),
        ]

    rows_a, rows_b = ([generate_candidate() for _ in range(14)] for _ in range(2))
    reversed_column_rows = [row[::-1] + ["x"] for row in rows_b + rows_a[:3]]
    return [
        *samples.make_sheet("a", *rows_a, [], ["Poznámka"], rows_a[0][:6]),
        *samples.make_sheet(
            "b", *reversed_column_rows, header=samples.HEADER[::-1] + ["Meno"]
        ),
        *samples.make_sheet("no rank", *rows_a, header=samples.HEADER[:5] + [None]),
        *samples.make_sheet("no header")[:2],
    ]


def _generate_export_files(rng):
    def generate_voting():
        ballot = {
            "hlas_id": "[Z]",
            "poslanec_meno": rng.title(),
            "poslanec_bio": {"x": [1]},
        }
        ballots = [
            ballot | {"poslanec_id": member_id}
            for member_id in rng.sample(_MEMBER_ID_POOLS[0] + [None], 5)
        ]
        return {
            "cas_hlasovania": rng.choice(
                ["31. 3. 2024 2:30", "05. 03. 2024\t09:07", "?", None]
            ),
            "cislo_schodze": rng.choice(["26", "+26", "26\n"]),
            "nazov_hlasovania": rng.choice(_EDGE_CASE_TEXTS),
            "vysledok_hlasovania": rng.choice(_RESULTS + _EDGE_CASE_RESULTS),
            "pritomni": rng.choice(["3", "-3", "9" * 12, {"odd": "shape"}]),
            "parlamentna_tlac": rng.choice([[], {"dokumenty": [{"link": "x"}]}]),
            "hlasovanie": rng.mostly(ballots, None, [], ballots + [None], odds=0.3),
        }

    def generate_member():
        info = {
            "meno": "Žofia",
            "titul": "Ing.",
            "kandidoval_za": "A – B",
            "www": "",
            "foto": None,
        }
        info["narodeny"] = rng.choice(["29. 2. 1980", "29. 2. 1981"])
        return {
            "info": rng.mostly(info, {}, None),
            "clenstvo": rng.choice([["A", None], None]),
        }

    rows = []
    for kind, generate_record in (
        ("voting", generate_voting),
        ("member", generate_member),
    ):
        for name in "abcdž":
            keys = rng.sample(["7", "-1", "x", "9" * 20, *_MEMBER_ID_POOLS[0]], 7)
            body = {key: rng.mostly(generate_record(), None, [], "{}") for key in keys}
            text = json.dumps(body, indent=4, ensure_ascii=name < "c")
            rows.append(
                samples.make_export_file(
                    f"{kind}-{name}", kind, text, rng.choice(_DAYS[-2:])
                )
            )
        duplicate_key_json = f'{{"70": {json.dumps(generate_record())}, "70": {json.dumps(generate_record())}}}\n'
        malformed_bodies = [
            text[:-1],
            text[:200],
            text + "x",
            text + "}",
            text * 2,
            f"[{text}]",
            "",
            "null",
        ]
        for i, body in enumerate([duplicate_key_json, "{}", *malformed_bodies]):
            rows.append(
                samples.make_export_file(
                    f"{kind}-{i}", kind, body, datetime(2026, 1, 1)
                )
            )
    return rows


def _generate_fetches(rng, key_col, key_values, generate_page, *corruptions):
    rows = []
    for value in key_values:
        for fetched_at in sorted({rng.moment() for _ in range(rng.randint(1, 3))}):
            html = generate_page(value).replace(
                *rng.mostly(("", ""), *corruptions, odds=0.35)
            )
            html = rng.mostly(
                html, None, "", "an unexpected error", html + "Unexpected Error"
            )
            status = rng.mostly(200, 500, None)
            rows.append(
                samples.make_fetch(html, fetched_at, status, **{key_col: value})
            )
    return rng.with_copies(rows)


def _generate_crawl_tables(rng):
    def generate_voting_page(_):
        cells = [
            samples.make_ballot_cell(member_id, rng.choice(["[Z]", "[?]", "[X]", "]["]))
            for member_id in _MEMBER_ID_POOLS[0]
        ]
        cells += ["<td></td>", "<td>Poslanci, [pozri]</td>"]
        rows = ["".join(rng.sample(cells, 3)) for _ in range(3)]
        rows += [
            samples.make_club_heading(rng.choice([*_CLUBS, ""])) + cells[0]
            for _ in range(2)
        ]
        return samples.make_voting_page(
            *rng.sample(rows, len(rows)),
            time=rng.mostly(
                f"{rng.moment():%d. %m. %Y&nbsp;%H:%M}", "31. 2. 2024 9:07"
            ),
            number=rng.mostly(rng.randint(1, 6), "x"),
            result=rng.choice([*_RESULTS, ""]),
        )

    def generate_search_page(_):
        vote_numbers = [rng.mostly(rng.randint(1, 40), "", "x") for _ in range(6)] + [
            1,
            2,
            3,
            3,
        ]
        print_numbers = ["1", "2", "3", "4", "5", " 1 <b>0</b>", "", "404"]
        return samples.make_search_page(
            *((26, vote_no, rng.choice(print_numbers)) for vote_no in vote_numbers)
        )

    urls = sorted({samples.search_url(26, rng.moment()) for _ in range(70)})
    return {
        "voting_pages": _generate_fetches(
            rng,
            "voting_id",
            [-9, *range(5_000_004_370, 5_000_004_440)],
            generate_voting_page,
            ("<span>0</span>", ""),
            (
                "4</span>\n",
                "4</span><strong>[X] Neplatných hlasov</strong><span>1</span>",
            ),
            ("Prítomní<", "Prítomní <"),
            ("<span>3<", "<span>tri<"),
            ("PoslanecID=10", "id=10"),
            ("grid_4 omega", "omega grid_4"),
            ("Schôdza č. 26", ""),
            ("</tr>", ""),
            ("</table>", "<tr><td>[Z]"),
        ),
        "member_pages": _generate_fetches(
            rng,
            "member_id",
            [*_MEMBER_ID_POOLS[0], *_MEMBER_ID_POOLS[1], "500"],
            lambda _: samples.make_member_page(
                rng.choice(_NAMES[:5]), rng.choice(["1. 3. 1974", ""])
            ),
            ("<a href=", "<b x="),
            ("<img src=", "<img alt="),
            ("mp_foto", "foto"),
            ('"box"', '"boxed"'),
            ("Kraj", "Okres"),
        ),
        "search_pages": _generate_fetches(
            rng, "url", urls, generate_search_page, ('"tab_zoznam"', '"x"')
        ),
        "print_pages": _generate_fetches(
            rng,
            "print_no",
            ["1", "2", "3", "4", "5", "6", "10", ""],
            lambda print_no: samples.make_print_page(
                {"2": "10", "6": "5"}.get(print_no, print_no), f"Zákon {print_no}"
            ),
            ("Dokumenty", "Prílohy"),
            ('href="doc?id=1&amp;a"', "href"),
            ("href", "name"),
        ),
    }


def generate_edge_case_tables(seed=0):
    """Generate rows for every input table. The output is deterministic for a given ``seed``."""
    rng = _RandomDataGenerator(seed)
    return {
        "votings": _votings(rng),
        "members": _generate_members(rng),
        "voting_prints": _generate_voting_prints(rng),
        "election_sheets": _generate_sheets(rng),
        "export_files": _generate_export_files(rng),
        **_generate_crawl_tables(rng),
    }
