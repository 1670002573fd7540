"""Boundary tests with hand-computed results on both sides of each rule's threshold."""

from datetime import date, datetime

import pytest

from rollcall.queries.catalog import QUERIES
from tests.comparing import assert_rows
from tests.samples import (
    BASE_TIME,
    make_ballot,
    offset_time,
    make_member,
    voting,
    write_folder,
)

FAILED_RESULT = "Návrh neprešiel"
Q1 = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
Q2 = date(2024, 4, 1)


@pytest.fixture
def ask(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_folder(tmp_path, **tables))


def seats(**codes_by_club):
    """Build ballots from one vote code per member: ``A="ZP"`` has A0 in favour and A1 against."""
    return [
        make_ballot(f"{club}{i}", f"[{code}]", club)
        for club, codes in codes_by_club.items()
        for i, code in enumerate(codes)
    ]


def make_consecutive_votings(*ballot_lists, **overrides):
    """Build one voting per ballot list, a minute apart and numbered from 0."""
    return [
        voting(i, voted_at=offset_time(minutes=i), ballots=ballots, **overrides)
        for i, ballots in enumerate(ballot_lists)
    ]


def test_cohesion_requires_two_cast_ballots_and_lags_one_calendar_month(ask):
    votes = [(1, "ZZ0"), (1, "ZP?"), (1, "Z00"), (2, "ZZP"), (3, "ZN0"), (4, "PP0")]
    votings = [
        voting(i, voted_at=datetime(2024, month, 1), ballots=seats(A=codes))
        for i, (month, codes) in enumerate(votes)
    ]
    assert_rows(
        ask("club_cohesion", votings=votings),
        [
            ("A", Q1, 2, 1, 0.5, None),
            ("A", FEBRUARY, 1, 0, 0.5, 0.5),
            ("A", Q2, 1, 1, 1, None),
        ],
    )


def test_rebels_require_twenty_comparable_ballots(ask):
    ballot_lists = (
        [seats(A="ZZPZ")] * 5
        + [seats(A="ZZZZ")] * 14
        + [seats(A="ZZZ0"), seats(A="ZZPP")]
    )
    assert_rows(
        ask("club_rebels", votings=make_consecutive_votings(*ballot_lists)),
        [
            ("A", "A2", 20, 5, 0.25, 1),
            ("A", "A0", 20, 0, 0, 2),
            ("A", "A1", 20, 0, 0, 3),
        ],
    )


def test_walkout_requires_absence_rate_rising_from_at_most_half_to_four_fifths(ask):
    before = seats(A="ZZZ00", B="ZZZZ", C="ZZ00", D="ZZ000", E="ZZ", F="ZZZ")
    after = seats(A="Z0000", B="Z000", C="0000", D="00000", E="00", F="ZZZ")
    votings = make_consecutive_votings(
        before, after, result_text="Parlament NEBOL uznášaniaschopný"
    )
    votings.append(voting(2, voted_at=offset_time(days=1), ballots=seats(F="000")))
    assert_rows(
        ask("club_walkouts", votings=votings),
        [
            (1, "A", offset_time(minutes=1), 0, 5, 4, True),
            (1, "C", offset_time(minutes=1), 0, 4, 4, True),
        ],
    )


def test_coalition_contains_clubs_with_majority_in_favour(ask):
    votings = make_consecutive_votings(
        seats(B="Z", A="ZZP", C="ZP"),
        seats(A="Z", B="Z0", C="?"),
        seats(A="Z"),
        seats(A="ZP"),
    )
    votings.append(voting(9, result_text=FAILED_RESULT, ballots=seats(A="Z")))
    assert_rows(
        ask("winning_coalitions", votings=votings),
        [
            ("A | B", 2, 1, BASE_TIME, offset_time(minutes=1)),
            ("A", 1, 0, offset_time(minutes=2), offset_time(minutes=2)),
        ],
    )


def test_absentees_are_decisive_only_if_they_would_give_strict_majority(ask):
    ballot_lists = [
        seats(A=a, B=b)
        for a, b in [("Z00", "PN"), ("Z0", "PN"), ("Z0", "P00"), ("ZZ0", "P")]
    ]
    votings = [
        *make_consecutive_votings(*ballot_lists, result_text=FAILED_RESULT),
        voting(9, ballots=ballot_lists[0]),
    ]
    decisive_df = ask("decisive_absences", votings=votings)
    assert_rows(decisive_df, [(0, "A", 1, 3, 2, 2), (2, "A", 1, 2, 1, 1)])


def test_club_is_pivotal_if_other_clubs_reach_at_most_half(ask):
    votings = make_consecutive_votings(
        seats(A="ZZZZ", B="Z", C="P"), seats(A="ZZ", B="Z", C="P"), seats(A="Z", C="P")
    )
    assert_rows(
        ask("pivotal_clubs", votings=votings),
        [("A", Q1, 2, 2, 1), ("B", Q1, 2, 1, 0.5), ("C", Q1, 2, 0, 0)],
    )


def test_absence_streak_requires_ten_absences_and_ends_only_on_attendance(ask):
    codes_by_member = {
        "nine": "000000000Z0",
        "ten": "0000000000N",
        "unlisted once": "00000 00000",
    }
    votings = [
        voting(
            i,
            voted_at=offset_time(hours=3 * i),
            ballots=[
                make_ballot(name, f"[{codes[i]}]")
                for name, codes in codes_by_member.items()
                if codes[i] != " "
            ],
        )
        for i in range(11)
    ]
    assert_rows(
        ask("absence_streaks", votings=votings),
        [
            ("ten", 0, 9, BASE_TIME, offset_time(hours=27), 10, 2, False),
            ("unlisted once", 0, 10, BASE_TIME, offset_time(hours=30), 10, 2, True),
        ],
    )


def test_rejoining_club_counts_as_new_tenure_and_transfer(ask):
    club_by_day = {0: "A", 1: None, 2: "A", 3: "B", 4: "A", 26: "B", 27: "A"}
    votings = [
        voting(
            -day,
            voted_at=offset_time(days=day),
            ballots=[make_ballot("1", "[0]", club)],
        )
        for day, club in club_by_day.items()
    ]
    switches = [
        (2, "B", "A", 3),
        (3, "A", "B", 4),
        (4, "B", "A", 26),
        (5, "A", "B", 27),
    ]
    assert_rows(
        ask("club_spells", votings=votings),
        [("1", 1, "A", None, BASE_TIME, offset_time(days=2), 2)]
        + [
            ("1", *tenure, offset_time(days=day), offset_time(days=day), 1)
            for *tenure, day in switches
        ],
    )
    assert_rows(
        ask("club_transfers", votings=votings),
        [(Q1, "A", "B", 2, 1), (Q1, "B", "A", 1, 1), (Q2, "B", "A", 1, 1)],
    )


def test_mandate_ends_only_when_member_is_unlisted_on_sitting_day(ask):
    codes_by_day = {1: "ZZ", 2: "Z", 20: "Z0", 21: "Z"}
    votings = [
        voting(day, voted_at=datetime(2024, 1, day), ballots=seats(A=codes))
        for day, codes in codes_by_day.items()
    ]
    assert_rows(
        ask("mandate_periods", votings=votings),
        [
            ("A0", 1, "A0", Q1, date(2024, 1, 21), 4, False, False),
            ("A1", 1, "A0", Q1, Q1, 1, False, True),
            ("A1", 2, "A0", date(2024, 1, 20), date(2024, 1, 20), 1, True, True),
        ],
    )


def test_membership_is_valid_from_scrape_timestamp_inclusive(ask):
    members = [
        make_member(
            "A0", scraped_at=offset_time(minutes=1), memberships=["X", "X", None]
        ),
        make_member(
            "A0", scraped_at=offset_time(minutes=2, seconds=1), memberships=["Y"]
        ),
    ]
    votings = make_consecutive_votings(*(seats(A=code) for code in "ZN0X"))
    assert_rows(
        ask("membership_attendance", votings=votings, members=members),
        [("X", Q1, 1, 2, 0.5), ("Y", Q1, 1, 1, 1)],
    )


def test_cube_changes_age_band_on_birthday_and_separates_nulls_from_totals(ask):
    members = [
        make_member(
            "A0", birth_date=date(1984, 3, 5), region="Nitriansky kraj", titles="Ing."
        )
    ]
    day_before = voting(1, voted_at=offset_time(days=-1), ballots=seats(A="Z"))
    votings = [day_before, voting(2, ballots=seats(A="?0"))]
    cube_df = ask("demographic_vote_cube", votings=votings, members=members)
    assert cube_df.count() == 4 * 3 + 3 * 2 + 1
    assert_rows(
        cube_df.filter("all_regions = all_ages AND all_ages = all_titles"),
        [
            (False, False, False, "Nitriansky", 30, 1, 1, 1, 1, 0, 0),
            (False, False, False, "Nitriansky", 40, 1, 1, 1, 0, 1, 0),
            (False, False, False, None, None, None, 1, 1, 0, 0, 1),
            (True, True, True, None, None, None, 3, 2, 1, 1, 1),
        ],
    )


def test_corrections_compare_first_ballot_per_member_with_previous_scrape(ask):
    first = [
        make_ballot("same", None),
        make_ballot("changed", None),
        make_ballot("removed"),
    ]
    second = [
        make_ballot("added", "[P]"),
        make_ballot("changed"),
        make_ballot("same", None, "B"),
        make_ballot("same"),
    ]
    votings = [
        voting(1, scraped_at=offset_time(days=day), ballots=ballots)
        for day, ballots in [(0, first), (1, second), (1, second), (2, second)]
    ]
    changes = [
        ("added", None, "[P]"),
        ("changed", None, "[Z]"),
        ("removed", "[Z]", None),
    ]
    assert_rows(
        ask("ballot_corrections", votings=votings),
        [(1, offset_time(days=1), change[0], BASE_TIME, *change) for change in changes],
    )


def test_bio_history_versions_every_change_including_reverts(ask):
    scrapes = [(0, None), (1, None), (1, None), (2, ""), (3, None)]
    members = [
        make_member("1", scraped_at=offset_time(days=day), www=www)
        for day, www in scrapes
    ]
    history_df = ask("member_bio_history", members=members)
    assert_rows(
        history_df["version", "valid_from", "valid_to", "n_scrapes", "www"],
        [
            (1, BASE_TIME, offset_time(days=2), 2, None),
            (2, offset_time(days=2), offset_time(days=3), 1, ""),
            (3, offset_time(days=3), None, 1, None),
        ],
    )


def test_gaps_are_detected_between_one_and_max_vote_number(ask):
    vote_keys = [
        (1, 2),
        (1, 3),
        (1, 3),
        (1, 70_000),
        (1, 0),
        (1, None),
        (2, 1),
        (2, 2),
        (None, 5),
    ]
    votings = [
        voting(i, session_no=key[0], vote_no=key[1]) for i, key in enumerate(vote_keys)
    ]
    gaps_df = ask("vote_number_gaps", votings=votings)
    assert_rows(
        gaps_df["session_no", "first_vote_no", "last_vote_no"],
        [(1, 1, 1), (1, 4, 69_999)],
    )


def test_correction_moves_voting_into_or_out_of_reporting_period(ask):
    out_of_period = {"voted_at": offset_time(days=-365)}
    corrected = {"scraped_at": offset_time(days=9)}
    votings = [voting(1, ballots=seats(A="Z")), voting(1, **out_of_period, **corrected)]
    votings += [
        voting(2, **out_of_period),
        voting(2, ballots=seats(B="Z"), **corrected),
    ]
    members = [make_member("A0", region="Out"), make_member("B0", region="In")]
    assert ask("basic_stats", votings=votings).first().total_votes == 1
    assert_rows(
        ask("members_by_region", votings=votings, members=members), [("In", 1, 1)]
    )
