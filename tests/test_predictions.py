"""Tests for prediction accuracy on held-out rows and for data leakage from those rows."""

import random

import numpy as np
import pytest
from rollcall.models import forecasts, imputation
from tests.comparing import assert_rows, assert_same_table
from tests.naive_queries import get_latest_by_key
from tests.samples import (
    make_ballot,
    make_dataframe,
    read_rows,
    voting,
    make_voting_print,
)


def test_single_class_training_data_predicts_probability_of_half(spark):
    votings = make_dataframe(
        spark, [voting(1), voting(2, voted_at=forecasts.CUTOFF, title=None)]
    )
    assert_rows(forecasts.predict_outcomes(votings).scored, [(2, True, 0.5)])


class TestNoLeaks:
    @pytest.fixture
    def votings(self, small_data_dir):
        records = get_latest_by_key(
            read_rows(small_data_dir, "votings"), "voting_id"
        ).values()
        return [
            record for record in records if record["voted_at"] and record["ballots"]
        ]

    @staticmethod
    def assert_unmoved(predict, label_col, votings, altered):
        baseline, actual = (predict(rows).toArrow() for rows in (votings, altered))
        assert baseline[label_col].value_counts() != actual[label_col].value_counts()
        assert_same_table(
            baseline.drop_columns(label_col), actual.drop_columns(label_col)
        )

    def test_held_out_results_do_not_leak_into_outcome_predictions(
        self, spark, votings
    ):
        def mark_held_out_as_failed(record):
            if (
                record["voted_at"] < forecasts.CUTOFF
                or record["result_text"] != "Návrh prešiel"
            ):
                return record
            return record | {
                "result_text": "Návrh neprešiel",
                "n_for": 0,
                "ballots": None,
            }

        altered = list(map(mark_held_out_as_failed, votings))
        self.assert_unmoved(
            lambda rows: forecasts.predict_outcomes(make_dataframe(spark, rows)).scored,
            "passed",
            votings,
            altered,
        )

    def test_same_day_ballots_do_not_leak_into_absence_predictions(
        self, spark, votings
    ):
        last_day = max(record["voted_at"] for record in votings).date()
        altered = [
            (
                record
                | {
                    "ballots": [
                        ballot | {"vote_code": "[0]"} for ballot in record["ballots"]
                    ]
                }
                if record["voted_at"].date() == last_day
                else record
            )
            for record in votings
        ]
        self.assert_unmoved(
            lambda rows: forecasts.predict_absences(make_dataframe(spark, rows)).scored,
            "absent",
            votings,
            altered,
        )

    def test_held_out_codes_do_not_leak_into_ballot_predictions(self, spark, votings):
        def mask_held_out_codes(record):
            return [
                (
                    ballot | {"vote_code": "[?]"}
                    if i % 10 == 0 and ballot["vote_code"] in ("[Z]", "[P]")
                    else ballot
                )
                for i, ballot in enumerate(record["ballots"], record["voting_id"])
            ]

        altered = [
            record | {"ballots": mask_held_out_codes(record)} for record in votings
        ]
        self.assert_unmoved(
            lambda rows: imputation.predict_ballots(
                make_dataframe(spark, rows)
            ).held_out,
            "actual_code",
            votings,
            altered,
        )
