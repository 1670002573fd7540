"""Build and write the yearly report."""

from functools import partial

from pyspark.sql import DataFrame

from rollcall.analytics import report
from rollcall.analytics.report import DEFAULT_REPORT_SETTINGS, ReportSettings
from rollcall.plans.output import write_tables
from rollcall.workspace import materialize, run_concurrently

_ROLLUP_COLUMNS = ["voted_at", "outcome", "n_voting", "n_for", "n_invalid_ballots"]
_MEMBER_COLUMNS = [
    "party",
    "birth_date",
    "region",
    "title_count",
    "pref_votes",
    "pref_share",
]


def build_report(
    facts: DataFrame,
    output_dir: str,
    settings: ReportSettings = DEFAULT_REPORT_SETTINGS,
) -> DataFrame:
    """Write one table per statistic, plus a combined ``report`` table of all metrics.

    The reporting period is pre-aggregated to one row per voting and a few per member, in two scans
    that read different columns. All statistics reuse these aggregates.
    """
    period_facts = report.filter_period(facts, settings)
    aggregates = (
        report.build_voting_rollup(period_facts).select(*_ROLLUP_COLUMNS),
        report.count_by_name(period_facts, *_MEMBER_COLUMNS, report.is_on_birthday()),
    )
    rollup, counts = run_concurrently(
        facts.sparkSession, *(partial(materialize, df) for df in aggregates)
    )
    activity = report.summarize_member_activity(counts)
    details = report.get_member_attributes(counts, _MEMBER_COLUMNS)
    profiles = materialize(report.member_profiles(activity, details, settings.as_of))
    statistics = write_tables(
        output_dir,
        basic_stats=report.basic_stats(rollup, settings.threshold),
        monthly_outcomes=report.monthly_outcomes(rollup),
        support_histogram=report.build_support_histogram(rollup, settings.seats),
        hourly_histogram=report.build_hourly_histogram(rollup),
        birthday_stats=report.birthday_stats(counts),
        top_abstainer=report.top_abstainer(activity, details),
        least_preferred_member=report.find_least_preferred_member(profiles),
        members_by_region=report.members_by_region(profiles),
        members_by_title_count=report.members_by_title_count(profiles),
        members_by_age=report.members_by_age(profiles),
    )
    return write_tables(
        output_dir, report=report.unpivot_statistics(statistics).hint("rebalance")
    )["report"]
