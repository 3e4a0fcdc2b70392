"""Tests for queries on a tiny synthetic ledger, with all expected values calculated by hand."""

from datetime import date, datetime

import pytest

from ledgerfold.queries import (
    analysis,
    audits,
    changes,
    detail,
    estimates,
    reports,
    totals,
)
from tests.helpers import row_multiset, collect_rows, physical_plan, write_tables

JAN, FEB, MAR = (datetime(2025, month, 1) for month in (1, 2, 3))
LEDGER = {
    "invoices": [
        (1, "N", "A", 2, "ARAP", 100),
        (2, "N", "A", 5, "ACCR", 50),
        (2, "N", "B", 7, "ARAP", 25),
        (None, "S", "B", 1, "ARAP", -25),
        (5, "S", "C", None, "PEND", 999),
    ],
    # B is a duplicate join key, so its invoices count twice. C has no tier, and D has no invoices.
    "tiers": [("A", 1), ("B", 2), ("B", 2), ("D", 1)],
    "invoice_feed": [
        (10, JAN, JAN, "new", 6, "N", "A", 9, "ARAP", 7),
        (10, JAN, JAN, "new", 6, "N", "A", 9, "ARAP", 7),
        (11, FEB, MAR, "void", 5, "S", "C", None, None, None),
        (12, MAR, FEB, "new", 5, "S", "A", 3, "ACCR", 4),
    ],
    "tier_changes": [
        (1, "A", 4, FEB),
        (2, "A", 3, datetime(2025, 1, 15)),
        (3, "B", None, None),
        (4, "E", 4, JAN),
    ],
    "rating_overrides": [
        ("N", "A", 3, "review"),
        ("N", "A", 1, "review"),
        ("N", "B", None, "withdrawn"),
    ],
}


@pytest.fixture(scope="module")
def ledger_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), LEDGER)


def test_restatement_at_counterparty_level(spark, ledger_dir):
    restated_df = changes.report_restatement(spark, ledger_dir).where("level_id = 5")
    expected = [("A", "changed", 5, 9, 7, 0), ("C", "removed", 0, 0, 0, 0)]
    assert row_multiset(
        restated_df.drop("level_id", "legal_entity", "tier")
    ) == row_multiset(expected)


def test_tier_migration_uses_latest_change_and_counts_invoices_once(spark, ledger_dir):
    expected = [(1, 4, 1, 100, 50), (2, None, 1, 0, 0), (None, 4, 1, 0, 0)]
    assert row_multiset(changes.tier_migration(spark, ledger_dir)) == row_multiset(
        expected
    )


def test_new_invoices_use_tier_as_of_booking_date(spark, ledger_dir):
    expected = [
        (date(2025, 1, 1), 1, 9, 7, 0, 7, 0),
        (date(2025, 2, 1), 4, 3, 0, 4, 0, 4),
    ]
    assert row_multiset(
        changes.monthly_tier_totals_as_of(spark, ledger_dir)
    ) == row_multiset(expected)


def test_share_is_null_when_total_is_zero(spark, ledger_dir):
    assert row_multiset(analysis.subtotal_shares(spark, ledger_dir)) == row_multiset(
        [
            ("N", "A", 1, 150, 0.75, 1.0, 1.0),
            ("N", "B", 2, 50, 0.25, None, None),
            ("S", "B", 2, -50, 1.0, None, None),
            ("S", "C", None, 0, 0.0, None, None),
        ]
    )


def test_max_rating_invoices_returns_highest_rated_per_group(spark, ledger_dir):
    result_df = analysis.max_rating_invoices(spark, ledger_dir).select(
        "legal_entity", "tier", "rating"
    )
    assert row_multiset(result_df) == row_multiset(
        [("N", 1, 5), ("N", 2, 7), ("N", 2, 7), ("S", 2, 1), ("S", 2, 1)]
    )


def test_overrides_lower_and_clear_ratings_without_changing_sums(spark, ledger_dir):
    subtotals_df = reports.report_with_overrides(spark, ledger_dir).where(
        "legal_entity = 'N' AND tier = 'Total'"
    )
    assert row_multiset(subtotals_df.drop("legal_entity", "tier")) == row_multiset(
        [("A", 3, 100, 50), ("B", 0, 50, 0), ("Total", 3, 150, 50)]
    )


def test_control_totals_count_groups_per_level(spark, ledger_dir):
    expected = [
        (level, group_count, 100, 50, 0, 0)
        for level, group_count in enumerate([5, 5, 5, 3, 4, 4, 3])
    ]
    assert row_multiset(audits.level_control_totals(spark, ledger_dir)) == row_multiset(
        expected
    )


def test_duplicate_and_null_invoice_ids_get_tied_ranks(spark, ledger_dir):
    ranked_ids = [
        row[:2] for row in collect_rows(detail.sort_by_invoice(spark, ledger_dir))
    ]
    assert ranked_ids == [(1, 1), *[(2, 2)] * 3, (5, 5), *[(6, None)] * 3]


@pytest.mark.parametrize(
    "query",
    [totals.fill_measures, estimates.approx_report_size, detail.sort_by_invoice],
)
def test_invoices_are_scanned_and_shuffled_once(spark, ledger_dir, query):
    plan = physical_plan(query(spark, ledger_dir))
    assert (
        sum("FileScan" in line and "legal_entity" in line for line in plan.splitlines())
        == 1
    )
    assert plan.count("- Exchange ") == 1


def test_published_report_is_read_back_in_single_text_scan(spark, ledger_dir):
    lines_df = reports.csv_sink(spark, ledger_dir)
    assert collect_rows(lines_df)[1] == (2, "N,A,1,5,100,50")
    final_plan = physical_plan(lines_df).partition("Initial Plan")[0]
    assert final_plan.count("FileScan") == final_plan.count("FileScan text") == 1
