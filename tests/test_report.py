"""Tests for the subtotal report: hand-calculated results on small ledgers and physical plan checks."""

import pytest
from pyspark.errors import ArithmeticException

from ledgerfold.functions.measures import MAX_RATING, SUM_VALUE, Measure
from ledgerfold.operators.aggregate import (
    aggregate,
    all_grouping_levels,
    compute_subtotals,
)
from ledgerfold.plans.report import (
    build_custom_report,
    build_left_report,
    build_outer_report,
    compute_typed_subtotals,
)
from ledgerfold.queries import detail, reports
from ledgerfold.sources.tables import read_tables
from tests.helpers import row_multiset, create_df, collect_rows, physical_plan


def create_ledger_dfs(spark, invoices, tiers):
    return create_df(spark, invoices, "invoices"), create_df(spark, tiers, "tiers")


PARTIAL_MATCH_INVOICES = [
    (1, "L1", "C1", 3, "ARAP", 10),
    (2, "L1", "C1", 9, "PEND", 99),
    (3, "L1", "C9", 2, "ACCR", 7),
]
PARTIAL_MATCH_TIERS = [("C1", 2), ("C2", 10)]
PARTIAL_MATCH_REPORT = [
    ("L1", "C1", "2", 9, 10, 0),
    ("L1", "C1", "Total", 9, 10, 0),
    ("L1", "C9", "0", 2, 0, 7),
    ("L1", "C9", "Total", 2, 0, 7),
    ("L1", "Total", "0", 2, 0, 7),
    ("L1", "Total", "2", 9, 10, 0),
    ("L1", "Total", "Total", 9, 10, 7),
    ("Total", "C1", "2", 9, 10, 0),
    ("Total", "C1", "Total", 9, 10, 0),
    ("Total", "C2", "10", 0, 0, 0),
    ("Total", "C2", "Total", 0, 0, 0),
    ("Total", "C9", "0", 2, 0, 7),
    ("Total", "C9", "Total", 2, 0, 7),
    ("Total", "Total", "0", 2, 0, 7),
    ("Total", "Total", "2", 9, 10, 0),
    ("Total", "Total", "10", 0, 0, 0),
    (None, "C2", "10", 0, 0, 0),
    (None, "C2", "Total", 0, 0, 0),
    (None, "Total", "10", 0, 0, 0),
    (None, "Total", "Total", 0, 0, 0),
]


def test_outer_report_is_sorted_and_includes_unmatched_rows_from_both_sides(spark):
    assert (
        collect_rows(
            build_outer_report(
                *create_ledger_dfs(spark, PARTIAL_MATCH_INVOICES, PARTIAL_MATCH_TIERS)
            )
        )
        == PARTIAL_MATCH_REPORT
    )


def test_left_report_excludes_counterparties_without_invoices(spark):
    invoiced_rows = [row for row in PARTIAL_MATCH_REPORT if row[3] != 0]
    assert row_multiset(
        build_left_report(
            *create_ledger_dfs(spark, PARTIAL_MATCH_INVOICES, PARTIAL_MATCH_TIERS)
        )
    ) == row_multiset(invoiced_rows)


@pytest.mark.parametrize(
    ("invoices", "tiers", "labels", "figures"),
    [
        pytest.param(
            [("L", None, 1, 5)],
            [(None, 4), ("", 9)],
            ("L", "0", "4"),
            [(1, 5, 0)],
            id="null matches null",
        ),
        pytest.param(
            [("L", "A", 1, 5), ("L", "B", 2, 6)],
            [("A", 0)],
            ("Total", "Total", "0"),
            [(1, 5, 0), (2, 6, 0)],
            id="a missing tier stays apart from tier 0",
        ),
        pytest.param(
            [("Total", "A", 1, 5), ("L", "A", 2, 6)],
            [("A", 1)],
            ("Total", "A", "1"),
            [(1, 5, 0), (2, 11, 0)],
            id="an entity named Total stays apart from the subtotal",
        ),
        pytest.param(
            [("L", "A", 1, 10)],
            [("A", 1), ("A", 1), ("A", 2)],
            ("L", "Total", "Total"),
            [(1, 30, 0)],
            id="every lookup row counts",
        ),
        pytest.param(
            [("E-W", "A", -2, 1)],
            [("A", -1)],
            ("E-W", "A", "-1"),
            [(-2, 1, 0)],
            id="signs and hyphens",
        ),
        pytest.param(
            [("L", "A", None, None)],
            [],
            ("L", "A", "0"),
            [(0, 0, 0)],
            id="nothing to aggregate",
        ),
    ],
)
def test_report_measures_for_group_labels(spark, invoices, tiers, labels, figures):
    rows = [
        (1, entity, party, rating, "ARAP", value)
        for entity, party, rating, value in invoices
    ]
    report_rows = collect_rows(
        build_left_report(*create_ledger_dfs(spark, rows, tiers))
    )
    assert sorted(row[3:] for row in report_rows if row[:3] == labels) == figures


def test_sum_raises_on_bigint_overflow(spark):
    with pytest.raises(ArithmeticException):
        build_left_report(
            *create_ledger_dfs(
                spark, [(1, "L", "A", 1, "ARAP", 2**62)], [("A", 1), ("A", 1)]
            )
        ).collect()


def test_totals_match_across_all_seven_grouping_levels(spark, small_dir):
    subtotals_df = compute_typed_subtotals(
        *read_tables(spark, small_dir, "invoices", "tiers")
    )
    levels = collect_rows(
        subtotals_df.groupBy("level_id").agg(
            {"max_rating": "max", "sum_arap": "sum", "sum_accr": "sum"}
        )
    )
    assert sorted(level[0] for level in levels) == list(range(7))
    assert len({level[1:] for level in levels}) == 1


@pytest.mark.parametrize("query", [reports.report_outer, reports.sort_report])
def test_reports_sort_by_code_point_and_numeric_tier(spark, awkward_dir, query):
    sort_keys = [
        (
            entity is None,
            entity or "",
            party,
            tier == "Total",
            0 if tier == "Total" else int(tier),
        )
        for entity, party, tier, *_ in collect_rows(query(spark, awkward_dir))
    ]
    assert sort_keys == sorted(sort_keys)


def test_report_scans_invoices_once_and_aggregates_before_join(spark, small_dir):
    plan = physical_plan(reports.report_left(spark, small_dir))
    assert plan.count("FileScan") == 2
    assert plan.count("Expand") == 1
    assert plan.index("Join") < plan.index("partial_max(rating")
    assert "invoice_id" not in plan
    assert "Python" not in plan


def test_status_filter_is_pushed_down(spark, small_dir):
    assert "EqualTo(status,ARAP)" in physical_plan(
        detail.filter_status(spark, small_dir)
    )


def test_level_ids_encode_omitted_dimensions(spark):
    assert all_grouping_levels("abc") == [
        tuple(level) for level in ("abc", "ab", "ac", "a", "bc", "b", "c")
    ]
    aggregated_df = aggregate(
        create_df(spark, PARTIAL_MATCH_INVOICES, "invoices"), ["status"], [SUM_VALUE]
    )
    assert row_multiset(
        compute_subtotals(aggregated_df, ["status"], [SUM_VALUE])
    ) == row_multiset([(0, "ARAP", 10), (0, "PEND", 99), (0, "ACCR", 7)])


def test_custom_report_joins_chained_lookups(spark):
    invoices, tiers = create_ledger_dfs(
        spark, PARTIAL_MATCH_INVOICES, PARTIAL_MATCH_TIERS
    )
    bands = create_df(spark, [(2, "prime")], "tier BIGINT, band STRING")
    report_df = build_custom_report(
        invoices,
        [tiers, bands],
        ["band", "legal_entity"],
        [MAX_RATING, SUM_VALUE],
        "it's all",
    )
    assert row_multiset(report_df) == row_multiset(
        [
            (0, "prime", "L1", 9, 109),
            (0, None, "L1", 2, 7),
            (1, "prime", "it's all", 9, 109),
            (1, None, "it's all", 2, 7),
            (2, "it's all", "L1", 9, 116),
        ]
    )


def test_custom_report_rejects_invalid_arguments(spark):
    invoices, tiers = create_ledger_dfs(
        spark, PARTIAL_MATCH_INVOICES, PARTIAL_MATCH_TIERS
    )
    with pytest.raises(ValueError, match="no table has the dimension sector"):
        build_custom_report(invoices, [tiers], ["sector"], [SUM_VALUE])
    with pytest.raises(ValueError, match="shares no column"):
        build_custom_report(invoices, [tiers.select("tier")], ["tier"], [SUM_VALUE])
    with pytest.raises(ValueError, match="at least one dimension"):
        build_custom_report(invoices, [tiers], [], [SUM_VALUE])
    with pytest.raises(ValueError, match="'max' or a 'sum'"):
        Measure("mean_value", "avg", "value")
