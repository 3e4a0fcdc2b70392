"""Tests that sketch-based and sample-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from random import Random

import pytest

from ledgerfold.queries import estimates
from ledgerfold.queries import statements as sql
from tests.helpers import collect_rows, run_sql, write_tables

SUMMARY_GROUPS = "GROUPING SETS ((legal_entity, tier), (legal_entity), (tier))"


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset whose group cardinalities far exceed sketch capacity, with a heavily duplicated tier row."""
    rng = Random(13)
    parties = [None] * 2500 + ["heavy"] * 2450 + ["light"] * 1150 + ["copied"] * 30
    parties += [f"C{rng.randrange(60_000)}" for _ in range(120_000 - len(parties))]
    rng.shuffle(parties)
    invoices = [
        (n, "L", party, 1, "ARAP", -n if party == "copied" else n)
        for n, party in enumerate(parties)
    ]
    tiers = [(f"C{n}", n % 2) for n in range(50_000)] + [("copied", 1)] * 1000
    return write_tables(
        tmp_path_factory.mktemp("crowded"), {"invoices": invoices, "tiers": tiers}
    )


@pytest.fixture(params=["medium_dir", "crowded_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, n_key_columns):
    rows_by_key = {row[:n_key_columns]: row[n_key_columns:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def query_exact_results(data_dir, statement, n_key_columns):
    return index_by_key(run_sql(data_dir, statement)[1], n_key_columns)


def test_report_size(spark, data_dir):
    exact_sizes = query_exact_results(
        data_dir,
        f"SELECT level_id, count(*) FROM {sql.subtotal_levels(sql.join_invoice_tiers(how='FULL'))} GROUP BY 1",
        1,
    )
    estimated = index_by_key(
        collect_rows(estimates.approx_report_size(spark, data_dir)), 1
    )
    assert sorted(estimated) == [(level,) for level in range(7)]
    for level, size in estimated.items():
        assert size == pytest.approx(exact_sizes.get(level, (0,)), rel=0.05, abs=2)


def test_distinct_counts(spark, data_dir):
    statement = f"""
        SELECT {sql.SUMMARY_LEVEL_ID}, legal_entity, tier,
               count(*), count(DISTINCT counter_party), count(DISTINCT invoice_id)
        FROM {sql.join_invoice_tiers()} GROUP BY {SUMMARY_GROUPS}"""
    exact_counts = query_exact_results(data_dir, statement, 3)
    estimated = index_by_key(
        collect_rows(estimates.approx_distinct_subtotals(spark, data_dir)), 3
    )
    assert estimated.keys() == exact_counts.keys()
    for group, approx_counts in estimated.items():
        assert approx_counts[0] == exact_counts[group][0]
        assert approx_counts == pytest.approx(exact_counts[group], rel=0.05, abs=3)


def test_value_quantiles(spark, data_dir):
    statement = f"""
        SELECT {sql.SUMMARY_LEVEL_ID}, legal_entity, tier, status, list(value ORDER BY value)
        FROM {sql.join_invoice_tiers()} WHERE status IN ('ARAP', 'ACCR') AND value IS NOT NULL
        GROUP BY status, {SUMMARY_GROUPS}"""
    values_by_group = query_exact_results(data_dir, statement, 4)
    estimated = index_by_key(
        collect_rows(estimates.approx_value_quantiles(spark, data_dir)), 4
    )
    assert estimated.keys() == values_by_group.keys()
    for group, (count, *quantiles) in estimated.items():
        [values] = values_by_group[group]
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for rank, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert bisect_left(values, quantile) <= (rank + 0.01) * count
            assert bisect_right(values, quantile) >= (rank - 0.01) * count


def test_heavy_hitter_counterparties(spark, data_dir):
    statement = """
        SELECT legal_entity, counter_party, sum(count(*)) OVER (PARTITION BY legal_entity), count(*)
        FROM invoices GROUP BY 1, 2"""
    exact_counts = query_exact_results(data_dir, statement, 2)
    heavy_hitters = index_by_key(
        collect_rows(estimates.approx_heavy_counterparties(spark, data_dir)), 2
    )
    assert {
        key for key, (total, count) in exact_counts.items() if count >= 0.02 * total
    } <= heavy_hitters.keys()
    for key, (entity_total, approx_count) in heavy_hitters.items():
        total, count = exact_counts[key]
        assert entity_total == total
        assert count >= 0.01 * total
        assert abs(approx_count - count) <= 0.01 * total


def test_sampled_preview(spark, data_dir):
    statement = f"""
        SELECT legal_entity, {sql.STATUS_SUMS},
               coalesce(sqrt(sum(value ^ 2) FILTER (WHERE status = 'ARAP' AND abs(value) < 1000000)), 0),
               coalesce(sqrt(sum(value ^ 2) FILTER (WHERE status = 'ACCR' AND abs(value) < 1000000)), 0)
        FROM invoices GROUP BY 1"""
    exact_by_entity = query_exact_results(data_dir, statement, 1)
    estimated = index_by_key(
        collect_rows(estimates.sampled_report_preview(spark, data_dir)), 1
    )
    assert estimated.keys() == exact_by_entity.keys()
    for entity, (arap, accr, arap_scale, accr_scale) in exact_by_entity.items():
        # The standard error is 3 * scale, so the tolerance is eight standard errors.
        assert abs(estimated[entity][0] - arap) <= 24 * arap_scale
        assert abs(estimated[entity][1] - accr) <= 24 * accr_scale
