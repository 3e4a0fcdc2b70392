"""Roll up report measures over the legal entity and counterparty ownership hierarchies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count

from ledgerfold.functions.measures import AMOUNT, REPORT_MEASURES, ROW_COUNT, Measure
from ledgerfold.operators.aggregate import aggregate, merge_measures
from ledgerfold.operators.hierarchy import find_roots, find_cycle_members, roll_up
from ledgerfold.operators.joins import equi_join
from ledgerfold.operators.shape import zero_fill

MEMBER_COUNT = Measure("member_count", "sum", "1")


def consolidate_entities(invoices: DataFrame, legal_entities: DataFrame) -> DataFrame:
    """Roll up each listed entity's measures over itself and its direct and indirect subsidiaries."""
    edges = legal_entities.selectExpr("legal_entity AS node", "parent_entity AS parent")
    entity_totals = aggregate(
        invoices, ["legal_entity"], REPORT_MEASURES
    ).withColumnRenamed("legal_entity", "node")
    node_totals = equi_join(
        edges.selectExpr("node", f"1L AS {MEMBER_COUNT.name}"), entity_totals, ["node"]
    )
    consolidated = roll_up(edges, node_totals, [MEMBER_COUNT, *REPORT_MEASURES])
    return zero_fill(consolidated, REPORT_MEASURES).withColumnRenamed(
        "node", "legal_entity"
    )


def ownership_group_totals(invoices: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Aggregate measures by ultimate owner (``group_head``). An unlisted counterparty is the root of its own group."""
    measures = (ROW_COUNT, *REPORT_MEASURES)
    roots = find_roots(_ownership_edges(counterparties))
    counterparty_totals = aggregate(invoices, ["counter_party"], measures)
    group_totals = (
        equi_join(
            counterparty_totals,
            roots.withColumnRenamed("node", "counter_party"),
            ["counter_party"],
        )
        .groupBy(coalesce("head", "counter_party").alias("group_head"))
        .agg(
            count("counter_party").alias("counterparty_count"),
            *(measure.of_parts() for measure in measures),
        )
    )
    return zero_fill(group_totals, measures)


def find_ownership_cycles(invoices: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Return the counterparty rows that form ownership cycles, each with its reported invoice ``amount``.

    A group with a cycle has no true ultimate owner, so these rows need correcting.
    """
    cycle_members = find_cycle_members(_ownership_edges(counterparties)).toDF(
        "counter_party", "group_head"
    )
    parents = counterparties.select("counter_party", "parent_party")
    counterparty_totals = aggregate(invoices, ["counter_party"], [AMOUNT])
    return zero_fill(
        merge_measures(
            [cycle_members, parents, counterparty_totals], ["counter_party"], "left"
        ),
        [AMOUNT],
    )


def _ownership_edges(counterparties: DataFrame) -> DataFrame:
    return counterparties.selectExpr("counter_party AS node", "parent_party AS parent")
