"""Traversal of ownership hierarchies of any depth, including those with cycles.

The operators take ``edges``: one row per ``node`` with its ``parent``, which may be null or have no row of its own.
They use pointer jumping: each iteration doubles the distance traversed from every node, so a chain of a million
owners takes twenty iterations. Each iteration is materialized and has at most one row per node.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from ledgerfold.functions.measures import Measure
from ledgerfold.operators.aggregate import combine
from ledgerfold.operators.joins import equi_join, lookup_join
from ledgerfold.storage.scratch import materialize, release


def find_roots(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``head``: its root, or the smallest name in the cycle it leads to."""
    roots = edges.where("parent IS NULL").selectExpr("node", "node AS head")
    return roots.union(_final_state(edges).select("node", "head"))


def find_cycle_members(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that is its own ancestor, with the ``head`` of its cycle."""
    return _cycle_nodes(_final_state(edges))


def roll_up(
    edges: DataFrame, node_measures: DataFrame, measures: Sequence[Measure]
) -> DataFrame:
    """Aggregate measures over each node and all its descendants. ``node_measures`` has one row per node."""
    measure_cols = [measure.name for measure in measures]
    *states, final_state = _run_pointer_jumping(edges)
    node_measures = materialize(node_measures)

    # Before iteration k, a node's totals cover 2**k levels; adding them to the ancestor 2**k levels up doubles that.
    subtree_totals = node_measures
    for state in states:
        with_targets = equi_join(
            subtree_totals, state.select("node", "target"), ["node"]
        )
        contributions = with_targets.select(
            explode(array("node", "target")).alias("node"), *measure_cols
        ).dropna(subset="node")
        subtree_totals = combine(contributions, ["node"], measures)

    # A node in a cycle is an ancestor of its entire connected component, so use the component's totals instead.
    component_measures = equi_join(
        node_measures,
        final_state.dropna(subset="target").select("node", "head"),
        ["node"],
        "inner",
    )
    component_totals = materialize(combine(component_measures, ["head"], measures))
    cycle_totals = lookup_join(
        _cycle_nodes(final_state), component_totals, ["head"]
    ).drop("head")
    return equi_join(
        equi_join(subtree_totals, edges.select("node"), ["node"], "inner"),
        cycle_totals,
        ["node"],
    )


def _run_pointer_jumping(edges: DataFrame) -> list[DataFrame]:
    """Return the state of the non-root nodes after 0, 1, 2... iterations, until every ``head`` is resolved.

    After k iterations, ``target`` is the ancestor 2**k levels up, or null if that is past the root, and
    ``smallest`` is the smallest name on the path to it.
    """
    non_roots = edges.where("parent IS NOT NULL")
    states = [
        non_roots.selectExpr(
            "node", "parent AS target", "parent AS smallest", "string(NULL) AS head"
        )
    ]
    while not states[-1].where("head IS NULL").isEmpty():
        states.append(materialize(_jump_pointers(states[-1])))
    return states


def _final_state(edges: DataFrame) -> DataFrame:
    *states, final_state = _run_pointer_jumping(edges)
    release(*states)
    return final_state


def _jump_pointers(state: DataFrame) -> DataFrame:
    target_state = state.selectExpr(
        "node AS target",
        "true AS listed",
        "target AS next_target",
        "smallest AS next_smallest",
        "head AS next_head",
    )
    # If two consecutive path segments have the same minimum, that node was visited twice, so its cycle is complete.
    head_expr = "coalesce(head, IF(listed, next_head, target), IF(smallest = next_smallest, smallest, NULL))"
    return lookup_join(state, target_state, ["target"]).selectExpr(
        "node",
        "next_target AS target",
        "least(smallest, next_smallest) AS smallest",
        f"{head_expr} AS head",
    )


def _cycle_nodes(final_state: DataFrame) -> DataFrame:
    """Return the cycle nodes. These are the remaining targets, since every path has ended or entered a cycle."""
    return (
        final_state.dropna(subset="target")
        .selectExpr("target AS node", "head")
        .distinct()
    )
