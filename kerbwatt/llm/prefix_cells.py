"""Partition skewed groups of sets into cells by prefix filtering, keeping similar pairs together.

Two sets are similar if each has at most its ``slack`` elements missing from the other. With elements
sorted by ascending frequency, their first common element then lies within the slack of both, as
does each subsequent one. Each set is therefore replicated to one cell per possible next common
element, and oversized cells are split recursively. Elements that always co-occur, such as the
shingles around one value in a template, are merged into one ``trait`` with their combined weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.operators.columns import union_by_name
from kerbwatt.operators.joins import lookup
from kerbwatt.runtime import materialize

_MEMBER_KEYS = ("crowd", "doc_id")

# Cumulative weight skipped before each candidate next trait. The entry past the last trait covers
# sets with no further traits in common.
_SKIPPED_WEIGHTS_SQL = """filter(
    aggregate(traits.weight, array(0L), (sums, n) -> array_append(sums, element_at(sums, -1) + n)),
    skipped -> skipped <= slack)"""


def _sort_merge_join(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    return lookup(rows, table.hint("merge"), keys, how)


def _with_traits(sets: DataFrame) -> DataFrame:
    elements = sets.select(*_MEMBER_KEYS, F.explode("elements").alias("element"))
    element_stats = elements.groupBy("crowd", "element").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("trait")
    )
    by_trait = _sort_merge_join(elements, element_stats, "crowd", "element").groupBy(
        *_MEMBER_KEYS, "n", "trait"
    )
    sorted_traits = F.sort_array(
        F.collect_list(F.struct("n", "trait", "weight"))
    ).alias("traits")
    traits = (
        by_trait.agg(F.count("*").alias("weight"))
        .groupBy(*_MEMBER_KEYS)
        .agg(sorted_traits)
    )
    joined = _sort_merge_join(sets.drop("elements"), traits, *_MEMBER_KEYS, how="left")
    return joined.withColumn("traits", F.expr("coalesce(traits, array())"))


def _expand_child_cells(assignments: DataFrame) -> DataFrame:
    return assignments.selectExpr(
        "*", f"posexplode({_SKIPPED_WEIGHTS_SQL}) AS (place, skipped)"
    ).selectExpr(
        *_MEMBER_KEYS,
        "outsider",
        "cell AS parent",
        "xxhash64(cell, get(traits, place).trait) AS cell",
        "slack - skipped AS slack",
        "slice(traits, place + 2, size(traits)) AS traits",
    )


def split_skewed_groups(sets: DataFrame, tile_rows: int) -> DataFrame:
    """Assign sets to cells so that each ``outsider`` shares a cell with every similar set.

    ``sets`` has the columns ``crowd`` (the group id), ``doc_id``, ``elements``, ``slack`` and
    ``outsider``. The result has ``crowd``, ``doc_id`` and ``cell``. A cell is split as long as that
    reduces the total row count of its tiles, given ``tile_rows`` rows per side.
    """
    cost = F.expr(
        f"if(count(*) > 1, count(*) * ceil(count_if(outsider) / {tile_rows}), 0)"
    )
    assignments, leaves = (
        materialize(_with_traits(sets).withColumn("cell", F.col("crowd"))),
        [],
    )
    while not assignments.isEmpty():
        children = _expand_child_cells(assignments)
        child_costs = materialize(
            children.groupBy("parent", "cell").agg(cost.alias("cost"))
        )
        cost_after = child_costs.groupBy(F.col("parent").alias("cell")).agg(
            F.sum("cost").alias("after")
        )
        cost_before = assignments.groupBy("cell").agg(cost.alias("before"))
        cells_to_split = cost_before.join(cost_after, "cell", "left").filter(
            "zeroifnull(after) < before"
        )
        cells_to_split = materialize(cells_to_split.select("cell"))
        leaves.append(
            _sort_merge_join(assignments, cells_to_split, "cell", how="left_anti")
        )
        next_cells = _sort_merge_join(
            child_costs.filter("cost > 0"),
            cells_to_split.toDF("parent"),
            "parent",
            how="left_semi",
        )
        assignments = materialize(
            _sort_merge_join(
                children, next_cells.select("cell"), "cell", how="left_semi"
            )
        )
    return union_by_name(
        df.select(*_MEMBER_KEYS, "cell") for df in (*leaves, assignments)
    )
