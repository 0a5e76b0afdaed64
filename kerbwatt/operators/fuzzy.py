"""Fuzzy name matching by edit distance, without comparing every pair.

Names are joined on signatures that any two names within k edits are guaranteed to share:

- Deletion variants: deleting at most k characters from each name makes them equal. These yield
  few false positives regardless of the number of names, but each name has many variants.
- Segments: if one name is split into k + 1 segments, one of them appears unchanged at a nearby
  position in the other (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Segments are used where
  there would be too many deletion variants.

High-frequency segments, such as common words, are not used as join keys. Removing such a segment
from both names leaves them within k edits, so the search is repeated on the remaining text.

The distance threshold grows one edit at a time, and only unmatched names are retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.operators.columns import union_by_name
from kerbwatt.operators.joins import lookup
from kerbwatt.runtime import materialize, repartition_for_fanout

# Length limits that cap a name at about 2,000 variants: for up to two edits, and for more.
_VARIANT_LENGTH = 64
_WIDE_VARIANT_LENGTH = 12

# A segment is high-frequency if it occurs in more than this many names on each side of the join.
_MAX_SIGNATURE_FREQUENCY = 16


def _deletion_signatures(df: DataFrame, edits: int) -> DataFrame:
    """Generate a ``signature`` for each variant of ``rest`` with up to ``edits`` deletions."""

    def delete_one_char(text: Column) -> Column:
        # The position past the end deletes nothing, which retains the original text.
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(positions, lambda pos: F.overlay(text, F.lit(""), pos, 1))

    variants = F.array("rest")
    for _ in range(edits):
        variants = F.array_distinct(F.flatten(F.transform(variants, delete_one_char)))
    exploded_df = df.withColumn("variant", F.explode(variants))
    return exploded_df.select(
        "block", "name", F.xxhash64("signature", "variant").alias("signature")
    )


def _segment_signatures(
    df: DataFrame, edits: int, specs: list[tuple[int, int, int]]
) -> DataFrame:
    """Generate a ``signature`` for one segment per spec, and remove that segment from ``rest``.

    Each spec holds this name's length minus the other name's, the segment's index in the other
    name, and the segment's positional shift.
    """
    specs_sql = ", ".join(
        f"({length_diff}, {index}, {shift})" for length_diff, index, shift in specs
    )
    return (
        df.selectExpr("*", f"inline(array({specs_sql})) AS (growth, number, shift)")
        .selectExpr(
            "*",
            "length(rest) - growth AS whole",
            f"int(number * whole / {edits + 1}) AS start",
            f"int((number + 1) * whole / {edits + 1}) - start AS size",
            "start + shift + 1 AS at",
        )
        .filter("at >= 1 AND at + size <= length(rest) + 1")
        .selectExpr(
            "block",
            "name",
            "xxhash64(signature, whole, number, substring(rest, at, size)) AS signature",
            "overlay(rest, '', at, size) AS rest",
            "size",
        )
    )


def _shifted_segment_specs(edits: int) -> list[tuple[int, int, int]]:
    """List the (length difference, segment index, shift) specs to probe. Some unchanged segment has
    no more edits than segments before it, and likewise after it, which bounds its shift.
    """
    return [
        (length_diff, index, shift)
        for length_diff in range(-edits, edits + 1)
        for index in range(edits + 1)
        for shift in range(-index, index + 1)
        if abs(length_diff - shift) <= edits - index
    ]


def _find_frequent_signatures(segments: DataFrame) -> DataFrame:
    counts = segments.filter("size > 0").groupBy("signature").count()
    return counts.filter(F.col("count") > _MAX_SIGNATURE_FREQUENCY).select("signature")


def candidate_pairs(queries: DataFrame, catalogue: DataFrame, edits: int) -> DataFrame:
    """Return the ``name`` and ``suggestion`` pairs that share a ``block`` and a ``signature``.

    Both inputs have a blocking key and a name. The candidates include every pair within ``edits``.
    """
    max_length = (
        _VARIANT_LENGTH if edits <= 2 else min(_VARIANT_LENGTH, _WIDE_VARIANT_LENGTH)
    )
    initial_columns = {"signature": F.xxhash64("block"), "rest": F.col("name")}
    queries, catalogue = (
        repartition_for_fanout(df.toDF("block", "name"), "block", "name").withColumns(
            initial_columns
        )
        for df in (queries, catalogue)
    )
    query_signatures, catalogue_signatures = [], []
    while True:
        query_signatures.append(
            _deletion_signatures(queries.filter(f"length(rest) <= {max_length}"), edits)
        )
        catalogue_signatures.append(
            _deletion_signatures(
                catalogue.filter(f"length(rest) <= {max_length + edits}"), edits
            )
        )
        queries = _segment_signatures(
            queries.filter(f"length(rest) > {max_length}"),
            edits,
            _shifted_segment_specs(edits),
        )
        catalogue = catalogue.filter(f"length(rest) > {max_length - edits}")
        catalogue = _segment_signatures(
            catalogue, edits, [(0, index, 0) for index in range(edits + 1)]
        )
        frequent_df = materialize(
            _find_frequent_signatures(queries).intersect(
                _find_frequent_signatures(catalogue)
            )
        )
        query_signatures.append(
            lookup(queries, frequent_df, ["signature"], "left_anti")
        )
        catalogue_signatures.append(
            lookup(catalogue, frequent_df, ["signature"], "left_anti")
        )
        if frequent_df.isEmpty():
            break
        queries, catalogue = (
            materialize(
                repartition_for_fanout(
                    lookup(df, frequent_df, ["signature"], "left_semi"), "block", "name"
                )
            )
            for df in (queries.drop("size"), catalogue.drop("size"))
        )
    suggestions = union_by_name(catalogue_signatures).selectExpr(
        "block", "signature", "name AS suggestion"
    )
    names = union_by_name(query_signatures).select("block", "signature", "name")
    return names.join(suggestions.hint("merge"), ["signature", "block"])


def _match_within_edits(
    names: DataFrame, catalogue: DataFrame, block_col: str, name_col: str, edits: int
) -> DataFrame:
    """Add ``_best``: the minimum (distance, suggestion) within ``edits``, or null if none."""
    filtered_catalogue = lookup(
        catalogue, names.select(block_col).distinct(), [block_col], "left_semi"
    )
    best_matches = (
        candidate_pairs(
            names.select(block_col, name_col).dropna(), filtered_catalogue, edits
        )
        .withColumn("distance", F.levenshtein("name", "suggestion", edits))
        .filter("distance >= 0")
        .groupBy("block", "name")
        .agg(F.min(F.struct("distance", "suggestion")))
    )
    return names.join(
        best_matches.toDF(block_col, name_col, "_best"), [block_col, name_col], "left"
    )


def match_nearest_names(
    names: DataFrame,
    catalogue: DataFrame,
    block_col: str,
    name_col: str,
    max_edits: int,
) -> DataFrame:
    """Add the closest catalogue ``suggestion`` with the same blocking key, and its ``distance``.

    Both inputs must have the columns ``block_col`` and ``name_col``. Ties go to the first
    suggestion in code-point order. Both new columns are null if no match is within ``max_edits``.
    """
    catalogue = materialize(catalogue.select(block_col, name_col).dropna().distinct())
    unmatched_df, results = materialize(names), []
    for edits in range(1, max_edits):
        scored_df = materialize(
            _match_within_edits(unmatched_df, catalogue, block_col, name_col, edits)
        )
        results.append(scored_df.filter("_best IS NOT NULL"))
        unmatched_df = scored_df.filter("_best IS NULL").drop("_best")
    results.append(
        _match_within_edits(unmatched_df, catalogue, block_col, name_col, max_edits)
    )
    return union_by_name(results).select(
        *names.columns, "_best.suggestion", "_best.distance"
    )
