"""Tests for exact deduplication against a reference implementation. All texts are synthetic."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kerbwatt.llm import exact_duplicates, queries, specs
from kerbwatt.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups
from kerbwatt.runtime import create_local_dataframe
from tests.comparing import assert_tables_equal, get_executed_plan, collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    run_sql,
    stored,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        "SO IT IS.",
        "so it is. ",
        "École",
        "école",
        "ÉCOLE",
        "İ",
        "i",
        "\N{KELVIN SIGN}",
        "k",
    ),
    *(LONG_TEXT.upper(), LONG_TEXT + "!"),
    *(f"Text {i % 40}" for i in range(100)),
]
ROWS = [*enumerate(TEXTS), (4, "So it is."), (None, "so it is."), (None, "No id here.")]


def reference_duplicate_groups(rows):
    ids_by_content = defaultdict(list)
    for doc_id, text in rows:
        ids_by_content[(text or "").encode().lower()].append(doc_id)
    for ids in ids_by_content.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


@pytest.mark.parametrize(
    "digest", [exact_duplicates.sha256, F.length], ids=["sha256", "colliding digest"]
)
def test_groups_match_reference_despite_hash_collisions(spark, digest):
    df = create_local_dataframe(spark, ROWS, "doc_id long, text string").repartition(5)
    df = df.selectExpr("*", "1 AS content", "2 AS digest", "3 AS keep_id", "4 AS salt")
    groups_df = exact_duplicate_groups(df, digest=digest, salts=3).drop("digest")
    assert sorted(collect_sorted_rows(groups_df), key=repr) == sorted(
        reference_duplicate_groups(ROWS), key=repr
    )


def test_query_matches_reference_sql(spark, corpus):
    expected = run_sql(
        specs.EXACT_DUPLICATE_GROUPS, documents=stored(corpus, "documents")
    )
    assert_tables_equal(queries.exact_duplicates(spark, corpus).toArrow(), expected)


def test_empty_input_returns_no_groups(spark):
    assert exact_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_deduplication_keeps_highest_id_and_preserves_columns(spark):
    df = make_documents(spark, ["A b", "other", "a B", None, ""]).selectExpr(
        "*", "7 AS kept"
    )
    assert collect_sorted_rows(drop_exact_duplicates(df)) == [
        (1, "other", 7),
        (2, "a B", 7),
        (4, "", 7),
    ]


def test_plan_uses_partial_then_salted_then_global_aggregation(spark):
    df = spark.range(0, 9_000, numPartitions=6).selectExpr(
        "id AS doc_id",
        "string(if(id % 3 = 0, 0, id)) AS content",
        "0 AS slice",
        "id % 3 AS digest",
    )
    plan = get_executed_plan(exact_duplicates.group_by_content(df, 4)).split(
        "== Initial Plan =="
    )[0]
    grouping_keys = re.findall(
        r"HashAggregate\(keys=\[(.*?)\], functions=\[partial", plan
    )
    assert [re.findall(r"(\w+)#", keys) for keys in reversed(grouping_keys)] == [
        ["digest", "content", "salt"],
        ["digest", "content"],
    ]
    assert not re.search("Python|Arrow|Window", plan)


def test_most_unique_content_is_nulled_before_shuffle(spark):
    df = spark.range(5_000).selectExpr("string(least(id, 4900 + id % 10)) AS content")
    df = df.withColumn("digest", exact_duplicates.sha256(F.col("content")))
    candidates_df = exact_duplicates._null_out_unique_content(df, df).filter(
        "content IS NOT NULL"
    )
    assert candidates_df.filter("int(content) >= 4900").count() == 100
    assert candidates_df.count() < 300
