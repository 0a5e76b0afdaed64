"""Tests for the helpers shared by all corpus operators."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbwatt.llm import arrays, tables
from kerbwatt.llm.tasks import make_text_udf, with_struct_fields
from kerbwatt.llm.texts import TextBlock
from tests.comparing import get_executed_plan, collect_sorted_rows
from tests.llm.corpora import make_documents

TEXTS = st.lists(
    st.none() | st.text("ab é日\t\n\xa0.1", max_size=60), min_size=1, max_size=6
)


def decode_words(words):
    tokens = [
        bytes(words.block.data[start:end]).decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_word_tokenisation_matches_regex(texts):
    block = TextBlock(pa.array(texts, pa.string()))
    assert decode_words(block.spaced_words()) == [
        re.findall(r"[^ \t-\r]+", text or "") for text in texts
    ]
    assert decode_words(block.bare_words()) == [
        re.findall(r"\w+", text or "") for text in texts
    ]


def test_word_hash_depends_on_every_byte():
    words = ["a" * size + suffix for size in range(70) for suffix in ("b", "c", "b\0")]
    hashes = TextBlock(pa.array([" ".join(words * 2)])).spaced_words().hashes.tolist()
    assert len(set(hashes)) == len(words)
    assert hashes[: len(words)] == hashes[len(words) :]


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 5), max_size=6), min_size=1, max_size=6))
def test_row_helpers_handle_empty_rows(rows):
    values, offsets = arrays.from_list_array(pa.array(rows, pa.list_(pa.int64())))
    assert arrays.row_sums(values, offsets).tolist() == list(map(sum, rows))
    assert arrays.to_list_array(
        *arrays.unique_per_row(values, offsets)
    ).to_pylist() == [sorted(set(row)) for row in rows]


def test_text_udf_receives_replacement_characters_for_invalid_utf8(spark):
    # The text deliberately contains an invalid UTF-8 byte.
    malformed_df = spark.sql("SELECT string(X'61FF62') AS text")
    identity_udf = make_text_udf(
        lambda texts: {"seen": texts.to_pylist()}, "seen string"
    )
    assert (
        with_struct_fields(malformed_df, identity_udf("text")).first().seen
        == "a\N{REPLACEMENT CHARACTER}b"
    )


def test_bounded_sample_respects_limits_regardless_of_partitioning(spark):
    df = make_documents(spark, [f"{i % 300:010}" for i in range(900)]).select("text")
    sampled_rows = collect_sorted_rows(tables.bounded_sample(df, 50, 10_000))
    assert len(set(sampled_rows)) == len(sampled_rows) == 50
    assert (
        collect_sorted_rows(tables.bounded_sample(df.repartition(3), 50, 10_000))
        == sampled_rows
    )
    assert tables.bounded_sample(df, 50, 200).count() == 20


def test_ids_are_broadcast_only_within_limit(spark, monkeypatch):
    df = make_documents(spark, "abcd")
    ids_df = spark.range(3)
    assert "Broadcast" in get_executed_plan(tables.filter_by_ids(df, ids_df, "doc_id"))
    monkeypatch.setattr(tables, "MAX_BROADCAST_IDS", 2)
    unmatched_df = tables.filter_by_ids(df, ids_df, "doc_id", "left_anti")
    plan = get_executed_plan(unmatched_df)
    assert re.search(r"SortMergeJoin \[doc_id#\d+L\], \[doc_id#\d+L\], LeftAnti", plan)
    assert set(re.findall(r"BroadcastHashJoin .*?\], \[(\w+)#", plan)) == {
        "doc_id_page"
    }
    assert collect_sorted_rows(unmatched_df) == [(3, "d")]


def test_minimise_respects_lower_bound():
    solution = arrays.minimise(lambda x: x - [2, -2], np.zeros(2), 300, 0.1, floor=0)
    assert np.allclose(solution, [2, 0], atol=0.01)
