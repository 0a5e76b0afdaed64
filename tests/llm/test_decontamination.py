"""Tests for benchmark matching against a brute-force search. All texts and items are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbwatt.llm import decontamination, queries
from kerbwatt.llm.decontamination import (
    OverlapConfig,
    benchmark_matches,
    contamination_report,
    drop_contaminated,
)
from kerbwatt.llm.simhash import HammingIndex, WindowHasher
from kerbwatt.runtime import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    stored,
    words,
)


def make_benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


@pytest.mark.parametrize("size", [1, 7, 255, 301])
def test_simhash_fingerprint_matches_bitwise_majority(size):
    features = np.random.default_rng(9).integers(0, 2**64, 2_000, np.uint64)
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & 1
    starts = np.arange(0, 2_000 - size, 53)
    fingerprints = WindowHasher(features, size).fingerprints(starts, size)
    for start, fingerprint in zip(starts, fingerprints.tolist()):
        majority = bits[start : start + size].sum(axis=0) > size // 2
        assert fingerprint == sum(1 << bit for bit in np.flatnonzero(majority).tolist())


@pytest.mark.parametrize("radius", [0, 3, 11, 14])
def test_hamming_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    indexed_hashes = rng.integers(0, 2**64, 200, np.uint64)
    bit_flips = np.packbits(rng.random((6_000, 64)) < rng.random((6_000, 1)) / 3).view(
        np.uint64
    )
    query_hashes = np.tile(indexed_hashes, 30) ^ bit_flips
    actual = {
        pair
        for batch in HammingIndex(indexed_hashes, radius).search(query_hashes)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(
            *np.nonzero(
                np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
            )
        )
    )


@pytest.mark.parametrize("words_per_index", [200_000, 900])
def test_finds_verbatim_copies_at_any_length_and_offset(spark, words_per_index):
    rng = random.Random(10)
    items = [
        " ".join(words(rng, size, "qrstuvwxyzé")) for size in [*range(1, 60), 130, 400]
    ]
    prefixes = [" ".join(words(rng, offset)) + " ñ: " for offset in range(9)]
    texts = [f"{prefix}{item.upper()}! Fin." for item in items for prefix in prefixes]
    config = OverlapConfig(words_per_index=words_per_index)
    matches_df = benchmark_matches(
        make_documents(spark, texts), make_benchmark(spark, enumerate(items)), config
    )
    assert collect_sorted_rows(matches_df) == [
        (
            item_id * len(prefixes) + prefix_idx,
            item_id,
            1.0,
            len(prefix),
            len(prefix + item),
        )
        for item_id, item in enumerate(items)
        for prefix_idx, prefix in enumerate(prefixes)
    ]


def test_finds_truncated_items_that_meet_similarity_threshold(spark):
    rng = random.Random(19)
    items = [words(rng, size) for size in [*range(15, 60), 130]]
    texts = []
    expected = []
    for item_id, item in enumerate(items):
        for size in range(len(item) // 2, len(item)):
            for start in 0, len(item) - size:
                if (similarity := (size - 4) / (len(item) - 4)) >= 0.8:
                    expected.append((len(texts), item_id, similarity))
                texts.append(" ".join(item[start : start + size]))
    benchmark_df = make_benchmark(spark, enumerate(map(" ".join, items)))
    matches_df = benchmark_matches(make_documents(spark, texts), benchmark_df)
    assert (
        collect_sorted_rows(matches_df, "doc_id", "item_id", "similarity") == expected
    )


def max_jaccard_similarity(item, text):
    def extract_shingles(tokens):
        return set(zip(*(tokens[offset:] for offset in range(5))))

    windows = (
        extract_shingles(text[start : start + len(item)])
        for start in range(len(text) - len(item) + 1)
    )
    return max(
        len(extract_shingles(item) & window) / len(extract_shingles(item) | window)
        for window in windows
    )


def test_edited_copies_report_exact_jaccard_similarity(spark):
    rng = random.Random(11)
    items = [words(rng, rng.randint(50, 120)) for _ in range(150)]
    texts = []
    for item in items:
        edited = list(item)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(2)] = words(rng, rng.randrange(2))
        texts.append(words(rng, 40) + edited + words(rng, 40))
    benchmark_df = make_benchmark(spark, enumerate(map(" ".join, items)))
    matches = benchmark_matches(
        make_documents(spark, map(" ".join, texts)), benchmark_df
    )
    similarities = enumerate(map(max_jaccard_similarity, items, texts))
    expected = {
        (i, i, similarity) for i, similarity in similarities if similarity >= 0.8
    }
    matches = set(collect_sorted_rows(matches, "doc_id", "item_id", "similarity"))
    assert matches <= expected
    assert len(matches) >= 0.97 * len(expected) and len(expected) < len(items)


def test_word_substitution_is_tolerated_only_in_items_of_at_least_49_words(spark):
    rng = random.Random(20)
    items = [words(rng, size) for size in range(15, 60) for _ in range(10)]
    texts = []
    for item in items:
        # Deliberately corrupt the middle word of this synthetic copy.
        edited = [*item[: len(item) // 2], "zzz", *item[len(item) // 2 + 1 :]]
        texts.append(
            " ".join(words(rng, rng.randint(30, 40)) + edited + words(rng, 40))
        )
    benchmark_df = make_benchmark(spark, enumerate(map(" ".join, items)))
    matches = benchmark_matches(make_documents(spark, texts), benchmark_df)
    matches = set(collect_sorted_rows(matches, "doc_id", "item_id", "similarity"))
    sizes = enumerate(map(len, items))
    expected = {(i, i, (size - 9) / (size + 1)) for i, size in sizes if size >= 49}
    assert matches <= expected
    assert len(matches) >= 0.97 * len(expected)


def test_shared_template_does_not_cause_false_positives(spark):
    rng = random.Random(12)
    template = " ".join(words(rng, 80))
    items = [f"{template} {' '.join(words(rng, 6))}" for _ in range(30)]
    df = make_documents(spark, [f"{template} {' '.join(words(rng, 6))}", items[7]])
    matches_df = benchmark_matches(df, make_benchmark(spark, enumerate(items)))
    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [(1, 7)]


def test_weighted_similarity_matches_brute_force(spark):
    rng = random.Random(22)
    templates = [words(rng, 25) for _ in range(6)]
    items = [rng.choice(templates) + words(rng, 90) for _ in range(40)]
    # Corrupt one word in each synthetic copy.
    edits = [(item, rng.randrange(len(item))) for item in items]
    texts = [
        [*words(rng, 9), *item[:pos], "zzz", *item[pos + 1 :], "end"]
        for item, pos in edits
    ]

    def extract_shingles(tokens):
        return set(zip(*(tokens[offset:] for offset in range(5))))

    def sum_weights(shingles):
        return sum(max(shingle_counts[shingle], 1) ** -0.5 for shingle in shingles)

    shingle_counts = Counter(
        shingle for item in items for shingle in extract_shingles(item)
    )
    benchmark_df = make_benchmark(spark, enumerate(map(" ".join, items)))
    matches = benchmark_matches(
        make_documents(spark, map(" ".join, texts)), benchmark_df
    )
    matches = collect_sorted_rows(matches, "doc_id", "item_id", "similarity")
    assert len(matches) == len(items)
    for doc_id, item_id, similarity in matches:
        item_shingles = extract_shingles(items[item_id])
        windows = (
            extract_shingles(texts[doc_id][start : start + 115]) for start in range(11)
        )
        expected = max(
            sum_weights(item_shingles & window) / sum_weights(item_shingles | window)
            for window in windows
        )
        assert similarity == pytest.approx(expected, abs=1e-4)


def test_index_shards_share_one_scan_and_are_built_and_loaded_on_executors(
    spark, monkeypatch
):
    # Workers import their own copy of the module, so these patches only affect the driver.
    monkeypatch.setattr(decontamination, "HammingIndex", None)
    monkeypatch.setattr(decontamination, "SparkFiles", None)
    rng = random.Random(21)
    rows_read = spark.sparkContext.accumulator(0)
    items = [" ".join(words(rng, 30)) for _ in range(30)]
    benchmark_df = make_benchmark(spark, enumerate(items))
    config = OverlapConfig(words_per_index=60)
    count_reads_udf = F.udf(lambda text: rows_read.add(1) or text)
    df = make_documents(spark, items).withColumn("text", count_reads_udf("text"))
    matches_df = benchmark_matches(df, benchmark_df, config)
    assert collect_sorted_rows(matches_df, "doc_id", "item_id") == [
        (i, i) for i in range(30)
    ]
    assert rows_read.value == len(items)


def test_handles_edge_cases_and_empty_input(spark):
    df = make_edge_case_documents(spark, "item_id", "contaminated", "a.b")
    suffix = " ".join(LONG_TEXT.split()[-30:])
    items = [
        (2, "so it is"),
        (2, "so it is"),
        (1, "It is!"),
        (3, suffix),
        (4, None),
        (5, "?!"),
    ]
    benchmark_df = make_benchmark(spark, [*items, (None, "no id")])
    report_df = contamination_report(df, benchmark_matches(df, benchmark_df))
    assert report_df.count() == df.count()
    flagged = collect_sorted_rows(
        report_df.where("contaminated"), "doc_id", "n_items", "best_match.item_id"
    )
    assert flagged == [(4, 2, 1), (4, 2, 1), (5, 2, 1), (8, 1, 3)]
    clean_df = drop_contaminated(df, benchmark_df)
    assert (clean_df.columns, clean_df.count()) == (df.columns, df.count() - 4)
    assert drop_contaminated(df, benchmark_df.limit(0)).count() == df.count()
    assert benchmark_matches(df.limit(0), benchmark_df).collect() == []


def test_detects_benchmark_contamination_in_corpus(spark, corpus):
    items = [item.lower() for item in stored(corpus, "benchmark").text]
    report = queries.benchmark_contamination(spark, corpus).toPandas()
    report = report.merge(stored(corpus, "documents"), validate="1:1")
    expected = [any(item in text.lower() for item in items) for text in report.text]
    assert list(report.contaminated) == expected
    assert any(expected)
