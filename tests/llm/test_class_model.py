"""Tests for the class-based language model. All texts are synthetic."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from kerbwatt.llm import exchange, queries, specs
from kerbwatt.llm.class_model import END, score_texts, train_class_model
from tests.comparing import assert_tables_equal, collect_sorted_rows
from tests.llm.corpora import make_documents, make_edge_case_documents, run_sql, stored

GRAMMAR = [
    ["the", "a", "some"],
    ["cat", "dog", "hen", "fox"],
    ["sees", "likes", "finds"],
]


def test_single_word_reassignment_maximizes_log_likelihood():
    rng = np.random.default_rng(13)
    bigrams = rng.integers(0, 9, (12, 12)) * (rng.random((12, 12)) < 0.6)
    classes = np.append(0, rng.integers(1, 4, 11))

    def count_class_bigrams(assignment):
        return np.eye(4)[assignment].T @ bigrams @ np.eye(4)[assignment]

    pairs = [
        (*np.nonzero(matrix), matrix[matrix > 0]) for matrix in (bigrams, bigrams.T)
    ]
    counts = count_class_bigrams(classes)
    for word in range(1, 12):
        options = (
            np.where(np.arange(12) == word, target, classes) for target in (1, 2, 3)
        )
        best_score = max(
            exchange.log_likelihood(count_class_bigrams(option)) for option in options
        )
        exchange.reassign_words(np.array([word]), *pairs, classes, counts)
        assert (counts == count_class_bigrams(classes)).all()
        assert exchange.log_likelihood(counts) == pytest.approx(best_score)


def test_batch_reassignment_keeps_counts_exact():
    rng = np.random.default_rng(17)
    bigrams = rng.integers(0, 4, (12, 12))
    classes = np.append(0, rng.integers(1, 4, 11))
    pairs = [
        (*np.nonzero(matrix), matrix[matrix > 0]) for matrix in (bigrams, bigrams.T)
    ]
    counts = np.eye(4)[classes].T @ bigrams @ np.eye(4)[classes]
    initial_classes = classes.copy()
    exchange.reassign_words(np.arange(1, 9), *pairs, classes, counts)
    assert (classes != initial_classes).sum() > 1
    assert (counts == np.eye(4)[classes].T @ bigrams @ np.eye(4)[classes]).all()


@pytest.mark.parametrize("large", [5, 2**30])
def test_duplicate_pair_counts_are_summed_at_any_magnitude(large):
    parts = [([large, 1], [large, 2], [large, 3]), ([1, large], [0, large], [7, large])]
    merged = exchange._merge_pair_counts([tuple(map(np.array, part)) for part in parts])
    assert np.stack(merged, axis=1).tolist() == [
        [1, 0, 7],
        [1, 2, 3],
        [large, large, 2 * large],
    ]


def make_blocked_pair_counts(spark, tokens, grid, n_blocks=3):
    """Count the bigrams of a circular sequence of word IDs, split into ``n_blocks`` blocks."""
    blocks = np.array_split(np.stack([np.roll(tokens, 1), tokens]), n_blocks, axis=1)
    counts = pa.concat_tables(
        pa.table(exchange.partition_pairs(*block, grid)) for block in blocks
    )
    return spark.createDataFrame(counts, exchange.PIECES_SCHEMA)


@pytest.mark.parametrize("side", [1, 3])
def test_grid_partitioned_sweeps_match_brute_force(spark, side):
    rng = np.random.default_rng(20)
    n_words = 60
    n_classes = 4
    tokens = rng.integers(0, 19, 6_000) + np.cumsum(rng.random(6_000) < 0.9) % 3 * 19
    bigrams = np.zeros((n_words, n_words))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)
    grid = exchange.PartitionGrid(n_words, n_classes, side)
    words = np.arange(n_words)

    def count_class_bigrams(assignment):
        return np.eye(n_classes)[assignment].T @ bigrams @ np.eye(n_classes)[assignment]

    def likelihood(assignment):
        return exchange.log_likelihood(count_class_bigrams(assignment))

    history = [grid.first_classes(words)]
    for half in 0, 1, 0:
        merged = history[-1].copy()
        for cell_words in map(grid.owned_by, range(grid.n_cells)):
            local = history[-1]
            for word in cell_words[
                exchange.in_half(cell_words, half) & np.isin(cell_words, tokens)
            ]:
                local = max(
                    (np.where(words == word, c, local) for c in (1, 2, 3)),
                    key=likelihood,
                )
            merged[cell_words] = local[cell_words]
        history.append(merged)
    expected = max(history, key=likelihood)

    classes_df, counts = exchange.cluster_words(
        make_blocked_pair_counts(spark, tokens, grid), grid, sweeps=3
    )
    assert (expected != history[0]).any()
    assert collect_sorted_rows(classes_df, "word", "class") == list(enumerate(expected))
    assert (counts == count_class_bigrams(expected)).all()


def test_hot_word_is_spread_across_partitions_and_pre_aggregated(spark):
    tokens = np.random.default_rng(21).integers(2, 40_000, 240_000)
    tokens[::3] = hot_word = 1
    grid = exchange.PartitionGrid(40_000, 8, side=4)
    rows = exchange._materialize_cells(
        make_blocked_pair_counts(spark, tokens, grid), grid
    ).collect()
    cells = [exchange._Cell(row, [], grid) for row in rows]
    assert sum(cell.n.sum() for cell in cells) == len(tokens)
    successor_counts = [
        (cell.words[0][cell.pointers[0]] == hot_word).sum() for cell in cells
    ]
    assert sum(successor_counts) == len(set(tokens[1::3]))
    assert max(successor_counts) < 1.1 * sum(successor_counts) / grid.side

    received = Counter()
    for cell in cells:
        partial_counts = list(
            cell.tallies(int(exchange.in_half(np.array([hot_word]), 1)[0]))
        )
        assert len(partial_counts) == 2 * grid.side
        for owner, *_, neighbours in partial_counts:
            received[owner] += len(exchange._unpack_pairs(neighbours)[0])
    # Of the hot word's nearly 70,000 pairs, only those with other words owned by the same cell
    # are sent unaggregated.
    assert received.pop(hot_word) < max(received.values()) + 2 * len(
        grid.owned_by(hot_word)
    )


def test_words_with_same_suffix_are_clustered_by_context(spark):
    rng = random.Random(18)
    groups = [[f"{prefix}{i}ing" for i in range(1_200)] for prefix in "abc"]
    texts = [" ".join(map(rng.choice, groups)) for _ in range(30_000)]
    model = train_class_model(
        make_documents(spark, texts),
        n_classes=4,
        broadcast_words=100,
        shard_tokens=12_000,
    )
    classes = model.word_classes()
    assert sorted(sorted({classes[word] for word in group}) for group in groups) == [
        [1],
        [2],
        [3],
    ]
    scores = score_texts(make_documents(spark, texts[:200]), model).toPandas().score
    assert scores.mean() == pytest.approx(-3 * math.log10(1_200), abs=0.1)


@pytest.fixture(scope="module")
def grammar_model(spark):
    rng = random.Random(14)
    texts = [" ".join(map(rng.choice, GRAMMAR + GRAMMAR[:2])) for _ in range(4_000)]
    return train_class_model(make_documents(spark, texts), n_classes=4, sweeps=12)


def test_model_learns_parts_of_speech_and_scores_grammatical_text_higher(
    spark, grammar_model
):
    classes = grammar_model.word_classes()
    assert sorted(sorted({classes[word] for word in group}) for group in GRAMMAR) == [
        [1],
        [2],
        [3],
    ]
    texts = ["The hen finds a fox", "hen the a fox finds"]
    grammatical, scrambled = (
        score_texts(make_documents(spark, texts), grammar_model)
        .orderBy("doc_id")
        .collect()
    )
    assert grammatical.base_score == pytest.approx(scrambled.base_score)
    assert grammatical.score == pytest.approx(
        math.log10(1 / (3 * 4 * 3 * 3 * 4) / 4), abs=0.1
    )
    assert grammatical.perplexity == pytest.approx(10 ** (-grammatical.score / 6))
    assert grammatical.score > grammatical.base_score > scrambled.score > -math.inf


def test_scores_match_reference_class_bigram_model_and_non_convergence_is_logged(
    spark, caplog
):
    rng = random.Random(19)
    vocabulary = [f"w{i}" for i in range(40)]
    texts = [
        rng.choices(vocabulary, range(1, 41), k=rng.randrange(12)) for _ in range(300)
    ]
    df = make_documents(spark, map(" ".join, texts))
    model = train_class_model(df, n_classes=5, min_count=1, sweeps=2)
    assert "sweeps still made" in caplog.text

    classes = model.word_classes()
    bigrams = [list(pairwise([END, *text, END])) for text in texts]
    word_counts = Counter(word for text in bigrams for _, word in text)
    transitions = Counter((classes[a], classes[b]) for text in bigrams for a, b in text)
    # Each suffix adds a pseudocount to its class for out-of-vocabulary words.
    class_counts = Counter(model.head.classes[model.head.n_own :].tolist())
    for word, count in word_counts.items():
        class_counts[classes[word]] += count + 1

    def probability(previous, word):
        src, dst = classes[previous], classes[word]
        observed = [
            count for (from_class, _), count in transitions.items() if from_class == src
        ]
        backoff = (len(observed) + 1) * class_counts[dst] / class_counts.total()
        transition_prob = (transitions[src, dst] + backoff) / (
            sum(observed) + len(observed) + 1
        )
        return transition_prob * (word_counts[word] + 1) / class_counts[dst]

    expected = [
        sum(math.log10(probability(*pair)) for pair in text) for text in bigrams
    ]
    actual = collect_sorted_rows(score_texts(df, model), "doc_id", "score")
    assert [score for _, score in actual] == pytest.approx(expected)


def test_next_word_probabilities_sum_to_one(grammar_model):
    head = grammar_model.head
    counts = np.ones(len(head.classes))
    counts[: head.n_own] = 10**head.log_counts
    assert (10 ** head.log_steps[:, head.classes] @ counts) == pytest.approx(np.ones(4))


def test_edge_case_scores_are_independent_of_broadcast_size(spark):
    df = make_edge_case_documents(spark, "score", "row", "word", "n")
    small_broadcast_df, large_broadcast_df = (
        score_texts(df, train_class_model(df, broadcast_words=n, sweeps=1))
        for n in (2, 10_000)
    )
    assert_tables_equal(small_broadcast_df.toArrow(), large_broadcast_df.toArrow())
    counts = collect_sorted_rows(small_broadcast_df, "doc_id", "n_tokens", "n_known")
    assert [n_tokens for _, n_tokens, _ in counts] == [
        4,
        1,
        1,
        1,
        4,
        4,
        4,
        4,
        3,
        2,
        120_001,
    ]
    assert all(n_tokens == n_known for _, n_tokens, n_known in counts)


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    model = train_class_model(make_documents(spark, []), sweeps=1)
    (scored,) = score_texts(make_documents(spark, ["two words"]), model).collect()
    assert (scored.n_tokens, scored.n_known, scored.base_score) == (3, 0, 0)
    assert -math.inf < scored.score < 0
    assert score_texts(make_documents(spark, []), model).collect() == []


def test_model_beats_unigram_baseline_on_held_out_texts(spark, corpus):
    documents_pdf = stored(corpus, "documents")
    train_ids = [
        key for key in documents_pdf.doc_id if zlib.crc32(str(key).encode()) % 7 != 2
    ]
    tables = {"documents": documents_pdf, "training": pa.table({"doc_id": train_ids})}
    expected = run_sql(specs.ADD_ONE_WORD_SCORES, **tables)
    actual = queries.language_model_scores(spark, corpus).toArrow()
    assert_tables_equal(actual.select(expected.column_names), expected)
    held_out_pdf = actual.to_pandas().query("held_out")
    assert set(held_out_pdf.doc_id) == set(documents_pdf.doc_id) - set(train_ids)
    assert (held_out_pdf.score > held_out_pdf.base_score).mean() >= 0.9
