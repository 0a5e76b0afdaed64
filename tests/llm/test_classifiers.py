"""Tests for the language, toxicity and quality classifiers. All texts are synthetic."""

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kerbwatt.llm import language, quality, queries, toxicity
from kerbwatt.llm.tables import read_table
from kerbwatt.runtime import create_local_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    stored,
    words,
)

PHRASES = [
    ("en", "The cat is with the other cats, and so it is."),
    ("en", "Which word is that?"),
    ("de", "Die Katze schläft über dem Stuhl."),
    (None, "Unlabelled zzz"),
    ("de", None),
]


@pytest.fixture(scope="module")
def two_languages(spark):
    train_df = create_local_dataframe(spark, PHRASES, "lang string, text string")
    return language.train_language_model(train_df, hash_bits=22)


def extract_ngrams(text):
    letters = "".join(char if char.isalpha() else " " for char in text.lower())
    padded = f"   {' '.join(letters.split())} "
    return [
        padded[end - size : end]
        for end in range(4, len(padded) + 1)
        for size in range(1, 5)
    ]


def test_language_posterior_matches_reference_naive_bayes(spark, two_languages):
    counts_by_lang = {
        label: Counter(
            ngram
            for lang, text in PHRASES[:3]
            if lang == label
            for ngram in extract_ngrams(text)
        )
        for label in ("de", "en")
    }
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("Thedäi  ,1", k=rng.randrange(9))) + "a" for _ in range(200)
    ]
    for row in language.with_language(
        make_documents(spark, texts), two_languages
    ).collect():
        known_ngrams = [
            ngram
            for ngram in extract_ngrams(row.text)
            if any(ngram in counts for counts in counts_by_lang.values())
        ]
        de, en = (
            prior
            * math.prod(
                (counts[ngram] + 0.05) / (counts.total() + 0.05 * 2**22)
                for ngram in known_ngrams
            )
            for prior, counts in zip((1, 2), counts_by_lang.values())
        )
        expected = "de" if de > en else "en", pytest.approx(max(de, en) / (de + en))
        assert (row.lang_pred, row.lang_score) == expected


@pytest.mark.parametrize("piece_bytes", [1, 2, 7])
def test_chunking_preserves_ngram_counts(monkeypatch, piece_bytes):
    def count_ngram_buckets(text):
        chunks = language._iter_text_chunks(pa.array([text]), 4)
        return Counter(
            np.concatenate([b for _, chunk in chunks for b in chunk.buckets(4, 22)])
        )

    rng = random.Random(piece_bytes)
    texts = [
        "".join(rng.choices("aBé日  ,\n", k=rng.randrange(30))) for _ in range(100)
    ]
    expected = list(map(count_ngram_buckets, texts))
    monkeypatch.setattr(language, "PIECE_BYTES", piece_bytes)
    assert list(map(count_ngram_buckets, texts)) == expected


def test_sliced_batch_scores_match_full_batch(two_languages, monkeypatch):
    monkeypatch.setattr(language, "PIECE_BYTES", 25)
    texts = pa.array(["ä" * 5, None, "über", PHRASES[2][1], "which", "schläft"])
    batch_scores = two_languages.predict(texts)["lang_score"]
    for row_slice in (slice(2, 3), slice(2, 6), slice(4, 6)):
        assert two_languages.predict(texts[row_slice])["lang_score"] == pytest.approx(
            batch_scores[row_slice]
        )


def test_long_text_is_scored_in_bounded_memory(two_languages):
    texts = pa.array(["Which word is that? " * 2_000_000])
    tracemalloc.start()
    predictions = two_languages.predict(texts)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert predictions["lang_pred"].to_pylist() == ["en"] and peak_bytes < texts.nbytes


def test_training_respects_hash_bits_and_rejects_oversized_models(spark):
    train_df = spark.range(200).selectExpr("string(id) AS lang", "'some words' AS text")
    assert language.train_language_model(
        train_df, hash_bits=16
    ).log_probabilities.shape == (200, 2**16)
    with pytest.raises(ValueError, match="fewer hash bits"):
        language.train_language_model(train_df, hash_bits=20)


def test_language_detection_handles_edge_cases(spark, two_languages):
    df = make_edge_case_documents(spark, "lang_pred", "lang_score")
    predictions = language.with_language(df, two_languages).collect()
    assert [(row.lang_pred, row.lang_score) for row in predictions[:4]] == [
        ("und", 0)
    ] * 4
    assert [row.lang_pred for row in predictions if row.text == "So it is."] == [
        "en"
    ] * 3
    assert all(
        row.lang_pred != "und" and 0.5 <= row.lang_score <= 1 for row in predictions[4:]
    )
    filtered_df = language.filter_by_language(df, two_languages, ["en"])
    assert filtered_df.columns == df.columns
    assert {row.doc_id for row in filtered_df.collect()} & set(range(7)) == {4, 5}


def test_language_ties_break_alphabetically_and_untrained_model_predicts_und(spark):
    tied_df = create_local_dataframe(
        spark, [("b", "same"), ("a", "same")], "lang string, text string"
    )
    for train_df, expected in [(tied_df, ("a", 0.5)), (tied_df.limit(0), ("und", 0))]:
        model = language.train_language_model(train_df)
        predictions_df = language.with_language(tied_df, model)
        assert (
            collect_sorted_rows(predictions_df, "lang_pred", "lang_score")
            == [expected] * 2
        )
    filtered_df = language.filter_by_language(
        make_documents(spark, [None, "12", "é"]), model
    )
    assert collect_sorted_rows(filtered_df, "text") == [("é",)]


def test_language_accuracy_on_held_out_data(spark, corpus):
    predictions = (
        queries.predicted_languages(spark, corpus)
        .toPandas()
        .merge(stored(corpus, "documents"))
    )
    assert len(predictions) == len(stored(corpus, "documents"))
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98


def generate_sentences(rng, vocabulary, n_sentences):
    return [
        " ".join(rng.choices(vocabulary, k=8)).capitalize() for _ in range(n_sentences)
    ]


@pytest.fixture(scope="module")
def rudeness(spark):
    """Train a toxicity model using "zorblat..." and "quux" as placeholder toxic terms."""
    rng = random.Random(2)
    vocabulary, texts = words(rng, 300), []
    for i in range(400):
        sentences = generate_sentences(rng, vocabulary, rng.randint(1, 30))
        if i % 5 == 0:
            toxic_term = rng.choice(["quux", f"zorblat{rng.choice(vocabulary)}"])
            sentences[rng.randrange(len(sentences))] += f" {toxic_term}"
        texts.append(". ".join(sentences))
    near_duplicates = [
        f"{'Spam wares for sale here today. ' * 9}Quux {i}." for i in range(200)
    ]
    labels = [
        (doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(600)
    ] + [(1, None), (None, 1)]
    labels_df = create_local_dataframe(spark, labels, "doc_id long, toxic int")
    return toxicity.train_toxicity_model(
        make_documents(spark, texts + near_duplicates), labels_df
    )


def test_locates_toxic_spans_from_document_level_labels(spark, rudeness):
    texts = [
        "Ça va bien. You ZORBLATTING fool! Fine.\nWhat a quux",
        "Spam wares for sale here today.",
        f"{LONG_TEXT} A quux at last.",
    ]
    predictions = toxicity.with_toxicity(
        make_documents(spark, texts), rudeness
    ).collect()
    assert [row.toxicity > 0.5 for row in predictions] == [True, False, True]
    assert [
        [row.text[span.start : span.end] for span in row.toxic_spans]
        for row in predictions
    ] == [
        ["You ZORBLATTING fool", "What a quux"],
        [],
        ["A quux at last"],
    ]
    p_clean = math.prod(1 - span.score for span in predictions[0].toxic_spans)
    assert predictions[0].toxicity == pytest.approx(1 - 0.999 * p_clean)


def test_co_occurring_toxic_phrases_are_detected_in_isolation(spark):
    rng = random.Random(5)
    vocabulary, texts = words(rng, 300), []
    for i in range(600):
        sentences = generate_sentences(rng, vocabulary, rng.randint(2, 12))
        if i % 6 == 0:
            sentences += ["Zorblatting", "Quux", "Grumbling mumbling"][i % 12 // 3 :]
        elif i % 12 < 3:
            sentences.append(["Grumbling", "Mumbling"][i % 2])
        texts.append(". ".join(sentences))
    train_df = make_documents(spark, texts)
    labels_df = train_df.selectExpr("doc_id", "int(doc_id % 6 = 0) AS toxic")
    model = toxicity.train_toxicity_model(train_df, labels_df)
    test_df = make_documents(
        spark, ["Quux", "Grumbling mumbling", "Grumbling", "Mumbling " * 50]
    )
    predictions = toxicity.with_toxicity(test_df, model).collect()
    assert [row.toxicity > 0.5 for row in predictions] == [True, True, False, False]


def test_toxicity_handles_edge_cases_and_empty_labels(spark, rudeness):
    df = make_edge_case_documents(spark, "toxicity", "toxic_spans", "toxic", "key")
    empty_labels_df = create_local_dataframe(spark, [], "doc_id long, toxic int")
    for model in (rudeness, toxicity.train_toxicity_model(df, empty_labels_df)):
        predictions = toxicity.with_toxicity(df, model).collect()
        assert [row.toxicity for row in predictions[:3]] == pytest.approx(
            [0.001] * 3, abs=1e-6
        )
        assert all(
            0 <= row.toxicity < 0.5 and row.toxic_spans == [] for row in predictions
        )
    assert toxicity.with_toxicity(df.limit(0), rudeness).collect() == []


def test_training_handles_edge_cases_with_all_toxic_labels(spark):
    df = make_edge_case_documents(spark)
    model = toxicity.train_toxicity_model(df, df.selectExpr("doc_id", "1 AS toxic"))
    assert all(
        0 <= row.toxicity <= 1 for row in toxicity.with_toxicity(df, model).collect()
    )


def test_downweights_only_verified_near_duplicates_and_preserves_rows(spark):
    rng = random.Random(6)
    footer, duplicate_text = (" ".join(words(rng, 300)) for _ in range(2))
    texts = [f"{' '.join(words(rng, 100))} {footer}" for _ in range(50)]
    texts += [f"{duplicate_text} {i}" for i in range(8)]
    sample_df = make_documents(spark, texts).selectExpr(
        "doc_id", "text", "true AS toxic"
    )
    weights = [
        weight
        for _, weight in collect_sorted_rows(
            toxicity._downweight_near_duplicates(sample_df), "doc_id", "weight"
        )
    ]
    assert np.divide(weights, toxicity._FULL_WEIGHT).tolist() == [1] * 50 + [1 / 8] * 8


def test_noisy_or_fit_maximises_reference_posterior():
    rng = random.Random(7)
    prior_weights = np.array([9.0, 5.0, 2.0])
    bags = []
    for _ in range(200):
        occurrences = sorted(
            divmod(rng.randrange(9), 3) for _ in range(rng.randrange(4))
        )
        is_toxic = any(
            rng.random() < (0.8, 0.3, 0.02)[feature] for _, feature in occurrences
        )
        bag = {
            "sentences": [sentence for sentence, _ in occurrences],
            "cues": [feature for _, feature in occurrences],
        }
        weight = toxicity._FULL_WEIGHT // rng.choice([1, 2])
        bags.append(
            bag
            | {"shares": [1.0] * len(occurrences), "toxic": is_toxic, "weight": weight}
        )

    def log_posterior(weights):
        total = -toxicity._PRIOR_PRECISION / 2 * ((weights - prior_weights) ** 2).sum()
        for bag in bags:
            logits = dict.fromkeys(bag["sentences"], toxicity._BIAS)
            for sentence, feature in zip(bag["sentences"], bag["cues"]):
                logits[sentence] += weights[feature]
            p_clean = math.exp(-toxicity._LEAK_PROBABILITY) / math.prod(
                1 + math.exp(x) for x in logits.values()
            )
            total += (
                bag["weight"]
                / toxicity._FULL_WEIGHT
                * math.log(abs(bag["toxic"] - p_clean))
            )
        return total

    prior = toxicity.ToxicityModel(np.arange(3), np.ones(3), prior_weights)
    fitted_weights = toxicity._fit_noisy_or(pa.Table.from_pylist(bags), prior).weights
    perturbed_weights = np.maximum(
        fitted_weights + 0.05 * np.vstack([np.eye(3), -np.eye(3)]), 0
    )
    assert log_posterior(fitted_weights) >= max(map(log_posterior, perturbed_weights))


def test_held_out_labels_do_not_leak_into_scores(spark, small_city, tmp_path):
    for table, column, replacement in [
        ("documents", "lang", "xx"),
        ("labels", "toxic", 1),
    ]:
        pdf = stored(small_city, table)
        pdf.loc[
            [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in pdf.doc_id], column
        ] = replacement
        pdf.to_parquet(tmp_path / f"{table}.parquet")
    for query in (queries.toxicity_scores, queries.predicted_languages):
        before_df, after_df = (
            query(spark, data_dir) for data_dir in (small_city, str(tmp_path))
        )
        assert collect_sorted_rows(before_df, "doc_id", "score") == collect_sorted_rows(
            after_df, "doc_id", "score"
        )


def test_toxicity_auc_and_accuracy_on_held_out_data(spark, corpus):
    predictions = (
        queries.toxicity_scores(spark, corpus)
        .toPandas()
        .merge(stored(corpus, "labels"))
    )
    held_out = predictions[predictions.held_out]
    toxic_scores, clean_scores = (
        held_out.score[held_out.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.9
    assert (held_out.predicted == held_out.toxic).mean() >= 0.93


def test_expectation_maximisation_recovers_labeller_accuracies():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    is_good = rng.random(50_000) < 0.7
    is_correct = rng.random((len(is_good), 5)) < accuracies
    votes = np.where(is_correct == is_good[:, None], quality.GOOD, quality.BAD)
    votes[rng.random(votes.shape) < 0.3] = quality.ABSTAIN
    labellers = [quality.Labeller(name) for name in "abcde"]
    model = quality.fit_label_model(
        labellers, *np.unique(votes, axis=0, return_counts=True)
    )
    assert list(model.accuracies().values()) == pytest.approx(accuracies, abs=0.03)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    majority_vote = (votes == quality.GOOD).sum(axis=1) >= (votes == quality.BAD).sum(
        axis=1
    )
    assert ((model.posterior(votes) > 0.5) == is_good).mean() > (
        majority_vote == is_good
    ).mean()


def test_quality_recall_on_unseen_labels(spark, corpus):
    predictions = (
        queries.quality_scores(spark, corpus).toPandas().merge(stored(corpus, "labels"))
    )
    recall = (
        (predictions.predicted == predictions.quality)
        .groupby(predictions.quality)
        .mean()
    )
    assert recall[0] >= 0.9 and recall[1] >= 0.99


def test_expectation_maximisation_step_matches_reference():
    votes = np.random.default_rng(5).integers(0, 3, (300, 2))
    labellers = [quality.Labeller(name) for name in "ab"]
    pseudocount = 1 + len(votes) / 100
    patterns_and_counts = np.unique(votes, axis=0, return_counts=True)
    before, after = (
        quality.fit_label_model(labellers, *patterns_and_counts, steps=n)
        for n in (1, 2)
    )
    counts = pseudocount * np.array([[[0.5, 0.49, 0.01]] * 2, [[0.5, 0.01, 0.49]] * 2])
    for vote_a, vote_b in votes:
        class_priors = 1 - before.good_share, before.good_share
        joint = class_priors * before.rates[:, 0, vote_a] * before.rates[:, 1, vote_b]
        counts[:, 0, vote_a] += joint / joint.sum()
        counts[:, 1, vote_b] += joint / joint.sum()
    assert after.rates == pytest.approx(counts / counts.sum(axis=2, keepdims=True))


def test_repetition_features_match_reference_counts():
    rng = random.Random(8)
    texts = [rng.choices(["a", "bb", "long"], k=rng.randint(3, 30)) for _ in range(100)]
    features = quality._SurfaceFeatures(pa.array(map(" ".join, texts))).measures()
    for i, tokens in enumerate(texts):
        trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
        expected = {
            "echoed": sum(a == b for a, b in zip(tokens, tokens[1:])),
            "recycled": len(trigrams) - len(set(trigrams)),
            "short": sum(a != b and len(b) <= 3 for a, b in zip(["", *tokens], tokens)),
        }
        assert {
            name: round(features[name][i] * len(tokens)) for name in expected
        } == expected


def test_quality_filter_drops_single_oversized_word(spark, corpus):
    model = quality.train_quality_model(read_table(spark, corpus, "documents"))
    assert quality.filter_by_quality(
        make_documents(spark, ["x" * 9_000]), model
    ).isEmpty()


def test_quality_filter_keeps_all_rows_of_clean_corpus(spark):
    rng = random.Random(4)
    vocabulary = words(rng, 200) + ["the", "of", "a", "in"] * 25
    df = make_documents(
        spark,
        [". ".join(generate_sentences(rng, vocabulary, n)) for n in range(1, 120)],
    )
    assert quality.filter_by_quality(df, quality.train_quality_model(df)).count() == 119


def test_quality_handles_edge_cases_and_empty_training_data(spark):
    df = make_edge_case_documents(spark, "quality", "plain", "votes")
    scored_df = quality.with_quality(df, quality.train_quality_model(df))
    scores = [row.quality for row in scored_df.collect()]
    assert scores[:3] == [0, 0, 0]
    assert scores[4] == scores[5] > 0.5 > scores[3]
    untrained_model = quality.train_quality_model(df.limit(0))
    assert {
        row.quality for row in quality.with_quality(df, untrained_model).collect()
    } == {0, 0.5}
    assert quality.filter_by_quality(df, untrained_model).columns == df.columns
