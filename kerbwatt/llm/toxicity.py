"""Toxicity scoring with multiple-instance learning: train on documents, score sentences.

A document is a bag of sentences and is toxic if any sentence is. Each sentence gets a logistic
score from its features, a document's score is their noisy-OR, ``1 - prod(1 - p)``, and the weights
maximise the likelihood of the document labels. The sentence scores then locate the toxic content
without sentence-level labels. A sentence with no features scores 0, so length alone never makes a
text toxic.

Features (``cues``) are words and word stems, so unseen inflections still match. A word's weight is
the mean of its feature weights, so a long word with many stems counts no more than a short one.
Spark counts the features and selects those associated with toxic documents; only their occurrences
are collected for training.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbwatt.llm import arrays
from kerbwatt.llm.tables import bounded_sample
from kerbwatt.llm.tasks import (
    Columns,
    map_text_blocks,
    broadcast_model,
    make_text_udf,
    with_struct_fields,
)
from kerbwatt.llm.texts import TextBlock
from kerbwatt.operators.joins import lookup
from kerbwatt.runtime import materialize

_STEM_BYTES = (4, 5, 6, 7, 8)
_FILTER_BITS = 20

# A feature must occur in at least two toxic documents and be this many times more likely in toxic
# documents than in clean ones.
_MIN_LIFT = 3
# Prior estimate of how many of the candidate features are truly predictive.
_EXPECTED_CUES = 5
_PRIOR_PRECISION = 0.2
# Fixed intercept of the sentence logit. Insults tend to co-occur, so a learned bias would decrease
# until no single insult was enough to flag a sentence.
_BIAS = -9.0
# Noisy-OR leak: the fraction of texts labelled toxic despite having no toxic sentence.
_LEAK_PROBABILITY = 1e-3

# Texts with at least this shingle similarity are near-duplicates and split one sample's weight.
# Weights are integers so that their sums do not depend on row order.
_COPY_SIMILARITY, _SHINGLE_WORDS = 0.8, 5
_FULL_WEIGHT = 1 << 20


class _TokenizedSentences:
    """Lowercased words grouped into sentences, split at a newline or ``.!?`` before a space."""

    def __init__(self, texts: pa.Array):
        self.block = block = TextBlock(pc.utf8_lower(texts))
        self.words = block.bare_words()
        data = block.data
        after_punct = np.roll(
            (data == ord(".")) | (data == ord("!")) | (data == ord("?")), 1
        )
        breaks = np.flatnonzero((data == 0x0A) | (after_punct & (data == 0x20)))
        self.first_words = np.unique(
            np.append(0, np.searchsorted(self.words.starts, breaks))
        )
        self.bounds = np.searchsorted(self.first_words, self.words.bounds)

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and 64-bit hashes for whole words, then for each stem length."""
        words = self.words
        yield np.arange(len(words.starts)), words.hashes
        for size in _STEM_BYTES:
            word_ids = np.flatnonzero(words.sizes > size)
            yield word_ids, arrays.mix64(self.block.load(words.starts[word_ids], size))

    def spans(self, sentence_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end character offsets of the given sentences within their texts."""
        first = self.first_words[sentence_ids]
        last = self.first_words[sentence_ids + 1] - 1
        char_offset = self.block.characters_before
        text_starts = char_offset(self.block.bounds)[self.words.owners[first]]
        starts = char_offset(self.words.starts[first])
        ends = char_offset(self.words.ends[last])
        return starts - text_starts, ends - text_starts


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR toxicity classifier.

    ``cues`` holds the sorted feature hashes, ``trust`` the probability that each feature is
    predictive, and ``weights`` their coefficients.
    """

    cues: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    @cached_property
    def _may_be_cue(self) -> np.ndarray:
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self.cues >> (64 - _FILTER_BITS)] = True
        return prefilter

    def occurrences(
        self, sentences: _TokenizedSentences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sentence index, feature index and feature value of each match, in order.

        The value is the feature's ``trust``, normalised to sum to 1 within the word. Repeated
        words are counted once per sentence.
        """
        matches = []
        for word_ids, hashes in sentences.features():
            candidates = np.flatnonzero(self._may_be_cue[hashes >> (64 - _FILTER_BITS)])
            feature_ids = np.searchsorted(self.cues, hashes[candidates])
            is_match = self.cues.take(feature_ids, mode="clip") == hashes[candidates]
            matches.append(word_ids[candidates[is_match]] << 32 | feature_ids[is_match])
        word_ids, feature_ids = np.divmod(np.sort(np.concatenate(matches)), 1 << 32)
        sentence_ids = (
            np.searchsorted(sentences.first_words, word_ids, side="right") - 1
        )
        values = (
            self.trust[feature_ids]
            / np.bincount(word_ids, self.trust[feature_ids])[word_ids]
        )
        dedup_keys = sentences.words.hashes[word_ids] + sentence_ids.view(np.uint64)
        is_first = np.isin(
            word_ids, word_ids[np.unique(dedup_keys, return_index=True)[1]]
        )
        return sentence_ids[is_first], feature_ids[is_first], values[is_first]

    def score(self, texts: pa.Array) -> Columns:
        """Return each text's noisy-OR score and the spans of its toxic sentences."""
        sentences = _TokenizedSentences(texts)
        sentence_ids, feature_ids, values = self.occurrences(sentences)
        matched_ids, inverse = np.unique(sentence_ids, return_inverse=True)
        logits = _BIAS + np.bincount(inverse, self.weights[feature_ids] * values)
        offsets = np.searchsorted(matched_ids, sentences.bounds)
        scores = -np.expm1(
            -_LEAK_PROBABILITY - arrays.row_sums(np.logaddexp(0, logits), offsets)
        )
        text_ids = arrays.offsets_to_row_indices(offsets)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, text_ids, logits)
        thresholds = np.where(scores >= 0.5, np.minimum(max_logits, 0), 0)
        flagged = np.flatnonzero(logits >= thresholds[text_ids])
        fields = [
            *sentences.spans(matched_ids[flagged]),
            arrays.sigmoid(logits[flagged]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        span_offsets = np.searchsorted(flagged, offsets)
        return {
            "toxicity": scores,
            "toxic_spans": arrays.to_list_array(spans, span_offsets),
        }


def _compute_minhashes(texts: pa.Array) -> Columns:
    shingles, offsets = TextBlock(texts).spaced_words().shingles(_SHINGLE_WORDS)
    minhashes = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        minhashes, arrays.offsets_to_row_indices(offsets), shingles.view(np.int64)
    )
    return {"least": minhashes}


def _flag_near_duplicates(texts: pa.Array, others: pa.Array) -> Columns:
    def count_shingles(batch: pa.Array) -> Iterator[Counter]:
        shingles, offsets = TextBlock(batch).spaced_words().shingles(_SHINGLE_WORDS)
        return (Counter(part.tolist()) for part in np.split(shingles, offsets[1:-1]))

    pairs = zip(count_shingles(texts), count_shingles(others))
    return {
        "is_copy": [
            (a & b).total() >= _COPY_SIMILARITY * (a | b).total() for a, b in pairs
        ]
    }


def _downweight_near_duplicates(sample: DataFrame) -> DataFrame:
    """Add a sample ``weight`` to every row, split evenly among near-duplicates.

    Otherwise every word in a duplicated text would be selected as a feature. Texts with the same
    label and MinHash are compared, on all shingles, against the one with the lowest text hash.
    """
    hashed = sample.withColumn("draw", F.xxhash64("text"))
    hashed = materialize(
        with_struct_fields(
            hashed, make_text_udf(_compute_minhashes, "least long")("text")
        )
    )
    buckets = hashed.groupBy("toxic", "least").agg(F.min("draw").alias("family"))
    candidates = lookup(hashed, F.broadcast(buckets), ["toxic", "least"]).filter(
        "draw != family"
    )
    canonical = hashed.selectExpr("toxic", "draw AS family", "text AS original")
    is_duplicate = make_text_udf(_flag_near_duplicates, "is_copy boolean")(
        "text", "original"
    )["is_copy"]
    duplicates = candidates.join(canonical, ["toxic", "family"]).filter(is_duplicate)
    members = F.array_append(F.collect_list("draw"), F.col("family")).alias("members")
    weights = (
        duplicates.groupBy("toxic", "family")
        .agg(members)
        .selectExpr(
            "toxic",
            "explode(members) AS draw",
            f"ceil({_FULL_WEIGHT} / size(members)) AS weight",
        )
    )
    weighted = lookup(
        hashed.drop("least"), F.broadcast(materialize(weights)), ["toxic", "draw"]
    )
    return weighted.fillna({"weight": _FULL_WEIGHT})


def _fit_initial_model(sample: DataFrame) -> ToxicityModel:
    """Build an initial model from all features associated with toxic texts.

    A feature with a ``trust`` of 1 gives its sentence a score equal to the fraction of texts
    containing that feature that are toxic.
    """

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sentences, weights = (
                _TokenizedSentences(batch["text"]),
                batch["weight"].to_numpy(),
            )
            is_toxic = batch["toxic"].to_numpy(False)
            for word_ids, hashes in sentences.features():
                hashes, offsets = arrays.unique_per_row(
                    hashes, np.searchsorted(word_ids, sentences.words.bounds)
                )
                distinct, inverse = np.unique(hashes, return_inverse=True)
                toxic_counts, clean_counts = (
                    np.bincount(
                        inverse, np.repeat(weights * mask, np.diff(offsets))
                    ).astype(np.int64)
                    for mask in (is_toxic, ~is_toxic)
                )
                yield {
                    "cue": distinct.view(np.int64),
                    "toxic": toxic_counts,
                    "clean": clean_counts,
                }

    def weighted_count(weight: str) -> Column:
        return F.expr(f"zeroifnull(sum({weight})) / {_FULL_WEIGHT}")

    n_toxic, n_total = sample.select(
        weighted_count("weight * int(toxic)"), weighted_count("weight")
    ).first()
    base_rate = (n_toxic + 1) / (n_total + 2)
    partial_counts = map_text_blocks(
        sample, count_documents, "cue long, toxic long, clean long", 1 << 22
    )
    counts = partial_counts.groupBy("cue").agg(
        weighted_count("toxic").alias("t"), weighted_count("clean").alias("c")
    )
    toxic, clean = F.col("t"), F.col("c")
    p_toxic = (toxic + base_rate) / (toxic + clean + 1)
    evidence = toxic * F.log(p_toxic / base_rate) + clean * F.log(
        (1 - p_toxic) / (1 - base_rate)
    )
    candidates = counts.filter(
        (toxic >= 2) & (toxic / base_rate >= _MIN_LIFT * clean / (1 - base_rate))
    )
    features = candidates.select(
        "cue", evidence.alias("evidence"), p_toxic.alias("share")
    ).toArrow()
    features = features.take(np.argsort(features["cue"].to_numpy().view(np.uint64)))
    log_odds = features["evidence"].to_numpy() - math.log1p(
        len(features) / _EXPECTED_CUES
    )
    confidence = arrays.sigmoid(log_odds)
    toxic_rates = features["share"].to_numpy()
    weights = confidence * (np.log(toxic_rates / (1 - toxic_rates)) - _BIAS)
    return ToxicityModel(
        features["cue"].to_numpy().view(np.uint64), confidence, weights
    )


def _find_redundant_features(bags: pa.Table, weights: np.ndarray) -> list[int]:
    """Find features whose toxic texts are all explained by a stronger one in other sentences."""
    toxic_bags = bags.filter(bags["toxic"]).to_pydict()
    text_ids = defaultdict(set)
    sentence_keys = defaultdict(set)
    for text_id, occurrences in enumerate(
        map(zip, toxic_bags["sentences"], toxic_bags["cues"])
    ):
        for sentence_id, feature in occurrences:
            text_ids[feature].add(text_id)
            sentence_keys[feature].add(text_id << 32 | sentence_id)

    def subsumes(other: int, feature: int) -> bool:
        is_stronger = (
            weights[other] > weights[feature] and text_ids[other] > text_ids[feature]
        )
        return is_stronger and not sentence_keys[other] >= sentence_keys[feature]

    return [
        feature
        for feature in text_ids
        if any(
            subsumes(other, feature)
            for other in set(toxic_bags["cues"][min(text_ids[feature])])
        )
    ]


def _fit_noisy_or(bags: pa.Table, prior: ToxicityModel) -> ToxicityModel:
    """Maximise the likelihood of the bag labels under a Gaussian prior, with weights >= 0."""
    is_toxic = bags["toxic"].to_numpy()
    sample_weights = bags["weight"].to_numpy() / _FULL_WEIGHT
    sentence_ids, offsets = arrays.from_list_array(bags["sentences"].combine_chunks())
    feature_ids, _ = arrays.from_list_array(bags["cues"].combine_chunks())
    values, _ = arrays.from_list_array(bags["shares"].combine_chunks())
    sentence_keys, inverse = np.unique(
        arrays.offsets_to_row_indices(offsets) << 32 | sentence_ids, return_inverse=True
    )
    bag_ids = sentence_keys >> 32

    def gradient(weights: np.ndarray) -> np.ndarray:
        logits = _BIAS + np.bincount(
            inverse, weights[feature_ids] * values, len(sentence_keys)
        )
        # Negative log-probability that each bag is clean.
        hazards = _LEAK_PROBABILITY + np.bincount(
            bag_ids, np.logaddexp(0, logits), len(is_toxic)
        )
        bag_grad = sample_weights * np.where(
            is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0
        )
        sentence_grad = bag_grad[bag_ids] * arrays.sigmoid(logits)
        feature_grad = np.bincount(
            feature_ids, sentence_grad[inverse] * values, len(weights)
        )
        return feature_grad + _PRIOR_PRECISION * (weights - prior.weights)

    fitted_weights = arrays.minimise(
        gradient, prior.weights, steps=200, rate=0.4, floor=0
    )
    return replace(prior, weights=fitted_weights)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    label: str = "toxic",
    text: str = "text",
    max_documents: int = 20_000,
    max_bytes: int = 64 << 20,
) -> ToxicityModel:
    """Train the model on the documents labelled 0 or 1 in ``labels``.

    Training uses all features from a hash-based sample of whole texts, limited to
    ``max_documents`` and ``max_bytes``. Texts larger than ``max_bytes / 16`` and rows with a null
    key, label or text are excluded. Duplicate texts together count as one sample. With no toxic
    examples, as with empty input, the model flags nothing.
    """
    label_df = labels.select(
        F.col(key).alias("key"), (F.col(label).cast("int") == 1).alias("toxic")
    )
    label_df = (
        label_df.dropna().orderBy(F.xxhash64("key"), "toxic").limit(max_documents)
    )
    text_df = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    labelled = materialize(text_df.join(F.broadcast(label_df), "key").drop("key"))
    sample = _downweight_near_duplicates(
        bounded_sample(labelled, max_documents, max_bytes)
    )
    prior = _fit_initial_model(sample)

    def extract_features(texts: pa.Array) -> Columns:
        sentences = _TokenizedSentences(texts)
        sentence_ids, feature_ids, values = prior.occurrences(sentences)
        offsets = np.searchsorted(sentence_ids, sentences.bounds)
        return {
            "sentences": arrays.to_list_array(sentence_ids, offsets),
            "cues": arrays.to_list_array(feature_ids, offsets),
            "shares": arrays.to_list_array(values, offsets),
        }

    features_udf = make_text_udf(
        extract_features, "sentences array<int>, cues array<int>, shares array<double>"
    )
    bags = with_struct_fields(sample, features_udf("text")).drop("text").toArrow()
    # Sort so that the floating-point sums, and therefore the weights, are deterministic.
    bags = bags.sort_by([("draw", "ascending"), ("toxic", "ascending")])
    prior.weights[_find_redundant_features(bags, prior.weights)] = 0
    return _fit_noisy_or(bags, prior)


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a document-level ``toxicity`` score from 0 to 1, and ``toxic_spans``.

    The spans hold the ``start``, ``end`` (0-based character offsets, end exclusive) and ``score``
    of each sentence scoring at least 0.5. If a text reaches 0.5 with no such sentence, its
    top-scoring sentences are returned. A text with no features, such as a null or empty one,
    scores 0.001. All rows are preserved, including duplicates, and existing columns with these
    names are replaced.
    """
    model_bc = broadcast_model(documents.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: model_bc.value.score(texts),
        "toxicity double, toxic_spans array<struct<start long, end long, score double>>",
    )
    return with_struct_fields(documents, score_udf(text))
