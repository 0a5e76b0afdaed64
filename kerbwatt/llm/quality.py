"""A weakly supervised document quality classifier.

Overlapping heuristic labellers vote on each document or abstain. Expectation-maximisation over the
vote patterns of the whole corpus estimates each labeller's accuracy (Dawid and Skene, 1979), which
gives each pattern a posterior label. These soft labels train a linear scorer on hashed features,
which generalises to documents on which the labellers abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatt.llm import arrays
from kerbwatt.llm.tables import bounded_sample
from kerbwatt.llm.tasks import (
    Columns,
    broadcast_model,
    make_text_udf,
    with_struct_fields,
)
from kerbwatt.llm.texts import DIGIT, LOWER, PUNCTUATION, SYMBOL, UPPER, TextBlock

ABSTAIN, BAD, GOOD = range(3)

# Limits the vote patterns collected to the driver to 3 ** MAX_LABELLERS.
MAX_LABELLERS = 12

_HASH_BITS = 18

# Maximum plausible length of an ASCII word. Not applied to scripts written without spaces.
_MAX_WORD_LENGTH = 200


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes bad or good based on SQL predicates over text measures."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return a column that evaluates to ``BAD``, ``GOOD`` or ``ABSTAIN``."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


# Every measure except n_words is a fraction of the text's word count.
MEASURES = (
    *("n_words", "plain", "short", "symbolic", "decorated"),
    *("shouted", "echoed", "overlong", "recycled"),
)

LABELLERS = (
    Labeller("plain words", bad="plain < 0.55", good="plain >= 0.75"),
    Labeller(
        "function words", bad="n_words >= 30 AND short < 0.05", good="short >= 0.15"
    ),
    Labeller("symbols", bad="symbolic > 0.2"),
    Labeller("piled-up marks", bad="decorated > 0.25"),
    Labeller("capitals", bad="shouted > 0.5"),
    Labeller("stuttering", bad="echoed > 0.3"),
    Labeller("endless words", bad="overlong > 0.2"),
    Labeller("repeated phrases", bad="recycled > 0.6"),
    Labeller(
        "clutter", bad="symbolic + decorated > 0.3", good="symbolic + decorated < 0.02"
    ),
    Labeller(
        "tidy prose",
        good="n_words > 0 AND symbolic + decorated + shouted + echoed < 0.15",
    ),
)


class _SurfaceFeatures:
    """Word-level surface features for a block of texts."""

    def __init__(self, texts: pa.Array):
        block = TextBlock(texts)
        self.words = words = block.spaced_words()
        self.n_words = np.diff(words.bounds)
        self.first = block.kinds[words.starts]
        self.last = block.kinds[words.ends - 1]
        midpoints = (words.starts + words.ends - 1) >> 1
        self.middle = block.kinds[midpoints]
        self.overlong = (words.sizes > _MAX_WORD_LENGTH) & (
            block.data[midpoints] < 0x80
        )
        self.last_mark = np.where(self.last < DIGIT, block.data[words.ends - 1], 0)
        penultimate_class = block.kinds[np.maximum(words.ends - 2, words.starts)]
        ends_with_ascii_mark = (self.last_mark > 0) & (self.last_mark < 0x80)
        self.decorated = (
            ends_with_ascii_mark & (penultimate_class < DIGIT) & (words.sizes > 1)
        )
        self.echoed = words.hashes == np.roll(words.hashes, 1)
        self.echoed[words.bounds[:-1][self.n_words > 0]] = False

    def measures(self) -> dict[str, np.ndarray]:
        """Compute ``MEASURES`` for each text."""
        words = self.words
        is_all_caps = (
            (self.first == UPPER) & (self.middle == UPPER) & (self.last != LOWER)
        )
        is_all_caps &= words.sizes > 3
        has_normal_ending = (self.last >= DIGIT) | (self.last == PUNCTUATION)
        is_unusual = is_all_caps | self.decorated | self.echoed | self.overlong
        is_plain = (self.first >= LOWER) & has_normal_ending & ~is_unusual
        flags = {
            "plain": is_plain,
            "short": is_plain & (words.sizes <= 3),
            "symbolic": (self.first == SYMBOL) | (self.last == SYMBOL),
            "decorated": self.decorated,
            "shouted": is_all_caps,
            "echoed": self.echoed,
            "overlong": self.overlong,
        }
        counts = {
            name: arrays.row_counts(flag, words.bounds) for name, flag in flags.items()
        }
        trigrams, offsets = words.shingles(3)
        counts["recycled"] = np.diff(offsets) - np.diff(
            arrays.unique_per_row(trigrams, offsets)[1]
        )
        ratios = {
            name: count / np.maximum(self.n_words, 1) for name, count in counts.items()
        }
        return {"n_words": self.n_words, **ratios}

    def features(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hash buckets and row offsets of each feature group.

        The groups are words, word shapes and ratio measures binned in steps of 0.1. Callers
        normalise each group so that a text's feature values sum to 1.
        """
        words = self.words
        shapes = np.minimum(self.words.sizes >> 2, 7)
        for component in (
            self.first,
            self.middle,
            self.last,
            self.decorated,
            self.echoed,
        ):
            shapes = shapes << 3 | component
        ratios = np.column_stack(list(self.measures().values())[1:])
        ratio_bins = (ratios * 10).astype(np.int64) + 16 * np.arange(ratios.shape[1])
        ratio_offsets = np.arange(len(ratios) + 1) * ratios.shape[1]
        groups = (
            (words.hashes, words.bounds),
            (
                arrays.mix64((shapes << 8 | self.last_mark).view(np.uint64)),
                words.bounds,
            ),
            (arrays.mix64(~ratio_bins.ravel().view(np.uint64)), ratio_offsets),
        )
        return ((hashes >> (64 - _HASH_BITS), offsets) for hashes, offsets in groups)


@dataclass(frozen=True)
class LabelModel:
    """The prior for good documents and the vote probabilities ``rates[is_good, labeller, vote]``."""

    labellers: tuple[Labeller, ...]
    good_share: float
    rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        log_ratios = np.log(self.rates[1] / self.rates[0])[
            np.arange(votes.shape[1]), votes
        ]
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return arrays.sigmoid(prior_log_odds + log_ratios.sum(axis=1))

    def accuracies(self) -> Mapping[str, float]:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        p_bad = self.rates[0] * (1 - self.good_share)
        p_good = self.rates[1] * self.good_share
        correct = p_bad[:, BAD] + p_good[:, GOOD]
        incorrect = p_bad[:, GOOD] + p_good[:, BAD]
        names = (labeller.name for labeller in self.labellers)
        return dict(zip(names, (correct / (correct + incorrect)).tolist()))


def fit_label_model(
    labellers: Sequence[Labeller],
    patterns: np.ndarray,
    counts: np.ndarray,
    steps: int = 100,
) -> LabelModel:
    """Run expectation-maximisation on distinct vote patterns, initialised by majority vote.

    Each class is smoothed with pseudocounts, about 1% of the corpus, that assume mostly correct
    labellers. This prevents label switching and keeps an all-good corpus from being split in two.
    """
    one_hot = (patterns[:, :, None] == np.arange(3)).reshape(
        len(patterns), 3 * len(labellers)
    )
    pseudocount = 1 + counts.sum() / 100
    prior_votes = (
        pseudocount * np.array([[0.5, 0.49, 0.01], [0.5, 0.01, 0.49]])[:, None]
    )
    p_good = ((patterns == GOOD).sum(axis=1) >= (patterns == BAD).sum(axis=1)).astype(
        np.float64
    )
    for _ in range(steps):
        expected_counts = np.stack([1 - p_good, p_good]) * counts
        totals = (expected_counts @ one_hot).reshape(2, len(labellers), 3) + prior_votes
        good_prior = (expected_counts[1].sum() + pseudocount) / (
            counts.sum() + 2 * pseudocount
        )
        model = LabelModel(
            tuple(labellers), good_prior, totals / totals.sum(2, keepdims=True)
        )
        p_good = model.posterior(patterns)
    return model


@dataclass(frozen=True)
class QualityModel:
    """A linear scorer with one weight per hash bucket, and the label model used to train it."""

    weights: np.ndarray
    labels: LabelModel

    def score(self, texts: pa.Array) -> Columns:
        """Return the probability that each text is good."""
        surface = _SurfaceFeatures(texts)
        logits = sum(
            arrays.row_sums(self.weights[buckets], offsets)
            / np.maximum(np.diff(offsets), 1)
            for buckets, offsets in surface.features()
        )
        has_word = arrays.row_counts(~surface.overlong, surface.words.bounds) > 0
        return {"quality": np.where(has_word, arrays.sigmoid(logits), 0.0)}


def _extract_features(texts: pa.Array) -> Columns:
    """Compute the measures and sparse feature vector of each text."""
    surface = _SurfaceFeatures(texts)
    keys = []
    values = []
    for buckets, offsets in surface.features():
        row_indices = arrays.offsets_to_row_indices(offsets)
        keys.append(row_indices << _HASH_BITS | buckets.view(np.int64))
        values.append(1 / np.diff(offsets)[row_indices])
    keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
    offsets = np.searchsorted(keys >> _HASH_BITS, np.arange(len(texts) + 1))
    sums = np.bincount(inverse, np.concatenate(values)).astype(np.float32)
    return surface.measures() | {
        "buckets": arrays.to_list_array(keys % (1 << _HASH_BITS), offsets),
        "values": arrays.to_list_array(sums, offsets),
    }


def _fit_scorer(
    examples: pa.Table, targets: np.ndarray, l2_penalty: float = 0.05
) -> np.ndarray:
    """Fit an L2-regularised logistic regression on sparse vectors with soft targets."""
    buckets, offsets = arrays.from_list_array(examples["buckets"].combine_chunks())
    values, _ = arrays.from_list_array(examples["values"].combine_chunks())
    buckets, sizes = buckets.astype(np.intp), np.diff(offsets)

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = (
            arrays.sigmoid(arrays.row_sums(weights.take(buckets) * values, offsets))
            - targets
        )
        loss_gradient = np.bincount(
            buckets, np.repeat(errors, sizes) * values, len(weights)
        )
        return loss_gradient + l2_penalty * weights

    return arrays.minimise(gradient, np.zeros(1 << _HASH_BITS), steps=60, rate=0.2)


def _vote_matrix(table: pa.Table, n_labellers: int) -> np.ndarray:
    return arrays.from_list_array(table["votes"].combine_chunks())[0].reshape(
        -1, n_labellers
    )


def train_quality_model(
    documents: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    text: str = "text",
    max_documents: int = 5_000,
    max_bytes: int = 16 << 20,
) -> QualityModel:
    """Estimate labeller accuracies on all texts, then fit the scorer to the posterior labels.

    The scorer trains on a hash-based sample of distinct, untruncated texts, limited by
    ``max_documents`` and ``max_bytes``. Null texts and texts with no words are ignored. If no
    training texts remain, the scorer predicts 0.5 for every text.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give between 1 and {MAX_LABELLERS} labellers")
    texts = documents.select(F.col(text).alias("text"))
    votes = F.array(*(labeller.vote() for labeller in labellers)).alias("votes")
    schema = ", ".join(f"{name} double" for name in MEASURES)

    measures_udf = make_text_udf(
        lambda block: _SurfaceFeatures(block).measures(), schema
    )
    counts = with_struct_fields(texts, measures_udf("text")).groupBy(votes)
    counts = (
        counts.agg(F.count_if(F.col("n_words") > 0).alias("n"))
        .filter("n > 0")
        .toArrow()
    )
    patterns = _vote_matrix(counts, len(labellers))
    # Sort so that the floating-point sums, and therefore the weights, are deterministic.
    order = np.lexsort(patterns.T)
    label_model = fit_label_model(
        labellers, patterns[order], counts["n"].to_numpy()[order]
    )

    features_udf = make_text_udf(
        _extract_features, f"{schema}, buckets array<int>, values array<float>"
    )
    sample = with_struct_fields(
        bounded_sample(texts, max_documents, max_bytes), features_udf("text")
    )
    text_hash = F.xxhash64("text").alias("draw")
    examples = sample.select(text_hash, "n_words", votes, "buckets", "values").toArrow()
    examples = examples.filter(examples["n_words"].to_numpy() > 0).sort_by("draw")
    targets = label_model.posterior(_vote_matrix(examples, len(labellers)))
    return QualityModel(_fit_scorer(examples, targets), label_model)


def _quality_column(spark: SparkSession, model: QualityModel, text: str) -> Column:
    model_bc = broadcast_model(spark, model)
    return make_text_udf(lambda texts: model_bc.value.score(texts), "quality double")(
        text
    )


def with_quality(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``quality`` column, a score from 0 to 1 for the whole text.

    Null texts and texts with no words score 0; overlong ASCII runs do not count as words. All rows
    are preserved, including duplicates.
    """
    return with_struct_fields(
        documents, _quality_column(documents.sparkSession, model, text)
    )


def filter_by_quality(
    documents: DataFrame,
    model: QualityModel,
    min_quality: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Return the rows whose text scores at least ``min_quality``, with columns unchanged."""
    return documents.filter(
        _quality_column(documents.sparkSession, model, text)["quality"] >= min_quality
    )
