"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. Each task pre-aggregates its counts in a
fixed-size matrix, so shuffle and model size are independent of how much text it reads. Scoring is
map-only: a block of texts forms a sparse count matrix, multiplied by the broadcast log-probabilities.
"""

from __future__ import annotations

import codecs
import logging
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbwatt.llm.arrays import row_counts, row_sums
from kerbwatt.llm.tasks import (
    Columns,
    map_text_blocks,
    broadcast_model,
    make_text_udf,
    with_struct_fields,
)
from kerbwatt.llm.texts import ACCENT, LOWER, TextBlock, classify_code_points

log = logging.getLogger(__name__)

UNDETERMINED = "und"

# Maximum number of 8-byte cells in the broadcast matrix: 256 languages at the default hash size.
MAX_MODEL_CELLS = 1 << 26

# Longer texts are processed in chunks of this size, as the working arrays are 40x the input size.
PIECE_BYTES = 1 << 19


class _NormalisedText:
    """Lower-cased texts with each run of non-letters collapsed to a single space.

    A chunk of a longer text starts with ``context_length`` overlapping characters, at which no
    n-gram ends. If ``goes_on`` is set, more chunks follow and the trailing space is omitted.
    """

    def __init__(self, texts: pa.Array, context_length: int = 0, goes_on: bool = False):
        block = TextBlock(pc.utf8_lower(texts))
        char_classes = classify_code_points(block.code_points)
        bounds = block.characters_before(block.bounds)
        in_word = char_classes >= ACCENT
        keep_idx = np.flatnonzero(
            (in_word | np.roll(in_word, 1))[: len(char_classes) - goes_on]
        )
        self.points = np.where(in_word, block.code_points, np.uint32(0x20))[keep_idx]
        self.bounds = np.searchsorted(keep_idx[context_length:], bounds)
        self._context = context_length
        self.any_letter = row_counts(char_classes < LOWER, bounds) < np.diff(bounds)

    def buckets(self, max_order: int, bits: int) -> Iterator[np.ndarray]:
        """For each n-gram order, yield the hash bucket of the n-gram ending at each character.

        Together with ``bounds``, this forms a count matrix in compressed sparse row (CSR) format.
        Texts are left-padded with spaces, so n-grams never cross text boundaries.
        """
        starts = self.bounds[:-1][np.diff(self.bounds) > 0]
        code_points = np.concatenate([[np.uint32(0x20)], self.points])
        hashes = np.zeros(len(code_points), np.uint32)
        for _ in range(max_order):
            prev_hashes = np.roll(hashes, 1)
            prev_hashes[0] = prev_hashes[starts + 1] = hashes[0]
            hashes = (prev_hashes ^ (prev_hashes >> 15) ^ code_points) * 0x9E3779B1
            yield (hashes[1 + self._context :] >> (32 - bits)).astype(np.intp)


def _iter_text_chunks(
    texts: pa.Array, max_order: int
) -> Iterator[tuple[np.ndarray, _NormalisedText]]:
    """Yield row indices and normalised text: short texts in one batch, then long texts in chunks."""
    is_long = pc.binary_length(texts).fill_null(0).to_numpy() > PIECE_BYTES
    if not is_long.all():
        yield np.flatnonzero(~is_long), _NormalisedText(texts.filter(~is_long))
    for row in np.flatnonzero(is_long).tolist():
        data, context = texts[row].as_buffer(), ""
        decoder = codecs.getincrementaldecoder("utf-8")()
        for start in range(0, len(data), PIECE_BYTES):
            end = start + PIECE_BYTES
            chunk = pa.array([context + decoder.decode(data[start:end].to_pybytes())])
            normalised = _NormalisedText(chunk, len(context), goes_on=end < len(data))
            yield np.array([row]), normalised
            context = "".join(map(chr, normalised.points[-max_order - 1 :])).lstrip()


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model with a log-prior and a row of n-gram log-probabilities per language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    max_order: int
    bits: int

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "lang_score": np.zeros(len(texts)),
            }
        scores = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        has_letters = np.zeros(len(texts), bool)
        for rows, normalised in _iter_text_chunks(texts, self.max_order):
            has_letters[rows] |= normalised.any_letter
            for buckets in normalised.buckets(self.max_order, self.bits):
                for lang_scores, weights in zip(scores, self.log_probabilities):
                    lang_scores[rows] += row_sums(
                        weights.take(buckets), normalised.bounds
                    )
        best = np.where(has_letters, scores.argmax(axis=0), len(self.languages))
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best),
            "lang_score": np.where(has_letters, posterior, 0.0),
        }


def train_language_model(
    documents: DataFrame,
    label: str = "lang",
    text: str = "text",
    max_order: int = 4,
    hash_bits: int = 18,
    smoothing: float = 0.05,
) -> LanguageModel:
    """Fit the model on all rows with a non-null label and text, without deduplicating them.

    If there are no such rows, as in an empty table, the model has no languages and always predicts
    ``und``. Raises ``ValueError`` if the number of languages times ``2 ** hash_bits`` exceeds
    ``MAX_MODEL_CELLS``.
    """
    labelled = documents.select(
        F.col(label).alias("lang"), F.col(text).alias("text")
    ).dropna()
    bits = hash_bits
    max_languages = MAX_MODEL_CELLS >> hash_bits
    doc_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"column {label} has more than {max_languages} languages; use fewer hash bits"
        )
    languages = tuple(row["lang"] for row in doc_counts)

    def count_ngrams(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(len(languages) << bits, np.int64)
        labels = pa.array(languages, pa.string())
        for block in blocks:
            lang_ids = pc.index_in(block["lang"], labels).to_numpy().astype(np.intp)
            for rows, normalised in _iter_text_chunks(block["text"], max_order):
                lang_offsets = np.repeat(
                    lang_ids[rows] << bits, np.diff(normalised.bounds)
                )
                for buckets in normalised.buckets(max_order, bits):
                    np.add.at(counts, lang_offsets + buckets, 1)
        cells = np.flatnonzero(counts)
        yield {"cell": cells, "n": counts[cells]}

    partial_counts = map_text_blocks(labelled, count_ngrams, "cell int, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), 1 << bits), smoothing)
    counts.ravel()[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    counts /= counts.sum(axis=1, keepdims=True)
    # Mask n-grams unseen in training: they carry no signal but favour the language with least data.
    seen = np.bincount(totals["cell"].to_numpy() % (1 << bits), minlength=1 << bits) > 0
    priors = np.array([row["count"] for row in doc_counts], np.float64)
    return LanguageModel(
        languages, np.log(priors / priors.sum()), np.log(counts) * seen, max_order, bits
    )


def _prediction_column(spark: SparkSession, model: LanguageModel, text: str) -> Column:
    model_broadcast = broadcast_model(spark, model)
    predict_udf = make_text_udf(
        lambda texts: model_broadcast.value.predict(texts),
        "lang_pred string, lang_score double",
    )
    return predict_udf(text)


def with_language(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its posterior ``lang_score``, computed over the full text.

    Null texts and texts without letters get ``und`` and 0. Ties go to the first language in sort
    order. All rows are preserved, including duplicates, and columns with those names are replaced.
    """
    return with_struct_fields(
        documents, _prediction_column(documents.sparkSession, model, text)
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.9,
    text: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a posterior of at least ``min_score``.

    Rows are returned unchanged, and ``languages`` defaults to all of the model's languages. Texts
    without letters are always dropped. If the model has no languages, all other rows are kept and
    a warning is logged.
    """
    if not model.languages:
        log.warning("no language was learnt, so every text with a letter is kept")
        return documents.filter(F.col(text).rlike(r"\p{L}"))
    prediction = _prediction_column(documents.sparkSession, model, text)
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    return documents.filter(
        prediction["lang_pred"].isin(sorted(allowed))
        & (prediction["lang_score"] >= min_score)
    )
