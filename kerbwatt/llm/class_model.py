"""A class-based bigram language model: ``P(word | previous) = P(class | class) P(word | class)``.

Classes are assigned by exchange clustering. Words that reach a minimum count are clustered
individually; rarer words have too little context, so they are clustered by suffix hash bucket. A
"unit" is either a frequent word or a suffix bucket. Emission probabilities use exact word counts.

The vocabulary, class assignments and bigram counts grow with the corpus and stay in DataFrames.
Only the most frequent words (the head) are broadcast, which removes the hot keys from the join
that looks up the remaining words (the tail).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.llm import arrays
from kerbwatt.llm.exchange import (
    BOUNDARY,
    PIECES_SCHEMA,
    PartitionGrid,
    cluster_words,
    partition_pairs,
)
from kerbwatt.llm.tasks import Columns, batch_builder, map_text_blocks, broadcast_model
from kerbwatt.llm.texts import TextBlock
from kerbwatt.operators.joins import lookup
from kerbwatt.operators.ordering import with_row_numbers
from kerbwatt.runtime import materialize

# End-of-text token. It is whitespace, so it cannot collide with a word.
END = "\n"

_ENDINGS, _ENDING_BYTES = 512, 3
_BLOCK_BYTES = 1 << 22
_MAX_PARTIAL_ROWS = 1 << 20
_MIN_GRID_SIDE = 3


class _Tokens:
    """Dictionary-encoded tokens of a text block: ``codes`` index the distinct ``types``."""

    def __init__(self, texts: pa.Array):
        block = TextBlock(pc.ascii_lower(texts))
        in_token = block.visible()
        is_start = in_token & ~np.roll(in_token, 1)
        in_token[block.bounds[1:] - 1] = is_start[block.bounds[1:] - 1] = True
        offsets = np.flatnonzero(np.append(is_start[in_token], True))
        buffers = pa.py_buffer(offsets), pa.py_buffer(block.data[in_token])
        encoded = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *buffers
        ).dictionary_encode()
        self.types = encoded.dictionary.cast(pa.string())
        self.codes = encoded.indices.to_numpy().astype(np.intp)

    def places_in(self, words: pa.Array) -> np.ndarray:
        """Return each type's index in ``words``, or ``len(words)`` + suffix bucket if absent."""
        indices = pc.index_in(self.types, words).fill_null(-1).to_numpy()
        return np.where(indices >= 0, indices, len(words) + _hash_suffixes(self.types))


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    block = TextBlock(words)
    sizes = np.minimum(np.diff(block.bounds) - 1, _ENDING_BYTES)
    return (
        arrays.mix64(block.load(block.bounds[1:] - 1 - sizes, sizes)) % _ENDINGS
    ).view(np.int64)


def _partial_sum_by_key(batches: Iterator[Columns], key: str) -> Iterator[Columns]:
    """Sum ``n`` by key within a task, flushing when the buffer exceeds ``_MAX_PARTIAL_ROWS``."""

    def aggregate(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(key, use_threads=False)
        return groups.aggregate([("n", "sum")]).rename_columns({"n_sum": "n"})

    buffer = []
    for batch in batches:
        buffer.append(pa.table(batch))
        if sum(map(len, buffer)) > _MAX_PARTIAL_ROWS:
            yield from aggregate(buffer).to_batches()
            buffer = []
    if buffer:
        yield from aggregate(buffer).to_batches()


@dataclass(frozen=True)
class _ModelHead:
    """The most frequent words in rank order, plus all other bounded-size model parameters.

    ``classes`` holds the classes of the ``n_own`` words, followed by those of the suffix buckets.
    """

    words: pa.Array
    log_counts: np.ndarray
    n_own: int
    classes: np.ndarray
    log_steps: np.ndarray


@dataclass(frozen=True)
class ClassModel:
    """A trained model. ``vocabulary`` has ``word``, count ``n`` and ``class`` (null if rare)."""

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    head: _ModelHead

    def word_classes(self) -> dict[str, int]:
        """Collect the class of each individually clustered word to the driver for inspection."""
        return dict(self.vocabulary.select("word", "class").dropna().collect())


def _count_words(texts: DataFrame) -> DataFrame:
    def count_block(block: pa.RecordBatch) -> Columns:
        tokens = _Tokens(block["text"])
        return {"word": tokens.types, "n": np.bincount(tokens.codes)}

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _partial_sum_by_key(map(count_block, blocks), "word")

    partial_counts = map_text_blocks(
        texts, count_partition, "word string, n long", _BLOCK_BYTES
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _map_tokens(
    texts: DataFrame,
    head_words: pa.Array,
    defaults: dict[str, np.ndarray],
    lookup_table: DataFrame,
    compute: Callable[[pa.Array, np.ndarray, dict[str, np.ndarray]], Columns],
    schema: str,
) -> DataFrame:
    """Look up values for every token, and run ``compute(doc_ids, bounds, values)`` on each block.

    Each array in ``defaults`` holds values for ``head_words``, followed by the suffix buckets.
    Other words use the same-named column in ``lookup_table``, falling back to their suffix bucket
    if the value is missing or null.
    """
    broadcast = broadcast_model(texts.sparkSession, (head_words, defaults))
    build_batch = batch_builder(schema)

    def encode(block: pa.RecordBatch) -> Columns:
        tokens = _Tokens(block["text"])
        words = broadcast.value[0]
        indices = tokens.places_in(words)
        tail_words = tokens.types.filter(indices >= len(words))
        return {
            "doc_ids": arrays.to_list_array(block["doc_id"], [0, len(block)]),
            "codes": [arrays.pack_ints(tokens.codes)],
            "places": [arrays.pack_ints(indices)],
            "tail": pc.binary_join(
                arrays.to_list_array(tail_words, [0, len(tail_words)]), " "
            ),
        }

    def resolve_and_compute(block: pa.Table, matches: pa.Table) -> pa.Table:
        codes, indices = (
            arrays.unpack_ints(block[name][0].as_py()) for name in ("codes", "places")
        )
        tail_codes = np.flatnonzero(indices >= len(broadcast.value[0]))
        values = {}
        for name, default in broadcast.value[1].items():
            by_type = default[indices]
            overrides = matches.select(["place", name]).drop_null()
            by_type[tail_codes[overrides["place"].to_numpy()]] = overrides[
                name
            ].to_numpy()
            values[name] = by_type[codes]
        bounds = np.append(0, np.flatnonzero(codes == codes[-1]) + 1)
        return pa.table(
            build_batch(compute(block["doc_ids"][0].values, bounds, values))
        )

    encoded_schema = "doc_ids array<long>, codes binary, places binary, tail string"
    blocks = map_text_blocks(
        texts, lambda blocks: map(encode, blocks), encoded_schema, _BLOCK_BYTES
    )
    blocks = materialize(blocks.withColumn("block", F.monotonically_increasing_id()))
    lookup_keys = blocks.selectExpr(
        "block AS asker", "posexplode(split(tail, ' ')) AS (place, word)"
    )
    matches = lookup(lookup_keys, lookup_table.hint("merge"), ["word"], "inner")
    matches = matches.select("asker", "place", *defaults).groupBy("asker")
    return (
        blocks.drop("tail")
        .groupBy("block")
        .cogroup(matches)
        .applyInArrow(resolve_and_compute, schema)
    )


def _count_suffixes(words: DataFrame) -> np.ndarray:
    """Count the words in each suffix bucket."""

    def count_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in blocks:
            buckets, counts = np.unique(
                _hash_suffixes(block["text"]), return_counts=True
            )
            yield {"ending": buckets, "n": counts}

    texts = words.select(F.col("word").alias("text"))
    partial_counts = map_text_blocks(
        texts, count_partition, "ending long, n long", _BLOCK_BYTES
    )
    totals = partial_counts.groupBy("ending").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["ending"].to_numpy(), totals["n"].to_numpy(), _ENDINGS)


def _log_transition_probs(
    bigram_counts: np.ndarray, type_counts: np.ndarray
) -> np.ndarray:
    """Return log10 of ``P(class | class) P(word | class)`` without the ``count(word) + 1`` factor.

    Emissions use add-one smoothing within each class. Transitions use Witten-Bell interpolation
    with the class frequencies, so no word sequence has zero probability.
    """
    mass = bigram_counts.sum(axis=0) + type_counts
    backoff = 1 + np.count_nonzero(bigram_counts, axis=1, keepdims=True)
    transitions = (bigram_counts + backoff * mass / mass.sum()) / (
        bigram_counts.sum(1, keepdims=True) + backoff
    )
    return np.log10(np.where(mass > 0, transitions / np.maximum(mass, 1), 1))


def train_class_model(
    documents: DataFrame,
    text: str = "text",
    n_classes: int = 48,
    min_count: int = 5,
    broadcast_words: int = 1 << 17,
    sweeps: int = 6,
    shard_tokens: int = 1 << 21,
) -> ClassModel:
    """Train the model by counting all unigrams and bigrams and clustering the words.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with ``END``. Null text is
    treated as empty, and rows are not deduplicated. Every word seen at least ``min_count`` times is
    clustered individually, with no cap on vocabulary size. Bigrams are partitioned into a square
    grid with at least one cell per ``shard_tokens`` tokens. ``broadcast_words`` affects only the
    query plan.
    """
    texts = documents.select(F.col(text).alias("text"))
    vocabulary = materialize(_count_words(texts))
    is_end = F.col("word") == END
    n_tokens, n_types, n_texts = vocabulary.select(
        F.zeroifnull(F.sum("n")),
        F.count("*"),
        F.zeroifnull(F.sum(F.when(is_end, F.col("n")))),
    ).first()
    rare_words = vocabulary.filter(~is_end & (F.col("n") < min_count))
    frequent_words = vocabulary.filter(~is_end & (F.col("n") >= min_count))
    n_word_units = 1 + frequent_words.count()
    frequent_words = with_row_numbers(frequent_words, [F.desc("n"), "word"], "unit")
    n_units = n_word_units + _ENDINGS
    grid_side = math.ceil(math.sqrt(n_tokens / shard_tokens))
    grid = PartitionGrid(n_units, n_classes, max(grid_side, _MIN_GRID_SIDE))

    top_words = frequent_words.filter(
        (F.col("unit") <= broadcast_words) & (F.octet_length("word") <= 64)
    )
    top_words = top_words.toArrow().sort_by("unit")
    words = pa.concat_arrays(
        [pa.array([END]), top_words["word"].combine_chunks().cast(pa.string())]
    )
    counts = np.insert(top_words["n"].to_numpy(), BOUNDARY, n_texts)
    units = np.concatenate(
        [[BOUNDARY], top_words["unit"].to_numpy(), np.arange(n_word_units, n_units)]
    )

    def partition_bigrams(
        _ids: pa.Array, _bounds: np.ndarray, values: dict[str, np.ndarray]
    ) -> Columns:
        # Every text ends with the boundary unit, which also marks the start of the next text.
        return partition_pairs(np.roll(values["unit"], 1), values["unit"], grid)

    texts = texts.withColumn("doc_id", F.lit(None).cast("long"))
    bigram_chunks = _map_tokens(
        texts, words, {"unit": units}, frequent_words, partition_bigrams, PIECES_SCHEMA
    )
    assignments, bigram_counts = cluster_words(bigram_chunks, grid, sweeps)
    assignments = materialize(assignments.withColumnRenamed("word", "unit"))

    head_assignments = assignments.filter(
        f"unit <= {broadcast_words} OR unit >= {n_word_units}"
    )
    head_assignments = head_assignments.toArrow().sort_by("unit")
    classes = head_assignments["class"].to_numpy()[
        np.searchsorted(head_assignments["unit"].to_numpy(), units)
    ]
    # Each suffix bucket counts as one extra type, representing its out-of-vocabulary words.
    class_sizes = assignments.groupBy("class").count().toArrow()
    type_counts = np.bincount(
        class_sizes["class"].to_numpy(), class_sizes["count"].to_numpy(), n_classes
    )
    type_counts += np.bincount(
        classes[len(words) :], _count_suffixes(rare_words), n_classes
    )
    head = _ModelHead(
        words,
        np.log10(counts + 1),
        len(words),
        classes,
        _log_transition_probs(bigram_counts, type_counts),
    )

    word_classes = frequent_words.join(assignments, "unit").select("word", "n", "class")
    word_classes = word_classes.union(
        vocabulary.filter(is_end).withColumn("class", F.lit(BOUNDARY))
    )
    return ClassModel(
        word_classes.unionByName(rare_words, allowMissingColumns=True),
        n_tokens,
        n_types,
        head,
    )


def score_texts(
    documents: DataFrame, model: ClassModel, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Compute the log10 probability (``score``) and ``perplexity`` of each full text.

    ``n_tokens`` includes ``END``, ``n_known`` counts the tokens seen in training, and
    ``base_score`` is the log10 probability under an add-one smoothed unigram baseline. Null text is
    treated as empty and has one token. Every row is scored, including those with null or duplicate
    ids. Other columns are ignored, and empty input returns no rows.
    """
    head = model.head
    log_transitions = model.head.log_steps

    def sum_per_document(
        doc_ids: pa.Array, bounds: np.ndarray, values: dict[str, np.ndarray]
    ) -> Columns:
        classes = values["class"]
        log_counts = values["log_count"]
        return {
            "doc_id": doc_ids,
            "n_tokens": np.diff(bounds),
            "n_known": arrays.row_counts(log_counts > 0, bounds),
            "log_counts": arrays.row_sums(log_counts, bounds),
            "log_steps": arrays.row_sums(
                log_transitions[np.roll(classes, 1), classes], bounds
            ),
        }

    sums = _map_tokens(
        documents.select(
            F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")
        ),
        head.words,
        {
            "class": head.classes,
            "log_count": np.append(head.log_counts, np.zeros(_ENDINGS)),
        },
        model.vocabulary.selectExpr("word", "class", "log10(n + 1) AS log_count"),
        sum_per_document,
        "doc_id long, n_tokens long, n_known long, log_counts double, log_steps double",
    )
    log_normaliser = F.col("n_tokens") * math.log10(model.n_tokens + model.n_types + 1)
    score = F.col("log_counts") + F.col("log_steps")
    return sums.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("log_counts") - log_normaliser).alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )
