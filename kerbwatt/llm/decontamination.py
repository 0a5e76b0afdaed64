"""Detect benchmark items in documents using SimHash windows and exact verification.

Item lengths are rounded down to a fixed set of window sizes. Windows of each size slide over every
document with a short stride, while items are fingerprinted at every offset, so a verbatim copy
always shares a fingerprint with its item and an edited copy has a similar one. A multi-index
Hamming search returns all such candidates, which are then verified on weighted word shingles. To
cover documents shorter than an item, it is also indexed by the window for its minimum match length.

The corpus is scanned in a single map-only pass. The benchmark is split into shards of bounded size,
which executors index in parallel and write to shared storage. Each task tokenises a batch of
documents and searches it against each shard in turn, caching only one index at a time.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.llm import arrays
from kerbwatt.llm.simhash import HammingIndex, WindowHasher
from kerbwatt.llm.tables import filter_by_ids
from kerbwatt.llm.tasks import (
    Columns,
    batch_builder,
    map_text_blocks,
    release_memory,
    make_text_udf,
    with_struct_fields,
)
from kerbwatt.llm.texts import TextBlock, WordSpans, ngram_hashes
from kerbwatt.operators.joins import lookup
from kerbwatt.runtime import create_local_dataframe, materialize, new_scratch_path

_MATCH_SCHEMA = "doc_id long, item_id long, similarity double, start long, end long"
_CHUNK_SCHEMA = "data binary"
_CHUNK_BYTES = 1 << 18
_WORDS_PER_BATCH = 1 << 15
_FULL_WEIGHT = 1 << 16

# Search this many text blocks per index load to amortise the cost of loading.
_BLOCKS_PER_LOAD = 16


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching a passage to a benchmark item.

    Words are lowercased runs of letters and digits. A passage of the item's length matches if the
    weighted Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.
    A shingle shared by n items has weight 1 / sqrt(n), which down-weights common templates.
    ``radius`` is the maximum Hamming distance between 64-bit fingerprints of candidate windows.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 11
    words_per_index: int = 200_000


def _words(texts: pa.Array) -> WordSpans:
    return TextBlock(pc.utf8_lower(texts)).bare_words()


def _select_window(n_words: int) -> tuple[int, int]:
    """Return the largest supported (size, stride) with a full window in any ``n_words`` span."""
    size, stride = min(n_words, 2), 1
    while True:
        # An even word count gives an odd bigram count, so the SimHash majority vote cannot tie.
        next_size = size + 2 * (1 + size // 14)
        if next_size + next_size // 8 > n_words:
            return size, stride
        size, stride = next_size, 1 + next_size // 8


class _Fingerprinter:
    """Computes window fingerprints from word bigrams; one-word windows use the word hash."""

    def __init__(self, words: np.ndarray, max_window_size: int):
        self._words = words
        self._pairs = WindowHasher(ngram_hashes(words, 2), max_window_size)

    def __call__(self, starts: np.ndarray, size: int) -> np.ndarray:
        return (
            self._words[starts]
            if size == 1
            else self._pairs.fingerprints(starts, size - 1)
        )


class BenchmarkIndex:
    """Benchmark items stored as word hashes, with a Hamming index for each window size."""

    def __init__(self, items: pa.Table, config: OverlapConfig):
        self.overlap = config
        self.item_ids = items["item_id"].to_pylist()
        words, self.bounds = arrays.from_list_array(items["words"].combine_chunks())
        self.words, lengths = words.view(np.uint64), np.diff(self.bounds)
        shingles, counts = items["common"].combine_chunks().flatten().flatten()
        weights = np.ceil(_FULL_WEIGHT / np.sqrt(counts)).astype(np.int64)
        self.weights = dict(
            zip(shingles.to_numpy().view(np.uint64).tolist(), weights.tolist())
        )

        items_by_window = defaultdict(list)
        for item_idx, length in enumerate(lengths.tolist()):
            full_window = _select_window(length)
            partial_window = _select_window(self._shortest_copy(item_idx))
            items_by_window[*full_window, False].append(item_idx)
            if partial_window != full_window:
                items_by_window[*partial_window, True].append(item_idx)
        self.longest = max(size for size, _, _ in items_by_window)
        fingerprint = _Fingerprinter(self.words, self.longest)
        self.windows = {}
        for (size, stride, is_partial), item_indices in items_by_window.items():
            starts = arrays.concat_ranges(
                self.bounds[item_indices], lengths[item_indices] - size + 1
            )
            index = HammingIndex(fingerprint(starts, size), config.radius)
            length_limit = lengths[item_indices].max() if is_partial else np.inf
            self.windows[size, stride, length_limit] = index, starts

    def _shortest_copy(self, number: int) -> int:
        """Return a lower bound on the words needed to match the item at index ``number``."""
        item = self.words[self.bounds[number] : self.bounds[number + 1]]
        shingle_size = min(self.overlap.shingle_words, len(item))
        shingles = ngram_hashes(item, shingle_size).tolist()
        weights = [self.weights.get(shingle, _FULL_WEIGHT) for shingle in shingles]
        cum_weights = np.cumsum(sorted(weights, reverse=True))
        return shingle_size + int(
            np.count_nonzero(
                cum_weights[:-1] / cum_weights[-1] < self.overlap.threshold
            )
        )

    def _near_windows(
        self, words: WordSpans
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the document and item word offsets of window pairs within the Hamming radius."""
        starts_by_window = {}
        lengths = np.diff(words.bounds)
        for size, stride, length_limit in self.windows:
            counts = np.maximum((lengths - size) // stride + 1, 0) * (
                lengths < length_limit
            )
            starts_by_window[size, stride, length_limit] = arrays.concat_ranges(
                words.bounds[:-1], counts, stride
            )
        for batch_start in range(0, len(words.hashes), _WORDS_PER_BATCH):
            batch_end = batch_start + _WORDS_PER_BATCH
            fingerprint = _Fingerprinter(
                words.hashes[batch_start : batch_end + self.longest], self.longest
            )
            for (size, stride, length_limit), (
                index,
                item_starts,
            ) in self.windows.items():
                all_starts = starts_by_window[size, stride, length_limit]
                starts = all_starts[
                    slice(*np.searchsorted(all_starts, [batch_start, batch_end]))
                ]
                for doc_hits, item_hits in index.search(
                    fingerprint(starts - batch_start, size)
                ):
                    yield starts[doc_hits], item_starts[item_hits]

    def _candidates(self, words: WordSpans) -> list[tuple[int, int, int]]:
        """Return candidate matches as (document index, item index, starting word offset)."""
        candidates = set()
        for doc_starts, item_starts in self._near_windows(words):
            item_indices = np.searchsorted(self.bounds, item_starts, side="right") - 1
            match_starts = doc_starts - (item_starts - self.bounds[item_indices])
            candidates.update(
                zip(
                    words.owners[doc_starts].tolist(),
                    item_indices.tolist(),
                    match_starts.tolist(),
                )
            )
        return sorted(candidates)

    def _best_passage(self, item: np.ndarray, region: np.ndarray) -> tuple[float, int]:
        """Return (similarity, offset) of the best item-length passage, the earliest if tied."""
        shingle_size = min(self.overlap.shingle_words, len(item))
        item_shingles = ngram_hashes(item, shingle_size).tolist()
        region_shingles = ngram_hashes(region, shingle_size).tolist()
        weights = [
            self.weights.get(shingle, _FULL_WEIGHT) for shingle in region_shingles
        ]
        unmatched = Counter(item_shingles)
        window_size = min(len(item_shingles), len(region_shingles))
        intersection = 0
        total_weight = sum(
            self.weights.get(shingle, _FULL_WEIGHT) for shingle in item_shingles
        )
        best = 0.0, 0
        for i, shingle in enumerate(region_shingles):
            intersection += weights[i] * (unmatched[shingle] > 0)
            total_weight += weights[i]
            unmatched[shingle] -= 1
            if (start := i - window_size + 1) >= 0:
                best = max(best, (intersection / (total_weight - intersection), -start))
                unmatched[region_shingles[start]] += 1
                intersection -= weights[start] * (unmatched[region_shingles[start]] > 0)
                total_weight -= weights[start]
        return best[0], -best[1]

    def matches(self, doc_ids: pa.Array, words: WordSpans) -> Columns:
        """Return the best verified passage for each (document, item) pair."""
        best_matches = {}
        for doc_idx, item_idx, match_start in self._candidates(words):
            best_similarity = best_matches.get((doc_idx, item_idx), (0.0,))[0]
            if best_similarity == 1:
                continue
            item = self.words[self.bounds[item_idx] : self.bounds[item_idx + 1]]
            padding = 1 + len(item) // 4
            doc_bounds = words.bounds[doc_idx : doc_idx + 2]
            low, high = np.clip(
                [match_start - padding, match_start + len(item) + padding], *doc_bounds
            )
            similarity, offset = self._best_passage(item, words.hashes[low:high])
            if similarity >= self.overlap.threshold and similarity > best_similarity:
                first_word = low + offset
                last_word = min(low + offset + len(item), high) - 1
                byte_offsets = [
                    words.block.bounds[doc_idx],
                    words.starts[first_word],
                    words.ends[last_word],
                ]
                doc_start, start, end = words.block.characters_before(
                    np.array(byte_offsets)
                )
                best_matches[doc_idx, item_idx] = (
                    similarity,
                    start - doc_start,
                    end - doc_start,
                )
        return {
            "doc_id": doc_ids.take(
                np.array([doc_idx for doc_idx, _ in best_matches], np.intp)
            ),
            "item_id": [self.item_ids[item_idx] for _, item_idx in best_matches],
            "similarity": [similarity for similarity, _, _ in best_matches.values()],
            "start": [start for _, start, _ in best_matches.values()],
            "end": [end for _, _, end in best_matches.values()],
        }


def _hash_items(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each item's hashed ``words`` and its shared shingles with item counts (``common``)."""

    def hash_texts(texts: pa.Array) -> Columns:
        words = _words(texts)
        shingles, bounds = arrays.unique_per_row(*words.shingles(config.shingle_words))
        return {
            "words": arrays.to_list_array(words.hashes.view(np.int64), words.bounds),
            "shingles": arrays.to_list_array(shingles.view(np.int64), bounds),
        }

    hash_udf = make_text_udf(hash_texts, "words array<long>, shingles array<long>")
    items = benchmark.selectExpr("CAST(item_id AS long)", "text").dropna().distinct()
    items = with_struct_fields(items, hash_udf("text")).withColumn(
        "row", F.monotonically_increasing_id()
    )
    items = materialize(items.drop("text")).filter("size(words) > 0")
    item_shingles = items.select("row", F.explode("shingles").alias("shingle"))
    shared_shingles = lookup(
        item_shingles,
        item_shingles.groupBy("shingle").count().filter("count > 1"),
        ["shingle"],
        "inner",
    )
    shared_by_item = shared_shingles.groupBy("row").agg(
        F.collect_list(F.struct("shingle", "count")).alias("common")
    )
    return materialize(
        items.join(shared_by_item, "row", "left").select("item_id", "words", "common")
    )


def _build_index_files(benchmark: DataFrame, config: OverlapConfig) -> list[str]:
    """Build index shards of about ``words_per_index`` words and distribute them to executors.

    Returns the file names to pass to ``SparkFiles.get``.
    """
    items = _hash_items(benchmark, config)
    n_words = items.select(F.sum(F.size("words"))).first()[0] or 0
    n_shards = -(-n_words // config.words_per_index)
    if not n_shards:
        return []
    spark = benchmark.sparkSession
    build_batch = batch_builder(_CHUNK_SCHEMA)

    def index_shard(shard: pa.Table) -> pa.Table:
        data = pickle.dumps(BenchmarkIndex(shard, config))
        chunks = [
            data[offset : offset + _CHUNK_BYTES]
            for offset in range(0, len(data), _CHUNK_BYTES)
        ]
        return pa.Table.from_batches(
            build_batch({"data": list(batch)}) for batch in batched(chunks, 16)
        )

    index_path = new_scratch_path(spark)
    shards = items.withColumn(
        "part", F.pmod(F.xxhash64("item_id", "words"), n_shards).cast("int")
    )
    index_chunks = (
        shards.repartitionById(n_shards, "part")
        .groupBy("part")
        .applyInArrow(index_shard, _CHUNK_SCHEMA)
    )
    # Write one file per shard with a few chunks per page. By default, Parquet does not check the
    # page size until it has 100 rows.
    options = {"maxRecordsPerFile": 0, "parquet.page.size.row.check.min": 4}
    index_chunks.write.options(**options).parquet(index_path)
    files = spark.read.schema(_CHUNK_SCHEMA).parquet(index_path).inputFiles()
    for file in files:
        spark.sparkContext.addFile(file)
    return sorted(PurePosixPath(file).name for file in files)


def _load_index(name: str) -> BenchmarkIndex | None:
    data = bytearray()
    with pq.ParquetFile(
        SparkFiles.get(name), buffer_size=_CHUNK_BYTES, pre_buffer=False
    ) as file:
        for batch in file.iter_batches(4, use_threads=False):
            data += b"".join(batch["data"].to_pylist())
    release_memory()
    return pickle.loads(data) if data else None


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document and matching benchmark item (``item_id``, ``text``).

    ``similarity`` is the score of the best passage (the earliest if tied), and ``start`` and
    ``end`` are its zero-based character offsets. Texts are searched in full. Items shorter than a
    shingle must occur verbatim. Null texts and texts without words never match. Items with a null
    id are skipped. Items are deduplicated but documents are not, and other columns are ignored.
    The result is empty if either input is empty.
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")
    )
    index_files = _build_index_files(benchmark, config)
    if not index_files:
        return create_local_dataframe(spark, [], _MATCH_SCHEMA)

    def search_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        load_cached = lru_cache(maxsize=1)(_load_index)
        tokenised = ((block["doc_id"], _words(block["text"])) for block in blocks)
        for batch in batched(
            tokenised, _BLOCKS_PER_LOAD if len(index_files) > 1 else 1
        ):
            for index in filter(None, map(load_cached, index_files)):
                yield from (index.matches(doc_ids, words) for doc_ids, words in batch)
        load_cached.cache_clear()

    return materialize(map_text_blocks(texts, search_partition, _MATCH_SCHEMA))


def contamination_report(
    documents: DataFrame, matches: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return each row's ``contaminated`` flag, matched item count ``n_items`` and ``best_match``.

    Similarity ties are broken by the lowest item id. Rows with the same id share their matches,
    and rows with a null id have none.
    """
    match = F.struct("item_id", "similarity", "start", "end")
    match_summary = matches.groupBy("doc_id").agg(
        F.count_distinct("item_id").alias("n_items"),
        F.min_by(match, F.struct(-F.col("similarity"), "item_id", "start")).alias(
            "best_match"
        ),
    )
    doc_ids = documents.select(F.col(key).cast("long").alias("doc_id"))
    return lookup(doc_ids, match_summary.hint("merge"), ["doc_id"]).selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "nvl(n_items, 0) AS n_items",
        "best_match",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop all rows whose id has a benchmark match and return the rest unchanged."""
    matches = benchmark_matches(documents, benchmark, config, key, text)
    return filter_by_ids(
        documents, materialize(matches.select("doc_id")), key, "left_anti"
    )
