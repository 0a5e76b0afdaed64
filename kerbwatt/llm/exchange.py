"""Distributed word clustering with the exchange algorithm.

The objective is the likelihood of a class bigram model (Brown et al., 1992). The exchange algorithm
(Kneser and Ney, 1993) reassigns each word to the class that maximises that likelihood. Here the
vocabulary is partitioned across owner tasks. In each sweep, every owner reassigns a subset of its
words using a local copy of the class counts, which are then recomputed exactly. Updating only a
subset keeps the owners from undoing each other's updates (Uszkoreit and Brants, 2008).

Word pairs and class assignments are distributed tables; no process holds all of either. Each pair
is stored once, in a fixed cell of a square partition grid, which spreads a hot word's neighbours
over a row and a column. Cells pre-aggregate a word's neighbour counts by class, and its owner
merges them and sends back the new class. With ``side ** 2`` cells, each task therefore sends and
receives only ``2 * side`` messages.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kerbwatt.llm import arrays
from kerbwatt.llm.tasks import Columns, batch_builder, block_slices
from kerbwatt.runtime import materialize

log = logging.getLogger(__name__)

# Word 0 marks the start and end of a text, and is the only member of class 0.
BOUNDARY = 0

PIECES_SCHEMA = "cell int, data binary"

_CELL_SCHEMA = "cell int, pairs binary, ranks array<binary>"
# ``end`` is the pair position a message refers to: 0 for the first word, 1 for the second.
_NEIGHBOUR_COUNTS_SCHEMA = (
    "cell int, sender int, end int, words binary, neighbours binary"
)
_REPORT_SCHEMA = (
    f"class_pairs array<double>, tallies array<struct<{_NEIGHBOUR_COUNTS_SCHEMA}>>"
)
_ASSIGNMENT_SCHEMA = "cell int, sender int, end int, half int, classes binary"
# Sentinel ``end`` value for the record holding all of an owner's assignments for one half.
_OWNED = -1
_PAIRS_PER_BATCH = 1 << 20
_WORDS_PER_BATCH = 64
# Clustering has converged once updating both halves adds less than this fraction of the total gain.
_CONVERGENCE_THRESHOLD = 0.01

_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PartitionGrid:
    """Partitioning scheme that maps word pairs to cells and ``n_words`` word IDs to owner tasks.

    A pair is stored in row ``first % side`` and column ``second % side``, where each word is
    indexed by its rank, ``word // side``. There is one owner per cell. A word belongs to owner
    ``word % n_cells``, where its local index is ``word // n_cells``.
    """

    n_words: int
    n_classes: int
    side: int

    @property
    def n_cells(self) -> int:
        """The number of cells, which equals the number of owners."""
        return self.side**2

    @property
    def n_ranks(self) -> int:
        """The maximum number of words in a row or column."""
        return -(-self.n_words // self.side)

    def owned_by(self, owner: int) -> np.ndarray:
        """Return an owner's word IDs, ordered by local index."""
        return np.arange(owner, self.n_words, self.n_cells)

    def first_classes(self, words: np.ndarray) -> np.ndarray:
        """Return the initial class of each word, assigned round-robin."""
        return np.where(words == BOUNDARY, 0, 1 + (words - 1) % (self.n_classes - 1))


def in_half(words: np.ndarray, half: int) -> np.ndarray:
    """Return a mask of the words that hash to ``half``, always excluding the boundary token."""
    return (arrays.mix64(words.view(np.uint64)) & 1 == half) & (words != BOUNDARY)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(class_pairs: np.ndarray) -> float:
    """Return the class-dependent part of a class bigram model's log-likelihood."""
    marginals = np.concatenate([class_pairs.sum(axis=0), class_pairs.sum(axis=1)])
    return float(_x_log_x(class_pairs).sum() - _x_log_x(marginals).sum())


def _row_gains(
    counts: np.ndarray,
    classes: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    n_self: np.ndarray,
) -> np.ndarray:
    """Return the contribution of the target class's row of ``counts`` to ``_likelihood_gains``."""
    words, neighbour_classes = np.nonzero(after)
    cells = counts.T[neighbour_classes]
    n = after[words, neighbour_classes]
    cells[np.arange(len(words)), classes[words]] -= n
    same_class = np.flatnonzero(neighbour_classes == classes[words])
    cells[same_class] -= before[words[same_class]]
    cells[same_class, neighbour_classes[same_class]] -= n_self[words[same_class], 0]
    gains, (unique_words, starts) = np.zeros(after.shape), np.unique(
        words, return_index=True
    )
    gains[unique_words] = np.add.reduceat(
        _x_log_x(cells + n[:, None]) - _x_log_x(cells), starts
    )
    return gains


def _likelihood_gains(
    counts: np.ndarray,
    classes: np.ndarray,
    after: np.ndarray,
    before: np.ndarray,
    n_self: np.ndarray,
) -> np.ndarray:
    """Return the gain from adding each word to each class, after removing it from its current one.

    ``after`` and ``before`` hold its neighbour counts by class, and ``n_self`` its self-pair count.
    """
    gains = _row_gains(counts, classes, after, before, n_self)
    gains += _row_gains(counts.T, classes, before, after, n_self)
    is_current = classes[:, None] == np.arange(len(counts))
    diagonal = counts.diagonal() - is_current * (after + before + n_self)
    gains += _x_log_x(diagonal + after + before + n_self) + _x_log_x(diagonal)
    gains -= _x_log_x(diagonal + after) + _x_log_x(diagonal + before)
    for totals, neighbour_counts in (counts.sum(axis=1), after), (
        counts.sum(axis=0),
        before,
    ):
        word_counts = neighbour_counts.sum(axis=1, keepdims=True) + n_self
        marginals = totals - is_current * word_counts
        gains -= _x_log_x(marginals + word_counts) - _x_log_x(marginals)
    return gains


def reassign_words(
    words: np.ndarray,
    following: _Pairs,
    preceding: _Pairs,
    classes: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Assign each word in a batch to its best class, updating ``classes`` and ``counts`` in place.

    The counts remain exact. Both pair lists hold (word, neighbour, count) arrays, sorted by word.
    """
    n_classes = len(counts)

    def select_pairs(pairs: _Pairs) -> _Pairs:
        starts, ends = np.searchsorted(pairs[0], [words, words + 1])
        rows = arrays.concat_ranges(starts, ends - starts)
        return (
            np.repeat(np.arange(len(words)), ends - starts),
            pairs[1][rows],
            pairs[2][rows],
        )

    def sum_by_class(
        rows: np.ndarray, neighbours: np.ndarray, n: np.ndarray, n_rows: int
    ) -> np.ndarray:
        totals = np.bincount(
            rows * n_classes + classes[neighbours], n, n_rows * n_classes
        )
        return totals.reshape(n_rows, n_classes)

    next_rows, next_words, n_next = select_pairs(following)
    prev_rows, prev_words, n_prev = select_pairs(preceding)
    is_self_pair = next_words == words[next_rows]
    n_self = np.bincount(next_rows, n_next * is_self_pair, len(words))[:, None]
    after = sum_by_class(next_rows, next_words, n_next * ~is_self_pair, len(words))
    before = sum_by_class(
        prev_rows, prev_words, n_prev * (prev_words != words[prev_rows]), len(words)
    )
    targets = 1 + _likelihood_gains(counts, classes[words], after, before, n_self)[
        :, 1:
    ].argmax(axis=1)
    # A pair with both words in the batch appears in both lists, so avoid double counting it.
    n_prev = n_prev * ~np.isin(prev_words, words)
    for sign, assigned in (-1, classes[words]), (1, targets):
        classes[words] = assigned
        counts += sign * sum_by_class(
            assigned[next_rows], next_words, n_next, n_classes
        )
        counts += (
            sign * sum_by_class(assigned[prev_rows], prev_words, n_prev, n_classes).T
        )


def partition_pairs(
    first: np.ndarray, second: np.ndarray, grid: PartitionGrid
) -> Columns:
    """Count word ID pairs and pack them into ``PIECES_SCHEMA`` rows, at most one per cell."""
    ranks, (rows, columns) = np.divmod(np.stack([first, second]), grid.side)
    keys = (
        (rows * grid.side + columns) * grid.n_ranks + ranks[0]
    ) * grid.n_ranks + ranks[1]
    keys, n = np.unique(keys, return_counts=True)
    keys, second_ranks = np.divmod(keys, grid.n_ranks)
    cells, first_ranks = np.divmod(keys, grid.n_ranks)
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    parts = [slice(*bounds) for bounds in pairwise([*starts, len(cells)])]
    data = [
        _pack_pairs(first_ranks[part], second_ranks[part], n[part]) for part in parts
    ]
    return {"cell": cells[starts], "data": data}


def _pack_pairs(words: np.ndarray, neighbours: np.ndarray, n: np.ndarray) -> bytes:
    return arrays.pack_ints(np.stack([np.diff(words, prepend=0), neighbours, n]))


def _unpack_pairs(data: bytes) -> _Pairs:
    deltas, neighbours, n = arrays.unpack_ints(data).reshape(3, -1)
    return np.cumsum(deltas), neighbours, n


def _sort_by_key(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and counts by key. Packing both into one integer is several times faster."""
    bits = int(n.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        order = np.argsort(keys)
        return keys[order], n[order]
    packed = np.sort(keys << bits | n)
    return packed >> bits, packed & ((1 << bits) - 1)


def _merge_pair_counts(parts: list[_Pairs]) -> _Pairs:
    """Merge pair lists into sorted, distinct pairs with summed counts."""
    words, neighbours, n = map(np.concatenate, zip(*parts))
    bits = int(neighbours.max(initial=0)).bit_length()
    keys, n = _sort_by_key(words << bits | neighbours, n)
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    keys = keys[starts]
    return keys >> bits, keys & ((1 << bits) - 1), np.add.reduceat(n, starts)


def _route_messages(messages: DataFrame, grid: PartitionGrid) -> DataFrame:
    """Group each cell's or owner's messages into one ``rows`` array, in the partition with its ID."""
    groups = messages.repartitionById(grid.n_cells, "cell").groupBy("cell")
    return groups.agg(F.collect_list(F.struct(*messages.columns)).alias("rows"))


def _materialize_cells(pair_counts: DataFrame, grid: PartitionGrid) -> DataFrame:
    """Materialize one row per cell: the ``ranks`` at each end, and ``pairs`` indexing into them."""
    build_batch = batch_builder(_CELL_SCHEMA)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_pending = [], 0
        for batch in batches:
            for cell, data in zip(batch["cell"].to_pylist(), batch["data"].to_pylist()):
                buffer.append(_unpack_pairs(data))
                if (n_pending := n_pending + len(buffer[-1][0])) > max(
                    _PAIRS_PER_BATCH, len(buffer[0][0])
                ):
                    buffer = [_merge_pair_counts(buffer)]
                    n_pending = 0
        *ends, n = _merge_pair_counts(buffer)
        buffer.clear()
        ranks, indices = zip(*(np.unique(end, return_inverse=True) for end in ends))
        ranks = [arrays.pack_ints(np.diff(end_ranks, prepend=0)) for end_ranks in ranks]
        yield build_batch(
            {"cell": [cell], "pairs": [_pack_pairs(*indices, n)], "ranks": [ranks]}
        )

    # Add an empty placeholder row per cell so that every owner receives its messages.
    empty = _pack_pairs(*np.zeros((3, 0), np.int64))
    placeholders = pair_counts.sparkSession.range(grid.n_cells).selectExpr(
        "int(id)", f"X'{empty.hex()}'"
    )
    partitioned = pair_counts.union(placeholders).repartitionById(grid.n_cells, "cell")
    return materialize(partitioned.mapInArrow(merge_partition, _CELL_SCHEMA))


class _Cell:
    """A deserialised grid cell, with the distinct words and their classes at each end of its pairs."""

    def __init__(self, cell_row: Row, assignments: list[Row], grid: PartitionGrid):
        self.number = cell_row.cell
        self.grid = grid
        self.lines = divmod(cell_row.cell, grid.side)
        *self.pointers, self.n = _unpack_pairs(cell_row.pairs)
        ranks = (np.cumsum(arrays.unpack_ints(deltas)) for deltas in cell_row.ranks)
        self.words = [
            end_ranks * grid.side + coord for end_ranks, coord in zip(ranks, self.lines)
        ]
        self.classes = [grid.first_classes(words) for words in self.words]
        assignments = sorted(assignments, key=attrgetter("end", "half", "sender"))
        for (end, half), rows in groupby(assignments, attrgetter("end", "half")):
            if end != _OWNED:
                updates = [arrays.unpack_ints(row.classes) for row in rows]
                self.classes[end][self._moving(end, half)] = np.concatenate(updates)

    def _moving(self, end: int, half: int) -> np.ndarray:
        """Return the indices of the words at ``end`` in ``half``, in message order (by owner)."""
        active = np.flatnonzero(in_half(self.words[end], half))
        owners = self.words[end][active] // self.grid.side % self.grid.side
        return active[
            np.argsort(owners.astype(np.min_scalar_type(self.grid.side)), kind="stable")
        ]

    def class_pairs(self) -> np.ndarray:
        """Return the cell's class bigram counts, flattened in row-major order."""
        n_classes = self.grid.n_classes
        first, second = map(np.take, self.classes, self.pointers)
        return np.bincount(first * n_classes + second, self.n, n_classes**2).astype(
            float
        )

    def _neighbours(self, end: int, active: np.ndarray) -> _Pairs:
        """Aggregate the neighbour counts of the ``active`` words by class.

        A neighbour with the same owner may be reassigned at the same time, so it is keyed
        separately as ``n_classes`` plus its local index. Only diagonal cells have such pairs.
        """
        positions = np.full(len(self.words[end]), -1)
        positions[active] = np.arange(len(active))
        rows = np.flatnonzero((positions >= 0)[self.pointers[end]])
        word_idx = self.pointers[end][rows]
        neighbour_idx = self.pointers[1 - end][rows]
        neighbour_keys = self.classes[1 - end][neighbour_idx]
        if self.lines[0] == self.lines[1]:
            local_idx, owners = np.divmod(
                self.words[1 - end][neighbour_idx], self.grid.n_cells
            )
            same_owner = owners == self.words[end][word_idx] % self.grid.n_cells
            neighbour_keys = np.where(
                same_owner, self.grid.n_classes + local_idx, neighbour_keys
            )
        return _merge_pair_counts([(positions[word_idx], neighbour_keys, self.n[rows])])

    def tallies(self, half: int) -> Iterator[tuple[int, int, int, bytes, bytes]]:
        """Yield a half's words, classes and neighbour counts for each row and column owner."""
        for end, coord in enumerate(self.lines):
            active = self._moving(end, half)
            positions, neighbour_keys, n = self._neighbours(end, active)
            local_idx, owners = np.divmod(self.words[end][active], self.grid.n_cells)
            for owner in range(coord, self.grid.n_cells, self.grid.side):
                start, stop = np.searchsorted(owners, [owner, owner + 1])
                rows = slice(*np.searchsorted(positions, [start, stop]))
                deltas = np.diff(local_idx[start:stop], prepend=0)
                words = arrays.pack_ints(
                    np.stack([deltas, self.classes[end][active[start:stop]]])
                )
                neighbours = _pack_pairs(
                    positions[rows] - start, neighbour_keys[rows], n[rows]
                )
                yield owner, self.number, end, words, neighbours


def _compute_cell_counts(
    told: tuple[Row, Row], grid: PartitionGrid, half: int | None
) -> tuple[list, list]:
    """Decode a cell and its assignments once; return class counts and a half's neighbour counts."""
    cell = _Cell(told[0], told[1].rows, grid)
    return cell.class_pairs().tolist(), [] if half is None else list(cell.tallies(half))


def _total_class_pairs(cell_counts: DataFrame, grid: PartitionGrid) -> np.ndarray:
    entries = cell_counts.select(F.posexplode("class_pairs").alias("place", "n"))
    totals = (
        entries.groupBy("place").agg(F.sum("n").alias("n")).toArrow().sort_by("place")
    )
    return totals["n"].to_numpy().reshape(grid.n_classes, grid.n_classes)


def _sweep(
    tallies: Row, grid: PartitionGrid, half: int, counts: np.ndarray
) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Reassign one half of an owner's words and yield the new classes for each incoming message."""
    owner = tallies.cell
    owned = grid.owned_by(tallies.cell)
    counts = counts.copy()
    # Prefix the owner's words with one pseudo-word per class, representing its other members.
    classes = np.append(np.arange(grid.n_classes), grid.first_classes(owned))
    requested_words, parts = [], ([], [])
    for row in tallies.rows:
        deltas, current_classes = arrays.unpack_ints(row.words).reshape(2, -1)
        requested_words.append(grid.n_classes + np.cumsum(deltas))
        classes[requested_words[-1]] = current_classes
        positions, neighbour_keys, n = _unpack_pairs(row.neighbours)
        parts[row.end].append((requested_words[-1][positions], neighbour_keys, n))
    following, preceding = map(_merge_pair_counts, parts)

    sizes = np.bincount(following[0], following[2])
    words = np.flatnonzero(sizes)
    # Cap each batch of simultaneous reassignments at about 1% of an average class's token count.
    limit = 1 + int(counts.sum()) // (100 * grid.n_classes)
    sizes = np.maximum(sizes[words].astype(np.int64), limit // _WORDS_PER_BATCH)
    for batch in block_slices(sizes, limit):
        reassign_words(words[batch], following, preceding, classes, counts)

    for row, words in zip(tallies.rows, requested_words):
        yield row.sender, owner, row.end, half, arrays.pack_ints(classes[words])
    yield owner, owner, _OWNED, half, arrays.pack_ints(
        classes[grid.n_classes :][in_half(owned, half)]
    )


def _word_classes(assignments: DataFrame, grid: PartitionGrid) -> DataFrame:
    """Expand the owners' assignment records into (``word``, ``class``) rows."""
    build_batch = batch_builder("word long, class long")

    def unpack_assignments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner in batch.to_pylist():
                words = grid.owned_by(owner["cell"])
                classes = grid.first_classes(words)
                for record in owner["rows"]:
                    classes[in_half(words, record["half"])] = arrays.unpack_ints(
                        record["classes"]
                    )
                yield build_batch({"word": words, "class": classes})

    records = assignments.withColumn(
        "rows", F.filter("rows", lambda row: row["end"] == _OWNED)
    )
    return records.mapInArrow(unpack_assignments, "word long, class long")


def cluster_words(
    pair_counts: DataFrame, grid: PartitionGrid, sweeps: int = 8
) -> tuple[DataFrame, np.ndarray]:
    """Cluster word IDs and return a (``word``, ``class``) DataFrame and the class bigram counts.

    ``pair_counts`` holds the output of ``partition_pairs`` for the same grid. Sweeps alternate
    between halves of the vocabulary until the likelihood converges, and the best result is
    returned. If it has not converged after ``sweeps``, a warning reports the recent gain. Ties go
    to the lowest class ID, and a word that appears in no pair keeps its initial class.
    """
    spark = pair_counts.sparkSession
    cells_rdd = _materialize_cells(pair_counts, grid).rdd
    empty_rows_expr = f"CAST(array() AS array<struct<{_ASSIGNMENT_SCHEMA}>>) AS rows"
    assignments = spark.range(grid.n_cells).selectExpr(
        "int(id) AS cell", empty_rows_expr
    )
    assignments = assignments.repartitionById(grid.n_cells, "cell")
    likelihoods = []
    for sweep in range(sweeps + 1):
        half = sweep % 2 if sweep < sweeps else None
        # Both tables are co-partitioned by cell. A join would shuffle all pairs in every sweep.
        counts_rdd = cells_rdd.zip(assignments.rdd).map(
            partial(_compute_cell_counts, grid=grid, half=half)
        )
        cell_counts = spark.createDataFrame(
            counts_rdd, _REPORT_SCHEMA, verifySchema=False
        ).persist()
        try:
            counts = _total_class_pairs(cell_counts, grid)
            likelihoods.append(log_likelihood(counts))
            if np.argmax(likelihoods) == sweep:
                best = assignments, counts
            relative_gain = np.ptp(likelihoods[-3:]) / max(np.ptp(likelihoods), 1e-9)
            if half is None or (sweep > 1 and relative_gain < _CONVERGENCE_THRESHOLD):
                break
            neighbour_counts = _route_messages(
                cell_counts.select(F.inline("tallies")), grid
            ).rdd
            updates = neighbour_counts.flatMap(
                partial(_sweep, grid=grid, half=half, counts=counts)
            )
            unchanged = assignments.select(F.inline("rows")).filter(
                F.col("half") != half
            )
            messages = spark.createDataFrame(updates, _ASSIGNMENT_SCHEMA).union(
                unchanged
            )
            assignments = materialize(_route_messages(messages, grid))
        finally:
            cell_counts.unpersist()
    if relative_gain >= _CONVERGENCE_THRESHOLD:
        log.warning(
            "the last two of %d sweeps still made %.1f%% of the gain",
            sweeps,
            100 * relative_gain,
        )
    return _word_classes(best[0], grid), best[1]
