"""Count greedy WordPiece tokens in linear time without materializing the tokens.

The vocabulary is a trie with a failure link and a failure pop count on every node, following
Song et al., "Fast WordPiece Tokenization" (2021). When the next byte has no edge, the tokens that
longest-match-first would have emitted so far are added to the count, and matching resumes from
the node for the remaining suffix. Each byte is read only once.
"""

from __future__ import annotations

import string
from collections import deque
from collections.abc import Iterable, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from kerbwatt.llm.arrays import sizes_to_offsets, row_counts, row_sums
from kerbwatt.llm.automaton import LazyAutomaton
from kerbwatt.llm.tasks import (
    Columns,
    broadcast_model,
    make_text_udf,
    with_struct_fields,
)
from kerbwatt.llm.texts import TextBlock

_WORD_START, _INSIDE_WORD, _DEAD_END = 0, 1, -1
_UNKNOWN_WORD = -1

_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


class WordPieceCounter:
    """Counts WordPiece tokens in words separated by ASCII whitespace.

    ``initial_pieces`` can start a word and ``continuation_pieces`` can continue one. A word that
    cannot be tokenized counts as one unknown token. With ``split_marks``, each ASCII punctuation
    mark is treated as a separate word.
    """

    def __init__(
        self,
        initial_pieces: Iterable[bytes],
        continuation_pieces: Iterable[bytes],
        split_marks: bool = False,
    ):
        self.split_marks = split_marks
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in (
            (_WORD_START, initial_pieces),
            (_INSIDE_WORD, continuation_pieces),
        ):
            for piece in filter(None, pieces):
                node = root
                for byte in piece:
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)
        self.edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self.failure, self.popped = _build_failure_links(children, terminal_nodes)

    @classmethod
    def from_pieces(cls, pieces: Iterable[str], marker: str = "##") -> WordPieceCounter:
        """Build a counter from ``vocab.txt`` lines; ``marker`` prefixes continuation pieces."""
        encoded = [piece.encode() for piece in pieces]
        prefix = marker.encode()
        suffixes = [
            piece.removeprefix(prefix) for piece in encoded if piece.startswith(prefix)
        ]
        return cls(encoded, suffixes, split_marks=True)

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> WordPieceCounter:
        """Build a counter from a byte-level vocabulary where a leading space starts a word.

        Single bytes can also start a word, so no word is unknown if all 256 are present.
        """
        initial = [token[1:] for token in ranks if token.startswith(b" ")]
        suffixes = [token for token in ranks if not token.startswith(b" ")]
        return cls(initial + [token for token in suffixes if len(token) == 1], suffixes)

    def _step(self, node: int, byte: int) -> tuple[int, tuple[int, ...], int]:
        """Return the next node, the output token counts, and how many of those counts are final.

        The output is the number of tokens popped, if any, then the number to add if the word ends.
        """
        count = 0
        while node != _DEAD_END and node << 8 | byte not in self.edges:
            node, count = self.failure[node], count + self.popped[node]
        node = self.edges.get(node << 8 | byte, _DEAD_END)
        suffix, pending = node, 0
        while suffix > _INSIDE_WORD:
            suffix, pending = self.failure[suffix], pending + self.popped[suffix]
        emitted = (count,) if count else ()
        return (
            node,
            (*emitted, pending if suffix == _INSIDE_WORD else _UNKNOWN_WORD),
            len(emitted),
        )

    @cached_property
    def _automaton(self) -> LazyAutomaton:
        return LazyAutomaton(_WORD_START, self._step)

    def count_texts(self, texts: pa.Array) -> Columns:
        """Count the words, tokens and unknown words in each text."""
        block = TextBlock(texts)
        visible = block.visible()
        is_delimiter = (
            ~visible | _IS_PUNCTUATION[block.data] if self.split_marks else ~visible
        )
        is_word_start = visible & (is_delimiter | np.roll(is_delimiter, 1))
        word_offsets = np.flatnonzero(np.append(is_word_start[visible], True))
        counts, count_offsets = self._automaton.run(block.data[visible], word_offsets)
        is_unknown = counts[count_offsets[1:] - 1] == _UNKNOWN_WORD
        tokens_per_word = np.where(
            is_unknown, 1, np.diff(sizes_to_offsets(counts)[count_offsets])
        )
        text_offsets = np.searchsorted(np.flatnonzero(is_word_start), block.bounds)
        return {
            "n_words": np.diff(text_offsets),
            "n_tokens": row_sums(tokens_per_word, text_offsets, np.int64),
            "n_unknown": row_counts(is_unknown, text_offsets),
        }


def _build_failure_links(
    children: list[dict[int, int]], terminal_nodes: set[int]
) -> tuple[list[int], list[int]]:
    """Compute each node's failure link and failure pop count in breadth-first order."""
    failure = [_DEAD_END] * len(children)
    pop_counts = [0] * len(children)
    queue = deque([_WORD_START, _INSIDE_WORD])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                failure[node], pop_counts[node] = _INSIDE_WORD, 1
                continue
            suffix = failure[parent]
            count = pop_counts[parent]
            while suffix != _DEAD_END and byte not in children[suffix]:
                suffix, count = failure[suffix], count + pop_counts[suffix]
            if suffix != _DEAD_END:
                failure[node], pop_counts[node] = children[suffix][byte], count
    return failure, pop_counts


def token_counts(
    spark: SparkSession, counter: WordPieceCounter, text: Column | str
) -> Column:
    """Return a struct of ``n_words``, ``n_tokens`` and ``n_unknown`` for a text column."""
    counter_bc = broadcast_model(spark, counter)
    count_udf = make_text_udf(
        lambda texts: counter_bc.value.count_texts(texts),
        "n_words long, n_tokens long, n_unknown long",
    )
    return count_udf(text)


def with_token_counts(
    documents: DataFrame, counter: WordPieceCounter, text: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` for each full text, without a shuffle.

    Null and blank texts get counts of 0, and there is no limit on word length. All rows are
    preserved, including duplicates, and existing columns with these names are replaced. Empty
    input produces empty output.
    """
    return with_struct_fields(
        documents, token_counts(documents.sparkSession, counter, text)
    )
