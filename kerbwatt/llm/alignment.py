"""The tokens of two tokenizers, aligned by the bytes of text that they stand for.

Side A is a byte-level BPE and side B a SentencePiece model. Both encode a space and then the text.
The offsets at which both end a token cut the tokens into groups, and every A token of a group is
linked with every B token of it.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import batched
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from kerbwatt.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    from_list_array,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
)
from kerbwatt.llm.bpe import SPLIT_PATTERN
from kerbwatt.llm.tasks import broadcast_model, make_text_udf, with_struct_fields
from kerbwatt.llm.vocabulary import TOKENIZER_DIR_ENV_VAR

# Words recur within a block of this size, and each is aligned only once.
BLOCK_BYTES = 4 << 20

# A pair of ids is one key, with the B id in its low bits.
ID_BITS = 20

# A worker remembers the tokens of this many recent words, if they are no longer than this.
_REMEMBERED_WORDS, _REMEMBERED_BYTES = 800_000, 48

# From this character on, regex engines with other Unicode versions may split text differently.
_BEYOND_LATIN = "\u0250"

_SPACE = ord(" ")
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


def _decode_byte_level_vocab(vocabulary: dict[str, int]) -> list[bytes]:
    """Visible Latin-1 characters are their own byte; from U+0100 on come the other bytes."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != _SPACE
    ]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = dict(enumerate(hidden, start=0x100))
    entries = [b""] * (max(vocabulary.values()) + 1)
    for entry, number in vocabulary.items():
        entries[number] = entry.translate(byte_of).encode("latin-1", "replace")
    return entries


def _is_rank_ordered_bpe(byte_level_json: str) -> bool:
    """Whether a tokenizer is a plain byte-level BPE whose ids are the order of its merges."""
    parts = json.loads(byte_level_json)
    model = parts["model"]
    split = parts["pre_tokenizer"] or {}
    merged = (
        model["vocab"].get("".join(pair).replace(" ", "")) for pair in model["merges"]
    )
    return (
        all(number == rank for rank, number in enumerate(merged, start=256))
        and all(token["special"] for token in parts["added_tokens"])
        and (split.get("type"), split.get("use_regex")) == ("ByteLevel", True)
        and not parts["normalizer"]
    )


def _piece_bytes(model: SentencePieceProcessor, number: int) -> bytes:
    piece = model.id_to_piece(number)
    if model.is_byte(number):
        return bytes.fromhex(piece[3:5])
    return piece.replace(_SPACE_MARK, " ").encode()


@cache
def _whitespace_suffix_table() -> np.ndarray:
    """By the last two bytes of a text, whether its last character could be white space."""
    flags = np.zeros((256, 256), bool)
    flags[:, : _SPACE + 1] = True
    for character in filter(str.isspace, map(chr, range(0x80, 0x10000))):
        flags[tuple(character.encode()[-2:])] = True
    return flags


def _spans_words(token: bytes) -> bool:
    heads = token.split(b" ")[:-1]
    return any(
        not _whitespace_suffix_table()[tuple(head.rjust(2)[-2:])] for head in heads
    )


class _TokenizerVocab(NamedTuple):
    encode: Callable[[list[str]], Iterable[list[int]]]
    entries: pa.BinaryArray

    def ids_of(self, words: list[str]) -> pa.ListArray:
        parts = (self.encode(list(some)) for some in batched(words, 4_096))
        return pa.chunked_array(parts, pa.list_(pa.int32())).combine_chunks()

    def spelling(self, ids: pa.ListArray) -> pa.BinaryArray:
        tokens = pa.ListArray.from_arrays(ids.offsets, self.entries.take(ids.values))
        return pc.binary_join(tokens, b"")


class _PairEncoder:
    """Both tokenizers in one worker, with the tokens of the words that it has met lately."""

    def __init__(self, byte_level_json: str, piece_model: bytes) -> None:
        first = Tokenizer.from_str(byte_level_json)
        first.encode_special_tokens = True
        second = SentencePieceProcessor(model_proto=piece_model)

        entries = _decode_byte_level_vocab(first.get_vocab())
        ranks = {entry: number for number, entry in enumerate(entries)}
        quick = Encoding(
            "A", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        longest_quick = (
            _REMEMBERED_BYTES if _is_rank_ordered_bpe(byte_level_json) else 0
        )

        def encode_first(words: list[str]) -> list[list[int]]:
            """Short Latin words, nearly all, get the same ids from tiktoken in far less time."""
            return [
                (
                    quick.encode_ordinary(word)
                    if len(word) <= longest_quick and max(word) < _BEYOND_LATIN
                    else first.encode(word, add_special_tokens=False).ids
                )
                for word in words
            ]

        def encode_second(words: list[str]) -> list[list[int]]:
            return second.encode([word[1:] for word in words], num_threads=1)

        pieces = [_piece_bytes(second, number) for number in range(second.vocab_size())]
        self.sides = _TokenizerVocab(encode_first, pa.array(entries)), _TokenizerVocab(
            encode_second, pa.array(pieces)
        )
        # Only if no token reaches from one word into the next can words be encoded on their own.
        self.by_word = not any(map(_spans_words, entries + pieces))
        self._known = self._encoded(pa.array([], pa.binary()))

    def _encoded(self, words: pa.BinaryArray) -> pa.Table:
        texts = words.cast(pa.string()).to_pylist()
        a, b = ids = [side.ids_of(texts) for side in self.sides]
        spelt = (
            pc.equal(side.spelling(each), words) for side, each in zip(self.sides, ids)
        )
        return pa.table({"word": words, "a": a, "b": b, "faithful": pc.and_(*spelt)})

    def tokens(self, words: pa.BinaryArray) -> pa.Table:
        """For distinct words, in order: their ``a`` and ``b`` ids, and if both are ``faithful``."""
        places = pc.index_in(self._known["word"], words)
        met = places.drop_null().to_numpy()
        new = np.delete(np.arange(len(words)), met)
        parts = self._known.filter(places.is_valid()), self._encoded(words.take(new))
        tokens = pa.concat_tables(parts).take(np.argsort(np.concatenate([met, new])))
        short = tokens.filter(pc.less_equal(pc.binary_length(words), _REMEMBERED_BYTES))
        self._known = pa.concat_tables([short, self._known.filter(places.is_null())])
        self._known = self._known[:_REMEMBERED_WORDS]
        return tokens


@dataclass
class TokenizerPair:
    """The contents of a ``tokenizers`` JSON file and of a SentencePiece model file."""

    byte_level_json: str
    piece_model: bytes

    @classmethod
    def read(
        cls, byte_level: str | None = None, pieces: str | None = None
    ) -> TokenizerPair:
        """By default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

        The files are read by the submitting process, so executors do not need them.
        """
        first = Path(
            byte_level or Path(os.environ[TOKENIZER_DIR_ENV_VAR], "byte_bpe_50k.json")
        )
        second = Path(
            pieces or Path(os.environ[TOKENIZER_DIR_ENV_VAR], "piece_bpe_32k.model")
        )
        pair = cls(first.read_text(encoding="utf-8"), second.read_bytes())
        n_entries = len(json.loads(pair.byte_level_json)["model"]["vocab"])
        if (
            max(n_entries, len(SentencePieceProcessor(model_proto=pair.piece_model)))
            >> ID_BITS
        ):
            raise ValueError(
                f"a vocabulary must have fewer than {1 << ID_BITS} entries"
            )
        return pair

    @cached_property
    def encoder(self) -> _PairEncoder:
        """The loaded tokenizers, for use in tasks."""
        return _PairEncoder(self.byte_level_json, self.piece_model)

    def __reduce__(self) -> tuple:
        return TokenizerPair, (self.byte_level_json, self.piece_model)


def _words(texts: pa.Array, by_word: bool) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Each space + text cut before the spaces that follow a word, and the bounds of the texts."""
    texts = texts.cast(pa.binary())
    spaced = pc.binary_join_element_wise(b"", texts, b" ")
    spaced = pc.if_else(
        pc.greater(pc.binary_length(texts), 0).fill_null(False), spaced, b""
    )
    _, offsets, content = spaced.buffers()
    ends = np.frombuffer(offsets, np.int32, len(texts) + 1)
    data = np.frombuffer(content, np.uint8, ends[-1])
    is_cut = np.zeros(len(data) + 1, bool)
    if by_word:
        spaces = np.flatnonzero(data == _SPACE)
        is_cut[spaces] = ~_whitespace_suffix_table()[data[spaces - 2], data[spaces - 1]]
        is_cut[ends - 1] = False
    is_cut[ends] = True
    cuts = np.flatnonzero(is_cut).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), content]
    )
    return words.dictionary_encode(), np.searchsorted(cuts, ends)


class _WordTokens(NamedTuple):
    """One side's ``ids`` of all distinct words, with their bounds by word and by group."""

    ids: np.ndarray
    by_word: np.ndarray
    by_group: np.ndarray

    def tallied(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Group, id and number of occurrences, for each distinct id of each group."""
        keys, counts = np.unique(
            offsets_to_row_indices(self.by_group) << ID_BITS | self.ids,
            return_counts=True,
        )
        return *np.divmod(keys, 1 << ID_BITS), counts


class TokenLinks(NamedTuple):
    """Linked pairs of ids as ``keys``, how many links each stands for, and their ``bounds``."""

    keys: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


class AlignedBlock:
    """A block of texts as occurrences of distinct words, each of which is aligned once.

    A text has no words if it is null or empty, or if either side's tokens do not spell it.
    """

    def __init__(self, texts: pa.Array, tokenizers: TokenizerPair) -> None:
        encoder = tokenizers.encoder
        words, bounds = _words(texts, encoder.by_word)
        tokens = encoder.tokens(words.dictionary)
        occurrences = words.indices.to_numpy()
        misspelt = (
            row_sums(~tokens["faithful"].to_numpy()[occurrences], bounds, np.int64) > 0
        )
        self.occurrences = occurrences[~np.repeat(misspelt, np.diff(bounds))]
        self.bounds = sizes_to_offsets(np.where(misspelt, 0, np.diff(bounds)))

        spelt = (pc.if_else(tokens["faithful"], tokens[side], None) for side in "ab")
        a, b = (from_list_array(ids.combine_chunks()) for ids in spelt)
        a_ends, b_ends = (
            sizes_to_offsets(pc.binary_length(side.entries).to_numpy()[ids])
            for side, (ids, _) in zip(encoder.sides, (a, b))
        )
        self.a = _WordTokens(*a, np.flatnonzero(np.isin(a_ends, b_ends, kind="table")))
        self.b = _WordTokens(*b, np.flatnonzero(np.isin(b_ends, a_ends, kind="table")))
        self.groups_by_word = np.searchsorted(self.a.by_group, self.a.by_word)

    def sums(self, values: np.ndarray, by_word: np.ndarray | None = None) -> np.ndarray:
        """Per text, the sum of a value per distinct word, or of several with these bounds."""
        per_word = values if by_word is None else row_sums(values, by_word, np.int64)
        return row_sums(per_word[self.occurrences], self.bounds, np.int64)

    def gather(self, by_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For values with these bounds by distinct word, their places and bounds by text."""
        sizes = np.diff(by_word)[self.occurrences]
        return (
            concat_ranges(by_word[self.occurrences], sizes),
            sizes_to_offsets(sizes)[self.bounds],
        )

    @cached_property
    def links(self) -> TokenLinks:
        """The links of each distinct word. Ids that repeat in a group are weighted, not listed."""
        (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = map(
            _WordTokens.tallied, (self.a, self.b)
        )
        b_bounds = sizes_to_offsets(np.bincount(b_groups))
        partners = np.diff(b_bounds)[a_groups]
        others = concat_ranges(b_bounds[a_groups], partners)
        return TokenLinks(
            np.repeat(a_ids, partners) << ID_BITS | b_ids[others],
            np.repeat(a_counts, partners) * b_counts[others],
            sizes_to_offsets(partners)[np.searchsorted(a_groups, self.groups_by_word)],
        )

    def group_texts(self) -> pa.StringArray:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        sides = (
            pc.binary_join(
                to_list_array(pa.array(side.ids).cast(pa.string()), side.by_group), ","
            )
            for side in (self.a, self.b)
        )
        groups = pc.binary_join_element_wise(*sides, "|")
        words = pc.binary_join(to_list_array(groups, self.groups_by_word), ";")
        return pc.binary_join(
            to_list_array(words.take(self.occurrences), self.bounds), ";"
        )


def with_aligned_tokens(
    documents: DataFrame, tokenizers: TokenizerPair, text: str = "text"
) -> DataFrame:
    """Add ``a_ids`` and ``b_ids``, and in ``a_sizes`` and ``b_sizes`` how many each group takes.

    This is a map over whole texts. A text that is null, empty or not spelt by its tokens gets empty
    lists. Columns of these names are replaced; repeated rows and an empty table stay as they are.
    """
    shared = broadcast_model(documents.sparkSession, tokenizers)

    def align(texts: pa.Array) -> dict[str, pa.ListArray]:
        block = AlignedBlock(texts, shared.value)
        columns = {}
        groups, by_text = block.gather(block.groups_by_word)
        for name, side in {"a": block.a, "b": block.b}.items():
            places, bounds = block.gather(side.by_word)
            columns[f"{name}_ids"] = to_list_array(side.ids[places], bounds)
            columns[f"{name}_sizes"] = to_list_array(
                np.diff(side.by_group)[groups], by_text
            )
        return columns

    schema = (
        "a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
    )
    return with_struct_fields(
        documents, make_text_udf(align, schema, BLOCK_BYTES)(text)
    )
