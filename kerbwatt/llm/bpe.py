"""Byte-level BPE encoding and decoding of text columns. Both are map-only, with no shuffle."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbwatt.llm.arrays import to_list_array, from_list_array
from kerbwatt.llm.tasks import (
    Columns,
    block_slices,
    broadcast_model,
    make_text_udf,
    with_struct_fields,
)
from kerbwatt.llm.texts import TextBlock
from kerbwatt.llm.transducer import MergeTransducer, Utf8StreamDecoder

# Pre-tokenisation pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
_OTHER, _LETTER, _NUMBER, _SPACE, _END_OF_TEXT = range(5)

_DECODE_BATCH_SIZE = 1 << 16
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


@cache
def _character_classes() -> np.ndarray:
    code_points = np.r_[:0xD800, 0xE000:0x40000]
    characters = pa.array(list(map(chr, code_points.tolist())))
    classes = np.full(0x110000, _OTHER, np.uint8)
    classes[code_points[pc.utf8_is_numeric(characters)]] = _NUMBER
    classes[code_points[pc.utf8_is_alpha(characters)]] = _LETTER
    classes[code_points[pc.match_substring_regex(characters, r"[\t-\r\x{85}\pZ]")]] = (
        _SPACE
    )
    return classes


def piece_starts(block: TextBlock) -> np.ndarray:
    """Return a mask of the bytes in a block at which a ``SPLIT_PATTERN`` match starts."""
    classes = block.classify(_character_classes().take)
    classes[block.bounds[1:] - 1] = _END_OF_TEXT
    is_start = classes != np.roll(classes, 1)

    # Split off the last character of a whitespace run that precedes non-whitespace. If it is an
    # ASCII space, it becomes the prefix of the next piece.
    last_whitespace = np.flatnonzero((classes[:-1] == _SPACE) & (classes[1:] < _SPACE))
    is_start[last_whitespace[block.data[last_whitespace] == 0x20] + 1] = False
    for _ in range(2):
        last_whitespace -= block.data[last_whitespace] & 0xC0 == 0x80
    is_start[last_whitespace] = True

    quotes = np.flatnonzero(is_start & (block.data == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = block.load(quotes, len(contraction)) == int.from_bytes(
            contraction, "little"
        )
        is_start[quotes[matches] + 1], is_start[quotes[matches] + len(contraction)] = (
            False,
            True,
        )
    return is_start


class BytePairCodec:
    """BPE encoder and decoder built from token ranks. Special tokens are not supported."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.transducer = MergeTransducer(ranks)
        vocab = {rank: token for token, rank in ranks.items()}
        # The extra entry after the last id is the fallback for out-of-vocabulary ids.
        token_bytes = [
            vocab.get(rank, _UNKNOWN_TOKEN) for rank in range(max(vocab) + 2)
        ]
        self.spellings = pa.array(token_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        block = TextBlock(texts)
        separators = block.bounds[1:] - 1
        data = np.delete(block.data, separators)
        piece_offsets = np.flatnonzero(
            np.append(np.delete(piece_starts(block), separators), True)
        )
        ids, id_offsets = self.transducer.run(data, piece_offsets)
        first_pieces = np.searchsorted(
            piece_offsets, block.bounds - np.arange(len(block) + 1)
        )
        return to_list_array(ids, id_offsets[first_pieces])

    def _spell(self, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """Return the concatenated bytes of the given tokens and their byte offsets."""
        unknown_id = len(self.spellings) - 1
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32
        )
        _, offsets, data = self.spellings.take(ids).buffers()
        return memoryview(data), np.frombuffer(offsets, np.int64, len(ids) + 1)

    def stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode token ids incrementally, yielding the characters completed by each chunk."""
        byte_chunks = (self._spell(np.asarray(ids)) for ids in chunks)
        return _decode_chunks(data[: offsets[-1]] for data, offsets in byte_chunks)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids, row_offsets = from_list_array(id_lists)
        data, token_offsets = self._spell(ids)
        texts = []
        for start, end in pairwise(token_offsets[row_offsets].tolist()):
            chunk_ranges = pairwise([*range(start, end, _DECODE_BATCH_SIZE), end])
            texts.append(
                "".join(_decode_chunks(data[low:high] for low, high in chunk_ranges))
            )
        return pa.array(texts, pa.string())


def _decode_chunks(chunks: Iterable[memoryview]) -> Iterator[str]:
    decoder = Utf8StreamDecoder()
    yield from map(decoder.feed, chunks)
    yield decoder.close()


def with_token_ids(
    df: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Tokenise each text without truncation, adding ``token_ids`` and ``n_tokens``.

    Null text is treated as empty and has no tokens. Merges of equal rank apply left to right.
    All rows are preserved, including duplicates, and existing output columns are overwritten.
    Empty input produces empty output.
    """
    broadcast_codec = broadcast_model(df.sparkSession, codec)

    def encode(texts: pa.Array) -> Columns:
        ids = broadcast_codec.value.encode(texts)
        return {"token_ids": ids, "n_tokens": ids.value_lengths()}

    encode_udf = make_text_udf(encode, "token_ids array<int>, n_tokens long")
    return with_struct_fields(df, encode_udf(text_col))


def with_decoded_text(
    df: DataFrame, codec: BytePairCodec, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode a column of token ids into ``decoded``, overwriting any column of that name.

    Null lists are treated as empty. Null or unknown ids and invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_codec = broadcast_model(df.sparkSession, codec)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = batch.value_lengths().fill_null(0).to_numpy()
            for row_slice in block_slices(sizes, _DECODE_BATCH_SIZE):
                yield broadcast_codec.value.decode(batch[row_slice])

    return df.withColumn("decoded", F.arrow_udf(decode, "string")(ids_col))


def with_round_trip(
    df: DataFrame, codec: BytePairCodec, text_col: str = "text"
) -> DataFrame:
    """Encode and decode each text in one pass, adding digests to verify both steps.

    ``n_tokens`` counts the ids, ``ids_sha256`` hashes them as little-endian 32-bit integers, and
    ``decoded_sha256`` hashes the decoded text. Edge cases are handled as in :func:`with_token_ids`.
    """
    broadcast_codec = broadcast_model(df.sparkSession, codec)

    def compute_digests(texts: pa.Array) -> Columns:
        encoded = broadcast_codec.value.encode(texts)
        decoded = broadcast_codec.value.decode(encoded)
        ids, offsets = from_list_array(encoded)
        id_rows = np.split(ids.astype("<u4"), offsets[1:-1])
        return {
            "n_tokens": np.diff(offsets),
            "ids_sha256": [hashlib.sha256(row).hexdigest() for row in id_rows],
            "decoded_sha256": [
                hashlib.sha256(row.as_buffer()).hexdigest() for row in decoded
            ],
        }

    digest_udf = make_text_udf(
        compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return with_struct_fields(df, digest_udf(text_col))
