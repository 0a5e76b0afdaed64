"""Test BPE against tiktoken, and WordPiece counts against brute-force longest-match-first."""

import hashlib
import os
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbwatt.llm import automaton, bpe, queries
from kerbwatt.llm.token_counts import WordPieceCounter, with_token_counts
from kerbwatt.llm.transducer import MergeTransducer, Utf8StreamDecoder
from kerbwatt.llm.vocabulary import TOKENIZER_DIR_ENV_VAR, read_ranks
from tests.comparing import get_executed_plan, collect_sorted_rows
from tests.llm.corpora import make_documents, make_edge_case_documents, stored

TRICKY = st.lists(
    st.sampled_from([*"''stremlvd  \n\t1.=é\x85\xa0\u2003\x1c🙂²", "'ll", "'re"])
    | st.text("aeht"),
).map("".join)


def make_tiktoken_encoder(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.BytePairCodec(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoder(ranks)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TRICKY, min_size=1, max_size=40))
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(encoded).to_pylist() == texts


def test_encoding_is_correct_when_full_transition_table_resets_mid_piece(monkeypatch):
    monkeypatch.setattr(automaton, "_WINDOW_BYTES", 97)
    monkeypatch.setattr(automaton.LazyAutomaton.__init__, "__defaults__", (50,))
    ranks = read_ranks(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], "byte_bpe_multi_50k.tiktoken")
    )
    rng = random.Random(1)
    alphabets = ("aeinst", "日本語の", "=-", "а б")
    texts = ["".join(rng.choices(letters, k=900)) for letters in alphabets]
    encoded = bpe.BytePairCodec(ranks).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))


def test_rejects_invalid_bpe_vocabulary():
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="not a merge"):
        MergeTransducer(single_bytes | {b"abc": 256})
    with pytest.raises(ValueError, match="256 bytes"):
        MergeTransducer({b"a": 0})


@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x90\xa0\xbf\xc3\xe0\xed\xf0\xf4\xff")).map(
            bytes
        )
    )
)
def test_utf8_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StreamDecoder()
    text = "".join(map(decoder.feed, chunks)) + decoder.close()
    assert text == b"".join(chunks).decode(errors="replace")


def test_stream_buffers_character_split_across_tokens(codec, expected_ids):
    ids = expected_ids("🙂")
    assert list(codec.stream([token] for token in ids)) == [""] * (len(ids) - 1) + [
        "🙂",
        "",
    ]


def test_edge_case_documents_round_trip_without_shuffle(spark, codec, expected_ids):
    documents_df = make_edge_case_documents(
        spark, "token_ids", "n_tokens", "decoded", "a.b"
    )
    result_df = bpe.with_decoded_text(bpe.with_token_ids(documents_df, codec), codec)
    assert "Exchange" not in get_executed_plan(result_df)
    assert len(rows := result_df.collect()) == documents_df.count()
    for row in rows:
        assert (row.token_ids, row.decoded) == (
            expected_ids(row.text or ""),
            row.text or "",
        )
        assert (row.n_tokens, row["a.b"]) == (len(row.token_ids), "extra")
    assert bpe.with_round_trip(make_documents(spark, []), codec).collect() == []


def test_null_and_unknown_ids_decode_to_replacement_characters(spark, codec):
    ids_df = spark.sql(
        "SELECT explode(array(array(64, NULL, -1, 999999), NULL)) AS token_ids"
    )
    assert collect_sorted_rows(bpe.with_decoded_text(ids_df, codec), "decoded") == [
        ("",),
        ("a" + "�" * 3,),
    ]


def test_corpus_digests_match_reference(spark, corpus, expected_ids):
    def make_digest_row(doc_id, text):
        ids = expected_ids(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    documents = stored(corpus, "documents")
    expected = sorted(map(make_digest_row, documents.doc_id, documents.text))
    assert collect_sorted_rows(queries.byte_pair_digests(spark, corpus)) == expected


def greedy_count(word, initial_pieces, continuation_pieces):
    count, pieces = 0, initial_pieces
    while word:
        match_length = next(
            (n for n in range(min(len(word), 130), 0, -1) if word[:n] in pieces), 0
        )
        if not match_length:
            return None
        count, word, pieces = count + 1, word[match_length:], continuation_pieces
    return count


PIECES = st.sets(st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=12)


@settings(deadline=None, max_examples=300)
@given(PIECES, PIECES, st.text("abc ", max_size=200))
def test_failure_link_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, text
):
    counts = [
        greedy_count(word, initial_pieces, continuation_pieces)
        for word in text.encode().split()
    ]
    result = WordPieceCounter(initial_pieces, continuation_pieces).count_texts(
        pa.array([text])
    )
    assert {name: column[0] for name, column in result.items()} == {
        "n_words": len(counts),
        "n_tokens": sum(count or 1 for count in counts),
        "n_unknown": counts.count(None),
    }


def test_wordpiece_vocabulary_splits_on_punctuation():
    counter = WordPieceCounter.from_pieces(
        ["un", "##aff", "##able", "able", ",", "##s"]
    )
    result = counter.count_texts(pa.array(["unaffable,ables,, affable"]))
    assert [column[0] for column in result.values()] == [6, 9, 1]


def test_token_counts_match_reference_for_edge_cases_and_corpus(spark, corpus, ranks):
    continuation_pieces = {token for token in ranks if not token.startswith(b" ")}
    initial_pieces = {token[1:] for token in ranks.keys() - continuation_pieces} | {
        bytes([byte]) for byte in range(256)
    }

    def count_tokens(text):
        return sum(
            greedy_count(word, initial_pieces, continuation_pieces)
            for word in (text or "").encode().split()
        )

    counter = WordPieceCounter.from_ranks(ranks)
    rows = with_token_counts(
        make_edge_case_documents(spark, "n_tokens"), counter
    ).collect()
    assert [row.n_tokens for row in rows] == [count_tokens(row.text) for row in rows]
    assert with_token_counts(make_documents(spark, []), counter).collect() == []
    documents = stored(corpus, "documents")
    actual = collect_sorted_rows(
        queries.word_piece_counts(spark, corpus), "doc_id", "n_tokens"
    )
    assert actual == sorted(zip(documents.doc_id, map(count_tokens, documents.text)))
