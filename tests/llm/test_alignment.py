"""Tests for token alignment against full-text tokenization. Edge-case texts are synthetic."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kerbwatt.llm import alignment, link_counts, queries
from kerbwatt.llm.alignment import AlignedBlock, TokenizerPair, with_aligned_tokens
from kerbwatt.llm.link_counts import count_links, link_scores
from kerbwatt.llm.perfect_hash import PerfectHash
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import make_documents, make_edge_case_documents, stored

TEXT_FRAGMENTS = [
    *(
        "word",
        "The",
        "é",
        "日本",
        "🙂",
        "12",
        "'s",
        "'",
        ".",
        "-",
        "x" * 30,
        "\x00",
        "�",
    ),
    *(" ", " ", " ", "  ", "\n", "\t", "\r\n", "\xa0", "\x85", " ", "　", "\x1c"),
    *("<s>", "</s>", "<unk>", "<|endoftext|>", "<0x41>"),
]


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair.read()


@pytest.fixture(scope="module")
def plain_groups(ranks):
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    byte_bpe = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    byte_bpe.encode_special_tokens = True
    piece_bpe = SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    id_to_token = {token_id: token for token, token_id in ranks.items()}

    def piece_to_bytes(token_id):
        text = piece_bpe.id_to_piece(token_id)
        is_byte = piece_bpe.is_byte(token_id)
        return (
            bytes([int(text[1:-1], 16)]) if is_byte else text.replace("▁", " ").encode()
        )

    def align_tokens(text):
        if not text:
            return []
        a = byte_bpe.encode(" " + text, add_special_tokens=False).ids
        b = piece_bpe.encode(text)
        token_bytes = [id_to_token[a_id] for a_id in a], [
            piece_to_bytes(b_id) for b_id in b
        ]
        if any(b"".join(tokens) != f" {text}".encode() for tokens in token_bytes):
            return []
        end_offsets = [list(accumulate(map(len, tokens))) for tokens in token_bytes]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        sides = ([[]], [[]])
        for side, ids, offsets in zip(sides, (a, b), end_offsets):
            for token_id, end in zip(ids, offsets):
                side[-1].append(token_id)
                if end in shared_boundaries:
                    side.append([])
        return list(zip(*sides))[:-1]

    return align_tokens


def serialize_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def links_of(groups):
    return Counter(pair for a, b in groups for pair in product(a, b))


def reference_link_counts(corpus):
    counts = Counter(pair for groups in corpus for pair in links_of(groups))
    best = defaultdict(int)
    for (a, _), count in counts.items():
        best[a] = max(best[a], count)
    return {pair: (count, count == best[pair[0]]) for pair, count in counts.items()}


def reference_metrics(groups, counts):
    links = links_of(groups)
    link_stats = [
        (weight, *counts.get(pair, (0, False))) for pair, weight in links.items()
    ]
    return (
        sum(len(a) for a, _ in groups),
        sum(len(b) for _, b in groups),
        len(groups),
        links.total(),
        sum(weight for weight, _, is_best in link_stats if is_best),
        sum(weight * count for weight, count, _ in link_stats),
    )


METRIC_COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


@pytest.mark.parametrize("size", [0, 1, 2, 64, 50_000])
def test_perfect_hash_assigns_unique_slots_and_rejects_unknown_keys(size):
    keys = np.random.default_rng(size).choice(2**40, size + 1_000, replace=False)
    perfect_hash = PerfectHash.of(np.tile(keys[:size], 2))
    assert sorted(perfect_hash.slots(keys[:size])) == list(range(size))
    assert set(perfect_hash.slots(keys[size:])) == {-1}
    assert perfect_hash.bits.nbytes <= size / 2 + 32


def test_per_word_alignment_matches_full_text_alignment(
    tokenizers, plain_groups, monkeypatch
):
    monkeypatch.setattr(alignment, "_REMEMBERED_WORDS", 500)
    rng = random.Random(3)
    assert tokenizers.encoder.by_word
    for size in (0, 1, 1_500, 1_500):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
            for _ in range(size)
        ]
        for block in (texts, [None, "", "a ▁ b", *texts], [None, ""], ["▁"]):
            actual = AlignedBlock(pa.array(["é", *block])[1:], tokenizers).group_texts()
            assert actual.to_pylist() == [
                serialize_groups(plain_groups(text)) for text in block
            ]


def test_single_and_concatenated_vocab_entries_match_reference(
    tokenizers, plain_groups, ranks
):
    entries = [token.decode(errors="ignore") for token in ranks]
    texts = entries + [
        *map(str.__add__, entries[::5], random.Random(4).sample(entries, 10_000))
    ]
    actual = AlignedBlock(pa.array(texts), tokenizers).group_texts()
    assert actual.to_pylist() == [
        serialize_groups(plain_groups(text)) for text in texts
    ]


def test_large_group_is_counted_without_materializing_links(tokenizers, plain_groups):
    text = "a" + "=" * 200_001
    block = AlignedBlock(pa.array([text]), tokenizers)
    assert block.links.weights.sum() == sum(
        len(a) * len(b) for a, b in plain_groups(text)
    )
    assert len(block.links.keys) < 20_000


def test_token_alignments_query_matches_brute_force(spark, corpus, plain_groups):
    documents_pdf = stored(corpus, "documents")
    groups_by_doc = dict(
        zip(documents_pdf.doc_id, map(plain_groups, documents_pdf.text))
    )
    counts = reference_link_counts(groups_by_doc.values())
    expected = [
        (
            doc_id,
            *reference_metrics(groups, counts),
            sha256(serialize_groups(groups).encode()).hexdigest() * bool(groups),
        )
        for doc_id, groups in sorted(groups_by_doc.items())
    ]
    assert collect_sorted_rows(queries.token_alignments(spark, corpus)) == expected


@pytest.mark.parametrize("broadcast_pairs", [10**6, 0], ids=["broadcast", "joined"])
def test_edge_cases_and_unseen_pairs_with_deep_tree_aggregation(
    spark, tokenizers, plain_groups, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(link_counts, "MAX_BROADCAST_PAIRS", broadcast_pairs)
    df = make_edge_case_documents(spark, "groups", "n_a", "row", "keys").repartition(5)
    train_df = df.filter("doc_id IS DISTINCT FROM 3")
    counts = count_links(train_df, tokenizers, shards=3, fan_in=2)
    expected = reference_link_counts(
        [plain_groups(row.text) for row in train_df.collect()]
    )
    assert collect_sorted_rows(counts.pairs()) == sorted(
        (*pair, *stats) for pair, stats in expected.items()
    )
    assert collect_sorted_rows(link_scores(df, counts), *METRIC_COLUMNS) == [
        (doc_id, *reference_metrics(plain_groups(text), expected))
        for doc_id, text in collect_sorted_rows(df, "doc_id", "text")
    ]


def test_empty_corpus_has_no_pairs(spark, tokenizers):
    counts = count_links(make_documents(spark, []), tokenizers)
    assert (
        counts.pairs().isEmpty()
        and link_scores(make_documents(spark, []), counts).isEmpty()
    )
    unseen_scores_df = link_scores(make_documents(spark, ["a"]), counts)
    assert collect_sorted_rows(unseen_scores_df, *METRIC_COLUMNS) == [
        (0, 1, 1, 1, 1, 0, 0)
    ]


def test_with_aligned_tokens_adds_array_columns(spark, tokenizers, plain_groups):
    for row in with_aligned_tokens(
        make_edge_case_documents(spark, "a_ids"), tokenizers
    ).collect():
        a, b = ([group[side] for group in plain_groups(row.text)] for side in (0, 1))
        assert (row.a_sizes, row.b_sizes) == ([*map(len, a)], [*map(len, b)])
        assert row.a_ids + row.b_ids == [token_id for ids in a + b for token_id in ids]
