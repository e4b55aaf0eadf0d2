"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import base64
import hashlib
import os
import random
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from airledger.llm import bpe, queries
from airledger.llm import corpus as corpus_module
from airledger.llm.bpe import SPLIT_PATTERN, MinSegmentTrees, Tokenizer
from airledger.llm.corpus import split_batches, read_table
from tests.llm.samples import make_edge_case_documents, collect_by_id, documents

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def sha256(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def encode_texts(spark, ranks, texts):
    return [
        row[0]
        for row in documents(spark, texts).select(Tokenizer(ranks).encode()).collect()
    ]


def test_corpus_encoding_matches_tiktoken_and_round_trips(spark, any_corpus, ranks):
    encode = make_reference_encoder(ranks)
    actual = collect_by_id(queries.token_round_trip(spark, any_corpus))
    docs = read_table(spark, any_corpus, "documents").collect()
    assert len(actual) == len(docs)
    for doc in docs:
        ids = encode(doc.text or "")
        assert actual[doc.doc_id][1:] == (
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(doc.text),
        )


def test_random_text_encoding_matches_tiktoken(spark, ranks):
    rng = random.Random(0)
    alphabet = "aaeeinst'  \n\r\t01!.-éßñяж漢字😀\u0301\u00a0\x1f"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(500)]
    texts.append("<|endoftext|>")
    assert encode_texts(spark, ranks, texts) == list(
        map(make_reference_encoder(ranks), texts)
    )


@pytest.mark.parametrize("min_together", [1, 4, 10**9])
def test_batched_and_per_piece_merges_match_tiktoken(
    spark, ranks, monkeypatch, min_together
):
    monkeypatch.setattr(bpe, "MIN_PIECES_TOGETHER", min_together)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("-", " ", "ab", "etaoinshr", "0123456789", "漢字かな")
        for length in (*range(1, 20), 63, 64, 65, 1_024, 1_500)
    ]
    assert encode_texts(spark, ranks, texts) == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_unicode_pretokenization_matches_tiktoken(spark):
    # Any byte merges with a following "a", "1" or "!", so the token ids reveal the piece boundaries.
    pairs = [bytes([first, second]) for second in b"a1!" for first in range(256)]
    ranks = SINGLE_BYTES | {pair: rank for rank, pair in enumerate(pairs, 256)}
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x40000)])
    texts = [
        "".join(f"{char}a{char}1{char}!" for char in batch)
        for batch in batched(characters, 1_024)
    ]
    assert encode_texts(spark, ranks, texts) == list(
        map(make_reference_encoder(ranks), texts)
    )


def test_ties_merge_leftmost_and_whole_piece_match_takes_precedence(spark):
    ranks = SINGLE_BYTES | {b"aa": 256, b"bc": 257, b"ab": 258, b"xyz": 300}
    texts = ["aaa", "abc", "xyz", "xyzx"]
    assert encode_texts(spark, ranks, texts) == [
        [256, 97],
        [97, 257],
        [300],
        list(b"xyzx"),
    ]


def test_segment_trees_return_leftmost_minimum_after_updates():
    rng, rows = np.random.default_rng(0), np.arange(5)
    ranks = rng.integers(0, 6, (5, 16))
    trees = MinSegmentTrees(ranks)
    for _ in range(200):
        positions = rng.integers(0, 16, 5)
        new_ranks = rng.integers(0, 9, 5)
        ranks[rows, positions] = new_ranks
        trees.update(rows, positions, new_ranks)
        assert np.array_equal(
            trees.minimum(rows), [ranks.min(axis=1), ranks.argmin(axis=1)]
        )


def test_unknown_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        zip([[104, 105], None, [104, 999], [-1], [None]]), "ids array<int>"
    )
    decoded = [
        row[0] for row in ids_df.select(Tokenizer(SINGLE_BYTES).decode("ids")).collect()
    ]
    assert decoded == [b"hi", b"", None, None, None]
    with pytest.raises(ValueError):
        Tokenizer({b"a": 0})


def test_split_batches_keeps_texts_intact(monkeypatch):
    monkeypatch.setattr(corpus_module, "PORTION_SIZE", 4)
    batches = split_batches(
        [pa.array(["ab", "c", "long text", "", "d"]), pa.array([], pa.string())]
    )
    assert [batch.to_pylist() for batch in batches] == [
        ["ab", "c"],
        ["long text", "", "d"],
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = make_edge_case_documents(spark)
    rows = queries.with_tokens_and_checksums(docs).collect()
    assert len(rows) == docs.count()
    assert all(row.decoded_sha256 == sha256(row.text) for row in rows)
    assert queries.with_tokens_and_checksums(documents(spark, [])).collect() == []
