"""Tests for SimHash near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from airledger.llm import queries, simhash
from airledger.llm.corpus import read_table
from tests.llm.samples import make_edge_case_documents, collect_by_id, documents, prose
from tests.test_graphs import reference_connected_components


def reference_simhash(text):
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(bits))) for bits in zip(*hashes)),
        2,
    )


def brute_force_hamming_pairs(fingerprints, radius):
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


def generate_clustered_fingerprints(n_fingerprints):
    """Generate distinct signed fingerprints, each within a few bits of one of three cluster centres."""
    rng = random.Random(n_fingerprints)
    centres = [0, -1, rng.getrandbits(63)]
    fingerprints = set()
    while len(fingerprints) < n_fingerprints:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(0, 64, 3), rng.randrange(7))
        )
        fingerprints.add(((rng.choice(centres) ^ flip_mask) + 2**63) % 2**64 - 2**63)
    return list(fingerprints)


def test_near_duplicate_groups_match_brute_force(spark, any_corpus):
    docs = read_table(spark, any_corpus, "documents").collect()
    fingerprints = [reference_simhash(doc.text) for doc in docs]
    component_ids = reference_connected_components(
        [
            (docs[a].doc_id, docs[b].doc_id)
            for a, b in brute_force_hamming_pairs(fingerprints, 3)
        ]
    )
    actual = collect_by_id(queries.near_duplicate_groups(spark, any_corpus))
    assert component_ids and len(actual) == len(docs)
    for doc, fingerprint in zip(docs, fingerprints):
        assert actual[doc.doc_id][1:3] == (
            f"{fingerprint:016x}",
            component_ids.get(doc.doc_id, doc.doc_id),
        )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_pair_search_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(390) * 2
    bucket_ids = np.repeat([-5, 1, 2, 9, 11], [1, 63, 64, 2, 650])
    expected = [
        (a, b)
        for a, b in brute_force_hamming_pairs(fingerprints, radius)
        if bucket_ids[a] == bucket_ids[b]
    ]
    assert (
        sorted(
            zip(*simhash.find_close_pairs(np.array(fingerprints), bucket_ids, radius))
        )
        == expected
    )


def test_splitting_oversized_buckets_preserves_connected_components(spark, as_if_large):
    fingerprints = generate_clustered_fingerprints(700)
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        edges = simhash.build_similarity_edges(
            fingerprints_df, radius=3, max_bucket=16
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    expected = [
        (fingerprints[a], fingerprints[b])
        for a, b in brute_force_hamming_pairs(fingerprints, 3)
    ]
    assert reference_connected_components(edges) == reference_connected_components(
        expected
    )


def test_keeps_one_document_per_group_with_edge_case_rows(spark):
    text = prose("edited", 3_000)
    near_duplicates_df = documents(
        spark, [text, text + " More", text.replace("a", "A")]
    ).selectExpr("doc_id + 200 as doc_id", "text")
    docs = make_edge_case_documents(spark).unionByName(
        near_duplicates_df, allowMissingColumns=True
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [row.doc_id for row in deduped_df.orderBy("doc_id").collect()] == [
        *(None, None, 0),
        *range(3, 11),
        *(100, 101, 101, 200),
    ]
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_keeps_unique_text_that_shares_id_with_dropped_duplicate(spark):
    docs = spark.createDataFrame(
        [(1, "a"), (2, "a"), (2, "unique")], "doc_id long, text string"
    )
    assert sorted(simhash.drop_near_duplicates(docs).collect()) == [
        (1, "a"),
        (2, "unique"),
    ]
