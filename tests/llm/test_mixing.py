"""Tests for source mixing: targets match a water-filling reference and rates satisfy the optimality conditions."""

import math
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from airledger.llm import mixing, queries
from airledger.llm.corpus import read_table
from tests.llm.samples import make_edge_case_documents, collect_by_id, documents


def compute_expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped_weights.values()
        )
        targets = {
            source: level * weight for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in targets
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def plan_copies(spark, sized_df, weights, budget_ratio, max_copies):
    weights = spark.createDataFrame(list(weights.items()), "source string, weight int")
    return mixing.with_copies(
        sized_df, mixing.plan_mix(sized_df, weights, budget_ratio, max_copies)
    )


def test_every_source_meets_its_target(spark, any_corpus):
    docs = collect_by_id(read_table(spark, any_corpus, "documents"))
    rows = queries.source_mix(spark, any_corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    assert all(
        row.size == len((docs[row.doc_id].text or "").encode().split()) for row in rows
    )
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 2 for row in rows
    )
    groups = group_by_source(rows)
    sizes = {source: sum(row.size for row in group) for source, group in groups.items()}
    for source, target in compute_expected_targets(sizes).items():
        group = groups[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2
        )


def test_rates_follow_capped_exponential_tilt_and_sampling_is_deterministic(
    spark, as_if_large
):
    sized_df = spark.range(3_000).selectExpr(
        "id as doc_id",
        "if(id % 3 = 0, 'rare', 'hot') as source",
        "bigint(exp(id % 101 / 10)) as size",
    )
    mixed_df = plan_copies(spark, sized_df, {"rare": 3, "hot": 1}, 1.0, 3)
    for group in group_by_source(mixed_df.collect()).values():
        assert sum(row.rate * row.size for row in group) == pytest.approx(
            group[0].target, rel=1e-5
        )
        tilt = math.log(next(row.rate for row in group if row.size == 1))
        for row in group:
            assert math.log(row.rate) == pytest.approx(
                min(math.log(3), tilt * row.size)
            )
            assert abs(row.copies - row.rate) < 1
        assert sum(row.copies for row in group) == pytest.approx(
            sum(row.rate for row in group), rel=0.03
        )
    assert collect_by_id(mixed_df.drop("rate")) == collect_by_id(
        plan_copies(spark, sized_df.repartition(5), {"rare": 3, "hot": 1}, 1.0, 3).drop(
            "rate"
        )
    )


def test_handles_unweighted_sources_blank_sources_and_budget_above_caps(spark):
    docs = documents(
        spark, ["a b", "c", " ", "d e f"], ["wanted", "unlisted", "blank", "zero"]
    )
    rows = collect_by_id(
        plan_copies(
            spark, mixing.with_sizes(docs), {"wanted": 1, "blank": 1, "zero": 0}, 9.0, 2
        )
    )
    assert [(rows[n].target, rows[n].copies) for n in range(4)] == [
        (4, 2),
        (0, 0),
        (0, 1),
        (0, 0),
    ]


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(spark, ["x"] * 6, [None, "😀", "\uffee", "a", "B", ""])
    weights = dict(mixing.assign_cyclic_weights(docs, [5, 2, 1]).collect())
    assert weights == {"": 5, "B": 2, "a": 1, "\uffee": 5, "😀": 2, None: 1}


def test_mix_upsamples_edge_case_rows_unchanged(spark):
    docs = make_edge_case_documents(spark)
    mixed_df = mixing.mix_corpus(docs, mixing.assign_cyclic_weights(docs, [1]), 2.0, 2)
    assert mixed_df.columns == docs.columns
    rows = docs.collect()
    assert Counter(mixed_df.collect()) == Counter(
        rows + [row for row in rows if (row.text or "").strip()]
    )
