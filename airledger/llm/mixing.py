"""Mix sources to target weights using entropy balancing.

Among all sampling rates that meet each source's target word count and respect the cap on copies per
document, the mix uses those with the smallest relative entropy from a uniform rate of 1. They have the
form `min(cap, exp(tilt * size))`, where a source's exponential *tilt* is the dual variable of its
constraint. Long documents therefore deviate most from one copy. The dual is convex with a diagonal
Hessian, so a single aggregation performs a Newton step for all sources.

A mix plan has one row per source, so applying it does not shuffle any text. Everything here is a
DataFrame operation, and no per-source table is collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.llm.corpus import WORD_PATTERN, text_or_empty
from airledger.operators.ordered import (
    add_row_numbers,
    add_range_slices,
    add_window_aggregates,
)
from airledger.scratch import (
    checkpoint_lookup_table,
    materialize_with_metrics,
    materialize,
)

# Newton convergence tolerance on each source's expected word count; rounding absorbs the residual.
RELATIVE_TOLERANCE = 1e-5
MAX_NEWTON_STEPS = 60


def with_sizes(docs: DataFrame) -> DataFrame:
    """Add `size`, the word count of the text."""
    return docs.withColumn(
        "size", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    ranked = add_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "place"
    )
    weight_idx = ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[weight_idx].alias("weight"),
    )


def plan_mix(
    sized_docs: DataFrame, weights: DataFrame, budget_ratio: float, max_copies: int
) -> DataFrame:
    """Build a mix plan with one row per source from `sized_docs` (`doc_id`, `source`, `size`).

    A budget of `budget_ratio` times the total word count is allocated by `weight`. Each target is capped
    at `max_copies` times its source's size; the excess is redistributed, or left unused if all sources are
    capped. Null is treated as a regular source, and a source without a positive weight has a target of 0.
    """
    sized_docs = sized_docs.select("doc_id", _source_join_key(), "size")
    size_histogram = materialize(
        sized_docs.groupBy("group", "size").agg(F.sum("size").alias("words"))
    )
    sources = size_histogram.groupBy("group").agg(
        F.sum("words").alias("source_size"),
        F.expr("min(nullif(size, 0)) as shortest"),
        F.expr("max(nullif(size, 0)) as longest"),
        F.expr("try_divide(sum(double(size) * words), sum(words)) as typical"),
    )
    weights = weights.groupBy(_source_join_key()).agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = sources.join(weights, "group", "left").withColumns(
        {"weight": F.greatest("weight", F.lit(0.0)), "cap": F.lit(float(max_copies))}
    )
    tilts = checkpoint_lookup_table(
        _solve_tilts(size_histogram, _with_targets(sources, budget_ratio))
    )
    return checkpoint_lookup_table(
        tilts.join(_rounding_cutoffs(sized_docs, tilts), "group", "left")
    )


def with_copies(sized_docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the source's `source_size` and `target`, and the document's `rate`, `copies` and `taken` words.

    `copies` is the rate rounded down or up, and a source misses its target by at most half its longest
    document. A text without words keeps one copy. Rows with the same id and size are rounded identically.
    """
    copies = F.floor(_sampling_rate()) + F.when(
        _rounding_priority() <= F.col("cutoff"), 1
    ).otherwise(0)
    new_columns = {
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "taken": copies * F.col("size"),
        "rate": _sampling_rate(),
        "copies": copies.cast("int"),
    }
    packed = sized_docs.drop(*new_columns).select(
        F.struct("*").alias("doc"), "doc_id", _source_join_key(), "size"
    )
    return packed.join(plan, "group").select(
        "doc.*", *(column.alias(name) for name, column in new_columns.items())
    )


def mix_corpus(
    docs: DataFrame, weights: DataFrame, budget_ratio: float, max_copies: int
) -> DataFrame:
    """Resample `docs`, replicating each row unchanged by its copy count from `plan_mix` and `with_copies`."""
    sized_docs = materialize(with_sizes(docs).select("doc_id", "source", "size"))
    plan = plan_mix(sized_docs, weights, budget_ratio, max_copies)
    packed = docs.select(F.struct("*").alias("original"), "doc_id", "source", "text")
    repeats = F.explode(F.array_repeat(F.lit(True), "copies"))
    return (
        with_copies(with_sizes(packed), plan)
        .select("original", repeats)
        .select("original.*")
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source").alias("group")


def _with_targets(sources: DataFrame, budget_ratio: float) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until no more sources hit their cap."""
    sources, metrics = materialize_with_metrics(sources, words=F.sum("source_size"))
    budget = budget_ratio * (metrics["words"] or 0)
    capacity = F.col("cap") * F.col("source_size")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > capacity
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(capacity, F.col("weight") * words_per_weight)
            )
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _sampling_rate() -> Column:
    """Return a document's expected number of copies. The tilt is null for a source with a target of 0."""
    uncapped_rate = F.coalesce(
        F.exp(F.col("tilt") * F.col("size")), (F.col("size") == 0).cast("double")
    )
    return F.least("cap", uncapped_rate)


def _solve_tilts(size_histogram: DataFrame, sources: DataFrame) -> DataFrame:
    """Solve for each source's `tilt` with Newton's method on its document size histogram.

    The cap makes the gradient non-smooth, so each tilt is kept within a shrinking bracket, falling back
    to bisection when a step would leave it. The initial bounds are the solutions if every document had
    the source's minimum or maximum size.
    """
    source_columns = ["group", "source_size", "target", "cap"]
    log_ratio = "ln(try_divide(target, source_size))"
    state = sources.selectExpr(
        *source_columns,
        f"least({log_ratio} / shortest, {log_ratio} / longest) as low",
        f"greatest({log_ratio} / shortest, {log_ratio} / longest) as high",
        f"{log_ratio} / if(target < cap * source_size, typical, shortest) as tilt",
    )
    for _ in range(MAX_NEWTON_STEPS):
        rates = size_histogram.join(state, "group").withColumn("rate", _sampling_rate())
        derivatives = rates.groupBy(*state.columns).agg(
            F.expr("sum(words * rate) - target as gradient"),
            F.expr("sum(words * rate * size) filter (where rate < cap) as curvature"),
        )
        brackets = derivatives.selectExpr(
            *source_columns,
            "tilt",
            f"abs(gradient) <= {RELATIVE_TOLERANCE} * target as is_met",
            "if(gradient < 0, tilt, low) as low",
            "if(gradient > 0, tilt, high) as high",
            "tilt - try_divide(gradient, curvature) as newton",
        )
        step_sql = "case when is_met then tilt when newton > low and newton < high then newton else {} end"
        next_state = brackets.withColumn(
            "tilt", F.expr(step_sql.format("sign(low) * sqrt(low * high)"))
        )
        next_state, metrics = materialize_with_metrics(
            next_state, n_open=F.expr("count_if(not is_met)")
        )
        if not metrics["n_open"]:
            return next_state.select(*source_columns, "tilt")
        state = next_state.select(*state.columns)
    raise ArithmeticError(f"the mix was not balanced after {MAX_NEWTON_STEPS} steps")


def _rounding_priority() -> Column:
    """Return a document's Pareto sampling priority for rounding up, or null if its rate is an integer.

    Taking the lowest values selects each document with probability close to its rate's fractional part.
    """
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "size"), 12) + 0.5
    ) / 2.0**52
    fraction = _sampling_rate() % 1
    return F.try_divide(uniform_draw * (1 - fraction), (1 - uniform_draw) * fraction)


def _rounding_cutoffs(sized_docs: DataFrame, tilts: DataFrame) -> DataFrame:
    """Find the largest priority to round up per source, so that its word count is closest to the target."""
    candidates = (
        sized_docs.join(tilts, "group")
        .groupBy("group", "target", _rounding_priority().alias("priority"))
        .agg(
            F.sum("size").alias("words"),
            F.sum(F.floor(_sampling_rate()) * F.col("size")).alias("sure_words"),
        )
    )
    running_totals = add_window_aggregates(
        add_range_slices(candidates, ["group"], ["priority"]),
        ["group"],
        ["priority"],
        sum_before={"ahead": F.expr("if(priority is null, 0, words)")},
        group_sum={"sure": "sure_words"},
    )
    within_target = running_totals.filter("sure + ahead + words / 2 < target")
    return within_target.groupBy("group").agg(F.max("priority").alias("cutoff"))
