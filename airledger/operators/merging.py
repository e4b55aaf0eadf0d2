"""Reconcile the two official feeds with each other and with the stored measurements.

A *candidate* is an incoming value for a key (`station`, `pollutant`, `ts`), from `position` of page
`seq`. Candidates are deduplicated by aggregation, so hot keys are reduced before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.functions.pollutants import (
    FORMULAS,
    MEASUREMENT_KEY,
    MISSING_VALUE,
    SERIES_KEY,
    pollutant_formula,
    has_italian_name,
)
from airledger.operators import bulletins, observations
from airledger.operators.integrity import with_match_flag


def get_earliest_candidates(candidates: DataFrame) -> DataFrame:
    """Return the `value` and `seq` of the first candidate received for each key."""
    return _select_candidate_per_key(candidates, "min")


def get_latest_candidates(candidates: DataFrame) -> DataFrame:
    """Return the `value` and `seq` of the last candidate received for each key."""
    return _select_candidate_per_key(candidates, "max")


def get_existing_keys(measurements: DataFrame) -> DataFrame:
    """Return the stored measurement keys, including the original key of each renamed row."""
    pollutant_names = "explode(array(pollutant, renamed_from)) as pollutant"
    return measurements.selectExpr("station", pollutant_names, "ts").filter(
        "pollutant is not null"
    )


def summarise_fetch_outcomes(
    requests: DataFrame, pairs: DataFrame, upserts: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return each yearly request's status, valid pair count and the effect of its `upserts` on `stored`."""
    request_key = observations.YEARLY_REQUEST_KEY
    old_values = stored.selectExpr(*MEASUREMENT_KEY, "value as old").hint("merge")
    change_counts = (
        upserts.join(old_values, MEASUREMENT_KEY, "left")
        .groupBy("seq")
        .agg(
            F.expr("count_if(old is null) as n_added"),
            F.expr("count_if(old != value) as n_changed"),
            F.expr("count_if(old = value) as n_unchanged"),
        )
    )
    page_stats = (
        pairs.filter("reason is distinct from 'bad_json'")
        .groupBy(*request_key, "seq")
        .agg(
            F.expr("count_if(reason is null) as n_pairs"),
            F.expr("max(position) > 0 as has_data"),
        )
    )
    count_columns = ["n_pairs", "n_added", "n_changed", "n_unchanged"]
    outcomes = (
        page_stats.join(change_counts, "seq", "left")
        .groupBy(*request_key)
        .agg(
            F.expr("max(seq) as seq"),
            F.expr("if(bool_or(has_data), 'has_data', 'no_data') as status"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
    )
    return requests.join(outcomes, request_key, "left").fillna(
        {"status": "failed", **dict.fromkeys(count_columns, 0)}
    )


def rename_italian_pollutants(measurements: DataFrame) -> DataFrame:
    """Return the rows with an Italian pollutant name, renamed to its formula and with `renamed_from` set.

    `collides` is true if the formula already has a row for that station and time.
    """
    renamed = measurements.filter(has_italian_name()).withColumns(
        {"pollutant": pollutant_formula(), "renamed_from": F.col("pollutant")}
    )
    formula_rows = measurements.filter(F.col("pollutant").isin(*FORMULAS.values()))
    # Force a sort-merge join: at about a byte per row on disk, Spark might broadcast millions of rows.
    return with_match_flag(
        renamed, formula_rows.hint("merge"), MEASUREMENT_KEY, "collides"
    )


def merge_renamed_rows(
    measurements: DataFrame, renamed: DataFrame | None = None
) -> DataFrame:
    """Merge in the output of `rename_italian_pollutants`, keeping the existing formula row on conflict."""
    renamed = rename_italian_pollutants(measurements) if renamed is None else renamed
    non_conflicting = renamed.filter("not collides").select(*measurements.columns)
    return measurements.filter(~has_italian_name()).union(non_conflicting)


def find_missing_value_repairs(
    measurements: DataFrame, bulletin_pages: DataFrame
) -> DataFrame:
    """Return the latest valid CSV feed value, if any, for each stored missing-value sentinel."""
    lines = bulletins.ParseOptions().candidates(bulletins.parse_lines(bulletin_pages))
    latest = get_latest_candidates(
        lines.filter("number >= 0").withColumn("pollutant", pollutant_formula())
    )
    missing = measurements.filter(F.col("value") == MISSING_VALUE).select(
        "station",
        pollutant_formula().alias("pollutant"),
        "ts",
        F.col("pollutant").alias("stored_name"),
    )
    return missing.join(latest, MEASUREMENT_KEY).selectExpr(
        "station", "stored_name as pollutant", "ts", "value", "seq"
    )


def combine_feeds(
    bulletin_pages: DataFrame, observation_pages: DataFrame, datastreams: DataFrame
) -> DataFrame:
    """Combine both feeds into one table, aligning pollutant names and hours.

    The JSON backfill overwrites, so its latest value takes precedence. Otherwise the earliest fetched
    value is used, with ties going to a bulletin over a poll.
    """
    columns = [*MEASUREMENT_KEY, "fetched_at", "seq", "position", "value"]
    polled_or_backfilled = observation_pages.filter("job in ('backfill', 'poll')")
    lines = _parse_aligned_lines(bulletin_pages).selectExpr(
        *columns, "'bulletin' as source"
    )
    pairs = _parse_catalogued_pairs(polled_or_backfilled, datastreams).selectExpr(
        *columns, "job"
    )
    return (
        lines.union(pairs)
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            F.expr(
                "max(struct(seq, position, value)) filter (where source = 'backfill') as last"
            ),
            F.expr("min(struct(fetched_at, source, seq, position, value)) as first"),
            F.expr("count(*) as n_candidates"),
        )
        .selectExpr(
            *MEASUREMENT_KEY,
            "coalesce(last.value, first.value) as value",
            "if(last is null, first.source, 'backfill') as source",
            "n_candidates",
        )
    )


def feed_disagreements(
    bulletin_pages: DataFrame, observation_pages: DataFrame, datastreams: DataFrame
) -> DataFrame:
    """Count, per series, the hours found in only one feed and those where the latest values differ."""
    columns = [*MEASUREMENT_KEY, "struct(seq, position, value) as offer"]
    lines = _parse_aligned_lines(bulletin_pages).filter("number is not null")
    pairs = _parse_catalogued_pairs(observation_pages, datastreams)
    return (
        lines.selectExpr(*columns, "true as is_csv")
        .union(pairs.selectExpr(*columns, "false"))
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            F.expr("max(if(is_csv, offer, null)).value as csv"),
            F.expr("max(if(is_csv, null, offer)).value as json"),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.expr("count_if(json is null) as n_csv_only"),
            F.expr("count_if(csv is null) as n_json_only"),
            F.expr("count(csv - json) as n_both"),
            F.expr("count_if(csv != json) as n_different"),
            F.expr("max(abs(csv - json)) as max_difference"),
        )
    )


def _select_candidate_per_key(candidates: DataFrame, agg_function: str) -> DataFrame:
    selected = F.expr(f"{agg_function}(struct(seq, position, value)) as winner")
    return (
        candidates.groupBy(*MEASUREMENT_KEY)
        .agg(selected)
        .select(*MEASUREMENT_KEY, "winner.value", "winner.seq")
    )


def _parse_aligned_lines(bulletin_pages: DataFrame) -> DataFrame:
    """Return well-formed lines, normalised to the JSON feed's pollutant names and hours."""
    lines = bulletins.ParseOptions(next_midnight=True).candidates(
        bulletins.parse_lines(bulletin_pages)
    )
    return lines.withColumn("pollutant", pollutant_formula())


def _parse_catalogued_pairs(
    observation_pages: DataFrame, datastreams: DataFrame
) -> DataFrame:
    return observations.parse_pairs_with_catalog(observation_pages, datastreams).filter(
        "reason is null"
    )
