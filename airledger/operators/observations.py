"""Parse and audit the JSON feed: pages like `{"value": [{"dataArray": [["<start>/<end>", 12.5], ...]}]}`.

Each page belongs to one datastream, which a catalog maps to a station and a pollutant. Window
partitions on `seq` are bounded in size: each holds one page, which arrived as a single row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions import json_values as js
from airledger.functions.evaluation import with_columns_evaluated_once
from airledger.functions.numbers import round_half_away_from_zero
from airledger.operators.ordered import (
    has_skewed_group,
    add_range_slices,
    add_window_aggregates,
)
from airledger.scratch import checkpoint

# The feed's first year, and the number of observations requested per poll and per yearly page.
FIRST_YEAR = 2018
POLL_SIZE = 10
YEAR_PAGE_SIZE = 10_000

YEARLY_REQUEST_KEY = ["datastream_id", "range_year"]

TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.000)?(?:Z|[-+]\d\d:\d\d)"
)
INTERVAL_PATTERN = rf"^{TIMESTAMP_PATTERN}/{TIMESTAMP_PATTERN}\z"


def with_pairs(pages: DataFrame) -> DataFrame:
    """Replace `body` with `is_json`, the `pairs` array and its size `n_pairs`."""
    pairs = js.get_path(".value[0].dataArray", "array<variant>")
    return with_columns_evaluated_once(
        js.with_parsed_json(pages, "body"), pairs=pairs
    ).selectExpr(
        "* except (body, document)",
        "document is not null as is_json",
        "coalesce(array_size(pairs), 0L) as n_pairs",
    )


def parse_pairs(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per pair, with the page's columns and a 1-based `position`.

    A well-formed pair has a null `reason`, its interval from `start_ts` to `ts`, the unrounded `result`
    and the rounded `value` that loaders store. Malformed pairs get `bad_interval` or `bad_result`. A page
    without pairs yields one row at position 0, with the reason `bad_json` or `no_data`.
    """
    pairs = with_pairs(pages).selectExpr(
        "* except (pairs)", "posexplode_outer(pairs) as (index, pair)"
    )
    pairs = with_columns_evaluated_once(
        pairs,
        period=F.regexp_substr(
            F.try_variant_get("pair", "$[0]", "string"), F.lit(INTERVAL_PATTERN)
        ),
        number=js.parse_number(F.try_variant_get("pair", "$[1]", "variant")),
    )
    pairs = with_columns_evaluated_once(
        pairs,
        start_ts=F.expr("try_cast(substring_index(period, '/', 1) as timestamp)"),
        ts=F.expr("try_cast(substring_index(period, '/', -1) as timestamp)"),
        result=js.null_if_over_limit(F.col("number")),
    )
    reason = F.expr("""case
            when not is_json then 'bad_json'
            when n_pairs = 0 then 'no_data'
            when start_ts is null or ts is null then 'bad_interval'
            when result is null then 'bad_result'
        end""")
    return pairs.withColumns(
        {
            "position": F.expr("coalesce(index + 1L, 0)"),
            "value": round_half_away_from_zero("result"),
            "reason": reason,
        }
    ).drop("is_json", "index", "pair", "period", "number")


def parse_pairs_with_catalog(pages: DataFrame, datastreams: DataFrame) -> DataFrame:
    """Run `parse_pairs`, adding `station` and `pollutant` from the catalog.

    A page whose datastream is not in the catalog yields one row, with the reason `unknown_datastream`.
    """
    catalog = datastreams.select("datastream_id", "station", "pollutant")
    enriched = pages.join(catalog, "datastream_id", "left")
    pairs = parse_pairs(
        enriched.withColumn("body", F.expr("if(station is null, null, body)"))
    )
    return pairs.withColumn(
        "reason", F.expr("if(station is null, 'unknown_datastream', reason)")
    )


def get_latest_pairs_per_page(pairs: DataFrame, limit: int = POLL_SIZE) -> DataFrame:
    """Keep each page's latest `limit` well-formed pairs by end time, breaking ties by earliest position.

    Nearly every page is already within the limit and skips the shuffle.
    """
    latest_first = Window.partitionBy("seq").orderBy(F.desc("ts"), "position")
    ranked = pairs.filter(f"n_pairs > {limit}").withColumn(
        "place", F.dense_rank().over(latest_first)
    )
    return pairs.filter(f"n_pairs <= {limit}").union(
        ranked.filter(f"place <= {limit}").drop("place")
    )


def build_yearly_requests(
    datastreams: DataFrame, last_year: int, first_year: int = FIRST_YEAR
) -> DataFrame:
    """Build one backfill request per datastream and `range_year`."""
    return datastreams.selectExpr(
        "datastream_id",
        f"explode(sequence({first_year}, {last_year}, 1)) as range_year",
        "station",
        "pollutant",
    )


def get_yearly_pages(observation_pages: DataFrame) -> DataFrame:
    """Return the backfill pages, with the requested year as `range_year`."""
    return observation_pages.filter("job = 'backfill'").withColumn(
        "range_year", F.year("range_start")
    )


def get_latest_responses(observation_pages: DataFrame) -> DataFrame:
    """Return the `seq` and `body` of the latest page for each datastream and year."""
    latest_values = F.max("seq").alias("seq"), F.max_by("body", "seq").alias("body")
    return (
        get_yearly_pages(observation_pages)
        .groupBy(*YEARLY_REQUEST_KEY)
        .agg(*latest_values)
    )


def count_observations(
    datastreams: DataFrame,
    observation_pages: DataFrame,
    last_year: int,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """Return each yearly backfill request's status, page count and the pair count of its latest response."""
    requests = build_yearly_requests(datastreams, last_year, first_year)
    response_counts = (
        with_pairs(get_yearly_pages(observation_pages))
        .groupBy(*YEARLY_REQUEST_KEY)
        .agg(F.count("*").alias("n_pages"), F.max_by("n_pairs", "seq").alias("n_pairs"))
    )
    status = F.expr(
        "case when n_pages = 0 then 'not_fetched' when n_pairs = 0 then 'no_data' else 'has_data' end"
    )
    return (
        requests.join(response_counts, YEARLY_REQUEST_KEY, "left")
        .fillna({"n_pages": 0, "n_pairs": 0})
        .withColumn("status", status)
    )


def observations_in_range(
    observation_pages: DataFrame, limit: int = YEAR_PAGE_SIZE
) -> DataFrame:
    """Flag the backfilled pairs that a request with exclusive time bounds and a row limit would drop."""
    pages = observation_pages.filter("job = 'backfill'").dropna(
        subset=["range_start", "range_end"]
    )
    is_in_range = F.expr("start_ts > range_start and ts < range_end")
    earliest_first = Window.partitionBy("seq").orderBy("ts", "position")
    return (
        parse_pairs(pages)
        .filter("reason is null")
        .withColumn(
            "time_rank",
            F.when(is_in_range, F.count_if(is_in_range).over(earliest_first)),
        )
        .selectExpr(
            "seq",
            "position as pair_no",
            "datastream_id",
            "start_ts",
            "ts as end_ts",
            "result",
            "time_rank",
            f"""case when time_rank is null then 'outside'
                when time_rank > {limit} then 'over_limit' else 'kept' end as outcome""",
        )
    )


def observation_revisions(observation_pages: DataFrame) -> DataFrame:
    """Return every change to a published value between consecutive responses, which polling would hide."""
    key = ["datastream_id", "ts"]
    order_by = ["seq", "position"]
    pairs = parse_pairs(observation_pages).filter("reason is null")
    # The skew check and slicing both reread the pairs, and reparsing costs more than a checkpoint.
    pairs = checkpoint(pairs.select(*key, *order_by, "fetched_at", "result"))
    sliced = add_range_slices(pairs, key, order_by, needed=has_skewed_group(pairs, key))
    with_previous = add_window_aggregates(
        sliced, key, order_by, max_before={"old": F.struct(*order_by, "result")}
    )
    changes = checkpoint(with_previous.filter("result != old.result"))
    return add_window_aggregates(
        changes, key, order_by, sum_before={"n_before": F.lit(1)}
    ).selectExpr(
        *key,
        "n_before + 1 as revision_no",
        "seq",
        "fetched_at",
        "position as pair_no",
        "old.result as old_result",
        "result as new_result",
    )
