"""Parse the paginated CSV feed of hourly values (Windows-1252 encoded, with Italian headers)."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.evaluation import with_columns_evaluated_once
from airledger.functions.pollutants import MEASUREMENT_KEY, MISSING_VALUE
from airledger.functions.times import add_hours
from airledger.scratch import checkpoint_lookup_table

ENCODING = "windows-1252"

# CSV header name for each field. Column order can vary between pages.
HEADER_NAMES = {
    "station": "Stazione",
    "pollutant": "Inquinante",
    "day": "Data",
    "hour": "Ora",
    "text": "Valore",
    "unit": "Unità di misura",
}

# The feed's placeholder for a missing value.
MISSING_TEXT = "n.d."

# Maximum number of days per request, and the earliest date available from the feed.
PAGE_DAYS = 90
FIRST_DAY = date(2018, 1, 1)

# Lookback window for a refresh, in days.
REFRESH_DAYS = 7

QUOTED_CELL = '"(?:[^"]++|"")*+"'


@dataclass(frozen=True)
class ParseOptions:
    """Options for converting lines to measurements. The defaults match the table's legacy behaviour.

    The defaults are lossy: hour 24 maps to 00:00 of the same day unless `next_midnight` is set, local
    times are treated as UTC unless `zone` is given, and a missing value is stored as a sentinel that
    blocks later values unless `drop_missing` is set.
    """

    next_midnight: bool = False
    zone: str = "UTC"
    drop_missing: bool = False

    def time(self) -> Column:
        """Return the end-of-hour timestamp for a line."""
        hour = F.expr("hour" if self.next_midnight else "hour % 24")
        local_ts = add_hours(F.expr("timestamp(day)"), hour)
        return (
            local_ts if self.zone == "UTC" else F.to_utc_timestamp(local_ts, self.zone)
        )

    def candidates(self, lines: DataFrame) -> DataFrame:
        """Filter the output of `parse_lines` to rows with a loadable value and add `ts`."""
        is_candidate = "number is not null" if self.drop_missing else "reason is null"
        return lines.filter(is_candidate).withColumn("ts", self.time())


def with_data_lines(pages: DataFrame) -> DataFrame:
    """Replace `body` with the parsed `header` fields and the non-empty data `lines`.

    `lines` is null for an unreadable page, whose header doesn't contain each required field exactly once.
    """
    text = F.decode("body", ENCODING)
    pages = with_columns_evaluated_once(
        pages, all_lines=F.array_remove(F.split(text, "\r?\n"), "")
    ).drop("body")
    header = f"transform({_split_cells_sql('get(all_lines, 0)')}, cell -> {_unquote_sql('cell')})"
    has_valid_header = " and ".join(
        f"size(array_remove(header, '{name}')) = size(header) - 1"
        for name in HEADER_NAMES.values()
    )
    lines = F.expr(
        f"if({has_valid_header}, slice(all_lines, 2, size(all_lines)), null)"
    )
    return (
        with_columns_evaluated_once(pages, header=F.expr(header))
        .withColumn("lines", lines)
        .drop("all_lines")
    )


def parse_lines(pages: DataFrame) -> DataFrame:
    """Parse pages into one row per data line, with the page's columns and a 1-based `position`.

    Valid lines have a null `reason`, plus `station`, `pollutant`, `day`, `hour`, `unit`, the published
    `number` (null if missing) and the integer `value` that loaders store. Malformed lines keep their
    raw text in `line`. A page without data lines produces one row at position 0, with reason
    `unreadable_page` or `no_lines`. The latter is not an error.
    """
    index_exprs = [
        f"int(array_position(header, '{name}')) as {field}_at"
        for field, name in HEADER_NAMES.items()
    ]
    page_columns = [name for name in pages.columns if name != "body"]
    lines = (
        with_data_lines(pages)
        .selectExpr(
            "*",
            "lines is not null as is_readable",
            "size(header) as width",
            *index_exprs,
        )
        .selectExpr(
            "* except (header, lines)", "posexplode_outer(lines) as (index, line)"
        )
    )
    lines = with_columns_evaluated_once(lines, cells=F.expr(_split_cells_sql("line")))
    fields = {
        field: F.expr(_unquote_sql(f"get(cells, {field}_at - 1)"))
        for field in HEADER_NAMES
    }
    reason = F.expr(rf"""case
            when not is_readable then 'unreadable_page'
            when line is null then 'no_lines'
            when size(cells) != width then 'cell_count'
            when station = '' or pollutant = '' then 'empty_name'
            when day not rlike r'^(?!0000)\d{{4}}-\d\d-\d\d\z' or try_cast(day as date) is null
            then 'bad_date'
            when hour not rlike r'^([01]?\d|2[0-4])\z' then 'bad_hour'
            when text != '{MISSING_TEXT}' and text not rlike r'^-?\d{{1,15}}(\.\d+)?\z'
            then 'bad_value'
        end""")
    numeric_text = f"if(reason is null and text != '{MISSING_TEXT}', text, null)"
    return with_columns_evaluated_once(
        with_columns_evaluated_once(lines, **fields), reason=reason
    ).selectExpr(
        *page_columns,
        "coalesce(index + 1L, 0) as position",
        "reason",
        "if(reason is null, null, line) as line",
        "station",
        "pollutant",
        "date(if(reason is null, day, null)) as day",
        "int(if(reason is null, hour, null)) as hour",
        "nullif(unit, '') as unit",
        f"double({numeric_text}) as number",
        f"coalesce(bigint(cast({numeric_text} as decimal(16, 0))), {MISSING_VALUE}) as value",
    )


def get_parse_errors(lines: DataFrame) -> DataFrame:
    """Filter the output of `parse_lines` to unreadable pages and malformed lines."""
    return lines.filter("reason != 'no_lines'")


def find_first_empty_pages(lines: DataFrame, known_stops: DataFrame) -> DataFrame:
    """Return each run's `stop_seq`: its first page without data lines, across `lines` and `known_stops`."""
    stops = lines.filter("position = 0").selectExpr("run_id", "seq as stop_seq")
    return checkpoint_lookup_table(
        stops.unionByName(known_stops)
        .groupBy("run_id")
        .agg(F.min("stop_seq").alias("stop_seq"))
    )


def truncate_at_empty_page(lines: DataFrame, stops: DataFrame) -> DataFrame:
    """Keep the parsed lines that precede each run's `stop_seq` from `find_first_empty_pages`."""
    return (
        lines.join(stops, "run_id", "left")
        .filter("stop_seq is null or seq < stop_seq")
        .drop("stop_seq")
    )


def filter_recent_lines(
    lines: DataFrame, stations: DataFrame, lookback_days: int = REFRESH_DAYS
) -> DataFrame:
    """Keep lines for the given stations dated 0 to `lookback_days` days before their page was fetched."""
    is_recent = F.datediff(F.to_date("fetched_at"), "day").between(0, lookback_days)
    return lines.filter(is_recent).join(stations, "station", "left_semi")


def clean_local_time(bulletin_pages: DataFrame, zone: str = "Europe/Rome") -> DataFrame:
    """Parse the feed without the lossy defaults: convert to UTC, keep decimals and drop missing values.

    Keeps the first value published for each hour. Deduplication runs after time zone conversion,
    because two local times map to the same instant when daylight saving time begins.
    """
    return (
        ParseOptions(next_midnight=True, zone=zone, drop_missing=True)
        .candidates(parse_lines(bulletin_pages))
        .groupBy(*MEASUREMENT_KEY)
        .agg(F.expr("min(struct(seq, position, number, unit)) as first"))
        .selectExpr(
            *MEASUREMENT_KEY, "first.number as value", "first.unit", "first.seq"
        )
    )


def get_backfill_runs(bulletin_pages: DataFrame) -> DataFrame:
    """Return the `run_id`, start date (`run_day`) and `station_list` of each backfill run."""
    run_day = F.to_date(F.min("fetched_at")).alias("run_day")
    station_list = F.min_by("station_list", "seq").alias("station_list")
    return (
        bulletin_pages.filter("job = 'backfill'")
        .groupBy("run_id")
        .agg(run_day, station_list)
    )


def plan_windows(
    runs: DataFrame, bulletin_pages: DataFrame, first_day: date = FIRST_DAY
) -> DataFrame:
    """Plan each run's request windows backwards from `run_day`, with any fetched page and a `to_fetch` flag.

    Adjacent windows share a boundary date. Windows after a page without data lines are not fetched.
    """
    last_window = F.floor(F.datediff("run_day", F.lit(first_day)) / PAGE_DAYS).cast(
        "int"
    )
    windows = (
        runs.filter(F.col("run_day") >= first_day)
        .withColumn("window_no", F.explode(F.sequence(F.lit(0), last_window)))
        .selectExpr(
            "*",
            f"date_sub(run_day, {PAGE_DAYS} * (window_no + 1)) as date_from",
            f"date_sub(run_day, {PAGE_DAYS} * window_no) as date_to",
        )
    )
    request_key = ["run_id", "date_from", "date_to"]
    fetched_pages = (
        with_data_lines(bulletin_pages.filter("job = 'backfill'"))
        .groupBy(*request_key)
        .agg(
            F.expr("max(seq) as seq"),
            F.expr("max_by(coalesce(array_size(lines), 0L), seq) as n_lines"),
        )
    )
    cumulative_window = Window.partitionBy("run_id").orderBy("window_no")
    reached_empty_page = F.expr("bool_or(n_lines <=> 0)").over(cumulative_window)
    return windows.join(fetched_pages, request_key, "left").select(
        *(name for name in windows.columns if name != "run_day"),
        "seq",
        "n_lines",
        (F.isnull("seq") & ~reached_empty_page).alias("to_fetch"),
    )


def _split_cells_sql(line: str) -> str:
    """Build SQL that splits a CSV line into cells, preserving quotes."""
    quote_aware_split = (
        f"regexp_extract_all({line} || ',', '({QUOTED_CELL}|[^,]*),', 1)"
    )
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def _unquote_sql(cell: str) -> str:
    """Build SQL that strips a CSV cell's enclosing quotes and unescapes doubled quotes."""
    is_quoted = rf"""startswith({cell}, '"') and {cell} rlike r'^{QUOTED_CELL}\z'"""
    return f"""if({is_quoted}, replace(substr({cell}, 2, length({cell}) - 2), '""', '"'), {cell})"""
