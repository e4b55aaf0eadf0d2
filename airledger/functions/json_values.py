"""Strict parsing of schemaless JSON using Spark's variant type."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.evaluation import with_columns_evaluated_once

# Matches a JSON number, quoted or unquoted.
NUMBER_PATTERN = r'^"?(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)"?\z'

# Devices signal overflow with very large numbers, so magnitudes at or above this limit are invalid.
NUMBER_LIMIT = 1e15

# In valid JSON, capture the text before the next number that may overflow a double, then the number itself.
_HUGE_NUMBER = r"-?(?:[\d.]++[eE]\+?\d{3,}+|\d{200}[-+.\deE]*+)"
_UP_TO_HUGE_NUMBER = rf"""\G((?:"(?:[^"\\]++|\\.)*+"|[^-"\d]++|(?!{_HUGE_NUMBER})[-+.\deE]++)*+)({_HUGE_NUMBER})"""


def with_parsed_json(df: DataFrame, json_col: str) -> DataFrame:
    """Parse `json_col` for use with `get_path`, `get_field` and `get_fields`.

    Adds a `document` column, which is null unless the input is exactly one JSON value. Spark's parser
    ignores trailing content after the first value. To detect it, the input is wrapped in an array
    with its own hash as a sentinel, and the second parsed element must match that hash.
    """
    wrapped = F.expr(
        f"try_parse_json(concat('[', {json_col}, ',', xxhash64({json_col}), ']'))"
    )
    document = F.expr(
        f"if(try_variant_get(_sealed, '$[1]', 'bigint') = xxhash64({json_col}), _sealed, null)"
    )
    return with_columns_evaluated_once(
        with_columns_evaluated_once(df, _sealed=wrapped), document=document
    ).drop("_sealed")


def get_path(path: str, sql_type: str = "variant") -> Column:
    """Return the value at a path such as `.items[0]`, or null if missing or not castable to `sql_type`."""
    return F.expr(f"try_variant_get(document, '$[0]{path}', '{sql_type}')")


def get_field(key: str) -> Column:
    """Return the value of a top-level key. A missing key yields SQL null, which differs from JSON null."""
    return get_path(f'["{key}"]')


def get_fields() -> Column:
    """Return all top-level fields as a map, or null if the JSON value is not an object."""
    return get_path("", "map<string, variant>")


def render_json(
    json_col: str, render: Callable[[Column], Column], parsed_fields: Column
) -> Column:
    """Serialize the `parsed_fields` of the object in `json_col` to JSON using `render`.

    A variant turns a number such as 1e999 into the string "Infinity". If that appears in the output, the
    object is reparsed with oversized numbers quoted and prefixed by a marker, which is undone after rendering.
    """
    marker = F.format_string('"%d#', F.xxhash64(json_col))
    quoted = F.regexp_replace(
        json_col, F.lit(_UP_TO_HUGE_NUMBER), F.format_string('$1%s$2"', marker)
    )
    marked = render(F.try_parse_json(quoted).try_cast("map<string, variant>"))
    restored = F.regexp_replace(
        marked, F.concat(marker, F.lit('([^"]*)"')), F.lit("$1")
    )
    rendered = F.array(render(parsed_fields))
    return F.transform(
        rendered,
        lambda json: F.when(json.contains('Infinity"'), restored).otherwise(json),
    )[0]


def number_text(value: Column) -> Column:
    """Extract a quoted or unquoted number as text. Return an empty string for other values."""
    return F.regexp_extract(F.to_json(value), NUMBER_PATTERN, 1)


def parse_number(value: Column) -> Column:
    """Parse a quoted or unquoted number as a double. Return null for other values.

    A direct cast succeeds only for unquoted numbers, so the much slower regex is used as a fallback.
    """
    return F.coalesce(
        F.to_json(value).try_cast("double"), number_text(value).try_cast("double")
    )


def null_if_over_limit(number: Column) -> Column:
    """Return `number` if its magnitude is below `NUMBER_LIMIT`, otherwise null."""
    return F.when(F.abs(number) < NUMBER_LIMIT, number)


def parse_bounded_number(value: Column) -> Column:
    """Parse a quoted or unquoted number as a double. Return null if non-numeric or out of range."""
    return null_if_over_limit(parse_number(value))


def is_string(value: Column) -> Column:
    """Return whether a value is a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def is_json_null(value: Column) -> Column:
    """Return whether a value is JSON null."""
    return F.is_variant_null(value)


def string_value(value: Column) -> Column:
    """Return the contents of a JSON string, or null for other types."""
    return F.when(is_string(value), value.cast("string"))


def json_type(value: Column) -> Column:
    """Return the JSON type name: 'number', 'string', 'boolean', 'null', 'array' or 'object'."""
    type_mapping = F.expr(
        "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null',"
        " 'ARRAY', 'array', 'OBJECT', 'object')"
    )
    sql_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(F.try_element_at(type_mapping, sql_type), F.lit("number"))
