"""Stateless parsing and validation of node messages.

A message's `body` is a JSON object whose `node_id` is the node's *name*. There are three kinds:

- `packet`: a `timestamp`, `P`, `T` and `RH`, three values per channel, and any other keys.
- `register`: a position, a description, the elements in any of the node's slots, and `attrs`.
- `replace`: new elements for one or more slots, and `attrs`.

A slot is named `S<n>_ID`, and its channel's values are `S<n>_R1`, `S<n>_R2` and `S<n>_Voltage`.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions import json_values as js
from airledger.functions.evaluation import with_columns_evaluated_once
from airledger.functions.times import from_epoch_millis

REGISTRY_KINDS = ("register", "replace")
IS_REQUEST = f"(kind in {REGISTRY_KINDS}) is true"

# Maps each channel value's column to its JSON key suffix.
CHANNEL_SUFFIXES = {"r1": "_R1", "r2": "_R2", "volt": "_Voltage"}

# Minimum serialised size of a channel's three keys and values.
MIN_CHANNEL_BYTES = len('"S_R1":0,"S_R2":0,"S_Voltage":0')

# Packet keys that have their own column and are therefore excluded from `attrs`.
WEATHER_KEYS = {"p": "P", "t": "T", "rh": "RH"}
HEADER_KEYS = ("timestamp", "node_id", *WEATHER_KEYS.values())

LATEST_EPOCH_MILLIS = 1e14


def parse_packets(messages: DataFrame) -> DataFrame:
    """Parse non-registry messages as packets, adding `document`, `node_name` and the header columns.

    `reason` is the first of `unknown_kind`, `bad_json` and `bad_fields` that applies, or null.
    """
    packets = js.with_parsed_json(
        messages.filter(f"not {IS_REQUEST} and seq is not null"), "body"
    )
    packets = with_columns_evaluated_once(
        packets,
        node_name=js.string_value(js.get_field("node_id")),
        epoch_millis=js.parse_number(js.get_field("timestamp")),
        **{
            name: js.parse_number(js.get_field(key))
            for name, key in WEATHER_KEYS.items()
        },
    )
    p_valid, t_valid, rh_valid = (
        F.expr(f"abs({name}) < {js.NUMBER_LIMIT}d") | js.is_json_null(js.get_field(key))
        for name, key in WEATHER_KEYS.items()
    )
    has_valid_ts = f"epoch_millis between 0 and {LATEST_EPOCH_MILLIS}d"
    reason = F.expr(rf"""case
            when kind is distinct from 'packet' then 'unknown_kind'
            when document is null or body not rlike r'^\s*\{{' then 'bad_json'
            when (node_name is not null and {has_valid_ts} and has_weather) is not true then 'bad_fields'
        end""")
    sensor_ts = from_epoch_millis(F.expr(f"if({has_valid_ts}, epoch_millis, null)"))
    packets = packets.withColumn("has_weather", p_valid & t_valid & rh_valid)
    return packets.withColumns({"sensor_ts": sensor_ts, "reason": reason}).drop(
        "has_weather"
    )


def parse_valid_packets(messages: DataFrame) -> DataFrame:
    """Return the valid rows of `parse_packets`, whether or not their node is registered."""
    return parse_packets(messages.filter("kind = 'packet'")).filter("reason is null")


def extract_registry_inputs(messages: DataFrame) -> DataFrame:
    """Extract the node names and requests that the registry needs in a single cheap pass.

    The `node_name` values are a superset of the senders' names, and `request` holds each complete
    registration or replacement message. A regex search for the name is much cheaper than JSON parsing,
    so only bodies containing escapes are parsed.
    """
    escaped = messages.withColumn(
        "escaped", F.when(F.col("body").contains("\\"), F.col("body"))
    )
    matches = F.regexp_extract_all("body", F.lit(r'"node_id"\s*:\s*"([^"]*)'))
    names = F.array_compact(
        F.array_append(matches, js.string_value(js.get_field("node_id")))
    )
    request = F.when(F.expr(IS_REQUEST), F.struct(*messages.columns)).alias("request")
    return js.with_parsed_json(escaped, "escaped").select(
        request, F.explode_outer(names).alias("node_name")
    )


def parse_requests(messages: DataFrame) -> DataFrame:
    """Parse registrations and replacements, adding `node_name`, `lat`, `lon` and `description`.

    `slots` maps each slot to its element's label, and `attrs` holds the attributes to store for those
    sensors; a replacement records its arrival time there as `active since`. `reason` is the first of
    `bad_json`, `bad_fields` and `bad_coordinates` that applies, or null.
    """
    requests = js.with_parsed_json(
        messages.filter(f"{IS_REQUEST} and seq is not null"), "body"
    )
    description = js.get_field("description")
    requests = with_columns_evaluated_once(
        requests,
        node_name=js.string_value(js.get_field("node_id")),
        lat=js.number_text(js.get_field("lat")),
        lon=js.number_text(js.get_field("lon")),
        description=js.string_value(description),
        clears_description=js.is_json_null(description),
        slots=F.map_filter(
            js.get_fields(), lambda key, _: key.startswith("S") & key.endswith("_ID")
        ),
        attrs=js.get_field("attrs").try_cast("map<string,variant>"),
    )
    has_valid_sensors = """size(slots) > 0 and attrs is not null
        and forall(map_values(slots), label -> schema_of_variant(label) = 'STRING')"""
    has_valid_node = f"""(description is not null or clears_description)
        and abs(try_cast(lat as double)) < {js.NUMBER_LIMIT}d
        and abs(try_cast(lon as double)) < {js.NUMBER_LIMIT}d"""
    is_well_formed = f"""node_name is not null and if(
        kind = 'register', {has_valid_node} and (size(slots) = 0 or {has_valid_sensors}), {has_valid_sensors})"""
    # Cast coordinates directly from text to decimal, as an intermediate double could change the rounding.
    lat = "try_cast(lat as decimal(6, 4))"
    lon = "try_cast(lon as decimal(7, 4))"
    reason = f"""case
        when slots is null then 'bad_json'
        when ({is_well_formed}) is not true then 'bad_fields'
        when kind = 'register' and (abs({lat}) <= 90 and abs({lon}) <= 180) is not true
        then 'bad_coordinates'
    end"""
    return requests.withColumn(
        "sensor_attrs", js.render_json("body", _sensor_attrs, js.get_fields())
    ).selectExpr(
        *messages.columns,
        "node_name",
        f"{lat} as lat",
        f"{lon} as lon",
        "description",
        "cast(slots as map<string, string>) as slots",
        "sensor_attrs as attrs",
        f"{reason} as reason",
    )


def packet_attrs(fields: Column) -> Column:
    """Serialise a packet's fields to JSON, excluding header and sensor fields."""

    def is_extra_field(key: Column, _: Column) -> Column:
        is_channel = reduce(
            or_, map(key.endswith, CHANNEL_SUFFIXES.values()), key.startswith("S")
        )
        return ~(is_channel | key.isin(*HEADER_KEYS))

    return js.render_json(
        "body", lambda parsed: F.to_json(F.map_filter(parsed, is_extra_field)), fields
    )


def _sensor_attrs(fields: Column) -> Column:
    """Serialise a request's attrs to JSON, setting `active since` to the arrival time for replacements."""
    attrs = fields["attrs"].try_cast("map<string, variant>")
    active_since = F.expr(
        "map('active since', cast(date_format(received_at, 'yyyy-MM-dd HH:mm:ss') as variant))"
    )
    updated_attrs = F.map_concat(
        F.map_filter(attrs, lambda key, _: key != "active since"), active_since
    )
    return F.to_json(F.when(F.col("kind") == "replace", updated_attrs).otherwise(attrs))
