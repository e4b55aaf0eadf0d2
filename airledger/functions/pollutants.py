"""Constants and column expressions for official pollutant measurements."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.times import is_whole_hour, add_hours

# Maps the four Italian pollutant names used by the CSV feed to chemical formulas.
FORMULAS = {
    "Biossido di Azoto": "NO2",
    "Biossido Zolfo": "SO2",
    "Ozono": "O3",
    "Ossido di Carbonio": "CO",
}

# Sentinel stored for an hourly value that was published as missing.
MISSING_VALUE = -1

SERIES_KEY = ["station", "pollutant"]
MEASUREMENT_KEY = ["station", "pollutant", "ts"]


def pollutant_formula() -> Column:
    """Return the `pollutant` column with Italian names replaced by chemical formulas."""
    formula_map = F.create_map(
        *(F.lit(text) for pair in FORMULAS.items() for text in pair)
    )
    return F.coalesce(F.try_element_at(formula_map, F.col("pollutant")), "pollutant")


def has_italian_name() -> Column:
    """Return whether the `pollutant` column holds one of the Italian names."""
    return F.col("pollutant").isin(*FORMULAS)


def is_valid_measurement() -> Column:
    """Return whether a measurement has a non-negative value and a timestamp on the hour."""
    return F.expr("value >= 0") & is_whole_hour("ts")


def measure_date(end_ts: Column | str = "ts") -> Column:
    """Return the date of the hour ending at `end_ts`. Midnight belongs to the previous day."""
    return F.to_date(add_hours(end_ts, -1))
