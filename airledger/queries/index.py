"""Query registry: the public functions of this package's query modules, keyed by name."""

import inspect

from airledger.queries import (
    feeds,
    ingestion,
    modelling,
    official,
    places,
    streams,
    telemetry,
    upkeep,
)

QUERIES = {
    name: query
    for module in (
        streams,
        ingestion,
        feeds,
        upkeep,
        telemetry,
        official,
        places,
        modelling,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
