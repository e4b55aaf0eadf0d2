"""A point-in-interval range join whose cost stays linear for a hot key."""

from pyspark.sql import DataFrame

from airledger.scratch import checkpoint_lookup_table

LOWEST = -(2**63)
HIGHEST = 2**63 - 1


class IntervalLookup:
    """A lookup of rows valid from `start` to `end`, two bigint columns in which null means unbounded.

    Joining on the keys alone would compare every packet of a node with every sensor it ever had.
    Instead, each interval is binned on the finest grid (cell width 16, 256, 4096, ...) whose cells are
    longer than the interval, so it overlaps one or two cells. A point probes one cell in each grid that
    its key uses, and finds at most 18 candidates there for each interval that can be open concurrently.
    """

    def __init__(self, intervals: DataFrame, keys: list[str], start: str, end: str):
        bounded = intervals.selectExpr(
            "*",
            f"coalesce({start}, {LOWEST}L) as _start",
            f"coalesce({end}, {HIGHEST}L) as _end",
        )
        grid = "least(4 * length(hex(try_subtract(_end, _start))), 63) as _grid"
        self._gridded = checkpoint_lookup_table(bounded.selectExpr("*", grid))
        self._keys = keys

    def covering(self, points: DataFrame, point_column: str) -> DataFrame:
        """Join each point to the intervals with matching keys where `start <= point_column <= end`."""
        cells = self._gridded.selectExpr(
            "*",
            "explode(sequence(shiftright(_start, _grid), shiftright(_end, _grid))) as _cell",
        )
        grids = self._gridded.select(*self._keys, "_grid").distinct()
        probes = points.join(grids, self._keys).selectExpr(
            "*", f"shiftright({point_column}, _grid) as _cell"
        )
        return (
            probes.join(cells, [*self._keys, "_grid", "_cell"])
            .filter(f"{point_column} between _start and _end")
            .drop("_grid", "_cell", "_start", "_end")
        )
