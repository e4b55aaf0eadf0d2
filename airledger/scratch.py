"""Helpers that persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airledger.files import Directory

# Maximum size of a lookup table to broadcast.
MAX_BROADCAST_BYTES = 32 << 20

# Spark assigns files to tasks by byte size, so small files limit rows per task at any compression ratio.
SPOOLED_ROWS_PER_FILE = 100_000


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="airledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return `df` with an `Observation` that collects the named metrics when it is computed."""
    observation = Observation()
    metric_exprs = (expr.alias(name) for name, expr in metrics.items())
    return df.observe(observation, *metric_exprs), observation


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and compute the named aggregate metrics in the same pass."""
    df, observation = observe_metrics(df, **metrics)
    return checkpoint(df), observation.get


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back. Unlike a checkpoint, this is compressed and columnar."""
    path = new_scratch_path(df.sparkSession, "state")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` as Parquet and compute the named aggregate metrics in the same pass.

    Use this instead of `checkpoint_with_metrics` when the result feeds the next iteration of a loop.
    Spark knows the size of a Parquet table, whereas a checkpoint propagates a size estimate that
    every join multiplies. After twenty iterations, that estimate alone takes minutes to compute.
    """
    df, observation = observe_metrics(df, **metrics)
    return materialize(df), observation.get


class AppendOnlyTable:
    """A table that each loop iteration appends to without rewriting earlier rows."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_scratch_path(spark, "passes")
        self._n_passes = 0

    def add(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Append one iteration's rows and return the written DataFrame and its row count."""
        path, self._schema = f"{self._path}/{self._n_passes}", df.schema
        df, observation = observe_metrics(df, n=F.count("*"))
        df.write.parquet(path)
        self._n_passes += 1
        return self._spark.read.schema(self._schema).parquet(path), observation.get["n"]

    def read(self) -> DataFrame:
        """Read all rows appended so far."""
        return self._spark.read.schema(self._schema).parquet(
            self._path, recursiveFileLookup=True
        )


class Spool:
    """Context manager that stores large intermediate results as compressed Parquet, deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = new_scratch_path(spark, "spool")

    def __enter__(self) -> "Spool":
        return self

    def __exit__(self, *_) -> None:
        parent, _, name = self._path.rpartition("/")
        Directory(self._spark, parent).remove(name)

    def add(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict[str, Any]]:
        """Write `df` and return the written DataFrame and the named metrics, including `n_rows`."""
        path = f"{self._path}/{uuid.uuid4().hex[:12]}"
        df, observation = observe_metrics(df, n_rows=F.count("*"), **metrics)
        df.write.option("maxRecordsPerFile", SPOOLED_ROWS_PER_FILE).parquet(
            path, compression="zstd"
        )
        return df.sparkSession.read.schema(df.schema).parquet(path), observation.get


def checkpoint_lookup_table(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and add a broadcast hint if its measured size allows.

    Spark overestimates the size of a derived table and would shuffle the large side before learning
    the actual size. Above the limit, or with broadcasting disabled, the join remains a shuffle join.
    The checkpoint is still needed in that case: Spark cannot split a skewed key while the other side
    of the join is an aggregation on the same key.
    """
    df, metrics = checkpoint_with_metrics(df, size=estimate_total_bytes(df))
    return F.broadcast(df) if fits_broadcast(df.sparkSession, metrics["size"]) else df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough, or a sort-merge join hint otherwise.

    Use this instead of `checkpoint_lookup_table` for data that is already stored and needs no copy.
    """
    [size] = df.agg(estimate_total_bytes(df)).first()
    return (
        F.broadcast(df) if fits_broadcast(df.sparkSession, size) else df.hint("merge")
    )


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of `df` in bytes."""
    return F.expr(
        f"sum({' + '.join(_build_size_sql(name, sql_type) for name, sql_type in df.dtypes)})"
    )


def fits_broadcast(spark: SparkSession, size: int | None) -> bool:
    """Return whether a table of `size` bytes, as given by `estimate_total_bytes`, can be broadcast."""
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and (size or 0) <= MAX_BROADCAST_BYTES


def _build_size_sql(column: str, sql_type: str) -> str:
    """Build a SQL expression that estimates the size of a column value in bytes."""
    if sql_type.startswith(("array", "map", "struct")):
        return f"8 + coalesce(octet_length(to_json({column})), 0)"
    return (
        f"8 + coalesce(octet_length({column}), 0)"
        if sql_type in ("string", "binary")
        else "8"
    )
