"""CSV feed responses, landed as one Windows-1252 file per page and one directory per delivery.

Each file preserves the page's original bytes and header. Request metadata is encoded in the file
name, with the timestamp in microseconds since the epoch::

    <folder>/delivery-<id>/<seq>_<run_id>_<fetched_at>_<date_from>_<date_to>_job-<job>.csv

Spark's CSV reader would apply one file's header to all files, and exposes neither line numbers nor
empty pages. The files are therefore read as binary and parsed by `operators.bulletins`.
"""

import uuid
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airledger.files import Directory, creating
from airledger.sources.export import BULLETIN_PAGES

FILE_NAME_SQL = """concat_ws(
    '_', seq, run_id, unix_micros(fetched_at), date_from, date_to, 'job-' || url_encode(job) || '.csv')"""


def land_bulletins(pages: DataFrame, folder: str) -> None:
    """Atomically write `pages` to `folder` as a single delivery."""
    with Directory(pages.sparkSession, folder).drafting(
        f"delivery-{uuid.uuid4().hex}"
    ) as staging_dir:
        Directory(pages.sparkSession, staging_dir).create()

        def write_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for name, body in zip(
                    batch["name"].to_pylist(), batch["body"].to_pylist()
                ):
                    with creating(f"{staging_dir}/{name}") as file:
                        # Spark skips zero-byte files, so write a newline for an empty page.
                        file.write(body or b"\r\n")
                yield batch.select(["name"])

        pages.selectExpr(f"{FILE_NAME_SQL} as name", "body").mapInArrow(
            write_pages, "name string"
        ).count()


def list_deliveries(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the delivery directories in `folder`."""
    return Directory(spark, folder).names(missing_ok=False)


def read_bulletins(
    spark: SparkSession,
    folder: str,
    job: str = "*",
    deliveries: Collection[str] | None = None,
) -> DataFrame:
    """Read the pages in `folder`, optionally filtered by job or delivery. Omits `station_list`."""
    names = list_deliveries(spark, folder) if deliveries is None else deliveries
    if not names:
        return BULLETIN_PAGES.without("station_list").empty(spark)
    files = spark.read.format("binaryFile").load(
        [f"{folder}/{name}" for name in names], pathGlobFilter=f"*_job-{job}.csv"
    )
    return files.selectExpr(
        "split(substring_index(path, '/', -1), '_', 6) as facts", "content"
    ).selectExpr(
        "bigint(facts[0]) as seq",
        "timestamp_micros(bigint(facts[2])) as fetched_at",
        "bigint(facts[1]) as run_id",
        "url_decode(regexp_extract(facts[5], '^job-(.*).csv$')) as job",
        "date(facts[3]) as date_from",
        "date(facts[4]) as date_to",
        "content as body",
    )
