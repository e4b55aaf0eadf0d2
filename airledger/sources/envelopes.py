"""Node messages and JSON feed responses, landed as JSON Lines files.

Each line is an envelope containing the raw payload `body`, its arrival sequence number `seq`, and
arrival metadata. Payloads are small, so each file holds many records.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from airledger.files import Directory
from airledger.sources.export import NODE_MESSAGES, OBSERVATION_PAGES

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# These compressed files are not splittable, so cap their size: a single task reads and parses each one.
LINES_PER_FILE = 25_000


@dataclass(frozen=True)
class EnvelopeFiles:
    """Reader and writer for one envelope type, defined by its schema and arrival timestamp column.

    A line that is not a valid envelope is returned with a null `seq` so that the job can quarantine
    it. If parsing fails, `body` contains the entire raw line.
    """

    schema: str
    arrival: str

    def land(self, envelopes: DataFrame, folder: str) -> None:
        """Atomically write envelopes to a new subdirectory, so streams never see a partial delivery."""
        writer = envelopes.write.option("maxRecordsPerFile", LINES_PER_FILE)
        with Directory(envelopes.sparkSession, folder).drafting(
            f"delivery-{uuid.uuid4().hex}"
        ) as staging_dir:
            writer.json(
                staging_dir, timestampFormat=TIMESTAMP_FORMAT, compression="lz4"
            )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Recursively read all envelopes in `folder`."""
        return self._load(spark.read, folder)

    def stream(self, spark: SparkSession, folder: str) -> DataFrame:
        """Stream envelopes as they land in `folder`. Each micro-batch includes all new deliveries."""
        Directory(spark, folder).create()
        return self._load(spark.readStream, folder)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, folder: str
    ) -> DataFrame:
        records = reader.schema(f"{self.schema}, _damaged string").json(
            folder, columnNameOfCorruptRecord="_damaged", recursiveFileLookup=True
        )
        return records.selectExpr(
            f"if(_damaged is null and {self.arrival} is not null, seq, null) as seq",
            "* except (seq, body, _damaged)",
            "coalesce(_damaged, body) as body",
        )


MESSAGE_FILES = EnvelopeFiles(NODE_MESSAGES.schema, arrival="received_at")
OBSERVATION_FILES = EnvelopeFiles(OBSERVATION_PAGES.schema, arrival="fetched_at")
