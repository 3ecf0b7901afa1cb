"""Publish-on-commit table versions.

Parquet tables cannot be updated in place, and overwriting a path that the same plan reads
destroys it. So every run writes its tables into a fresh version folder and becomes visible only
when one row naming that folder is appended to the store's commit log. Readers always open the
latest committed version; a run that stops half way leaves an unreferenced folder behind and the
previous version readable. One writer per store is assumed.

A large table can be kept in parts, such as months. Each part is a folder of its own, and a version lists
the folders it consists of. A run then writes only the parts it changes and lists the others as they are.

A commit that publishes a micro-batch also names the stream it came from, since every stream numbers
its batches from 0.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("kind", T.StringType(), True),
        T.StructField("run_ts", T.TimestampNTZType(), True),
        T.StructField("mark", T.TimestampNTZType(), True),
        T.StructField("epoch", T.LongType(), True),
        T.StructField("stream", T.StringType(), True),
    ]
)

PARTS = "part string, path string, last_id long"
PART = "part"

# Names, addresses and descriptions take about a third less room than with Spark's default.
COMPRESSION = "zstd"


@dataclass
class Parts:
    """The folders of a table kept in parts, and the largest id that it ever gave to a row."""

    folders: dict[str, str] = field(default_factory=dict)
    last_id: int = 0


class TableStore:
    """A set of tables published together under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.commits_path = f"{self.root}/_commits"

    def commits(self) -> DataFrame:
        """The commit log, oldest first; empty if nothing was published yet."""
        try:
            return self.spark.read.schema(COMMITS).parquet(self.commits_path)
        except AnalysisException as error:
            # Any other error must not pass for an empty store, or ids would start anew.
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMITS)

    def latest(self) -> Row | None:
        rows = self.commits().orderBy(F.col("seq").desc()).limit(1).collect()
        return rows[0] if rows else None

    def new_version(self) -> str:
        return f"{self.root}/versions/{uuid.uuid4().hex}"

    def write(self, version: str, name: str, df: DataFrame) -> DataFrame:
        """Write one table of an unpublished version and return it as read back from storage."""
        path = f"{version}/{name}"
        df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_parts(self, version: str, name: str, df: DataFrame, part: Column, values: list[str]) -> dict[str, str]:
        """Write rows into a folder for each of the ``values`` that ``part`` takes; returns the folders.

        Rows are dealt so that a part has few files, and a large part several tasks.
        """
        path = f"{version}/{name}"
        rows = df.withColumn(PART, part).hint("rebalance", PART)
        rows.write.mode("errorifexists").option("compression", COMPRESSION).partitionBy(PART).parquet(path)
        return {value: f"{path}/{PART}={value}" for value in values}

    def list_parts(self, version: str, name: str, parts: Parts) -> None:
        """Record the folders that make up a table of an unpublished version."""
        rows = [(value, path, parts.last_id) for value, path in sorted(parts.folders.items())]
        self.spark.createDataFrame(rows, PARTS).coalesce(1).write.mode("errorifexists").parquet(f"{version}/{name}_parts")

    def parts(self, version: str, name: str) -> Parts:
        """The parts of a published table: one short row for each reaches the driver."""
        rows = self.spark.read.schema(PARTS).parquet(f"{version}/{name}_parts").collect()
        return Parts({row.part: row.path for row in rows}, max((row.last_id for row in rows), default=0))

    def read_folders(self, folders: list[str], schema: T.StructType) -> DataFrame:
        """The rows of several folders; none if there are no folders."""
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def commit(
        self,
        version: str,
        kind: str = "load",
        run_ts: dt.datetime | None = None,
        mark: dt.datetime | None = None,
        epoch: int | None = None,
        stream: str | None = None,
    ) -> int:
        """Publish ``version``; returns its sequence number (1 for the first commit)."""
        last = self.latest()
        seq = 1 if last is None else last.seq + 1
        row = [(seq, version, kind, run_ts, mark, epoch, stream)]
        self.spark.createDataFrame(row, COMMITS).coalesce(1).write.mode("append").parquet(
            self.commits_path
        )
        return seq

    def fork(self, root: str, upto: int | None = None) -> "TableStore":
        """A new store at ``root`` whose history starts as a copy of this one's commit log.

        Versions are immutable, so the fork shares their folders; only the small log is copied,
        up to and including commit ``upto`` when given.
        """
        other = TableStore(self.spark, root)
        log = self.commits()
        if upto is not None:
            log = log.where(F.col("seq") <= upto)
        log.coalesce(1).write.mode("errorifexists").parquet(other.commits_path)
        return other

    def has_epoch(self, stream: str, epoch: int) -> bool:
        """Whether this micro-batch of ``stream`` was already published (replays are skipped)."""
        return not self.commits().where((F.col("stream") == stream) & (F.col("epoch") == epoch)).isEmpty()

    def read(self, name: str, schema: T.StructType, version: str | None = None) -> DataFrame:
        """A table of ``version`` (default: the latest commit); empty if nothing is published."""
        if version is None:
            last = self.latest()
            if last is None:
                return self.spark.createDataFrame([], schema)
            version = last.version
        return self.spark.read.schema(schema).parquet(f"{version}/{name}")
