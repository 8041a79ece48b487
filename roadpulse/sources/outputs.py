"""Snapshots and exports that survive reruns and stopped runs.

Every write goes to a fresh run folder ``<root>/<name>/run=<run_id>``; only when
the write has finished is a commit record appended to ``<root>/_commits``.
Readers resolve a name to its most recently committed run, so a stopped run
never exposes partial output, a rerun replaces what readers see, and no earlier
output is deleted by this code.  All paths live on the shared storage the
session names, never on a machine-local folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

_COMMIT_SCHEMA = StructType(
    [
        StructField("name", StringType(), False),
        StructField("run_id", StringType(), False),
        StructField("path", StringType(), False),
        StructField("fmt", StringType(), False),
        StructField("n_rows", LongType(), True),
        StructField("committed_at", TimestampType(), False),
    ]
)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and outputs: ``spark.checkpoint.dir``.

    The setting belongs to the cluster; this function only reads it (or the
    checkpoint folder already set on the context).
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for the session"
        )
    return value.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` use the folder named by ``spark.checkpoint.dir``."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def default_output_root(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/roadpulse-outputs"


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


class OutputStore:
    """Named, versioned outputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = (root or default_output_root(spark)).rstrip("/")
        self.run_id = run_id or new_run_id()
        # What this object has committed, by name.
        self.paths: dict[str, str] = {}

    def _run_path(self, name: str) -> str:
        return f"{self.root}/{name}/run={self.run_id}"

    def _commit(self, name: str, path: str, fmt: str, n_rows: int | None) -> None:
        record = [(name, self.run_id, path, fmt, n_rows, _dt.datetime.now(_dt.timezone.utc))]
        (
            self.spark.createDataFrame(record, _COMMIT_SCHEMA)
            .coalesce(1)
            .write.mode("append")
            .json(f"{self.root}/_commits")
        )
        self.paths[name] = path

    def save(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        count: bool = True,
    ) -> str:
        """Write ``df`` as Parquet snapshot ``name`` and commit it; returns the path.

        The row count is observed while writing, so no second pass is needed.
        """
        path = self._run_path(name)
        observation = Observation(f"rows_{name}")
        observed = df.observe(observation, F.count(F.lit(1)).alias("n")) if count else df
        writer = observed.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        n_rows = observation.get["n"] if count else None
        self._commit(name, path, "parquet", n_rows)
        return path

    def save_split(
        self,
        name: str,
        df: DataFrame,
        split_col: str,
        parts: dict[str, str],
        partition_by: list[str] | None = None,
    ) -> dict[str, str]:
        """Write ``df`` once, partitioned by ``split_col``, and commit each part under its own name.

        ``parts`` maps a value of ``split_col`` to the output name of that part.
        One job writes every part, so the input plan runs once; each part's row
        count is observed during that write.
        """
        path = self._run_path(name)
        observation = Observation(f"rows_{name}")
        counts = [F.count(F.when(F.col(split_col) == v, 1)).alias(f"n_{i}") for i, v in enumerate(parts)]
        writer = df.observe(observation, *counts).write.mode("errorifexists")
        writer.partitionBy(split_col, *(partition_by or [])).parquet(path)
        seen = observation.get
        out = {}
        for i, (value, part_name) in enumerate(parts.items()):
            part_path = f"{path}/{split_col}={value}"
            self._commit(part_name, part_path, "parquet", seen[f"n_{i}"])
            out[part_name] = part_path
        return out

    def export_csv(self, name: str, df: DataFrame, order_by: list | None = None) -> str:
        """Write a headed UTF-8 CSV table for spreadsheet users and commit it.

        Sorted tables are written as ranges in parallel: a small table gives one
        file, a large one several, in order of their names and each with a header.
        """
        path = self._run_path(name)
        observation = Observation(f"rows_{name}")
        out = df.orderBy(*order_by) if order_by else df
        (
            out.observe(observation, F.count(F.lit(1)).alias("n"))
            .write.mode("errorifexists")
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("emptyValue", "")
            .csv(path)
        )
        self._commit(name, path, "csv", observation.get["n"])
        return path

    def commits(self) -> DataFrame:
        return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits")

    def current_path(self, name: str) -> str:
        """Path of ``name`` as this run committed it, else of its latest committed run."""
        if name in self.paths:
            return self.paths[name]
        rows = (
            self.commits()
            .where(F.col("name") == name)
            .orderBy(
                (F.col("run_id") == self.run_id).desc(),
                F.col("committed_at").desc(),
                F.col("run_id").desc(),
            )
            .select("path")
            .limit(1)
            .collect()
        )
        if not rows:
            raise FileNotFoundError(f"no committed output named {name!r} under {self.root}")
        return rows[0]["path"]

    def load(self, name: str) -> DataFrame:
        """Read the latest committed snapshot ``name``."""
        return self.spark.read.parquet(self.current_path(name))

    def written(self) -> DataFrame:
        """Outputs committed by this run: name, path, format and row count."""
        return self.commits().where(F.col("run_id") == self.run_id)
