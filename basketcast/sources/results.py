"""Results at a known place: each run writes a new version, and the last step makes it the current one."""

from __future__ import annotations

import uuid
from types import TracebackType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.sources.writers import read_table, write_table


class ResultStore:
    """The result tables of one job under ``root``.

    Every finished version has a row in the table ``root/finished``, and the one with the highest number is current. Rows are
    only ever added, in one commit, so readers see the old version or the new one, whole, and a run that fails changes
    nothing. Files of earlier versions stay until someone clears them, so that readers of an old version can finish.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def current_version(self) -> tuple[int, str] | None:
        """Number and name of the current version, or None before the first."""
        try:
            finished = self.spark.read.schema("number long, version string").parquet(f"{self.root}/finished")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        last = finished.agg(F.max(F.struct("number", "version")).alias("last")).first()["last"]
        return tuple(last) if last else None

    def path(self, name: str) -> str:
        """Where the current version of a table (or of any other result, such as a model) is."""
        current = self.current_version()
        if current is None:
            raise FileNotFoundError(f"no finished results under {self.root}")
        return f"{self.root}/{current[1]}/{name}"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name))

    def new_version(self) -> NewVersion:
        return NewVersion(self)


class NewVersion:
    """``with store.new_version() as run:`` writes tables by ``run.write``; leaving the block without an error makes them current."""

    def __init__(self, store: ResultStore):
        self.store, self.name = store, f"version-{uuid.uuid4().hex[:12]}"

    def path(self, name: str) -> str:
        return f"{self.store.root}/{self.name}/{name}"

    def write(self, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        return write_table(df, self.path(name), fmt)

    def __enter__(self) -> NewVersion:
        return self

    def __exit__(self, kind: type[BaseException] | None, error: BaseException | None, trace: TracebackType | None) -> None:
        if kind is None:
            number = (self.store.current_version() or (0, ""))[0] + 1
            row = self.store.spark.createDataFrame([(number, self.name)], "number long, version string")
            row.coalesce(1).write.mode("append").parquet(f"{self.store.root}/finished")
