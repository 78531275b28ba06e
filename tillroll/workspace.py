"""Working folders in the storage that the cluster shares through ``spark.checkpoint.dir``.

Results are read from these folders lazily, so they outlive the call that made them; expire old ones with the
storage's own retention rules.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.files import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


class Workspace:
    """A working directory and matching catalog table names, unique to one run."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._token = uuid.uuid4().hex[:16]
        self.root = f"{get_shared_folder(spark)}/tillroll/{purpose}-{self._token}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table_name(self, name: str) -> str:
        return f"{name}_{self._token}"

    def discard(self) -> None:
        """Delete this workspace's directory. Call only when nothing will read from it again."""
        file_system, root_path = resolve_hadoop_path(self._spark, self.root)
        file_system.delete(root_path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read the result back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer real size statistics.
    """
    spark = rows.sparkSession
    path = Workspace(spark, purpose).root
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
