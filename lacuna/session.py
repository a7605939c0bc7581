"""Session helpers: shared work folders and lineage cuts.

Jobs that loop (clustering, boosting, iterative imputation) cut their lineage
with reliable checkpoints, and jobs that publish results write them below a
shared folder. Both live under the folder named by ``spark.checkpoint.dir``,
which a cluster points at shared storage. The library never invents a
machine-local folder: when the setting is missing it raises, and callers such
as tests set it before creating the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; also registers it with the context."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage (for example "
            "--conf spark.checkpoint.dir=hdfs:///tmp/lacuna) before running lacuna jobs"
        )
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/lacuna-{name}-{uuid.uuid4().hex[:12]}"


def task_count(spark: SparkSession) -> int:
    """Tasks that keep all cores busy: as many as a shuffle has, or one for each core."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def spread_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Deal rows over as many tasks as a shuffle has, for heavy work on few bytes that adaptive execution would put into one task."""
    return df.repartition(task_count(df.sparkSession), *columns)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint so that lost executors can recompute from it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back; the shuffle files behind it are removed once it is written."""
    spark = df.sparkSession
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(setting, before)
    return spark.read.parquet(path)
