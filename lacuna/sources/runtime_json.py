"""The runtime summary document: ``{"value": [{"scheme_e": ..., "avg_time_parsed": ...}, ...]}``.

The service reads this one JSON document at start-up to estimate request
times. It is published whole: the document is written into a fresh staging
folder and then renamed over the previous one with the Hadoop file-context
rename (atomic with overwrite on HDFS and local file systems), so a reader
sees either the old or the new document, never a partial one. Entries are
sorted by scheme name and carry no run-specific content, so publishing the
same rows twice yields the same bytes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField(
            "value",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("scheme_e", T.StringType()),
                        T.StructField("avg_time_parsed", T.DoubleType()),
                    ]
                )
            ),
        )
    ]
)


def summary_document(rows: DataFrame) -> DataFrame:
    """One row holding the sorted ``value`` array of (scheme_e, avg_time_parsed)."""
    entries = F.struct(F.col("scheme_e"), F.col("avg_time_parsed").cast("double").alias("avg_time_parsed"))
    return rows.agg(F.coalesce(F.sort_array(F.collect_list(entries)), F.array().cast(SUMMARY_SCHEMA["value"].dataType)).alias("value"))


def _hadoop(spark: SparkSession):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jvm, conf


def publish_summary(rows: DataFrame, path: str) -> str:
    """Write the summary rows as one JSON document at ``path``, replacing any previous one atomically."""
    spark = rows.sparkSession
    staging = f"{path}.staging-{uuid.uuid4().hex[:12]}"
    (
        summary_document(rows)
        .coalesce(1)
        .write.mode("errorifexists")
        .option("ignoreNullFields", "false")
        .json(staging)
    )
    jvm, conf = _hadoop(spark)
    Path = jvm.org.apache.hadoop.fs.Path
    stage_path = Path(staging)
    fs = stage_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(stage_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one document in {staging}, found {len(parts)}")
    target = Path(path)
    ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    overwrite[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    ctx.rename(parts[0], target, overwrite)
    fs.delete(stage_path, True)
    return path


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The document's ``value`` entries as rows (scheme_e, avg_time_parsed)."""
    doc = spark.read.schema(SUMMARY_SCHEMA).option("multiLine", "true").json(path)
    return doc.select(F.inline("value"))
