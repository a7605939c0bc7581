"""Column-oriented JSON documents of survey responses: ``{column: {row number: value}}``.

The survey service exchanges tables in this layout. A whole table in one
document would have to be built by one task, so the writer splits the rows
into chunks of consecutive row numbers and writes one document per line; the
reader turns every document back into rows. Row numbers follow table order
from 0 and are global across documents. NULL is written as JSON null and
timestamps as ISO-8601 text in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lacuna.functions.positions import with_positions

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "false"}


def to_column_documents(df: DataFrame, rows_per_document: int = 10000) -> DataFrame:
    """One row per document: ``doc`` (chunk number) and ``json`` (the document text)."""
    numbered = with_positions(df, "_row", start=0)
    key = F.col("_row").cast("string")
    maps = [
        F.map_from_entries(F.collect_list(F.struct(key.alias("k"), F.col(c).alias("v")))).alias(c)
        for c in df.columns
    ]
    docs = numbered.groupBy(F.floor(F.col("_row") / rows_per_document).alias("doc")).agg(*maps)
    return docs.select("doc", F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("json"))


def write_column_json(df: DataFrame, path: str, rows_per_document: int = 10000) -> None:
    """Write ``df`` as column-oriented JSON documents, one per line."""
    to_column_documents(df, rows_per_document).orderBy("doc").select("json").write.mode("errorifexists").text(path)


def read_column_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read column-oriented documents back into rows with ``schema``, plus ``row`` (the row number)."""
    doc_schema = T.StructType(
        [T.StructField(f.name, T.MapType(T.StringType(), f.dataType)) for f in schema.fields]
    )
    docs = spark.read.text(path).select(F.from_json("value", doc_schema, JSON_OPTIONS).alias("d")).select("d.*")
    first = schema.fields[0].name
    keyed = docs.select("*", F.explode(F.map_keys(F.col(first))).alias("_k"))
    return keyed.select(
        F.col("_k").cast("long").alias("row"),
        *[F.try_element_at(F.col(f.name), F.col("_k")).alias(f.name) for f in schema.fields],
    )
