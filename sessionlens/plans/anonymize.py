"""A copy of the warehouse tables that can be shared.

Names, ids and paths become keyed pseudonyms, the same in every table, so the
copy still joins. Free text is left out.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import TABLE_NAMES, Tables

FREE_TEXT = ["content_text", "text", "summary", "prompt_summary", "input_summary"]
IDENTIFYING = ["root", "session_id", "uuid", "parent_uuid", "message_uuid", "tool_use_id", "agent_id", "file_path",
               "project_path", "project_name", "cwd"]


def key_table(spark: SparkSession, secret: bytes) -> DataFrame:
    """One row with the column ``secret_key``. Plans are shown and logged, so the key is read as data, never written into one."""
    if not 16 <= len(secret) <= 64:
        raise ValueError("the secret must have 16 to 64 bytes")
    pads = [bytearray(b ^ pad for b in secret.ljust(64, b"\0")) for pad in (0x36, 0x5C)]
    return spark.createDataFrame([(pads,)], "secret_key struct<inner: binary, outer: binary>")


def pseudonym(value: Column, key: Column) -> Column:
    """HMAC-SHA256 of a text as hexadecimal digits; null and '' stay."""
    digest = F.sha2(F.concat(key["outer"], F.unhex(F.sha2(F.concat(key["inner"], value.cast("binary")), 256))), 256)
    return F.when(value == "", value).otherwise(digest)


def anonymized(table: DataFrame, secret: bytes) -> DataFrame:
    """``table`` with pseudonyms for identifying columns and null for free text."""
    keyed = table.crossJoin(F.broadcast(key_table(table.sparkSession, secret)))
    return keyed.withColumns(
        {c: F.lit(None).cast("string") for c in FREE_TEXT if c in table.columns}
        | {c: pseudonym(F.col(c), F.col("secret_key")) for c in IDENTIFYING if c in table.columns}).drop("secret_key")


def _texts(table: DataFrame) -> list[str]:
    return [f.name for f in table.schema.fields if f.dataType.typeName() == "string"]


def column_profile(table: DataFrame) -> DataFrame:
    """Rows, non-null values and exact distinct values of each text column. Values are counted
    before columns, so no task holds all values of a column."""
    pair = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in _texts(table)]))
    values = table.select(pair.alias("p")).groupBy("p.column_name", "p.value").agg(F.count("*").alias("n"))
    return values.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNotNull(), F.col("n"))).alias("filled"),
        F.count("value").alias("distinct_values"))


def export_anonymized(tables: Tables, path: str, secret: bytes) -> DataFrame:
    """Write an anonymized copy of all tables as Parquet to ``path``/<table> and profile its text columns.

    The same secret gives the same pseudonyms again, and without it nobody can
    compute one. Existing folders are refused.
    """
    result = None
    for name in TABLE_NAMES:
        target = os.path.join(path, name)
        anonymized(tables.table(name), secret).write.mode("errorifexists").parquet(target)
        spark = tables.table(name).sparkSession
        written = spark.read.parquet(target)
        columns = spark.createDataFrame([(name, c) for c in _texts(written)], "table_name string, column_name string")
        profile = columns.join(column_profile(written), "column_name", "left").select(
            "table_name", "column_name", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "filled", "distinct_values")])
        result = profile if result is None else result.unionByName(profile)
    return result
