"""Read and write JSON Lines records, preserving null fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.operators.shapes import conform_to_schema


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row as JSON in a `record` column. Whole-second times omit the fraction."""
    ts_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    iso_cols = {
        c: F.replace(F.col(c).cast("string"), F.lit(" "), F.lit("T")) for c in ts_cols
    }
    record = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return df.withColumns(iso_cols).select(record.alias("record"))


def write_records(df: DataFrame, schema: StructType, folder: str) -> None:
    """Overwrite a JSON Lines folder. If any row violates `schema`, the old export stays intact."""
    conformed_df = conform_to_schema(df, schema)
    required_cols = [field.name for field in schema if not field.nullable]
    conformed_df.select(*required_cols).write.format("noop").mode("overwrite").save()
    to_json_records(conformed_df).write.mode("overwrite").text(folder)


def read_records(spark: SparkSession, schema: StructType, folder: str) -> DataFrame:
    """Read a JSON Lines folder with the given schema, failing on malformed records."""
    return spark.read.schema(schema).json(folder, mode="FAILFAST")
