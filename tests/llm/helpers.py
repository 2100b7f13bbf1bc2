"""Helpers for building DataFrames and collecting results in the corpus operator tests."""

import hashlib
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id bigint, text string"


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_docs_df(spark: SparkSession, texts) -> DataFrame:
    return table(spark, DOCS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns(dict.fromkeys(names, F.lit("clash")))


def collect_records(df: DataFrame, *order_by: str) -> list[dict]:
    result = df.toArrow()
    return (
        result.sort_by([(name, "ascending") for name in order_by])
        if order_by
        else result
    ).to_pylist()


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_plan_nodes(df: DataFrame, pattern: str) -> list[str]:
    return re.findall(pattern, df._jdf.queryExecution().executedPlan().toString())
