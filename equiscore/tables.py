"""Table names, the observation schema and readers for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The harmonized long panel: one row per observation as loaded, never unique on any key.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("country_iso3", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("indicator_id", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("disagg_type", T.StringType()),
        T.StructField("disagg_value", T.StringType()),
        T.StructField("is_imputed", T.BooleanType()),
        T.StructField("obs_status", T.StringType()),
    ]
)
OBSERVATION_COLUMNS = [f.name for f in OBSERVATION_SCHEMA.fields]

# Key of an index row: the code, the name as the publisher spelled it, and the year.
INDEX_KEY = ["country_iso3", "country_name", "year"]

# The buckets of the composite index, in the order the published tables list them.
BUCKETS = ["Participation", "Learning", "EarlyChildhood", "Equity", "Infrastructure", "Teachers"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of single-table Parquet datasets."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table of ``root``; columns are pruned by the queries that use it."""
    return spark.read.parquet(table_path(root, name))
