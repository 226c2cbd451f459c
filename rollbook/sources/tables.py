"""Read platform tables with their declared schemas."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.settings import CONF_PREFIX
from rollbook.sources.schemas import SCHEMAS


def get_table_config(spark: SparkSession, role: str, name: str) -> dict | None:
    """Return the parsed JSON config in ``spark.rollbook.<role>.<name>``, or None if it is unset."""
    return json.loads(spark.conf.get(f"{CONF_PREFIX}{role}.{name}", "null"))


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, or the table's configured source, without applying the declared schema.

    ``spark.rollbook.source.<name>`` may hold a JSON object with the ``format`` and options of any Spark data
    source, such as a JDBC or wide-column connector.
    """
    source = get_table_config(spark, "source", name)
    return (
        spark.read.load(**source)
        if source
        else spark.read.parquet(f"{data_dir}/{name}.parquet")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table like :func:`read_source` and conform it to its declared schema."""
    if get_table_config(spark, "source", name) is None:
        return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    df = read_source(spark, data_dir, name)
    schema = StructType.fromDDL(SCHEMAS[name])
    # Some sources return numbers and booleans as strings, such as 'TRUE'.
    string_cols = [
        column
        for column, dtype in df.dtypes
        if dtype == "string" and column in schema.names
    ]
    return df.withColumns(
        {column: df[column].try_cast(schema[column].dataType) for column in string_cols}
    ).to(schema)
