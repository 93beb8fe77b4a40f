"""Tables that are replaced as a whole while others read them.

Each version has a folder of its own, and a small table of published versions says which one is
live.  A version is published once it is complete, so readers see the old table or the new one,
also after a failed write.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def publish(table: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``table``, partitioned by ``key``, as the live version under ``path``."""
    spark, name = table.sparkSession, uuid.uuid4().hex
    table.write.partitionBy(key).parquet(f"{path}/{name}")
    row = spark.range(1).select(F.lit(name).alias("version"), F.current_timestamp().alias("published"), F.lit(table.schema.json()).alias("schema"))
    row.coalesce(1).write.mode("append").parquet(f"{path}/published")
    return live(spark, path)


def stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None before its first write."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def live(spark: SparkSession, path: str) -> DataFrame | None:
    """The live version of the table, or None before the first one."""
    published = stored(spark, f"{path}/published")
    if published is None:
        return None
    last = published.orderBy(F.desc("published")).first()
    schema = StructType.fromJson(json.loads(last["schema"]))
    return spark.read.schema(schema).parquet(f"{path}/{last['version']}").select(schema.names)
