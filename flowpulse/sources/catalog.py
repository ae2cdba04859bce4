"""Listing the tables of a live Spark catalog in the shape of the ``catalog_listing`` export.

``SHOW TABLES IN <db>`` is run once per configured database and the results
are unioned as DataFrames; nothing is collected. Temporary views, which the
command also lists, keep ``is_temporary`` true so the availability jobs skip
them. A missing database raises, as a failed listing should.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowpulse.functions.columns import ts_lit

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def spark_catalog_listing(spark: SparkSession, databases, checked_at) -> DataFrame:
    frames = []
    for db in databases:
        if not _NAME.match(db):
            raise ValueError(f"not a plain database name: {db!r}")
        frames.append(spark.sql(f"SHOW TABLES IN {db}").select(
            F.lit(db).alias("database_name"), F.col("tableName").alias("table_name"),
            ts_lit(checked_at).alias("checked_at"), F.col("isTemporary").alias("is_temporary")))
    if not frames:
        raise ValueError("no databases to list")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
