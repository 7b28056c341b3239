"""Registry jobs: the versioned history table and each taxpayer's current attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxlens.functions import normalize_tin
from taxlens.operators import registry as reg
from taxlens.plans.sqlparts import cap_sql, tin_sql
from taxlens.session import run_dir
from taxlens.sources.snapshots import partition_values, read_partitions, write_next
from taxlens.sources.tables import Tables

HISTORY_SCHEMA = T.StructType([
    T.StructField("tin", T.StringType()), T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()), T.StructField("is_current", T.BooleanType()),
    *[T.StructField(c, T.StringType()) for c in reg.ATTRIBUTES],
    T.StructField("recorded_at", T.TimestampNTZType()),
])
# The history is kept in this many groups of taxpayers; a merge writes the groups its rows belong to.
BUCKETS = 64
STORE_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("tin"), F.lit(BUCKETS)).cast("int"))


def merge_into_history(spark: SparkSession, history_root: str, new_rows: DataFrame) -> DataFrame:
    """Merge raw registry rows into the history kept under ``history_root`` and return the new history."""
    named = new_rows.select(normalize_tin("tin").alias("tin")).where("tin IS NOT NULL")
    old = read_partitions(spark, history_root, STORE_SCHEMA, "bucket", partition_values(_with_bucket(named), "bucket"))
    merged = _with_bucket(reg.merge_history(old.drop("bucket"), new_rows))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_next(merged.repartitionByRange(n, "bucket", "tin"), history_root, ["bucket"], ["bucket", "tin", "valid_from"])
    return read_partitions(spark, history_root, STORE_SCHEMA, "bucket").drop("bucket")


def registry_history(spark: SparkSession, data_dir: str, history_root: str | None = None) -> DataFrame:
    """Versioned registry history with validity intervals, merged from the raw registry rows."""
    root = history_root or run_dir(spark, "registry_history")
    return merge_into_history(spark, root, Tables(spark, data_dir).taxpayer_registry)


_VERSIONS_SQL = f"""
WITH r AS (SELECT DISTINCT * REPLACE ({tin_sql('tin')} AS tin, {cap_sql('sector')} AS sector)
           FROM taxpayer_registry WHERE {tin_sql('tin')} IS NOT NULL),
v AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY tin, valid_from ORDER BY recorded_at DESC) AS rn
                                   FROM r) WHERE rn = 1),
h AS (SELECT v.*, CAST(lead(valid_from) OVER (PARTITION BY tin ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
             lead(valid_from) OVER (PARTITION BY tin ORDER BY valid_from) IS NULL AS is_current FROM v)
"""

REGISTRY_HISTORY_SQL = _VERSIONS_SQL + """
SELECT tin, valid_from, valid_to, is_current, legal_name, sector, level1, activity_code, region_code, city_code,
       status, recorded_at FROM h
"""


def merge_taxpayer_registry(spark: SparkSession, data_dir: str, history_root: str | None = None) -> DataFrame:
    """Merge the registry rows into the history table and derive each taxpayer's current attributes."""
    history = registry_history(spark, data_dir, history_root)
    return reg.current_from_history(history)


MERGE_TAXPAYER_REGISTRY_SQL = _VERSIONS_SQL + """
SELECT tin, valid_from, legal_name, sector, level1, activity_code, region_code, city_code, status,
       CAST(count(*) OVER (PARTITION BY tin) AS INTEGER) AS n_versions,
       min(valid_from) OVER (PARTITION BY tin) AS first_seen
FROM h QUALIFY is_current
"""
