"""Tables kept as numbered snapshots in a folder, for jobs that merge into their own output.

A merge reads the latest complete snapshot and writes the next one, so a
job never overwrites the files it is reading, a failed write leaves the
previous snapshot intact (Spark writes ``_SUCCESS`` last), and a rerun
can always start from the last good state.

A partitioned table may write only the partitions that a merge changes. Its
current state is then the newest copy of each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_PREFIX = "v="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete snapshots under ``root`` (those with ``_SUCCESS``), ascending."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """The latest complete snapshot, or ``None`` when there is none yet."""
    versions = snapshot_versions(spark, root)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{root}/{_PREFIX}{versions[-1]}")


def partition_values(df: DataFrame, column: str) -> list[str]:
    """Names of the partitions that ``df`` touches; ``column`` must have few values, such as months or buckets."""
    return [r[0] for r in df.select(F.coalesce(F.col(column).cast("string"), F.lit(_NULL_PARTITION))).distinct().collect()]


def read_partitions(spark: SparkSession, root: str, schema, column: str, only: list[str] | None = None) -> DataFrame:
    """The newest complete copy of each partition by ``column``, or of those named in ``only``."""
    fs, _, jvm = _fs(spark, root)
    newest = {}
    for version in snapshot_versions(spark, root):
        for st in fs.listStatus(jvm.org.apache.hadoop.fs.Path(f"{root}/{_PREFIX}{version}")):
            name, _, value = st.getPath().getName().partition("=")
            if name == column and (only is None or value in only):
                newest[value] = f"{root}/{_PREFIX}{version}/{column}={value}"
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*newest.values()).select(*schema.fieldNames())


def write_next(df: DataFrame, root: str, partition_by: list[str] | None = None,
               sort_by: list[str] | None = None) -> str:
    """Write ``df`` as the next snapshot and return its path."""
    spark = df.sparkSession
    versions = snapshot_versions(spark, root)
    path = f"{root}/{_PREFIX}{(versions[-1] + 1) if versions else 0}"
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path
