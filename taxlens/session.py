"""Session helpers: settings the jobs expect, and the shared working folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock times are compared in UTC, and AQE
# re-plans joins (size-checked broadcast, skew splitting) and coalesces
# shuffle partitions at run time.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "taxlens", extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job settings and the UI switched off."""
    b = (SparkSession.builder.master(master).appName(app_name)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for k, v in {**JOB_SETTINGS, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate and published tables below it, and RDD
    checkpoints go there too. The setting must be present: a machine-local
    folder would not survive the loss of an executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/taxlens/{job}/{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, steps: Sequence[Callable[[], object]], parallelism: int = 4) -> list:
    """Run independent driver-side steps (each launching its own Spark jobs) side by side.

    Used where a job fits several independent models over data already
    written: each fit is a chain of small Spark jobs, and submitting them
    together keeps the cluster busy. Returns the steps' results in order;
    an exception in any step is raised here.
    """
    if not steps:
        return []
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(steps)))) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [f.result() for f in futures]
