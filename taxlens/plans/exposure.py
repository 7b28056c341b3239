"""How close taxpayers stand to confirmed fraud through the invoices they trade."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.operators.cleaning import with_tin
from taxlens.session import run_dir
from taxlens.sources.tables import Tables

DAMPING = 0.85
# The solution is good enough once all exposures together, which add up to 1, change by less than this in one step.
TOLERANCE = 1e-10
STEPS_BETWEEN_CHECKS = 5


def trading_links(invoices: DataFrame, before: dt.date) -> DataFrame:
    """(tin, partner, n): invoices between two taxpayers issued before a day, each pair in both directions.

    Cancelled invoices, credit notes and invoices to oneself link nobody.
    """
    used = invoices.where((F.col("issued_at") < F.lit(before)) & (F.col("status") != "cancelled") & (F.col("doc_type") != "credit_note"))
    pairs = (with_tin(with_tin(used, "buyer_tin", "a"), "supplier_tin", "b").where("a != b")
             .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("n")))
    return pairs.select(F.explode(F.array(F.struct(F.col("a").alias("tin"), F.col("b").alias("partner"), "n"),
                                          F.struct(F.col("b").alias("tin"), F.col("a").alias("partner"), "n"))).alias("link")).select("link.*")


def deal_by_partner(links: DataFrame) -> str:
    """Write `links` once as a table in buckets by partner, where joins on the partner leave them in place, and return its name."""
    spark = links.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"trading_links_{uuid.uuid4().hex}"
    (links.repartition(n, "partner").write.bucketBy(n, "partner").format("parquet")
     .option("path", run_dir(spark, "trading_links")).saveAsTable(name))
    return name


def handed_on(links: DataFrame, state: DataFrame) -> DataFrame:
    """(tin, received): what each taxpayer receives from its partners in one step."""
    given = state.where("now != 0").select(F.col("tin").alias("partner"), (F.col("now") / F.col("n_invoices")).alias("share"))
    # A hash table of the few shares spares sorting the many links.
    return links.join(given.hint("shuffle_hash"), "partner").groupBy("tin").agg(F.sum(F.col("share") * F.col("n")).alias("received"))


def spread_from_seeds(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank over `links` (tin, partner, n), started again and again at the `seeds` (tin).

    Returns tin, is_seed, n_partners, n_invoices and exposure for each linked
    taxpayer. A taxpayer hands on its exposure in proportion to the invoices
    it shares with each partner. As links run both ways, Chebyshev's weighting
    of the last two steps is safe and needs a third of the steps that plain
    repetition takes. Each step joins one number a taxpayer with the links and
    is written below the shared folder and read back, so the plan stays short
    and a lost executor repeats one step. The links themselves are shuffled
    once, not in each step.
    """
    spark, steps = links.sparkSession, run_dir(links.sparkSession, "exposure_steps")
    table = deal_by_partner(links)
    links = spark.table(table)
    nodes = (links.groupBy("tin").agg(F.count("*").alias("n_partners"), F.sum("n").alias("n_invoices"))
             .join(seeds.select("tin", F.lit(True).alias("seed")).distinct(), "tin", "left")
             .withColumn("is_seed", F.coalesce("seed", F.lit(False))).drop("seed").checkpoint())
    n_seeds = nodes.where("is_seed").count()
    start = F.when(F.col("is_seed"), (1 - DAMPING) / max(n_seeds, 1)).otherwise(0.0)
    state = nodes.withColumns({"now": F.lit(0.0), "before": F.lit(0.0)})
    weight, step, change = 1.0, 0, float(n_seeds > 0)
    while change > TOLERANCE:
        following = start + DAMPING * F.coalesce("received", F.lit(0.0))
        result = (state.join(handed_on(links, state), "tin", "left")
                  .select(*nodes.columns, (weight * (following - F.col("before")) + F.col("before")).alias("next"), "now")
                  .withColumnsRenamed({"now": "before", "next": "now"}))
        step += 1
        result.write.parquet(f"{steps}/{step}")
        state = spark.read.schema(result.schema).parquet(f"{steps}/{step}")
        weight = 1 / (1 - DAMPING ** 2 * weight / (2 if step == 1 else 4))
        if step % STEPS_BETWEEN_CHECKS == 0:
            change = state.agg(F.sum(F.abs(F.col("now") - F.col("before")))).first()[0]
    spark.sql(f"DROP TABLE {table}")
    return state.select("tin", "is_seed", "n_partners", "n_invoices", F.col("now").alias("exposure"))


def fraud_exposure(spark: SparkSession, data_dir: str, before: str = "2025-01-01") -> DataFrame:
    """Exposure of every trading taxpayer to the frauds confirmed before a day, from invoices issued before it."""
    t, day = Tables(spark, data_dir), dt.date.fromisoformat(before)
    frauds = with_tin(t.audit_outcomes.where((F.col("is_fraud") == 1) & (F.col("closed_on") < F.lit(day))))
    links = trading_links(t.purchase_invoices, day)
    return spread_from_seeds(links, frauds.select("tin")).select("tin", "is_seed", "n_partners", "n_invoices", "exposure")
