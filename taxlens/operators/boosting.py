"""Boosted trees over binned inputs, for many training sets at once.

Each tree has one level: it splits by all bins of one input. A round is one
aggregation over all training sets together, so a model for every quarter costs
hardly more than a single one, and no task ever holds a training set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEARNING_RATE = 0.3
# Added to the weight of each bin, so that a bin with few cases moves little.
CAUTION = 5.0


def boosted_margins(cases: DataFrame, rounds: int) -> DataFrame:
    """`cases` with `margins`: the log-odds of label 1 before the first round and after each of `rounds`.

    `cases` has model (which training set a row belongs to), label (0, 1, or
    NULL for rows that are only scored) and bins, an array of strings with one
    place for each input. A bin that training has not seen changes nothing.
    Margins are NULL in models whose labels are not of both kinds.
    """
    share = cases.groupBy("model").agg(F.avg("label").alias("share"))
    begin = F.when((F.col("share") > 0) & (F.col("share") < 1), F.log(F.col("share") / (1 - F.col("share"))))
    scored = cases.join(share, "model", "left").withColumn("margins", F.array(begin)).drop("share").checkpoint()
    probability = 1 / (1 + F.exp(-F.element_at("margins", -1)))
    for _ in range(rounds):
        bins = (scored.where("label IS NOT NULL AND margins[0] IS NOT NULL")
                .select("model", F.col("label") - probability, probability * (1 - probability), F.posexplode("bins")).toDF("model", "missing", "weight", "input", "bin")
                .groupBy("model", "input", "bin").agg(F.sum("missing").alias("missing"), (F.sum("weight") + CAUTION).alias("weight")))
        # One row for each bin of the binned inputs from here on, whatever the number of cases.
        trees = bins.groupBy("model", "input").agg(
            F.round(F.sum(F.col("missing") ** 2 / F.col("weight")), 9).alias("gain"),
            F.map_from_entries(F.collect_list(F.struct("bin", LEARNING_RATE * F.col("missing") / F.col("weight")))).alias("steps"))
        best = trees.groupBy("model").agg(F.max_by(F.struct("input", "steps"), F.struct("gain", -F.col("input"))).alias("tree"))
        step = F.coalesce(F.try_element_at("tree.steps", F.get("bins", F.col("tree.input"))), F.lit(0.0))
        scored = (scored.join(best, "model", "left")
                  .withColumn("margins", F.array_append("margins", F.element_at("margins", -1) + step)).drop("tree").checkpoint())
    return scored
