"""Product codes that are sold together on one receipt."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions import normalize_product_code
from taxlens.plans.sqlparts import code_sql
from taxlens.sources.tables import Tables

# A set of codes is reported if one receipt in so many holds it.
ONE_IN = 1_000


def frequent_sets(receipts: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Sets of two or more codes that at least one in `one_in` of `receipts` (codes, an array without repeats) holds in full.

    Returns codes in rising numeric order, joined by ``+``, n_codes,
    n_receipts, support (the share of receipts with the set) and lift (support
    compared with that of unrelated codes). The search grows trees of receipts
    with common codes, dealt over tasks by code, and never lists the subsets
    of a receipt that are not frequent.
    """
    total = receipts.count()
    # Rounding must not raise the limit; the exact one follows.
    found = FPGrowth(itemsCol="codes", minSupport=(1 - 1e-9) / one_in).fit(receipts).freqItemsets.where(F.col("freq") * one_in >= total).checkpoint()
    single = found.where("size(items) = 1").select(F.col("items")[0].alias("code"), F.log(F.col("freq") / total).alias("log_share"))
    # Every code of a frequent set is frequent itself, and few codes are: each has more than one in `one_in` of all receipts.
    parts = (found.where("size(items) > 1").withColumn("code", F.explode("items")).join(single, "code")
             .groupBy(F.array_sort("items").alias("items"), "freq").agg(
                 F.array_sort(F.collect_list(F.struct(F.col("code").cast("decimal(38,10)").alias("number"), "code"))).alias("ordered"), F.sum("log_share").alias("expected")))
    support = F.col("freq") / total
    return parts.select(F.array_join("ordered.code", "+").alias("codes"), F.size("items").alias("n_codes"), F.col("freq").alias("n_receipts"),
                        support.alias("support"), (support / F.exp("expected")).alias("lift"))


def products_sold_together(spark: SparkSession, data_dir: str, one_in: int = ONE_IN) -> DataFrame:
    """Sets of product codes that appear together on receipts, with how often and how much more than by chance."""
    lines = Tables(spark, data_dir).receipt_lines.select("receipt_id", normalize_product_code("adg_code").alias("code"))
    receipts = lines.where("code IS NOT NULL").groupBy("receipt_id").agg(F.collect_set("code").alias("codes")).select("codes").checkpoint()
    return frequent_sets(receipts, one_in)


PRODUCTS_SOLD_TOGETHER_SQL = f"""
WITH RECURSIVE l AS (SELECT DISTINCT receipt_id, {code_sql('adg_code')} AS code FROM receipt_lines WHERE {code_sql('adg_code')} IS NOT NULL),
n AS (SELECT count(DISTINCT receipt_id) AS total FROM l),
share AS (SELECT code, count(*) / any_value(total) AS share FROM l, n GROUP BY code),
sets AS (SELECT receipt_id, [code] AS codes, CAST(code AS DECIMAL(38,10)) AS last FROM l
         UNION ALL SELECT s.receipt_id, list_append(s.codes, l.code), CAST(l.code AS DECIMAL(38,10))
         FROM sets s JOIN l ON l.receipt_id = s.receipt_id AND CAST(l.code AS DECIMAL(38,10)) > s.last),
found AS (SELECT codes, count(*) AS n_receipts FROM sets WHERE len(codes) > 1 GROUP BY codes),
parts AS (SELECT codes, n_receipts, unnest(codes) AS code FROM found, n WHERE n_receipts * 1000 >= total)
SELECT array_to_string(codes, '+') AS codes, CAST(len(codes) AS INTEGER) AS n_codes, n_receipts, n_receipts / any_value(total) AS support,
       n_receipts / any_value(total) / product(share) AS lift
FROM parts JOIN share USING (code), n GROUP BY codes, n_receipts
"""
