"""Rings of taxpayers that sell to each other in a circle, a common sign of invoice fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.functions import normalize_tin, time_flag
from taxlens.plans.sqlparts import tin_sql
from taxlens.sources.tables import Tables


def quarterly_sales(invoices: DataFrame) -> DataFrame:
    """Net amount per quarter from each seller to each buyer: TIME_FLAG, seller, buyer, net.

    Cancelled invoices, credit notes, sales to oneself and rows without a
    date or a valid number on either side are left out.
    """
    kept = invoices.where(~F.coalesce(F.col("status") == "cancelled", F.lit(False))
                          & ~F.coalesce(F.col("doc_type") == "credit_note", F.lit(False))
                          & F.col("invoice_date").isNotNull())
    return (kept.select(time_flag("invoice_date", "quarter").alias("TIME_FLAG"), normalize_tin("supplier_tin").alias("seller"),
                        normalize_tin("buyer_tin").alias("buyer"), "net_amount")
            .where("seller != buyer")
            .groupBy("TIME_FLAG", "seller", "buyer").agg(F.sum("net_amount").alias("net")))


def rings_of_three(sales: DataFrame) -> DataFrame:
    """Rings a to b to c to a in (TIME_FLAG, seller, buyer, net), each once, from its smallest number on.

    A ring is looked for at its member with the fewest partners only. Such a
    member's partners have at least as many themselves, so a taxpayer who
    trades with everyone never has its sellers paired with its buyers.
    """
    sales = sales.checkpoint()
    ends = F.explode(F.array("seller", "buyer")).alias("tin")
    partners = sales.select("TIME_FLAG", ends).groupBy("TIME_FLAG", "tin").agg(F.count("*").alias("n"))
    ranked = (sales.join(partners.select("TIME_FLAG", F.col("tin").alias("seller"), F.col("n").alias("n_seller")), ["TIME_FLAG", "seller"])
              .join(partners.select("TIME_FLAG", F.col("tin").alias("buyer"), F.col("n").alias("n_buyer")), ["TIME_FLAG", "buyer"])
              .withColumn("seller_first", F.struct("n_seller", "seller") < F.struct("n_buyer", "buyer"))).checkpoint()
    sold = ranked.where("seller_first").select("TIME_FLAG", F.col("seller").alias("x"), F.col("buyer").alias("y"), F.col("net").alias("xy"))
    bought = ranked.where("NOT seller_first").select("TIME_FLAG", F.col("buyer").alias("x"), F.col("seller").alias("z"), F.col("net").alias("zx"))
    closing = sales.select("TIME_FLAG", F.col("seller").alias("y"), F.col("buyer").alias("z"), F.col("net").alias("yz"))
    found = sold.join(bought, ["TIME_FLAG", "x"]).where("y != z").join(closing, ["TIME_FLAG", "y", "z"])

    # The same ring read from each of its members; the reading from the smallest number counts.
    names = ["tin_a", "tin_b", "tin_c", "net_ab", "net_bc", "net_ca"]
    readings = [["x", "y", "z", "xy", "yz", "zx"], ["y", "z", "x", "yz", "zx", "xy"], ["z", "x", "y", "zx", "xy", "yz"]]
    ring = F.coalesce(*[F.when(F.col(r[0]) == F.least("x", "y", "z"), F.struct(*[F.col(c).alias(n) for c, n in zip(r, names)])) for r in readings])
    return found.select("TIME_FLAG", ring.alias("ring")).select("TIME_FLAG", "ring.*")


def circular_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of three taxpayers within one quarter, with the net amount sold along each side."""
    return rings_of_three(quarterly_sales(Tables(spark, data_dir).purchase_invoices))


CIRCULAR_TRADES_SQL = f"""
WITH s AS (SELECT year(invoice_date) || '-Q' || quarter(invoice_date) AS TIME_FLAG, {tin_sql('supplier_tin')} AS a,
                  {tin_sql('buyer_tin')} AS b, sum(net_amount) AS net
           FROM purchase_invoices
           WHERE status IS DISTINCT FROM 'cancelled' AND doc_type IS DISTINCT FROM 'credit_note' AND invoice_date IS NOT NULL
           GROUP BY ALL)
SELECT p.TIME_FLAG, p.a AS tin_a, p.b AS tin_b, q.b AS tin_c, p.net AS net_ab, q.net AS net_bc, r.net AS net_ca
FROM s p JOIN s q ON p.TIME_FLAG = q.TIME_FLAG AND p.b = q.a JOIN s r ON r.TIME_FLAG = p.TIME_FLAG AND r.a = q.b AND r.b = p.a
WHERE p.a < p.b AND p.a < q.b AND p.b <> q.b
"""
