"""Fraud scoring tested as it would have run, quarter by quarter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.operators.boosting import boosted_margins
from taxlens.operators.cleaning import with_tin
from taxlens.operators.ranking import running_sum_before
from taxlens.plans.cases import CASE, known_purchases, known_receipts, known_registration, known_reports
from taxlens.sources.tables import Tables

# The models to choose from: how many trees each has.
TREES = (1, 2, 4, 8)


def _size(value: str) -> Column:
    """The magnitude of a number of zero or more."""
    return F.floor(F.log2(1 + F.greatest(F.col(value).cast("double"), F.lit(0.0))))


def _steps(value: Column) -> Column:
    """The whole part of a number, no further than 10 from zero."""
    return F.greatest(F.least(F.floor(value), F.lit(10)), F.lit(-10))


def known_inputs(cases: DataFrame, t: Tables) -> DataFrame:
    """`cases` (tin, time_flag, opened_on) with `bins`: what was known about each before the day, in bins that depend on no other case."""
    known = cases
    for part in (known_reports(cases, t.tax_reports), known_receipts(cases, t.receipt_lines), known_purchases(cases, t.purchase_invoices),
                 known_registration(cases, t.taxpayer_registry)):
        known = known.join(part, CASE, "left")
    revenue, sales = F.col("A41").cast("double"), F.col("receipts_amount").cast("double")
    # Sales well above the reported revenue are what audits look for, so their ratio is followed beyond 1.
    ratio = F.when((sales > 0) & (revenue > 0), F.log2(sales / revenue))
    inputs = [_size("A41"), _steps(10 * F.try_divide(revenue - F.col("cost").cast("double"), revenue)), _steps(2 * ratio),
              _size("receipts_amount"), F.col("n_months"), _size("n_invoices"), _steps(10 * F.col("cancelled_share")), F.col("sector"), F.col("region_code")]
    return known.select(*CASE, F.array(*[F.coalesce(x.cast("string"), F.lit("unknown")) for x in inputs]).alias("bins"))


def chosen_trees(tested: DataFrame, days: Column) -> DataFrame:
    """For each later quarter, the number of trees that did best on audits tested before it, by outcomes known to it.

    `tested` has quarter_day, closed_on, is_fraud and margins. Ties, to nine
    decimals of the mean log-loss, go to the fewest trees.
    """
    later = F.filter(days, lambda day: (day > F.col("quarter_day")) & (day > F.col("closed_on")))
    loss = [F.avg(F.log1p(F.exp(F.when(F.col("is_fraud") == 1, -F.get("margins", F.lit(n))).otherwise(F.get("margins", F.lit(n)))))) for n in TREES]
    best = F.array_min(F.array(*[F.struct(F.round(mean, 9).alias("loss"), F.lit(n).alias("trees")) for n, mean in zip(TREES, loss)]))
    return (tested.where("margins[0] IS NOT NULL").select("is_fraud", "margins", F.explode(later).alias("quarter_day"))
            .groupBy("quarter_day").agg(best["trees"].alias("trees")))


def quarter_auc(scored: DataFrame) -> DataFrame:
    """(quarter_day, auc): the chance that a random fraud has a higher risk than a random other audit of its quarter, ties counting half."""
    counts = (scored.where("risk IS NOT NULL").groupBy("quarter_day", "risk")
              .agg(F.count_if(F.col("is_fraud") == 1).alias("frauds"), F.count_if(F.col("is_fraud") == 0).alias("others")))
    below = running_sum_before(counts, [F.col("quarter_day"), F.col("risk")], "others", "below")
    # `below` also counts earlier quarters, all of which lie below the quarter's smallest sum.
    sums = below.groupBy("quarter_day").agg(
        F.sum(F.col("frauds") * (F.col("below") + F.col("others") / 2)).alias("wins"), F.min("below").alias("earlier"), F.sum("frauds").alias("frauds"), F.sum("others").alias("others"))
    return sums.select("quarter_day", F.try_divide(F.col("wins") - F.col("earlier") * F.col("frauds"), (F.col("frauds") * F.col("others")).cast("double")).alias("auc"))


def backtest(audits: DataFrame, t: Tables) -> DataFrame:
    """Risk of each decided audit, from a model that knows only what had come in before the audit's quarter.

    For every quarter a model is trained on the outcomes known by then, with
    what was known by then about each case. How many trees it has is decided by
    how the models of earlier quarters did, on those of their audits whose
    outcome was known by then; the first quarters use the fewest. `audits` has
    canonical taxpayer numbers. The risk is NULL while no fraud, or nothing but
    fraud, is known.
    """
    decided = (audits.where("is_fraud IS NOT NULL").select("audit_id", "tin", "time_flag", "closed_on", F.col("is_fraud").cast("int").alias("is_fraud"),
                                                           F.to_date(F.date_trunc("quarter", "opened_on")).alias("quarter_day")).checkpoint())
    # One day a calendar quarter.
    days = F.array(*[F.lit(r.quarter_day) for r in decided.select("quarter_day").distinct().orderBy("quarter_day").collect()]).cast("array<date>")
    known = decided.withColumn("model", F.explode(F.filter(days, lambda day: day > F.col("closed_on")))).withColumn("label", F.col("is_fraud"))
    tests = decided.withColumns({"model": F.col("quarter_day"), "label": F.lit(None).cast("int")})
    rows = known.unionByName(tests).withColumn("opened_on", F.col("model"))
    inputs = known_inputs(rows.select(*CASE).distinct().checkpoint(), t)
    tested = boosted_margins(rows.join(inputs, CASE), max(TREES)).where("label IS NULL")
    trained = known.groupBy(F.col("model").alias("quarter_day")).agg(F.count("*").alias("n_train"))
    margin = F.get("margins", F.coalesce("trees", F.lit(min(TREES))))
    return (tested.join(chosen_trees(tested, days), "quarter_day", "left").join(trained, "quarter_day", "left")
            .select("audit_id", "tin", "time_flag", "quarter_day", "is_fraud", F.coalesce("n_train", F.lit(0)).alias("n_train"), (1 / (1 + F.exp(-margin))).alias("risk")))


def backtest_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every decided audit with its risk as of the quarter it opened in, and how well the quarter's risks told frauds apart."""
    t = Tables(spark, data_dir)
    scored = backtest(with_tin(t.audit_outcomes), t).checkpoint()
    quarter = F.concat(F.year("quarter_day"), F.lit("-Q"), F.quarter("quarter_day"))
    return scored.join(quarter_auc(scored), "quarter_day", "left").select("audit_id", "tin", "time_flag", quarter.alias("quarter"), "is_fraud", "n_train", "risk", "auc")
