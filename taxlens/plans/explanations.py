"""Why a taxpayer is rated risky: what each of its features adds to its fraud risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxlens.operators import audit as au
from taxlens.operators.cleaning import with_tin
from taxlens.plans.audit import PRIOR_RISK, audit_features
from taxlens.session import run_dir
from taxlens.sources.tables import Tables


def explain_years(features: DataFrame, audits: DataFrame, year: str) -> DataFrame:
    """Contributions of all features to the risk of each taxpayer in `year`, from a model of earlier outcomes.

    A value beyond anything seen in training counts like the most extreme
    training case, so no risk reaches 0 or 1. Without both kinds of outcome
    to learn from, everyone gets PRIOR_RISK and no feature contributes.
    """
    asked = features.where(F.col("TIME_FLAG") == str(year))
    training = au.training_pairs(features, audits, year).checkpoint()
    if training.select("is_fraud").distinct().count() < 2:
        names = F.array_sort(F.lit([*au.NUMERIC, *au.CATEGORICAL]))
        return asked.select("tin", F.posexplode(names)).select("tin", F.col("col").alias("feature"), F.lit(0.0).alias("contribution"), (F.col("pos") + 1).alias("rank"),
                                                               F.lit(0.0).alias("base"), F.lit(PRIOR_RISK).alias("risk"))
    return au.explain_risk(au.train_risk_model(training), au.within_training(asked, training))


def explain_audit_risk(spark: SparkSession, data_dir: str, year: str = "2024") -> DataFrame:
    """Each taxpayer active in a year with what its features add to, or take from, its fraud risk."""
    features = audit_features(spark, data_dir, run_dir(spark, "explained_risk"))
    return explain_years(features, with_tin(Tables(spark, data_dir).audit_outcomes), year)
