"""Audit-risk scoring: training pairs, a class-weighted classifier, scores, rankings and metrics.

The classifier is a logistic regression with its imputation, scaling and
one-hot encoding fitted in one ``Pipeline`` on training periods only, so
nothing about the scored period leaks into the model. It is saved and
reloaded as a ``PipelineModel``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxlens.operators.features import _q
from taxlens.operators.ranking import running_sum_before

# Signals of under-reporting and unusual documents that carry the fraud labels' (weak) signal.
NUMERIC = ["log_A41", "log_sales", "sales_to_reported", "profitability", "return_rate", "cancelled_share"]
CATEGORICAL = ["sector", "REGION_CODE"]


def training_pairs(features: DataFrame, audits: DataFrame, before: str) -> DataFrame:
    """Audits with a known outcome from periods strictly before ``before``, joined to their features.

    Unaudited and pending entity-years are left out rather than labelled clean.
    """
    labels = (audits.where(F.col("is_fraud").isNotNull() & (F.col("time_flag") < str(before)))
              .select("tin", F.col("time_flag").alias("TIME_FLAG"), F.col("is_fraud").cast("int").alias("is_fraud"),
                      "audit_type"))
    return features.join(labels, ["tin", "TIME_FLAG"], "inner")


def usable_numeric(training: DataFrame, columns: Sequence[str]) -> list[str]:
    """Numeric columns with at least one value in the training rows (the imputer needs a mean)."""
    cols = [c for c in columns if c in training.columns]
    if not cols:
        return []
    counts = training.agg(*[F.count(_q(c)).alias(f"c{i}") for i, c in enumerate(cols)]).first()
    return [c for i, c in enumerate(cols) if counts[f"c{i}"] > 0]


def train_risk_model(training: DataFrame, numeric: Sequence[str] = NUMERIC,
                     categorical: Sequence[str] = CATEGORICAL, label: str = "is_fraud",
                     reg_param: float = 0.01) -> PipelineModel:
    """Fit imputation, scaling, encoding and a class-weighted logistic regression as one pipeline.

    Each class gets total weight one half, so the rarer class is not
    ignored. ``TIME_FLAG`` is never a feature.
    """
    num = usable_numeric(training, numeric)
    cat = [c for c in categorical if c in training.columns]
    counts = {r[label]: r["n"] for r in training.groupBy(label).agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    w = {k: total / (2.0 * v) for k, v in counts.items()}
    weight = F.when(F.col(label) == 1, F.lit(w.get(1, 1.0))).otherwise(F.lit(w.get(0, 1.0)))
    data = training.select(*[_q(c).cast("double").alias(c) for c in num], *cat,
                           F.col(label).cast("double").alias("label"), weight.alias("weight"))
    stages = []
    if num:
        stages.append(Imputer(inputCols=num, outputCols=[f"{c}__imp" for c in num], strategy="mean"))
    inputs = [f"{c}__imp" for c in num]
    for c in cat:
        stages += [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep",
                                 stringOrderType="alphabetAsc"),
                   OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__vec", dropLast=False)]
        inputs.append(f"{c}__vec")
    stages += [VectorAssembler(inputCols=inputs, outputCol="raw", handleInvalid="keep"),
               StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
               LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                                  regParam=reg_param, maxIter=100)]
    return Pipeline(stages=stages).fit(data)


def model_inputs(model: PipelineModel) -> tuple[list[str], list[str]]:
    """Numeric and categorical input columns a fitted risk pipeline expects."""
    from pyspark.ml.feature import ImputerModel, StringIndexerModel

    num, cat = [], []
    for st in model.stages:
        if isinstance(st, ImputerModel):
            num = list(st.getInputCols())
        if isinstance(st, StringIndexerModel):
            cat.append(st.getInputCol())
    return num, cat


def coefficients(model: PipelineModel) -> list[tuple[str, float]]:
    """``(feature, coefficient)`` pairs of the fitted classifier, the intercept first."""
    lr = model.stages[-1]
    assembler = [s for s in model.stages if isinstance(s, VectorAssembler)][0]
    names: list[str] = []
    for c in assembler.getInputCols():
        if c.endswith("__vec"):
            base = c[: -len("__vec")]
            idx = [s for s in model.stages if hasattr(s, "labels") and s.getOutputCol() == f"{base}__idx"][0]
            names += [f"{base}={v}" for v in idx.labels] + [f"{base}=<other>"]
        else:
            names.append(c[: -len("__imp")] if c.endswith("__imp") else c)
    coefs = lr.coefficients.toArray().tolist()
    return [("intercept", float(lr.intercept))] + list(zip(names, map(float, coefs)))


def score_risk(model: PipelineModel, features: DataFrame, keep: Sequence[str] = ("tin", "TIME_FLAG")) -> DataFrame:
    """``keep`` columns plus ``risk``, the model's fraud probability in [0, 1], per feature row."""
    num, cat = model_inputs(model)
    data = features.select(*keep, *[(_q(c).cast("double") if c in features.columns
                                     else F.lit(None).cast("double")).alias(c) for c in num],
                           *[(F.col(c) if c in features.columns else F.lit(None).cast("string")).alias(c)
                             for c in cat])
    return model.transform(data).select(*keep, vector_to_array("probability")[1].alias("risk"))


def explain_risk(model: PipelineModel, features: DataFrame, keep: Sequence[str] = ("tin",)) -> DataFrame:
    """How each feature moves each row's risk: ``keep`` columns, feature, contribution, rank, base and risk.

    The log-odds of the risk are ``base`` plus the contributions. A
    contribution is 0 where a feature is at its training mean. ``rank`` is 1
    for the largest contribution in either direction, ties by name.
    """
    (_, base), *slots = coefficients(model)
    of_feature: dict[str, list[int]] = {}
    for at, (name, _) in enumerate(slots):
        of_feature.setdefault(name.partition("=")[0], []).append(at)
    part = F.zip_with(vector_to_array("features"), F.lit([c for _, c in slots]), lambda x, c: x * c)

    def total(places: list[int]):
        return F.aggregate(F.slice(part, places[0] + 1, len(places)), F.lit(0.0), lambda a, x: a + x)

    parts = F.array(*[F.struct(F.lit(name).alias("feature"), total(places).alias("contribution")) for name, places in of_feature.items()])
    by_size = F.transform(F.array_sort(F.transform(parts, lambda p: F.struct(-F.abs(p["contribution"]), p["feature"], p["contribution"]))),
                          lambda p: F.struct(p["feature"].alias("feature"), p["contribution"].alias("contribution")))
    scored = model.transform(features).select(*keep, vector_to_array("probability")[1].alias("risk"), by_size.alias("parts"))
    return (scored.select(*keep, "risk", F.posexplode("parts"))
            .select(*keep, "col.feature", "col.contribution", (F.col("pos") + 1).alias("rank"), F.lit(base).alias("base"), "risk"))


def within_training(features: DataFrame, training: DataFrame, numeric: Sequence[str] = NUMERIC) -> DataFrame:
    """``features`` with each numeric column kept to the range it has in ``training``; NULLs stay."""
    ends = training.agg(*[f(_q(c)).alias(f"{c}_{i}") for c in numeric for i, f in enumerate((F.min, F.max))]).first()
    return features.withColumns({c: F.when(_q(c).isNotNull(), F.greatest(F.least(_q(c), F.lit(ends[f"{c}_1"])), F.lit(ends[f"{c}_0"]))) for c in numeric})


def evaluate_scores(scored: DataFrame, score: str = "score", label: str = "label",
                    threshold: float = 0.5) -> DataFrame:
    """Confusion counts, precision, recall and ROC AUC of a score against 0/1 labels.

    AUC is the probability that a random positive outscores a random
    negative, ties counting half. Scores are grouped to distinct values
    first; the negatives below each value come from a distributed running
    sum, so no task holds all cases.
    """
    s, y = F.col(score), F.col(label)
    conf = scored.agg(F.count_if((s >= threshold) & (y == 1)).alias("tp"),
                      F.count_if((s >= threshold) & (y == 0)).alias("fp"),
                      F.count_if((s < threshold) & (y == 1)).alias("fn"),
                      F.count_if((s < threshold) & (y == 0)).alias("tn"))
    per = scored.groupBy(s.alias("s")).agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    cum = running_sum_before(per, [F.col("s")], "neg", "neg_below")
    auc = cum.agg((F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5))).alias("num"),
                  F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    c, a = conf.first(), auc.first()
    tp, fp, fn, tn = c["tp"], c["fp"], c["fn"], c["tn"]
    P, N = a["P"] or 0, a["N"] or 0
    row = (tp, fp, fn, tn,
           tp / (tp + fp) if tp + fp else None,
           tp / (tp + fn) if tp + fn else None,
           float(a["num"]) / (P * N) if P and N else None)
    return scored.sparkSession.createDataFrame(
        [row], "tp long, fp long, fn long, tn long, precision double, recall double, auc double")
