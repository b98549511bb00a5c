"""Learned reports: no-show risk of confirmed bookings and gender from names.

Both train and score on Spark: the no-show model is a Spark ML logistic
regression; the name model is a token naive Bayes whose counts are grouped
aggregates and whose scores are a join and a grouped sum.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CATEGORICAL = ["type", "mode", "requester", "clinic_key", "gender_key", "dow", "hour"]
NUMERIC = ["lead_days", "age", "symptom_len", "has_memo", "child"]


def no_show_features(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    """Features of confirmed appointments from booking and patient columns
    (never ``is_show`` or ``updated_at``), with the no-show label where known."""
    p = patients.select(F.col("id").alias("patient_id"), F.col("gender").alias("__g"), "birthday")
    a = appointments.where(F.col("status") == "approve").join(p, "patient_id", "left")
    lead = F.timestamp_diff("HOUR", F.col("created_at"), F.col("start_time")) / 24.0
    age = F.when(F.year("birthday") > 1900, F.datediff(F.to_date("created_at"), F.col("birthday")) / 365.25)
    return a.select(
        F.col("id").alias("appointment_id"), "created_at",
        F.when(F.col("is_show") == "0", 1.0).when(F.col("is_show") == "1", 0.0).alias("label"),
        F.coalesce("type", F.lit("?")).alias("type"), F.coalesce("mode", F.lit("?")).alias("mode"),
        F.coalesce("requester", F.lit("?")).alias("requester"),
        F.coalesce(F.col("clinic_id").cast("string"), F.lit("?")).alias("clinic_key"),
        F.coalesce(F.col("__g").cast("string"), F.lit("?")).alias("gender_key"),
        F.coalesce(F.dayofweek("start_time").cast("string"), F.lit("?")).alias("dow"),
        F.coalesce(F.hour("start_time").cast("string"), F.lit("?")).alias("hour"),
        F.coalesce(F.signum(lead) * F.log1p(F.abs(lead)), F.lit(0.0)).alias("lead_days"),
        F.coalesce(age, F.lit(35.0)).alias("age"),
        F.coalesce(F.log1p(F.length("symptom")), F.lit(0.0)).alias("symptom_len"),
        F.col("memo").isNotNull().cast("double").alias("has_memo"),
        F.col("for_child").isNotNull().cast("double").alias("child"))


def no_show_risk(appointments: DataFrame, patients: DataFrame, cutoff: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Probability of no-show for confirmed appointments created on or after
    ``cutoff``, from a logistic regression trained on labelled appointments
    created before it."""
    feats = no_show_features(appointments, patients)
    train = feats.where((F.col("created_at") < F.lit(cutoff)) & F.col("label").isNotNull())
    score = feats.where(F.col("created_at") >= F.lit(cutoff))
    stages = [StringIndexer(inputCols=CATEGORICAL, outputCols=[c + "_i" for c in CATEGORICAL], handleInvalid="keep")]
    stages.append(OneHotEncoder(inputCols=[c + "_i" for c in CATEGORICAL], outputCols=[c + "_v" for c in CATEGORICAL],
                                handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[c + "_v" for c in CATEGORICAL] + NUMERIC, outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, elasticNetParam=0.0,
                                     maxIter=50))
    model = Pipeline(stages=stages).fit(train)
    out = model.transform(score)
    return out.select("appointment_id", vector_to_array("probability")[1].alias("risk"))


@F.pandas_udf(T.StringType())
def nfc_lower(names: pd.Series) -> pd.Series:
    """Trim, Unicode NFC and lower-case (a vectorized helper; Spark has no
    Unicode normalization function)."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def name_tokens(name: F.Column) -> F.Column:
    """Distinct token features of a normalized name: every word, plus the
    first, last and middle words by position."""
    words = F.split(name, r"\s+")
    feats = F.concat(
        F.transform(words, lambda w: F.concat(F.lit("w:"), w)),
        F.array(F.concat(F.lit("first:"), F.element_at(words, 1)), F.concat(F.lit("last:"), F.element_at(words, -1))),
        F.when(F.size(words) >= 3, F.array(F.concat(F.lit("mid:"), F.element_at(words, 2))))
        .otherwise(F.array().cast("array<string>")))
    return F.array_distinct(feats)


def _token_model(train: DataFrame, alpha: float) -> tuple[DataFrame, DataFrame]:
    """Naive Bayes over name tokens: per-token log-likelihood ratios (male
    over female) and the one-row prior counts, from grouped aggregates."""
    priors = train.agg(F.sum("male").alias("m"), F.count(F.lit(1)).alias("n")).withColumn("__one", F.lit(1))
    toks = train.select("male", F.explode(name_tokens(F.col("name"))).alias("token"))
    stats = toks.groupBy("token").agg(F.sum("male").alias("tm"), (F.count(F.lit(1)) - F.sum("male")).alias("tf"))
    stats = stats.withColumn("__one", F.lit(1)).join(F.broadcast(priors), "__one")
    stats = stats.select("token", (F.log((F.col("tm") + alpha) / (F.col("m") + 2 * alpha))
                                   - F.log((F.col("tf") + alpha) / (F.col("n") - F.col("m") + 2 * alpha))).alias("llr"))
    return stats, priors


def _prob_male(names: DataFrame, stats: DataFrame, priors: DataFrame) -> DataFrame:
    """Posterior probability of Male for each distinct name."""
    tokens = names.select("name", F.explode(name_tokens(F.col("name"))).alias("token"))
    scored = tokens.join(stats, "token", "left").groupBy("name").agg(F.coalesce(F.sum("llr"), F.lit(0.0)).alias("llr"))
    scored = scored.withColumn("__one", F.lit(1)).join(F.broadcast(priors), "__one")
    logit = F.col("llr") + F.log(F.col("m") / (F.col("n") - F.col("m")))
    return scored.select("name", (1 / (1 + F.exp(-logit))).alias("p_male"), (F.col("m") / F.col("n")).alias("base"))


def gender_from_name(patients: DataFrame, alpha: float = 1.0, validation_share: int = 5) -> DataFrame:
    """Predicted gender of each distinct normalized name of odd-id patients,
    trained on even-id patients.

    The token model is used only when it beats the base rate on names held
    out from training (one name-hashed fold in ``validation_share``, so the
    check sees unseen names as the predictions do); otherwise every name
    gets the more common gender at the base-rate confidence.  Names that
    carry no gender signal thus never do worse than the majority answer.
    """
    p = patients.where(F.col("display_name").isNotNull()).select("id", "gender", nfc_lower("display_name").alias("name"))
    p = p.where(F.col("name") != "")
    train = p.where((F.col("id") % 2 == 0) & F.col("gender").isin(1, 2)).select(
        "name", (F.col("gender") == 1).cast("int").alias("male"))
    fold = F.pmod(F.xxhash64("name"), F.lit(validation_share)) == 0
    fit, held = train.where(~fold), train.where(fold)
    held_names = held.groupBy("name").agg(F.avg("male").alias("share_male"))
    stats, priors = _token_model(fit, alpha)
    val = held_names.join(_prob_male(held_names.select("name"), stats, priors), "name")
    right = lambda male: F.when(F.col("share_male") > 0.5, male).when(F.col("share_male") < 0.5, ~male).otherwise(F.lit(True))
    check = val.agg(F.avg(right(F.col("p_male") >= 0.5).cast("double")).alias("model"),
                    F.avg(right(F.col("base") >= 0.5).cast("double")).alias("base")).first()
    use_model = check["model"] is not None and check["model"] > check["base"]

    stats, priors = _token_model(train, alpha)
    targets = p.where(F.col("id") % 2 == 1).select("name").distinct()
    scored = _prob_male(targets, stats, priors)
    prob = F.col("p_male") if use_model else F.col("base")
    return scored.select("name", F.when(prob >= 0.5, F.lit("Male")).otherwise(F.lit("Female")).alias("predicted"),
                         F.greatest(prob, 1 - prob).alias("confidence"))
