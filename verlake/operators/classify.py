"""Predict from an incident's first version whether its arrest flag later turns true.

Features come from the first stored version only (crime type, district,
location kind, domestic flag, hour of the incident, hours from incident to
first version); the label is whether a later version has the flag true while
the first did not.  A logistic regression (Spark ML) is trained on a stable
hash split of the ids and scores every id; those held out from training are
marked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verlake import schemas as S
from verlake.functions import parse as P
from verlake.operators.keys import versions

CATEGORICAL = ["primary_type", "district", "location_description"]


def first_version_examples(history: DataFrame) -> DataFrame:
    """One row per id: first-version features and the later-turn label."""
    v = versions(history, S.KEY, S.VERSION, prefer=[F.col(S.ACTIVE)])
    per_id = v.groupBy(S.KEY).agg(
        F.min_by(F.struct(*CATEGORICAL, "domestic", "date", S.VERSION, "arrest"), F.col(S.VERSION)).alias("_f"),
        F.max_by("arrest", S.VERSION).alias("_last"),
        F.bool_or(F.col("arrest")).alias("_any"),
    )
    f = F.col("_f")
    first_true = F.coalesce(f["arrest"], F.lit(False))
    label = (~first_true & F.coalesce(F.col("_any"), F.lit(False))).cast("double")
    return per_id.select(
        S.KEY,
        *[F.coalesce(f[c], F.lit("<none>")).alias(c) for c in CATEGORICAL],
        F.coalesce(f["domestic"].cast("double"), F.lit(0.0)).alias("domestic"),
        F.coalesce(F.hour(f["date"]).cast("double"), F.lit(0.0)).alias("hour"),
        F.coalesce(P.hours_between(f[S.VERSION], f["date"]), F.lit(0.0)).alias("delay_hours"),
        first_true.alias("first_arrest"),
        label.alias("label"),
    ).where(~F.col("first_arrest"))


def train_and_score(history: DataFrame, holdout_pct: int = 20) -> DataFrame:
    """Every id whose flag starts out false, with label, predicted probability, prediction and whether training left it out."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    held_out = F.pmod(F.xxhash64(S.KEY), F.lit(100)) < holdout_pct
    ex = first_version_examples(history).withColumn("held_out", held_out)
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in CATEGORICAL]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + ["domestic", "hour", "delay_hours"],
                          outputCol="features")
    lr = LogisticRegression(labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[*idx, ohe, vec, lr]).fit(ex.where("not held_out"))
    scored = model.transform(ex)
    return scored.select(
        S.KEY,
        F.col("label").cast("boolean").alias("turned_true"),
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") > 0.5).alias("predicted"),
        "held_out",
    )
