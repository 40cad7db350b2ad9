"""The risk that a messaged user stops using a product, learned from earlier months."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendlens import config as C
from sendlens.operators.audience import K

LAGS = 2  # earlier months whose use counts, beside the current one
FEATURES = ["unused", "days_log", *[f"days_{k}_log" for k in range(1, LAGS + 1)], "messages_log", "reached", "clicked"]


def usage_history(totals: DataFrame, days: DataFrame) -> DataFrame:
    """Messaged users per month and product, with their active days then, before and a month later.

    ``totals`` and ``days`` have one row per user, month and product. Both are lined up by month for
    each user and product, and every row of ``totals`` looks up the months around it.
    """
    known = F.col("user_id").isNotNull() & F.col("month").isNotNull() & (F.col("product") != C.UNKNOWN_PRODUCT)
    sent = totals.where(known).select(
        *K, F.col("nudges").alias("messages"), F.col("any_delivered").cast("double").alias("reached"), F.col("any_clicked").cast("double").alias("clicked")
    )
    both = sent.unionByName(days.where(known).select(*K, F.col("days").alias("used")), allowMissingColumns=True)
    months = Window.partitionBy("user_id", "product").orderBy(F.year("month") * 12 + F.month("month"))
    used = lambda ago: F.coalesce(F.max("used").over(months.rangeBetween(-ago, -ago)), F.lit(0))
    both = both.select(
        *K, "messages", "reached", "clicked",
        used(0).alias("days"),
        *[used(k).alias(f"days_{k}") for k in range(1, LAGS + 1)],
        (used(-1) == 0).alias("inactive"),
    )
    logs = {f"{c}_log": F.log1p(F.col(c)) for c in ("messages", "days", *[f"days_{k}" for k in range(1, LAGS + 1)])}
    return both.where("messages is not null").withColumns({"unused": (F.col("days") == 0).cast("double"), **logs})


def inactivity_risk(history: DataFrame, month: dt.date) -> DataFrame:
    """Each user's probability of not using the product in the month after ``month``.

    The model learns from months whose following month is not later than ``month``. What users did
    afterwards only shows in ``inactive``. Without earlier months, or if all users behaved alike
    in them, everybody has the same risk. ``history`` is read repeatedly, so store it first.
    """
    earlier = history.where(F.col("month") < F.lit(month))
    scored = history.where(F.col("month") == F.lit(month))
    rate = earlier.agg(F.avg(F.col("inactive").cast("double"))).first()[0]
    if rate is None or rate in (0.0, 1.0):
        return scored.select("user_id", "product", F.lit(0.5 if rate is None else rate).alias("risk"), "inactive")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    learner = LogisticRegression(labelCol="label", regParam=0.001, maxIter=50)
    model = learner.fit(vectors.transform(earlier.withColumn("label", F.col("inactive").cast("double"))).select("label", "features"))
    risk = F.round(vector_to_array("probability")[1], 6)
    return model.transform(vectors.transform(scored)).select("user_id", "product", risk.alias("risk"), "inactive")
