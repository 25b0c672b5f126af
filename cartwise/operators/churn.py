"""How likely a household is to stop shopping.

What households did up to some day is compared with whether they came back in the
days after it. The model learns from earlier days, of which the outcome is known by
the day that is scored, so nothing later than that day takes part in a score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.operators.cleaning import shopper_lines
from cartwise.operators.households import STUDY_DAYS

HORIZON = 91
# Spans of days before a cut whose shopping days are counted.
RECENT = (28, 91, 182, 364)
# Earlier cuts that a model learns from, one horizon apart.
CUTS = 4


def training_cuts(as_of: int, horizon: int = HORIZON, cuts: int = CUTS) -> list[int]:
    """The days up to which behaviour is learned from: their horizon ends by `as_of`."""
    return [day for day in range(as_of - horizon, 0, -horizon)][:cuts]


def behaviour(lines: DataFrame, cuts: Sequence[int], horizon: int = HORIZON) -> DataFrame:
    """One row per cut and household that shopped by then: recency_days, shopping_days
    (distinct), days_known (since the first), days_<n> (shopping days in the last n)
    and returned, whether it shopped in the `horizon` days after the cut."""
    days = shopper_lines(lines).where("day IS NOT NULL").select("household", "day").distinct()
    near = F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut + horizon >= F.col("day"))
    at, day = F.col("cut"), F.col("day")
    known = F.when(day <= at, day)
    found = days.select("household", "day", F.explode(near).alias("cut")).groupBy("cut", "household")
    return found.agg(
        (at - F.max(known)).alias("recency_days"),
        F.count(known).alias("shopping_days"),
        (at - F.min(known)).alias("days_known"),
        *[F.count_if((day <= at) & (day > at - span)).alias(f"days_{span}") for span in RECENT],
        F.bool_or(day > at).alias("returned"),
    ).where("recency_days IS NOT NULL")


def _features() -> dict[str, Column]:
    """What a household did, on scales on which its odds to stay away change evenly."""
    recency, gap = F.col("recency_days"), (F.col("days_known") - F.col("recency_days")) / F.greatest(F.col("shopping_days") - 1, F.lit(1))
    shopped_once = F.col("shopping_days") == 1
    return {
        "log_recency": F.log1p(recency),
        "recency": recency / 100,
        "log_gap": F.when(shopped_once, 0).otherwise(F.log1p(gap)),
        "late": F.when(shopped_once, 0).otherwise(F.log1p(recency) - F.log1p(gap)),
        "shopped_once": shopped_once.cast("double"),
        "log_shopping_days": F.log("shopping_days"),
        "log_days_known": F.log1p("days_known"),
        **{f"log_days_{span}": F.log1p(f"days_{span}") for span in RECENT},
    }


def fit_churn_model(history: DataFrame) -> PipelineModel:
    """Learn from `behaviour` with known outcomes. One household that stayed away and
    one that returned are added, so that a model also follows from little data."""
    names = list(_features())
    known = history.withColumns(_features()).select(*names, (~F.col("returned")).cast("double").alias("label"))
    both = history.sparkSession.range(2).select(*[F.lit(0.0).alias(name) for name in names], F.col("id").cast("double").alias("label"))
    model = LogisticRegression(regParam=1e-4, maxIter=100)
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), model]).fit(known.unionByName(both))


def churn_scores(history: DataFrame, model: PipelineModel, horizon: int = HORIZON) -> DataFrame:
    """Per household of `behaviour` at one cut: recency_days, churn_probability (that
    it doesn't shop in the `horizon` days after the cut) and churned, whether it
    didn't; null if these days reach beyond the study period."""
    is_known = F.col("cut") + horizon <= STUDY_DAYS
    scored = model.transform(history.withColumns(_features()))
    return scored.select(
        "household",
        "recency_days",
        vector_to_array("probability")[1].alias("churn_probability"),
        F.when(is_known, ~F.col("returned")).alias("churned"),
    )
