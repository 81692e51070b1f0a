"""Rain probability from a supplied logistic model, and fitting such a model.

A model version is in force from its ``valid_from`` until the next version's.
The model table holds one row of parameters per released version and does not
grow with the readings, so the versions become native column expressions:
scoring needs no join or shuffle and runs unchanged on a stream.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from anemo.operators.rain import rain_rises
from anemo.schemas import RAIN_MODEL
from anemo.session import stage

FEATURES = ["temp_out", "hum_out", "abs_pres"]

# Outdoor temperatures at or beyond these limits come from faulty sensors.
PLAUSIBLE_TEMP_C = (-40.0, 60.0)


def rain_score() -> Column:
    """100 / (1 + e^-z) with z the model's linear score of the centred features."""
    z = F.col("intercept")
    for f in FEATURES:
        z = z + F.col(f"coef_{f}") * (F.col(f) - F.col(f"center_{f}"))
    return F.lit(100.0) / (F.lit(1.0) + F.exp(-z))


_PARAMS = ["model_version", "intercept", *[f"coef_{f}" for f in FEATURES], *[f"center_{f}" for f in FEATURES]]


def with_model(readings: DataFrame, models: DataFrame, time_col: str = "enqueued_at") -> DataFrame:
    """Add the parameters of the model version in force at ``time_col`` (null before the first).

    Of versions valid from the same instant, the greatest ``model_version`` is in force.
    """
    versions = models.select("valid_from", *_PARAMS).collect()
    versions.sort(key=lambda v: (v.valid_from, v.model_version), reverse=True)
    types = {p: models.schema[p].dataType for p in _PARAMS}
    chosen = {}
    for param in _PARAMS:
        # Newest first: the first condition that holds names the version in force.
        value = F.when(F.lit(False), F.lit(None).cast(types[param]))
        for v in versions:
            value = value.when(F.col(time_col) >= F.lit(v.valid_from), F.lit(v[param]).cast(types[param]))
        chosen[param] = value
    return readings.withColumns(chosen)


def score_readings(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Readings that hold all features, with ``model_version`` and ``rain_probability`` added."""
    complete = readings.dropna(subset=FEATURES)
    scored = with_model(complete, models).withColumn("rain_probability", rain_score())
    return scored.select(*readings.columns, "model_version", "rain_probability")


def rain_probability(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Readings with non-null features, each scored with the model version in force at enqueue time.

    Readings older than every version keep their row with null version and
    probability.  Works on batch and streaming readings.
    """
    return score_readings(readings, models).select(
        "device_id", "message_id", "enqueued_at", "temp_out", "hum_out", "abs_pres",
        "model_version", "rain_probability",
    )


def rain_onset_alerts(readings: DataFrame, models: DataFrame, threshold: float = 60.0,
                      dry_hours: int = 6) -> DataFrame:
    """First readings whose rain probability reaches ``threshold`` after a dry spell.

    A reading raises an alert when its device has readings in the
    ``dry_hours`` before it and all of them are below the threshold.  So a
    device's first reading, or the first after a longer silence, raises none.
    Each instant is also copied into the next bucket of ``dry_hours``; a
    bucket then holds all that its readings look back on, and no device's
    history is sorted in one task.
    """
    span = dry_hours * 3_600_000_000
    hot = F.col("rain_probability") >= F.lit(float(threshold))
    alert = F.struct("sequence_number", "partition_id", "model_version", "rain_probability")
    instants = (
        score_readings(readings, models).where(F.col("rain_probability").isNotNull())
        .groupBy("device_id", "enqueued_at").agg(F.min(F.when(hot, alert)).alias("_hot"))
        .withColumn("_t", F.unix_micros("enqueued_at"))
        .withColumn("_copy", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("_bucket", F.floor(F.col("_t") / F.lit(span)) + F.col("_copy"))
    )
    before = (Window.partitionBy("device_id", "_bucket").orderBy("_t")
              .rowsBetween(Window.unboundedPreceding, -1))
    since = F.col("_t") - F.lit(span)
    return (
        instants.withColumn("_last", F.max("_t").over(before))
        .withColumn("_last_hot", F.max(F.when(F.col("_hot").isNotNull(), F.col("_t"))).over(before))
        .where((F.col("_copy") == 0) & F.col("_hot").isNotNull() & (F.col("_last") >= since)
               & (F.col("_last_hot").isNull() | (F.col("_last_hot") < since)))
        .select("device_id", F.col("enqueued_at").alias("alerted_at"), "_hot.partition_id",
                "_hot.sequence_number", "_hot.model_version", "_hot.rain_probability")
    )


def rain_examples(messages: DataFrame) -> DataFrame:
    """Device-hours with their mean features and whether it rained in the following hour.

    Rain is a rise of the gauge counter from one record to the next, so a
    counter reset is none.  Hours whose following hour has no gauge reading
    are left out, since their outcome is unknown.
    """
    def hour(c: str) -> Column:
        return F.date_trunc("hour", c)

    features = messages.dropna(subset=[*FEATURES, "rec_time"]).groupBy(
        "device_id", hour("rec_time").alias("hour")
    ).agg(*[F.avg(f).alias(f) for f in FEATURES])
    outcome = rain_rises(messages).groupBy(
        "device_id", (hour("rec_time") - F.expr("INTERVAL 1 HOUR")).alias("hour")
    ).agg(F.max(F.when(F.col("rise") > 0, 1.0).otherwise(0.0)).alias("label"))
    return features.join(outcome, ["device_id", "hour"])


def rain_model_backtest(messages: DataFrame, models: DataFrame) -> DataFrame:
    """Score every hour of history with every model version, and compare with the rain that followed.

    One row per version: ``examples``, ``rainy`` ones among them, mean
    probability and Brier score (0 is perfect).  All versions see the same
    hours, whatever their ``valid_from``.
    """
    versions = F.array(*[
        F.struct(*[F.lit(v[p]).cast(models.schema[p].dataType).alias(p) for p in _PARAMS])
        for v in models.select(*_PARAMS).collect()
    ])
    scored = (rain_examples(messages).select("*", F.inline(versions))
              .withColumn("rain_probability", rain_score()))
    judged = scored.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("examples"),
        F.sum("label").cast("long").alias("rainy"),
        F.avg("rain_probability").alias("probability_avg"),
        F.avg(F.pow(F.col("rain_probability") / 100 - F.col("label"), 2)).alias("brier_score"),
    )
    return models.select("model_version").join(judged, "model_version", "left").fillna(0, ["examples", "rainy"])


def fit_rain_model(messages: DataFrame, model_version: int, valid_from: datetime,
                   reg_param: float = 0.01, max_iter: int = 50) -> DataFrame:
    """Fit the rain model on archive history with MLlib logistic regression.

    Returns one row in the rain-model layout: centres are the feature means,
    coefficients apply to centred features, probabilities are 100 times the
    logistic of the score.  Temperatures outside ``PLAUSIBLE_TEMP_C`` are
    sensor faults and take no part.  Judge the result with
    :func:`rain_model_backtest` on history it was not fitted on.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    low, high = PLAUSIBLE_TEMP_C
    plausible = (F.col("temp_out") > low) & (F.col("temp_out") < high)
    train = stage(rain_examples(messages.withColumn("temp_out", F.when(plausible, F.col("temp_out")))))
    centers = train.agg(*[F.avg(f).alias(f) for f in FEATURES]).first()
    centred = train.select(*[(F.col(f) - F.lit(centers[f])).alias(f) for f in FEATURES], "label")
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(centred)
    model = LogisticRegression(regParam=reg_param, maxIter=max_iter).fit(vec)
    row = (int(model_version), valid_from, float(model.intercept),
           *[float(c) for c in model.coefficients], *[float(centers[f]) for f in FEATURES])
    return messages.sparkSession.createDataFrame([row], RAIN_MODEL)
