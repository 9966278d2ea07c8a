"""Request validation, stored linear models and scoring.

A stored model is one row of feature names, coefficients, intercept and threshold.
Scoring folds the coefficients into one column expression (``intercept + sum of
coefficient x feature``), so a table of requests is scored by a shuffle-free
projection that stays inside whole-stage code generation; only the model row, whose
size is bounded by its feature list, is read on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonedemand.functions import sigmoid, weekday_name, weekend_flag

# The model's input features, in the order the classifier is trained on.
FEATURES = ("PULocationID", "hour", "day_of_week", "month", "is_weekend")

# Validation rules for a demand question: (field, lowest, highest), bounds inclusive.
REQUEST_RULES = (("PULocationID", 1, 263), ("hour", 0, 23), ("day_of_week", 1, 7), ("month", 1, 12))

DEFAULT_THRESHOLD = 0.5

# Advice shown with each answer.
ADVICE = {
    "HIGH": "High demand expected: send more drivers to this zone.",
    "LOW": "Normal demand expected: keep the current driver allocation.",
}


def request_violations(rules=REQUEST_RULES) -> Column:
    """Names of the broken rules, in rule order; empty (never null) when all pass."""
    checks = [F.when(F.col(name).isNull() | ~F.col(name).between(lo, hi), F.lit(name)) for name, lo, hi in rules]
    rc = F.col("ride_count")
    checks.append(F.when(rc.isNotNull() & (F.isnan(rc) | (rc < 0)), F.lit("ride_count")))
    return F.array_compact(F.array(*checks))


def validate_requests(requests: DataFrame, rules=REQUEST_RULES) -> DataFrame:
    """Every request with ``accepted`` and the list of broken rules."""
    v = request_violations(rules)
    return requests.select("*", v.alias("violations")).withColumn("accepted", F.size("violations") == 0)


def accepted_requests(requests: DataFrame, rules=REQUEST_RULES) -> DataFrame:
    """Requests that pass every rule (same predicate as :func:`validate_requests`)."""
    return requests.where(F.size(request_violations(rules)) == 0)


def rejected_requests(requests: DataFrame, rules=REQUEST_RULES) -> DataFrame:
    """Requests that break a rule, with their violations."""
    return validate_requests(requests, rules).where(~F.col("accepted"))


def weekday_names(requests: DataFrame) -> DataFrame:
    """Requests with a day_of_week of 1-7 and its English name (Sunday = 1)."""
    return requests.where(F.col("day_of_week").between(1, 7)).select(
        "request_id", "day_of_week", weekday_name(F.col("day_of_week")).alias("weekday_name")
    )


# ---------------------------------------------------------------- stored models

def model_problems(known=FEATURES) -> Column:
    """Problems of a stored model document, in a fixed order; empty when none."""
    n_coef = F.coalesce(F.size("coefficients"), F.lit(0))
    n_feat = F.coalesce(F.size("features"), F.lit(0))
    known_arr = F.array(*[F.lit(k) for k in known])
    unknown = F.exists(F.coalesce(F.col("features"), F.array().cast("array<string>")),
                       lambda f: ~F.array_contains(known_arr, f))
    return F.array_compact(F.array(
        F.when(n_coef == 0, F.lit("no_coefficients")),
        F.when(n_feat != n_coef, F.lit("length_mismatch")),
        F.when(unknown, F.lit("unknown_feature")),
        F.when(F.col("intercept").isNull(), F.lit("default_intercept")),
        F.when(F.col("threshold").isNull(), F.lit("default_threshold")),
    ))


def is_scorable() -> Column:
    """True when the coefficient list is non-empty and as long as the feature list."""
    n_coef = F.coalesce(F.size("coefficients"), F.lit(0))
    n_feat = F.coalesce(F.size("features"), F.lit(0))
    return (n_coef > 0) & (n_coef == n_feat)


def validate_models(models: DataFrame) -> DataFrame:
    """Per model: whether it can score and which defaults or oddities apply."""
    return models.select("model_id", is_scorable().alias("usable"), model_problems().alias("problems"))


def model_summary(models: DataFrame) -> DataFrame:
    """Type, training size, stored metrics and scorability of each model."""
    m = F.col("metrics")
    return models.select(
        "model_id", "model_type",
        F.coalesce(F.col("training_rows"), F.lit(0).cast("long")).alias("training_rows"),
        F.coalesce(F.size("features"), F.lit(0)).cast("int").alias("n_features"),
        is_scorable().alias("scorable"),
        m["accuracy"].alias("accuracy"), m["weightedPrecision"].alias("weightedPrecision"),
        m["weightedRecall"].alias("weightedRecall"), m["f1"].alias("f1"), m["auc"].alias("auc"),
    )


@dataclass(frozen=True)
class LinearModel:
    """A usable linear model: names and coefficients in stored order."""

    model_id: int | None
    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float | None = None
    threshold: float | None = None

    @property
    def cut(self) -> float:
        return DEFAULT_THRESHOLD if self.threshold is None else float(self.threshold)

    def score(self, values: dict[str, Column]) -> Column:
        """intercept (0 when null) + sum of coefficient x same-named feature, in list order.

        A name outside ``values`` adds 0 and is skipped.
        """
        total = F.lit(0.0 if self.intercept is None else float(self.intercept))
        for name, coef in zip(self.features, self.coefficients):
            if name in values:
                total = total + F.lit(float(coef)) * values[name].cast("double")
        return total

    def probability(self, values: dict[str, Column]) -> Column:
        return sigmoid(self.score(values))


def usable_model(row) -> LinearModel | None:
    """A :class:`LinearModel` from a model row, or None when it cannot score."""
    if row is None:
        return None
    feats = list(row["features"] or [])
    coefs = list(row["coefficients"] or [])
    if not coefs or len(feats) != len(coefs):
        return None
    return LinearModel(row["model_id"], tuple(feats), tuple(float(c) for c in coefs),
                       row["intercept"], row["threshold"])


_MODEL_FIELDS = ("model_id", "features", "coefficients", "intercept", "threshold")


def load_model(models: DataFrame, model_id: int) -> LinearModel | None:
    """The model with this id, or None when it is absent or cannot score."""
    rows = models.where(F.col("model_id") == F.lit(model_id)).select(*_MODEL_FIELDS).limit(1).collect()
    return usable_model(rows[0] if rows else None)


def latest_usable_model(models: DataFrame, model_type: str = "logistic_regression") -> LinearModel | None:
    """The newest usable model of a type (latest ``exported_at``, then largest id)."""
    rows = (
        models.where((F.col("model_type") == model_type) & is_scorable())
        .orderBy(F.col("exported_at").desc_nulls_last(), F.col("model_id").desc())
        .select(*_MODEL_FIELDS).limit(1).collect()
    )
    return usable_model(rows[0] if rows else None)


def feature_values(zone="PULocationID", hour="hour", dow="day_of_week", month="month") -> dict[str, Column]:
    """The five model features as columns of a request or cell row."""
    d = F.col(dow)
    return {
        "PULocationID": F.col(zone), "hour": F.col(hour), "day_of_week": d,
        "month": F.col(month), "is_weekend": weekend_flag(d),
    }


def empty_like(df: DataFrame, columns: list[str]) -> DataFrame:
    """No rows, same column types: the answer when no usable model exists."""
    return df.select(*columns).where(F.lit(False))


def linear_probability(requests: DataFrame, model: LinearModel | None) -> DataFrame:
    """Raw score and probability for each accepted request; unrounded."""
    accepted = accepted_requests(requests)
    if model is None:
        return accepted.select("request_id", F.lit(None).cast("double").alias("score"),
                               F.lit(None).cast("double").alias("probability")).where(F.lit(False))
    s = model.score(feature_values())
    return accepted.select("request_id", s.alias("score")).withColumn("probability", sigmoid(F.col("score")))


def decide(probability: Column, threshold: float) -> Column:
    """'HIGH' at or above the threshold, else 'LOW'."""
    return F.when(probability >= F.lit(threshold), F.lit("HIGH")).otherwise(F.lit("LOW"))


def score_requests(requests: DataFrame, model: LinearModel | None, advice: dict[str, str] = ADVICE) -> DataFrame:
    """Answer each accepted request: class, probability (4 decimals), threshold, features, advice."""
    cols = ["request_id", "demand", "probability_high", "threshold", "features_used", "recommendation"]
    accepted = accepted_requests(requests)
    values = feature_values()
    fmap = F.create_map(*[x for name in FEATURES for x in (F.lit(name), values[name].cast("double"))])
    if model is None:
        return accepted.select(
            "request_id", F.lit(None).cast("string").alias("demand"),
            F.lit(None).cast("double").alias("probability_high"), F.lit(None).cast("double").alias("threshold"),
            fmap.alias("features_used"), F.lit(None).cast("string").alias("recommendation"),
        ).where(F.lit(False))
    p = model.probability(values)
    demand = decide(F.col("p"), model.cut)
    return accepted.select("request_id", p.alias("p"), fmap.alias("features_used")).select(
        "request_id", demand.alias("demand"), F.round(F.col("p"), 4).alias("probability_high"),
        F.lit(model.cut).alias("threshold"), "features_used",
        F.when(demand == "HIGH", F.lit(advice["HIGH"])).otherwise(F.lit(advice["LOW"])).alias("recommendation"),
    ).select(*cols)


def plain_answers(requests: DataFrame, model: LinearModel | None) -> DataFrame:
    """Per accepted request: the unrounded probability, the model's threshold and the class."""
    threshold = F.lit(None if model is None else model.cut).cast("double")
    return linear_probability(requests, model).select(
        "request_id", F.col("probability").alias("probability_high"), threshold.alias("threshold"),
        F.when(F.col("probability") >= threshold, F.lit("HIGH")).otherwise(F.lit("LOW")).alias("demand"))


def score_with_model_id(requests: DataFrame, model: LinearModel | None) -> DataFrame:
    """As :func:`score_requests`, naming the model that answered."""
    scored = score_requests(requests, model)
    mid = F.lit(None if model is None else model.model_id).cast("long")
    return scored.select("request_id", mid.alias("model_id"), "demand", "probability_high", "threshold")


def request_outcome_summary(requests: DataFrame, model: LinearModel | None) -> DataFrame:
    """Per zone asked about: requests, accepted, rejected and HIGH answers.

    Out-of-range zones keep their own rows and null zones share one; ``high`` is null
    when the model cannot score. One aggregate over the request table.
    """
    ok = F.size(request_violations()) == 0
    if model is None:
        high = F.lit(None).cast("long")
        flag = F.lit(None).cast("int")
    else:
        flag = (ok & (model.probability(feature_values()) >= F.lit(model.cut))).cast("int")
    agg = requests.select("PULocationID", ok.alias("ok"), flag.alias("is_high")).groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("ok")).alias("accepted"),
        F.count_if(~F.col("ok")).alias("rejected"),
        F.sum("is_high").cast("long").alias("high"),
    )
    if model is None:
        agg = agg.withColumn("high", high)
    return agg


def served_answers(requests: DataFrame, models: DataFrame, model_type: str = "logistic_regression") -> DataFrame:
    """Accepted requests with the model in service when they came (null before the first) and whether it answers HIGH.

    In service is the usable model of the type that was exported last until then, of equal
    times the one with the largest id. Each model is one branch of an expression, so
    requests are neither joined nor sorted; the driver reads one row for each model.
    """
    rows = models.where((F.col("model_type") == model_type) & is_scorable() & F.col("exported_at").isNotNull()).select(
        *_MODEL_FIELDS, F.col("exported_at").cast("timestamp_ntz").cast("string").alias("since")).orderBy("exported_at", "model_id").collect()
    served = F.lit(None).cast("struct<model_id: bigint, high: boolean>")
    for row in rows:
        model = usable_model(row)
        answer = F.struct(F.lit(model.model_id).cast("long").alias("model_id"), (model.probability(feature_values()) >= F.lit(model.cut)).alias("high"))
        served = F.when(F.col("received_at") >= F.lit(row["since"]).cast("timestamp_ntz"), answer).otherwise(served)
    return accepted_requests(requests).select("*", served.alias("_served")).select(
        *requests.columns, F.col("_served.model_id").alias("model_id"), F.col("_served.high").alias("high"))


def review_answers(served: DataFrame, cells: DataFrame) -> DataFrame:
    """Per model and zone: requests, HIGH answers, and how many of those with a labelled cell were answered right.

    missed_high counts LOW answers where demand was HIGH. Requests that no model served
    only count as requests.
    """
    slot = ["PULocationID", "hour", "day_of_week", "month"]
    judged = served.join(cells.select(*slot, (F.col("label") == 1.0).alias("truth")), slot, "left")
    right = F.col("high") == F.col("truth")
    return judged.groupBy("model_id", "PULocationID").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("high").alias("high_answers"), F.count(right).alias("judged"),
        F.count_if(right).alias("right_answers"), F.count_if(~F.col("high") & F.col("truth")).alias("missed_high"))


def zone_slot_grid(spark: SparkSession, zones: int = 263) -> DataFrame:
    """Every (zone 1..zones, hour, day_of_week, month) slot, generated by ``range``.

    The slot index is split into its parts arithmetically, so the grid is built in
    parallel without a join or any driver-side list.
    """
    slots = 24 * 7 * 12
    idx = F.col("id")
    return spark.range(0, zones * slots).select(
        (idx / slots + 1).cast("int").alias("PULocationID"),
        ((idx % slots) / (7 * 12)).cast("int").alias("hour"),
        ((idx % (7 * 12)) / 12 + 1).cast("int").alias("day_of_week"),
        (idx % 12 + 1).cast("int").alias("month"),
    )


def score_cells(cells: DataFrame, model: LinearModel | None) -> DataFrame:
    """Unrounded probability and HIGH/LOW for each cell row; no rows without a model."""
    out = cells.withColumn("is_weekend", weekend_flag(F.col("day_of_week")))
    if model is None:
        return out.select("*", F.lit(None).cast("double").alias("probability_high"),
                          F.lit(None).cast("string").alias("demand")).where(F.lit(False))
    p = model.probability(feature_values())
    return out.select("*", p.alias("probability_high")).withColumn(
        "demand", decide(F.col("probability_high"), model.cut))


def score_zone_grid(spark: SparkSession, model: LinearModel | None, zones: int = 263) -> DataFrame:
    """The model's answer for every zone and calendar slot: a dispatch planning map."""
    return score_cells(zone_slot_grid(spark, zones), model).select(
        "PULocationID", "hour", "day_of_week", "month", "is_weekend", "probability_high", "demand")
