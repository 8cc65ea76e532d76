"""Models over curated data, trained and applied with Spark MLlib.

* Correction model: which automatic answers will a rep correct?  Trained on
  automatic answers that later got a dated rep answer (label: the rep's value
  differs from the automatic one), applied to automatic answers with no dated
  rep answer yet.
* Duration model: expected visit minutes from rep, store, local time of day,
  weekday and the questions usual in the store so far, for route scheduling.

Both hold out the most recent visits (by time) to measure error, and both
fit with distributed MLlib estimators; no data is collected to the driver
except one time cut-off.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.config import DEFAULT_CONFIG, AuditConfig
from shelfsight.functions.text import is_numeric_text, normalized_text, trim_white_space
from shelfsight.plans.answers import KEYS, AnswerInputs
from shelfsight.plans.visits import one_row_per_visit
from shelfsight.session import materialize
from shelfsight.sources.raw import RawTables

# Share of labelled rows, oldest first, used for training; the rest is held out.
TRAIN_SHARE = 0.8


def _hour(ts: F.Column) -> F.Column:
    """Hour of day of a (local) timestamp, read without the session time zone."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / F.lit(3600)).cast("double")


def _weekday(ts: F.Column) -> F.Column:
    """Day of week 0-6 of a (local) timestamp, read without the session time zone."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(86400)), F.lit(7)).cast("double")


def _time_split(df: DataFrame, time_col: str, share: float = TRAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """Older rows and newer ones; rows without a time count as older."""
    cut = df.agg(F.percentile_approx(F.unix_seconds(F.col(time_col)), share, 10_000).alias("c")).first()["c"]
    if cut is None:
        return df, df.limit(0)
    newer = F.coalesce(F.unix_seconds(F.col(time_col)) > cut, F.lit(False))
    return df.where(~newer), df.where(newer)


@dataclass
class FittedModel:
    """A fitted pipeline with its held-out score and the score of a constant baseline."""

    model: PipelineModel | DurationModel
    holdout_metric: float
    baseline_metric: float
    metric: str


# --- correction model --------------------------------------------------------------

def correction_examples(auto: DataFrame, user: DataFrame) -> DataFrame:
    """Automatic answers with features and, where a dated rep answer exists, a correction label."""
    dated = user.where(F.col("created_at").isNotNull()).select(*KEYS, F.col("value").alias("_user_value"))
    numeric = F.coalesce(is_numeric_text("answer"), F.lit(False))
    # A dated rep answer that differs from the automatic one (NULLs compared as values) is a correction.
    differs = ~normalized_text("answer").eqNullSafe(normalized_text("_user_value"))
    label = F.when(F.col("_dated"), differs.cast("double"))
    return (
        auto.join(dated.withColumn("_dated", F.lit(True)), KEYS, "left")
        .select(
            *KEYS, "resp_id", "completed_at",
            F.coalesce(normalized_text("question_type"), F.lit("none")).alias("type_key"),
            F.col("question_id").cast("string").alias("question_key"),
            F.coalesce(normalized_text("answer"), F.lit("none")).alias("answer_key"),
            numeric.cast("double").alias("answer_is_number"),
            F.coalesce(F.when(numeric, trim_white_space("answer").try_cast("double")), F.lit(0.0)).alias("answer_number"),
            F.coalesce(_hour(F.col("completed_at")).cast("int").cast("string"), F.lit("none")).alias("hour_key"),
            F.coalesce(F.col("_dated"), F.lit(False)).alias("has_user_answer"),
            label.alias("label"),
        )
    )


# Width of the hashed one-hot space for categorical features.
HASHED_FEATURES = 1 << 14


def _correction_pipeline() -> Pipeline:
    # Question, type, answer text and hour are hashed one-hot features: no
    # dictionary of categories is built on the driver, however many there are.
    cats = FeatureHasher(
        inputCols=["type_key", "question_key", "answer_key", "hour_key"], outputCol="cats_v", numFeatures=HASHED_FEATURES
    )
    assembler = VectorAssembler(inputCols=["cats_v", "answer_is_number", "answer_number"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.05, maxIter=50)
    return Pipeline(stages=[cats, assembler, lr])


def fit_correction_model(examples: DataFrame) -> FittedModel:
    """Fit on the older labelled answers; report held-out log loss against the base rate."""
    labelled = examples.where(F.col("has_user_answer"))
    train, test = _time_split(labelled, "completed_at")
    model = _correction_pipeline().fit(train)
    base_rate = train.agg(F.avg("label")).first()[0] or 0.5
    scored = model.transform(test).withColumn("_p", vector_to_array("probability")[1])
    eps = 1e-9

    def log_loss(p: F.Column) -> float:
        p = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
        loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
        value = scored.agg(F.avg(loss)).first()[0]
        return float("nan") if value is None else float(value)

    return FittedModel(model, log_loss(F.col("_p")), log_loss(F.lit(float(base_rate))), "log_loss")


def score_corrections(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Correction probability of every automatic answer that has no dated rep answer yet."""
    pending = examples.where(~F.col("has_user_answer"))
    return model.transform(pending).select(
        *KEYS, "resp_id", vector_to_array("probability")[1].alias("correction_probability")
    )


def auto_answer_override_model(inputs: AnswerInputs) -> DataFrame:
    examples = materialize(correction_examples(inputs.auto, inputs.user))
    fitted = fit_correction_model(examples)
    return score_corrections(fitted.model, examples)


# --- duration model ---------------------------------------------------------------

def duration_examples(
    visits_curated: DataFrame, auto: DataFrame, user: DataFrame, cfg: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per curated visit with duration features; ``label`` is set for plausible durations.

    The features are known before the visit starts: the questions to plan for are those answered per
    visit to the same store on all earlier days.  A store without earlier days is marked as new.
    """
    visits = one_row_per_visit(visits_curated).withColumn("_day", F.floor(F.unix_seconds("created_at_ts") / F.lit(86400)))
    answered = (
        auto.select(*KEYS).unionByName(user.select(*KEYS)).distinct()
        .groupBy("visit_id").agg(F.count(F.lit(1)).alias("_questions"))
    )
    # One row per store and day, so the window stays small for the busiest store.
    days = visits.select("visit_id", "store_id", "_day").join(answered, "visit_id", "left").groupBy("store_id", "_day").agg(
        F.sum(F.coalesce("_questions", F.lit(0))).alias("_questions"), F.count(F.lit(1)).alias("_visits")
    )
    earlier = Window.partitionBy("store_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    planned = days.select(
        "store_id", "_day", (F.sum("_questions").over(earlier) / F.sum("_visits").over(earlier)).alias("planned_questions")
    )
    d = F.col("duration_min")
    return (
        visits.join(planned, ["store_id", "_day"], "left")
        .select(
            "visit_id", "user_id", "store_id", "created_at_ts", "duration_min",
            _hour(F.col("created_at_ts")).cast("string").alias("hour"),
            _weekday(F.col("created_at_ts")).cast("string").alias("weekday"),
            F.col("planned_questions").isNull().cast("string").alias("new_store"),
            F.coalesce(F.col("planned_questions"), F.lit(0.0)).alias("planned_questions"),
            F.when((d >= 0) & (d <= F.lit(cfg.max_visit_minutes)), d).alias("label"),
        )
    )


# A rep's, store's or hour's own effect counts for half once it has this many visits.
PRIOR_VISITS = 50


@dataclass
class DurationModel:
    """A fitted pipeline with what it needs to know of each store and rep: the visits trained on and their total minutes."""

    known: dict[str, DataFrame]
    mean: float
    pipeline: PipelineModel | None = None

    def with_effects(self, examples: DataFrame, trained_on: bool = False) -> DataFrame:
        """Adds how much longer than the mean visits to the store and by the rep take, shrunk towards 0 where few are known.

        A visit that was trained on is left out of its own store's and rep's figures.
        """
        own = F.lit(int(trained_on))
        minutes = F.col("label") if trained_on else F.lit(0.0)
        for key, known in self.known.items():
            visits = F.col("_visits") - own
            effect = (F.col("_minutes") - minutes - visits * F.lit(self.mean)) / (visits + PRIOR_VISITS)
            examples = examples.join(known, key, "left").withColumn(f"{key}_effect", F.coalesce(effect, F.lit(0.0))).drop("_visits", "_minutes")
        return examples

    def transform(self, examples: DataFrame) -> DataFrame:
        return self.pipeline.transform(self.with_effects(examples))


def _duration_pipeline(penalty: float) -> Pipeline:
    # Only the few hours and weekdays are hashed; stores and reps, which are many and
    # keep arriving, each have a figure of their own.
    cats = FeatureHasher(inputCols=["hour", "weekday", "new_store"], outputCol="cats_v", numFeatures=HASHED_FEATURES)
    assembler = VectorAssembler(inputCols=["cats_v", "planned_questions", "store_id_effect", "user_id_effect"], outputCol="features")
    # Penalise raw coefficients, so rarely seen hours shrink towards the mean.
    lr = LinearRegression(
        featuresCol="features", labelCol="label", regParam=penalty, elasticNetParam=0.0, standardization=False, maxIter=50
    )
    return Pipeline(stages=[cats, assembler, lr])


def fit_duration_model(examples: DataFrame) -> FittedModel:
    """Fit on the older visits; report held-out RMSE against predicting the training mean."""
    labelled = examples.where(F.col("label").isNotNull())
    train, test = _time_split(labelled, "created_at_ts")
    known = train.agg(F.count("label").alias("visits"), F.avg("label").alias("mean"), F.stddev("label").alias("spread")).first()
    totals = {
        key: materialize(train.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("label").alias("_visits"), F.sum("label").alias("_minutes")))
        for key in ("store_id", "user_id")
    }
    model = DurationModel(totals, float(known["mean"] or 0.0))
    # The regression averages over rows and divides its penalty by the label's spread.
    pipeline = _duration_pipeline(PRIOR_VISITS * (known["spread"] or 1.0) / max(known["visits"], 1))
    model.pipeline = pipeline.fit(model.with_effects(train, trained_on=True))
    evaluator = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")
    holdout = evaluator.evaluate(model.transform(test))
    baseline = evaluator.evaluate(test.withColumn("prediction", F.lit(model.mean)))
    return FittedModel(model, holdout, baseline, "rmse")


def predict_durations(model: DurationModel, examples: DataFrame) -> DataFrame:
    return model.transform(examples).select(
        "visit_id", "user_id", "store_id", "duration_min", F.col("prediction").alias("predicted_minutes")
    )


def visit_duration_model(inputs: AnswerInputs) -> DataFrame:
    examples = materialize(duration_examples(inputs.visits, inputs.auto, inputs.user))
    fitted = fit_duration_model(examples)
    return predict_durations(fitted.model, examples)


# --- entry points of (spark, root) ----------------------------------------------

def build_auto_answer_override_model(spark: SparkSession, root: str) -> DataFrame:
    return auto_answer_override_model(AnswerInputs(RawTables.from_folder(spark, root)))


def build_visit_duration_model(spark: SparkSession, root: str) -> DataFrame:
    return visit_duration_model(AnswerInputs(RawTables.from_folder(spark, root)))

