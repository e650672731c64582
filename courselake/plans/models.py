"""Learned views of student activity: at-risk prediction and activity profiles.

Both build one feature row per student and course from the analytics tables
(page views and z-score, submission status counts, course scores) with
DataFrame joins, then fit a Spark ML model, so training and scoring run as
distributed jobs. Fitting reads the features several times (scaling,
iterations, scoring), so the feature table, one row per student and course,
is checkpointed to the session's checkpoint folder first: the request log is
aggregated once, and a lost executor does not send the fit back to it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.plans.analytics import DEFAULT_AS_OF, assignment_submissions_scores, page_view_zscores, user_course_scores
from courselake.session import checkpoint_root

Tables = Mapping[str, DataFrame]

LOW_FINAL_SCORE = 60.0
HOLDOUT_BUCKETS = 5
RISK_FEATURES = [
    "log_page_views",
    "user_page_views_zscore",
    "missing_share",
    "late_share",
    "on_time_share",
    "n_submissions",
    "current_score_filled",
    "has_current_score",
]
CLUSTER_FEATURES = ["log_page_views", "on_time_share", "late_share", "missing_share", "current_score_filled", "has_current_score"]


def student_features(lms: Tables, as_of: str = DEFAULT_AS_OF, states: tuple[str, ...] = ("active", "completed")) -> DataFrame:
    """One feature row per enrolled (student, course), keyed by short ids.

    Page views and z-score; shares of submissions missing, late and on time at
    ``as_of``; the greatest current and final course scores (nulls kept, and a
    filled copy with an indicator for the current score).
    """
    z = page_view_zscores(lms["enrollment_dim"], lms["requests"])
    if states != ("active", "completed"):
        allowed = (
            lms["enrollment_dim"]
            .filter((F.col("type") == "StudentEnrollment") & F.col("workflow_state").isin(list(states)))
            .select("user_id", "course_id")
            .distinct()
        )
        z = z.join(allowed, ["user_id", "course_id"], "left_semi")
    users = lms["user_dim"].select(F.col("id").alias("user_id"), F.col("canvas_id").alias("canvas_user_id"))
    courses = lms["course_dim"].select(F.col("id").alias("course_id"), F.col("canvas_id").alias("canvas_course_id"))
    base = z.join(users, "user_id", "inner").join(courses, "course_id", "inner")
    keys = ["canvas_user_id", "canvas_course_id"]
    status = (
        assignment_submissions_scores(lms, as_of)
        .groupBy(F.col("user_id").alias("canvas_user_id"), F.col("course_id").alias("canvas_course_id"))
        .agg(
            F.count(F.lit(1)).alias("n_submissions"),
            F.count_if(F.col("assignment_status") == "missing").alias("n_missing"),
            F.count_if(F.col("assignment_status") == "late").alias("n_late"),
            F.count_if(F.col("assignment_status") == "on_time").alias("n_on_time"),
        )
    )
    scores = (
        user_course_scores(lms)
        .groupBy(F.col("user_id").alias("canvas_user_id"), F.col("course_id").alias("canvas_course_id"))
        .agg(F.max("current_score").alias("current_score"), F.max("final_score").alias("final_score"))
    )
    rows = base.join(status, keys, "left").join(scores, keys, "left")
    n = F.coalesce(F.col("n_submissions"), F.lit(0))

    def share(c):
        return F.when(n > 0, F.coalesce(F.col(c), F.lit(0)) / n).otherwise(F.lit(0.0))

    return rows.select(
        F.col("canvas_user_id").alias("user_id"),
        F.col("canvas_course_id").alias("course_id"),
        "user_page_views",
        F.log1p(F.col("user_page_views").cast("double")).alias("log_page_views"),
        "user_page_views_zscore",
        n.cast("double").alias("n_submissions"),
        share("n_missing").alias("missing_share"),
        share("n_late").alias("late_share"),
        share("n_on_time").alias("on_time_share"),
        "current_score",
        F.coalesce(F.col("current_score"), F.lit(0.0)).alias("current_score_filled"),
        F.col("current_score").isNotNull().cast("double").alias("has_current_score"),
        "final_score",
    )


def _staged(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the session's checkpoint folder, lineage cut."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _holdout(user_col: str = "user_id", course_col: str = "course_id") -> F.Column:
    """Deterministic one-in-five holdout by a hash of the (student, course) key."""
    return F.pmod(F.xxhash64(user_col, course_col), F.lit(HOLDOUT_BUCKETS)) == 0


def predict_at_risk_students(lms: Tables, as_of: str = DEFAULT_AS_OF, threshold: float = LOW_FINAL_SCORE) -> DataFrame:
    """Probability that each active student ends the course with a final score below ``threshold``.

    Fits a standardized logistic regression on students with a known final
    score outside the holdout; scores everyone. ``low_final`` is the known
    outcome (null when unknown) and ``is_holdout`` marks rows kept out of
    training, so accuracy can be measured on them.
    """
    feats = student_features(lms, as_of, states=("active",))
    feats = _staged(
        feats.withColumn(
            "low_final", F.when(F.col("final_score").isNotNull(), (F.col("final_score") < threshold).cast("double"))
        ).withColumn("is_holdout", _holdout())
    )
    assembler = VectorAssembler(inputCols=RISK_FEATURES, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="low_final", maxIter=50, regParam=0.01)
    train = feats.filter(F.col("low_final").isNotNull() & ~F.col("is_holdout"))
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(feats)
    return scored.select(
        "user_id",
        "course_id",
        "user_page_views",
        "user_page_views_zscore",
        "missing_share",
        "late_share",
        "current_score",
        "final_score",
        "low_final",
        "is_holdout",
        vector_to_array("probability")[1].alias("risk_probability"),
        (F.col("prediction") == 1.0).alias("predicted_at_risk"),
    )


def student_activity_clusters(lms: Tables, as_of: str = DEFAULT_AS_OF, k: int = 4, seed: int = 7) -> DataFrame:
    """Activity profile (k-means cluster) of each enrolled student and course.

    Features: log page views, shares of on-time, late and missing submissions,
    and the current score with a has-score flag, standardized. Lloyd
    iterations run as distributed aggregations over the feature rows.
    """
    feats = _staged(student_features(lms, as_of))
    assembler = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw_features", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    km = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=30)
    model = Pipeline(stages=[assembler, scaler, km]).fit(feats)
    out = model.transform(feats)
    return out.select(
        "user_id",
        "course_id",
        "user_page_views",
        "on_time_share",
        "late_share",
        "missing_share",
        "current_score",
        F.col("cluster").cast("int").alias("cluster"),
        vector_to_array("features").alias("scaled_features"),
    )
