"""Per-request models that predict latency and error probability.

Both models are linear in a few categorical features. Requests with identical features are first
aggregated into one weighted example, so the optimizer iterates over distinct feature combinations
rather than individual requests. Feature hashing needs no vocabulary and gives unseen values no effect.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expm1,
    floor,
    greatest,
    hour,
    lit,
    log1p,
    log2,
    regexp_replace,
)

from proxylake.functions.clock import timestamp_ntz_literal
from proxylake.functions.http import agent_product, is_error, normalize_route
from proxylake.schemas import DOUBLE, TEXT, build_schema
from proxylake.session import create_local_dataframe
from proxylake.sources.tables import read_table
from proxylake.workspace import Workspace

NUM_HASHED_FEATURES = 2**16
MAX_ITERATIONS = 30

# The ridge (L2) penalty, expressed as the request count at which a feature value's coefficient is shrunk by half.
SHRINKAGE_REQUESTS = 2.0


def _normalize_path_pattern() -> Column:
    """Return the route with each run of digits replaced by 0, so that numbered probes share one category."""
    return regexp_replace(normalize_route(), "[0-9]+", "0")


def _latency_features() -> dict[str, Column]:
    return {
        "shape": _normalize_path_pattern(),
        "server": col("upstream"),
        "verb": col("method"),
        "status": col("status_code"),
        "size_class": floor(log2("response_size")),
        "hour_of_day": hour("created_at"),
    }


def _error_features() -> dict[str, Column]:
    return {
        "shape": _normalize_path_pattern(),
        "server": col("upstream"),
        "verb": col("method"),
        "agent": agent_product(),
    }


def _with_features(requests: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """Add each feature as a string column, treating null as its own category."""
    return requests.withColumns(
        {name: coalesce(value.cast(TEXT), lit("?")) for name, value in features.items()}
    )


def _fit_and_save_model(
    training_df: DataFrame,
    features: Mapping[str, Column],
    estimator: LinearRegression | LogisticRegression,
    location: str,
) -> None:
    """Fit ``estimator`` on the ``features``, ``label`` and ``weight`` columns, and save the model to ``location``."""
    spark = training_df.sparkSession
    # Two dummy examples with negligible weight keep the fit well-defined on empty or single-label training data.
    dummy_df = create_local_dataframe(
        spark, build_schema(label=DOUBLE, weight=DOUBLE), [(0.0, 1e-3), (1.0, 1e-3)]
    )
    with Workspace(spark, "training") as workspace:
        training_df = workspace.materialize(
            training_df.unionByName(dummy_df, allowMissingColumns=True)
        )
        estimator.setParams(
            weightCol="weight",
            standardization=False,
            regParam=SHRINKAGE_REQUESTS / training_df.agg(F.sum("weight")).first()[0],
            maxIter=MAX_ITERATIONS,
        )
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        Pipeline(stages=[hasher, estimator]).fit(training_df).save(location)


def train_latency(history: DataFrame, location: str) -> None:
    """Train a log-latency model on requests with a duration, and save it to a new ``location``."""
    features = _latency_features()
    training_df = (
        _with_features(history.filter(col("duration_ms") >= 0), features)
        .groupBy(*features)
        .agg(avg(log1p("duration_ms")).alias("label"), count("*").alias("weight"))
    )
    _fit_and_save_model(training_df, features, LinearRegression(), location)


def score_latency(requests: DataFrame, location: str) -> DataFrame:
    """Add ``expected_ms``, predicted by the model saved at ``location``."""
    scored_df = PipelineModel.load(location).transform(
        _with_features(requests, _latency_features())
    )
    return scored_df.select(
        *requests.columns, expm1(greatest("prediction", lit(0.0))).alias("expected_ms")
    )


def train_error_risk(history: DataFrame, location: str) -> None:
    """Train an error classifier on requests with a status code, and save it to a new ``location``."""
    features = _error_features()
    training_df = (
        _with_features(history.dropna(subset="status_code"), features)
        .groupBy(*features, is_error().cast(DOUBLE).alias("label"))
        .agg(count("*").alias("weight"))
    )
    _fit_and_save_model(training_df, features, LogisticRegression(), location)


def score_error_risk(requests: DataFrame, location: str) -> DataFrame:
    """Add ``error_probability``, predicted by the model saved at ``location``. Response fields are not used."""
    scored_df = PipelineModel.load(location).transform(
        _with_features(requests, _error_features())
    )
    return scored_df.select(
        *requests.columns, vector_to_array("probability")[1].alias("error_probability")
    )


def latency_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 9, 2)
) -> DataFrame:
    """Train the latency model on the requests in ``data_dir`` before ``cutoff``, and score the later ones."""
    requests = read_table(spark, data_dir, "requests").filter(col("duration_ms") >= 0)
    location = Workspace(spark, "models").path("latency")
    is_before_cutoff = col("created_at") < timestamp_ntz_literal(cutoff)
    train_latency(requests.filter(is_before_cutoff), location)
    return score_latency(requests.filter(~is_before_cutoff), location).select(
        "id", "duration_ms", "expected_ms"
    )


def error_risk_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 9, 2)
) -> DataFrame:
    """Train the error risk model on the requests in ``data_dir`` before ``cutoff``, and score the later ones."""
    requests = read_table(spark, data_dir, "requests").dropna(subset="status_code")
    location = Workspace(spark, "models").path("error_risk")
    is_before_cutoff = col("created_at") < timestamp_ntz_literal(cutoff)
    train_error_risk(requests.filter(is_before_cutoff), location)
    scored_df = score_error_risk(requests.filter(~is_before_cutoff), location)
    return scored_df.select("id", is_error().alias("is_error"), "error_probability")
