"""Cluster client IPs by behaviour, to separate human users, apps, monitors and scanners."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from proxylake.functions.http import has_client, is_error
from proxylake.sources.tables import read_table
from proxylake.workspace import Workspace

# A feature with a smaller standard deviation across clients is constant apart from floating-point noise.
MIN_FEATURE_STDDEV = 1e-12


def compute_client_features(requests: DataFrame) -> DataFrame:
    """Return each client's request count, error rate, GET ratio and distinct-path ratio."""
    request_count = count("*")
    return (
        requests.filter(has_client())
        .groupBy("client_ip")
        .agg(
            request_count.alias("requests"),
            (count_if(is_error()) / request_count).alias("error_share"),
            (count_if(col("method") == "GET") / request_count).alias("get_share"),
            (count_distinct("path") / request_count).alias("path_variety"),
        )
    )


def _standardize_features(clients_df: DataFrame) -> list[Column]:
    """Return the non-constant features, scaled to zero mean and unit variance."""
    features = [
        col("error_share"),
        col("get_share"),
        col("path_variety"),
        log("requests"),
    ]
    stats = clients_df.agg(
        *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats, strict=True)
        if stddev is not None and stddev > MIN_FEATURE_STDDEV
    ]


def segment(requests: DataFrame, segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each client's features and its k-means cluster as ``segment``.

    Most clients make only a few requests, so many have identical feature vectors. The model is
    fitted on the distinct vectors, weighted by client count.
    """
    workspace = Workspace(requests.sparkSession, "segments")
    clients_df = workspace.materialize(compute_client_features(requests))
    features = _standardize_features(clients_df)
    if not features:
        return clients_df.withColumn("segment", lit(0))
    vectors_df = clients_df.withColumn("point", array_to_vector(array(*features)))
    kmeans = KMeans(
        k=segments,
        seed=seed,
        maxIter=40,
        featuresCol="point",
        weightCol="count",
        predictionCol="segment",
    )
    return (
        kmeans.fit(workspace.materialize(vectors_df.groupBy("point").count()))
        .transform(vectors_df)
        .drop("point")
    )


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the clients of the ``requests`` table in ``data_dir`` into five behavioural segments."""
    return segment(read_table(spark, data_dir, "requests"))
