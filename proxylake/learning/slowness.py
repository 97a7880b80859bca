"""Estimate each upstream's relative latency, controlling for the paths it serves."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, log1p

from proxylake.functions.http import strip_query_string
from proxylake.session import cached
from proxylake.sources.tables import read_table
from proxylake.workspace import Workspace


def slowness_factors(requests: DataFrame, passes: int = 10) -> DataFrame:
    """Decompose log latency into a path effect and an upstream effect, using alternating least squares.

    A ``slowness`` above 1 means the upstream is slower than others on the same paths.

    Requests are aggregated once per path and upstream, then partitioned by path and cached. The upstream
    effects are materialized so that their size is known. As long as they are small enough to broadcast,
    an iteration does not shuffle the cached aggregates.
    """
    workspace = Workspace(requests.sparkSession, "slowness")
    stats_df = (
        requests.dropna(subset=["upstream", "path"])
        .filter(col("duration_ms") >= 0)
        .groupBy(strip_query_string().alias("path"), "upstream")
        .agg(count("*").alias("rows"), F.sum(log1p("duration_ms")).alias("log_total"))
    )
    path_window = Window.partitionBy("path")
    row_count = col("rows")
    log_total = col("log_total")
    path_effect = F.sum(log_total - row_count * col("effect")).over(
        path_window
    ) / F.sum(row_count).over(path_window)
    upstream_effect = F.sum(log_total - row_count * col("path_effect")) / F.sum(
        row_count
    )

    def update_effects(df: DataFrame) -> DataFrame:
        by_upstream = df.withColumn("path_effect", path_effect).groupBy("upstream")
        return workspace.materialize(
            by_upstream.agg(
                F.sum(row_count).alias("requests"), upstream_effect.alias("effect")
            )
        )

    with cached(stats_df.repartition("path").sortWithinPartitions("path")) as stats_df:
        effects_df = update_effects(stats_df.withColumn("effect", lit(0.0)))
        for _ in range(passes - 1):
            effects_df = update_effects(stats_df.join(effects_df, "upstream"))
    return effects_df.select("upstream", "requests", exp("effect").alias("slowness"))


def upstream_slowness_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upstream's slowness, adjusted for its path mix, from ``raw_requests`` in ``data_dir``."""
    return slowness_factors(read_table(spark, data_dir, "raw_requests"))
