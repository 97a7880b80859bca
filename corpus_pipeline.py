"""Build a training mix from raw documents using five ``proxylake.llm`` stages.

Each stage consumes the full output of the previous one, which is first materialized as Parquet in
shared storage. Losing an executor therefore only requires rerunning its active tasks.

Edge cases: null, empty and short texts are dropped in the first stage, and duplicate rows in the second.
A null id, language or source does not exclude a document. Columns outside the ``documents`` schema
pass through unchanged, except one named ``copy``. An empty input table produces an empty mix.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from proxylake.llm.decontamination import drop_contaminated
from proxylake.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from proxylake.llm.near_duplicates import drop_near_duplicates
from proxylake.llm.quality import drop_low_quality
from proxylake.llm.substrings import deduplicate_substrings
from proxylake.llm.tables import ScratchSpace, read_corpus


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and entire sources in which most documents fail."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (similarity threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeat occurrences of passages of 20 or more words, and drop documents left empty."""
    return deduplicate_substrings(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the source weights, returning one row per ``copy``."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs)))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``documents``, deleting each intermediate table once the next is written."""
    docs = read_corpus(spark, sf_dir)
    scratch = ScratchSpace(spark, "documents")
    for name, stage in STAGES:
        with scratch:
            scratch = ScratchSpace(spark, name)
            docs = scratch.materialize(stage(spark, docs, sf_dir))
    return docs
