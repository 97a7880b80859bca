"""Joins between a corpus and much smaller tables that are still too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from proxylake.operators.joins import join_groups, prefilter_by_keys


def join_findings(
    docs: DataFrame, findings: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``docs`` to ``findings`` on ``keys`` with a null-safe shuffle hash join.

    Findings grow with the corpus, so they are never broadcast. They are much smaller than the documents
    in each partition, so they form the build side and the documents are streamed without a sort.
    """
    return join_groups(docs, findings.hint("shuffle_hash"), keys, how)


def join_sparse_findings(
    docs: DataFrame, findings: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join findings that match few documents, filtering out most unmatched documents before the shuffle."""
    return join_findings(
        prefilter_by_keys(docs, findings, col("doc_id").cast("string")), findings, keys
    )
