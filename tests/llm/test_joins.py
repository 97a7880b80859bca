"""Tests for the join key prefilter applied before joins with the corpus."""

from pyspark.sql.functions import col

from proxylake.llm.joins import prefilter_by_keys
from tests.llm.corpora import table


def test_prefilter_keeps_all_matching_keys_with_few_false_positives(spark):
    join_keys = [None, *range(0, 20_000, 10)]
    df = table(spark, "key bigint", [(key,) for key in (None, *range(20_000))])
    filtered_df = prefilter_by_keys(
        df, table(spark, "key bigint", [(key,) for key in join_keys * 2]), col("key")
    )
    retained_keys = [key for (key,) in filtered_df.collect()]
    assert (
        set(retained_keys) >= set(join_keys)
        and len(retained_keys) < len(join_keys) + 10
    )
