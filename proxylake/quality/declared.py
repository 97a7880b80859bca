"""User-defined data quality checks, configured as rows of a rules table."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, when

from proxylake.quality.checks import ACCEPTED_VALUES, Check, evaluate_checks
from proxylake.schemas import BIGINT, INT, build_schema
from proxylake.session import create_local_dataframe
from proxylake.sources.tables import read_table


def _rule_to_check(rule: Row) -> Check:
    if rule.check_type != ACCEPTED_VALUES or rule.accepted_values is None:
        return Check(rule.column_name, rule.check_type)
    return Check(
        rule.column_name,
        rule.check_type,
        tuple(sorted(set(rule.accepted_values) - {None})),
    )


def run_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate the rules and return one row per rule, with status ``pass``, ``fail`` or ``invalid``.

    Rules are hand-written configuration that determines the query plan, so they are collected to the
    driver first. A rule that cannot run against the schema is reported as invalid without blocking
    the others. Equivalent rules are evaluated once.
    """
    spark = df.sparkSession
    checks_by_rule_id = {rule.rule_id: _rule_to_check(rule) for rule in rules.collect()}
    checks = [
        check
        for check in dict.fromkeys(checks_by_rule_id.values())
        if check.fits(df.schema)
    ]
    index_by_check = {check: index for index, check in enumerate(checks)}
    rule_check_indexes = [
        (rule_id, index_by_check.get(check))
        for rule_id, check in checks_by_rule_id.items()
    ]
    if checks:
        results = evaluate_checks(df, checks)
    else:
        results = create_local_dataframe(
            spark, build_schema(check_index=INT, violating_rows=BIGINT, failures=BIGINT)
        )
    failures = col("failures")
    status = when(failures == 0, "pass").when(failures > 0, "fail").otherwise("invalid")
    return (
        create_local_dataframe(
            spark, build_schema(rule_id=BIGINT, check_index=INT), rule_check_indexes
        )
        .join(results, "check_index", "left")
        .select("rule_id", status.alias("status"), "violating_rows", "failures")
    )


def declared_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rules in ``data_dir`` against its archive."""
    return run_rules(
        read_table(spark, data_dir, "raw_requests"),
        read_table(spark, data_dir, "check_rules"),
    )
