"""Column-level data quality checks, batched to minimize table scans."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructType

from proxylake.functions.http import ACCEPTED_METHODS
from proxylake.functions.numbers import total
from proxylake.operators.idsets import find_duplicate_keys

NOT_NULL = "not_null"
UNIQUE = "unique"
NON_NEGATIVE = "non_negative"
ACCEPTED_VALUES = "accepted_values"

# Check types that count failures as distinct invalid values rather than rows.
VALUE_COUNTED_CHECK_TYPES = (UNIQUE, ACCEPTED_VALUES)


@dataclass(frozen=True)
class Check:
    """A check of type ``kind`` on a single ``column``. Nulls violate only ``not_null``."""

    column: str
    kind: str
    accepted: tuple[str, ...] | None = None

    @property
    def name(self) -> str:
        return f"{self.kind}({self.column})"

    def fits(self, schema: StructType) -> bool:
        """Return whether the check can run on a table with this schema."""
        if self.column not in schema.names:
            return False
        column_type = schema[self.column].dataType
        if self.kind == NON_NEGATIVE:
            return isinstance(column_type, IntegralType)
        if self.kind == ACCEPTED_VALUES:
            return self.accepted is not None and isinstance(
                column_type, IntegralType | StringType
            )
        return self.kind in (NOT_NULL, UNIQUE)

    def renamed(self, column_mapping: Mapping[str, str]) -> "Check":
        return replace(self, column=column_mapping.get(self.column, self.column))

    def labels(self) -> list[Column]:
        return [
            lit(self.column).alias("column_name"),
            lit(self.kind).alias("check_type"),
        ]

    def broken(self) -> Column:
        """Return a non-null predicate for violating rows. Uniqueness cannot be evaluated per row."""
        value = col(self.column)
        if self.kind == NOT_NULL:
            return value.isNull()
        if self.kind == NON_NEGATIVE:
            return value.isNotNull() & (value < 0)
        if self.kind == ACCEPTED_VALUES:
            return value.isNotNull() & ~value.cast("string").isin(*self.accepted)
        raise ValueError(f"{self.name} is not a check of single rows")


# Checks on requests, using the archive's column names.
REQUEST_CHECKS = (
    Check("id", UNIQUE),
    Check("id", NOT_NULL),
    Check("method", NOT_NULL),
    Check("method", ACCEPTED_VALUES, ACCEPTED_METHODS),
    Check("status_code", NOT_NULL),
    Check("duration_ms", NOT_NULL),
    Check("duration_ms", NON_NEGATIVE),
    Check("response_size", NOT_NULL),
    Check("response_size", NON_NEGATIVE),
    Check("created_at", NOT_NULL),
)
# All row-level checks that can block publishing. A null upstream blocks it by failing a mart assertion.
ROW_CHECKS = (
    *(check for check in REQUEST_CHECKS if check.kind != UNIQUE),
    Check("upstream", NOT_NULL),
)
# The columns that marts and assertions read, so a request's long text columns can be pruned.
CHECKED_COLUMNS = tuple(dict.fromkeys(check.column for check in ROW_CHECKS))


def violates_any(checks: Sequence[Check]) -> Column:
    return reduce(or_, (check.broken() for check in checks))


def violated_check_names(checks: Sequence[Check]) -> Column:
    """Return an array of the names of the checks a row violates, computed only for invalid rows."""
    names = array_compact(
        array(*(when(check.broken(), check.name) for check in checks))
    )
    return when(violates_any(checks), names).otherwise(array())


def find_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return each row once per check it violates, with the check's labels and ``bad_value`` as a string."""
    violations = [
        when(
            check.broken(),
            struct(
                *check.labels(), col(check.column).cast("string").alias("bad_value")
            ),
        )
        for check in checks
    ]
    return df.filter(violates_any(checks)).select(
        inline(array_compact(array(*violations))), "*"
    )


def evaluate_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Count the violations of each check, over the whole table or grouped by the ``by`` columns.

    ``check_index`` is the check's position in ``checks``. ``violating_rows`` counts rows. ``failures``
    is the same, except that ``unique`` and ``accepted_values`` count distinct invalid values.
    Without ``by`` there is exactly one row per check; with it, a passing check may have none.

    Each ``unique`` check reads only its own column. All others share one scan grouped by the invalid
    values, so partial aggregation collapses the valid rows into one group before the shuffle.
    """

    def build_result_columns(
        index: int, violating_rows: Column, failures: Column
    ) -> list[Column]:
        counts = [violating_rows.alias("violating_rows"), failures.alias("failures")]
        return [lit(index).alias("check_index"), *checks[index].labels(), *counts]

    invalid_values = []
    count_exprs = []
    result_structs = []
    results = []
    for index, check in enumerate(checks):
        if check.kind == UNIQUE:
            duplicate_keys = find_duplicate_keys(
                df.filter(col(check.column).isNotNull()), check.column, by
            )
            results.append(
                duplicate_keys.groupBy(*by).agg(
                    *build_result_columns(index, total("count"), count("*"))
                )
            )
            continue
        count_exprs.append(count_if(check.broken()).alias(f"rows_{index}"))
        violating_rows = failures = total(f"rows_{index}")
        if check.kind == ACCEPTED_VALUES:
            invalid_values.append(
                when(check.broken(), col(check.column)).alias(f"value_{index}")
            )
            failures = count_distinct(f"value_{index}")
        result_structs.append(
            struct(*build_result_columns(index, violating_rows, failures))
        )
    if result_structs:
        partial_counts = df.groupBy(*by, *invalid_values).agg(*count_exprs)
        results.append(
            partial_counts.groupBy(*by)
            .agg(array(*result_structs).alias("results"))
            .select(*by, inline("results"))
        )
    return reduce(DataFrame.unionByName, results)
