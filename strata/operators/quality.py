"""Data-quality operators: null profiles, repeated keys, exact duplicates and rule gates.

All of them are aggregates with map-side partial aggregation, so a hot key or a heavily
repeated row is collapsed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAILED_RULES = "_failed_rules"


def profile_nulls(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, null_count) for every column, in one pass over the table."""
    counts = df.agg(
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]
    )
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.inline(pairs)).select(
        F.lit(table_name).alias("table_name"), "column_name", "null_count"
    )


def profile_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """(key_value, row_count) for key values seen more than once; null is one value."""
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def exact_duplicates(df: DataFrame) -> DataFrame:
    """One row: (duplicate_groups, surplus_rows) over rows equal in every column, null = null."""
    groups = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    repeated = groups.filter(F.col("_n") > 1)
    return repeated.agg(
        F.count(F.lit(1)).alias("duplicate_groups"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def rule_failures(rules: Mapping[str, str]):
    """Array of the names of rules that are not true for a row; a null result fails."""
    return F.filter(
        F.array(
            *[
                F.when(F.coalesce(F.expr(predicate), F.lit(False)), F.lit(None)).otherwise(
                    F.lit(name)
                )
                for name, predicate in rules.items()
            ]
        ),
        lambda x: x.isNotNull(),
    )


def expect_or_drop(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Keep rows for which every named SQL rule is true; a rule that yields null fails."""
    for predicate in rules.values():
        df = df.filter(F.expr(predicate))
    return df


def split_by_rules(df: DataFrame, rules: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, failing rows with the names of the rules they failed).

    The passing side filters by the rules themselves, so that they reach the scan.
    """
    failed = df.withColumn(FAILED_RULES, rule_failures(rules)).filter(F.size(FAILED_RULES) > 0)
    return expect_or_drop(df, rules), failed


def not_null_rules(*keys: str) -> dict[str, str]:
    """The standard key gate: rule1, rule2 ... saying each key is not null."""
    return {f"rule{i + 1}": f"{k} IS NOT NULL" for i, k in enumerate(keys)}


def counts_by_rules(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """One row: (rows_in, rows_kept, rows_dropped) under the rules, in one pass."""
    keep = F.lit(True)
    for predicate in rules.values():
        keep = keep & F.coalesce(F.expr(predicate), F.lit(False))
    return df.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(keep).alias("rows_kept"),
        F.count_if(~keep).alias("rows_dropped"),
    )


def select_present(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project the named columns that exist, in the given order."""
    return df.select(*[n for n in names if n in df.columns])
