"""Validate table constraints with Spark jobs, since Parquet does not enforce them.

A row-level rule is a named predicate. As with SQL CHECK constraints, only false is a violation; null passes.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, count, explode, when

from rowsteward.operators.joins import lookup_join, flag_matches

Rules = Mapping[str, Column]


def not_null_rules(columns: Sequence[str], prefix: str = "") -> dict[str, Column]:
    """Build one NOT NULL rule per column, named ``prefix`` plus the column name."""
    return {prefix + name: col(name).isNotNull() for name in columns}


def broken_rules(rules: Rules) -> Column:
    """Return the comma-separated names of the rules a row violates, or an empty string for a valid row."""
    return concat_ws(
        ",", *(when(~predicate, name) for name, predicate in rules.items())
    )


def find_violations(df: DataFrame, rules: Rules, rule_col: str) -> DataFrame:
    """Return one row per input row and violated rule, named in ``rule_col``. Uses a single scan and no shuffle."""
    invalid_df = df.filter(reduce(or_, (~predicate for predicate in rules.values())))
    failed_rules = array(*(when(~predicate, name) for name, predicate in rules.items()))
    return invalid_df.withColumn(rule_col, explode(failed_rules)).filter(
        col(rule_col).isNotNull()
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate key values with their ``row_count``. Keys containing a null are ignored."""
    key_counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(count("*").alias("row_count"))
    )
    return key_counts.filter(col("row_count") > 1)


def flag_duplicate_keys(
    df: DataFrame, unique_keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a flag column per named key, true when another row (even an exact duplicate) has the same key value."""
    flagged_df = df
    for flag_col, key_cols in unique_keys.items():
        flagged_df = flag_matches(
            flagged_df, find_duplicate_keys(df, key_cols), key_cols, flag_col, like=df
        )
    return flagged_df


def find_orphans(
    df: DataFrame, parent_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose foreign key is missing from ``parent_df``. Keys containing a null are ignored.

    Only distinct keys are shuffled. Missing keys are usually few enough to filter ``df`` without shuffling it.
    """
    key_cols = list(key_cols)
    referenced_keys = df.select(*key_cols).dropna().distinct()
    missing_keys = referenced_keys.join(
        parent_df.select(*key_cols).distinct(), key_cols, "left_anti"
    )
    return lookup_join(df, missing_keys, key_cols, "left_semi").select(*df.columns)
