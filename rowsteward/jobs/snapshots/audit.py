"""Audit each server's settings against a tuning profile."""

import re
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    map_from_arrays,
    struct,
    try_element_at,
    when,
)

from rowsteward.jobs.snapshots.history import RESTART_CONTEXT, get_latest_settings
from rowsteward.sources.inputs import read_table

# The target settings for a small server.
SMALL_SERVER_PROFILE = (
    "max_connections=100",
    "shared_buffers=512MB",
    "effective_cache_size=1536MB",
    "maintenance_work_mem=128MB",
    "checkpoint_completion_target=0.9",
    "wal_buffers=16MB",
    "default_statistics_target=100",
    "random_page_cost=1.1",
    "effective_io_concurrency=200",
    "work_mem=2621kB",
    "min_wal_size=1GB",
    "max_wal_size=4GB",
    "synchronous_commit=off",
    "autovacuum_naptime=15",
    "autovacuum_vacuum_threshold=25",
    "autovacuum_vacuum_scale_factor=0.05",
    "autovacuum_vacuum_cost_delay=5",
    "autovacuum_vacuum_cost_limit=500",
)

# Bytes per size unit.
_UNIT_BYTES = {"B": 1, "kB": 1 << 10, "8kB": 8 << 10, "MB": 1 << 20, "GB": 1 << 30}

_NUMBER_PATTERN = r"-?[0-9]{1,18}(?:\.[0-9]{1,9})?"


def settings_audit(
    spark: SparkSession,
    input_dir: str,
    *,
    profile: Sequence[str] = SMALL_SERVER_PROFILE,
) -> DataFrame:
    """Compare each server's current settings with a tuning profile and flag corrections that require a restart.

    Each ``name=target`` gets a ``verdict``. Numbers are compared exactly, with sizes normalized to bytes, and are
    ``below``, ``equal`` or ``above``. Strings are ``equal`` or ``differs``. A setting can also be ``missing`` or
    ``unreadable``.
    """
    servers = get_latest_settings(read_table(spark, input_dir, "server_snapshots"))
    entry = get(F.filter("settings", lambda item: item["name"] == col("name")), 0)
    with_targets = servers.select(
        "*", inline(array(*map(_parse_target_setting, profile)))
    ).withColumn("entry", entry)
    setting = col("entry.setting")
    target = col("number")
    unit_bytes = map_from_arrays(
        lit(list(_UNIT_BYTES)), lit(list(_UNIT_BYTES.values()))
    )
    multiplier = when(
        col("is_size"), try_element_at(unit_bytes, col("entry.unit"))
    ).otherwise(1)
    actual = (
        when(setting.rlike(rf"^{_NUMBER_PATTERN}\z"), setting.try_cast("decimal(27,9)"))
        * multiplier
    )
    verdict = (
        when(setting.isNull(), "missing")
        .when(
            target.isNull(), when(setting == col("text"), "equal").otherwise("differs")
        )
        .when(actual < target, "below")
        .when(actual == target, "equal")
        .when(actual > target, "above")
        .otherwise("unreadable")
    )
    needs_restart = (col("verdict") != "equal") & col("entry.context").eqNullSafe(
        RESTART_CONTEXT
    )
    return with_targets.withColumn("verdict", verdict).select(
        "server",
        "name",
        "entry.setting",
        "entry.unit",
        "verdict",
        needs_restart.alias("needs_restart"),
    )


def _parse_target_setting(assignment: str) -> Column:
    name, _, text = assignment.partition("=")
    match = re.fullmatch(f"({_NUMBER_PATTERN})(B|kB|MB|GB)?", text)
    number = Decimal(match[1]) * _UNIT_BYTES.get(match[2], 1) if match else None
    fields = struct(*map(lit, (name, text, number, bool(match and match[2]))))
    return fields.cast(
        "struct<name string, text string, number decimal(38,9), is_size boolean>"
    )
