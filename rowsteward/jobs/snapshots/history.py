"""Change detection across each server's snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    col,
    count,
    explode,
    get,
    inline,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from rowsteward.functions.arrays import deduplicate_by_fields
from rowsteward.functions.units import parse_lsn
from rowsteward.operators.ordered import with_previous_row
from rowsteward.sources.inputs import read_table

SETTING_CHANGE_COLUMNS = ["name", "change_kind", "old_setting", "new_setting"]

# Settings with this context only take effect after a server restart.
RESTART_CONTEXT = "postmaster"

_SNAPSHOT_ORDER = ["taken_at", "snapshot_id"]
_COUNTER_COLUMNS = [
    "log_bytes",
    "checkpoints_timed",
    "checkpoint_write_time",
    "checkpoint_sync_time",
]


def counter_deltas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute WAL volume and checkpoint cost between consecutive snapshots of each server.

    Snapshots with an invalid LSN are skipped, and deltas are never computed across a counter reset.
    """
    valid_snapshots = (
        read_table(spark, input_dir, "server_snapshots")
        .withColumn("log_bytes", parse_lsn(col("lsn")))
        .select("server", *_SNAPSHOT_ORDER, "stats_reset", *_COUNTER_COLUMNS)
        .dropna(subset=["stats_reset", "log_bytes"])
    )
    with_previous = with_previous_row(
        valid_snapshots,
        ["server"],
        _SNAPSHOT_ORDER,
        ["snapshot_id", "stats_reset", *_COUNTER_COLUMNS],
    )
    wal_bytes, checkpoints, write_ms, sync_ms = (
        col(name) - col("previous")[name] for name in _COUNTER_COLUMNS
    )
    return with_previous.filter(
        col("stats_reset") == col("previous.stats_reset")
    ).select(
        "snapshot_id",
        "server",
        col("previous.snapshot_id").alias("previous_id"),
        wal_bytes.cast("decimal(20,0)").alias("wal_bytes"),
        checkpoints.alias("checkpoints"),
        try_divide(wal_bytes.cast("double"), checkpoints).alias("bytes_per_checkpoint"),
        try_divide((write_ms + sync_ms) / 1000, checkpoints).alias(
            "seconds_per_checkpoint"
        ),
    )


def settings_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the settings that were added, removed or changed between consecutive snapshots of each server."""
    snapshots = read_table(spark, input_dir, "server_snapshots").select(
        "server", *_SNAPSHOT_ORDER, "settings"
    )
    return detect_setting_changes(
        snapshots, _SNAPSHOT_ORDER, carried=["snapshot_id"]
    ).select(
        "snapshot_id",
        "server",
        col("previous.snapshot_id").alias("previous_id"),
        *SETTING_CHANGE_COLUMNS
    )


def get_latest_settings(snapshots: DataFrame) -> DataFrame:
    """Return the latest non-null ``settings`` for each server."""
    latest = max_by("settings", struct(*_SNAPSHOT_ORDER)).alias("settings")
    return snapshots.dropna(subset=["settings"]).groupBy("server").agg(latest)


def detect_setting_changes(
    snapshots: DataFrame, order_by: Sequence[str], carried: Sequence[str]
) -> DataFrame:
    """Return one row per setting that differs from the server's previous snapshot.

    The ``previous`` struct includes that snapshot's ``carried`` columns. Rows with null ``settings`` are skipped.
    Whole arrays are compared first, so only those that differ are exploded.
    """
    setting_arrays = snapshots.withColumns(
        {"names": col("settings.name"), "values": col("settings.setting")}
    ).drop("settings")
    with_previous = with_previous_row(
        setting_arrays.dropna(subset=["names"]),
        ["server"],
        order_by,
        [*carried, "names", "values"],
    )
    has_changes = (col("names") != col("previous.names")) | (
        col("values") != col("previous.values")
    )
    was_present, old_value = _lookup_setting("previous.names", "previous.values")
    is_present, new_value = _lookup_setting("names", "values")
    change_kind = (
        when(~was_present, "added")
        .when(~is_present, "removed")
        .when(~old_value.eqNullSafe(new_value), "changed")
    )
    return (
        with_previous.filter(has_changes)
        .withColumn("name", explode(array_union("names", "previous.names")))
        .withColumns(
            {
                "change_kind": change_kind,
                "old_setting": old_value,
                "new_setting": new_value,
            }
        )
        .dropna(subset=["name", "change_kind"])
    )


def live_row_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each table's live row count between its first and last snapshots."""

    def is_table_with_row_count(relation: Column) -> Column:
        has_name = relation["nspname"].isNotNull() & relation["relname"].isNotNull()
        return (
            (relation["relkind"] == "r") & has_name & relation["n_live_tup"].isNotNull()
        )

    table_stats = deduplicate_by_fields(
        F.filter("relations", is_table_with_row_count), "nspname", "relname"
    )
    first_count, last_count = (
        agg_fn("n_live_tup", struct(*_SNAPSHOT_ORDER)) for agg_fn in (min_by, max_by)
    )
    return (
        read_table(spark, input_dir, "server_snapshots")
        .select("server", *_SNAPSHOT_ORDER, inline(table_stats))
        .groupBy("server", "nspname", "relname")
        .agg(
            count("*").alias("readings"),
            first_count.alias("first_rows"),
            last_count.alias("last_rows"),
        )
        .withColumn("row_change", col("last_rows") - col("first_rows"))
    )


def _lookup_setting(names_col: str, values_col: str) -> tuple[Column, Column]:
    """Return whether the setting ``name`` is present in ``names_col``, and the value of its first occurrence."""
    position = array_position(names_col, col("name")).cast("int")
    return position > 0, get(values_col, position - 1)
