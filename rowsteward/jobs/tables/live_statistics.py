"""Maintain table statistics incrementally, so that tables never need to be rescanned."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.streaming import StreamingQuery

from rowsteward.jobs.flights.partitions import departure_month_label
from rowsteward.jobs.flights.rules import HOME_ZONE
from rowsteward.operators import sketches
from rowsteward.plans.shaping import union_all
from rowsteward.sources.inputs import stream_table
from rowsteward.sources.stored_table import StoredTable
from rowsteward.sources.workspace import Workspace
from rowsteward.streaming.runner import finish, start_foreach_batch

TABLE_SCOPE = "all"

# Maps each join key of flights to its target table and column.
JOIN_TARGETS = {
    "flight_id": ("ticket_flights", "flight_id"),
    "departure_airport": ("airports", "airport_code"),
    "arrival_airport": ("airports", "airport_code"),
}


def statistics_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly flight statistics as rows arrive, and estimate how many join keys have a match.

    Flights and their join targets are each streamed into a ``<name>_statistics`` table, so every input file is read
    once. The result, per month and for ``all``, is computed from those tables alone: exact row and null counts, and
    estimated counts of distinct values and of those that also occur in the target column.
    """
    workspace = Workspace(spark, output_dir)
    sources = {
        "flights": (
            stream_table(spark, input_dir, "flights"),
            departure_month_label(HOME_ZONE),
        )
    }
    for name, column in dict(JOIN_TARGETS.values()).items():
        sources[name] = stream_table(spark, input_dir, name).select(column), lit(
            TABLE_SCOPE
        )
    tables = {name: workspace.table(f"{name}_statistics") for name in sources}
    finish(
        *(
            start_statistics_stream(*sources[name], table, workspace.progress(name))
            for name, table in tables.items()
        )
    )
    return compute_estimates(
        tables["flights"].read(),
        {join_key: tables[name].read() for join_key, (name, _) in JOIN_TARGETS.items()},
    )


def start_statistics_stream(
    stream: DataFrame, scope: Column, table: StoredTable, checkpoint_dir: str
) -> StreamingQuery:
    """Start merging micro-batch statistics into ``table``. The batch id is committed with them for idempotency."""
    table.create(
        sketches.compute_column_statistics(stream, scope).schema, last_batch=-1
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.notes["last_batch"]:
            combined_stats = table.read().unionByName(
                sketches.compute_column_statistics(batch_df, scope)
            )
            table.replace(sketches.merged(combined_stats), last_batch=batch_id)

    return start_foreach_batch(stream, checkpoint_dir, merge_batch)


def compute_estimates(
    stats: DataFrame, target_stats: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute per-scope and table-level estimates. ``target_stats`` maps each join key to its target's statistics."""
    table_stats = sketches.merged(stats.withColumn("scope_name", lit(TABLE_SCOPE)))
    target_sketches = union_all(
        target_df.agg(
            lit(join_key).alias("column_name"),
            sketches.union_sketches().alias("partner"),
        )
        for join_key, target_df in target_stats.items()
    )
    # Safe to broadcast: there is one sketch of bounded size per join target.
    return (
        stats.unionByName(table_stats)
        .join(broadcast(target_sketches), "column_name", "left")
        .select(
            "scope_name",
            "column_name",
            "row_count",
            "null_count",
            sketches.estimate_distinct_count().alias("distinct_estimate"),
            sketches.estimate_intersection_count(col("partner")).alias(
                "matched_estimate"
            ),
        )
    )
