"""Reports on each snapshot's relations and views. A snapshot is a single row, so these use array functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    bitwise_not,
    coalesce,
    col,
    concat,
    exists,
    inline,
    left,
    length,
    lit,
    posexplode,
    sha2,
    sort_array,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
)

from rowsteward.functions.units import format_size
from rowsteward.operators.graphs import compute_path_length_bounds
from rowsteward.operators.joins import lookup_join
from rowsteward.sources.inputs import read_table

# System catalog schemas, and the prefix of the TOAST schemas that store oversized values.
SYSTEM_SCHEMAS = ("information_schema", "pg_catalog")
TOAST_SCHEMA_PREFIX = "pg_toast"


def table_sizes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each snapshot's user relations, largest first, with human-readable sizes and the total database size.

    Indexes and system schemas are excluded from the list but count toward the total. Null sizes sort first.
    """

    def with_sort_key(relation: Column, index: Column) -> Column:
        descending_key = bitwise_not(relation["total_bytes"])
        return struct(
            descending_key.alias("descending"),
            index.alias("index"),
            relation.alias("entry"),
        )

    def is_user_relation(relation: Column) -> Column:
        schema = relation["nspname"]
        return (
            (relation["relkind"] != "i")
            & ~schema.isin(*SYSTEM_SCHEMAS)
            & ~schema.startswith(TOAST_SCHEMA_PREFIX)
        )

    def add_ignoring_nulls(total: Column, size: Column) -> Column:
        return coalesce(total + size, total, size)

    ranked = sort_array(
        transform(F.filter("relations", is_user_relation), with_sort_key)
    )["entry"]
    database_bytes = aggregate(
        "relations.total_bytes", lit(None).cast("decimal(38,0)"), add_ignoring_nulls
    )
    return (
        read_table(spark, input_dir, "server_snapshots")
        .withColumn("database_bytes", database_bytes)
        .select(
            "snapshot_id",
            "server",
            "database_bytes",
            posexplode(ranked).alias("index", "entry"),
        )
        .select(
            "snapshot_id",
            "server",
            (col("index") + 1).alias("size_rank"),
            concat("entry.nspname", lit("."), "entry.relname").alias("relation"),
            "entry.relkind",
            "entry.total_bytes",
            format_size(col("entry.total_bytes")).alias("total_size"),
            "database_bytes",
        )
    )


def dependent_views(
    spark: SparkSession, input_dir: str, *, table: str = "flights"
) -> DataFrame:
    """List views that depend directly on ``table`` in any user schema, to assess the impact of replacing it."""

    def references_table(usage: Column) -> Column:
        return (usage["table_name"] == table) & ~usage["table_schema"].isin(
            *SYSTEM_SCHEMAS
        )

    def is_matching_view(relation: Column) -> Column:
        name_matches = (relation["nspname"] == col("view_schema")) & (
            relation["relname"] == col("view_name")
        )
        return (relation["relkind"] == "v") & name_matches

    return (
        read_table(spark, input_dir, "server_snapshots")
        .select(
            "snapshot_id",
            "server",
            "relations",
            inline(array_distinct(F.filter("view_usage", references_table))),
        )
        .filter(exists("relations", is_matching_view))
        .drop("relations")
    )


def view_rebuild_order(
    spark: SparkSession,
    input_dir: str,
    *,
    schema: str = "bookings",
    table: str = "flights",
) -> DataFrame:
    """Find all views that depend on a table directly or transitively, and the order in which to recreate them.

    ``depth`` is the shortest path length from the table. ``rebuild_round`` is the longest, so each view follows
    all affected views it depends on. It is null for views in or downstream of a cycle, which have no
    topological order.
    """

    def is_complete(usage: Column) -> Column:
        return (
            _relation_key(usage["table_schema"], usage["table_name"]).isNotNull()
            & _view_key(usage).isNotNull()
        )

    def to_edge(usage: Column) -> Column:
        source = _relation_key(usage["table_schema"], usage["table_name"])
        return struct(source.alias("source"), _view_key(usage).alias("target"))

    snapshots = (
        read_table(spark, input_dir, "server_snapshots")
        .filter(array_contains("view_usage.table_name", table))
        .select(
            "snapshot_id",
            sort_array(F.filter("view_usage", is_complete)).alias("usage"),
        )
        .withColumn("usage_hash", sha2(to_json("usage"), 256))
    )
    # Most snapshots share a few dependency graphs, so deduplicate them and traverse each only once.
    edges = (
        snapshots.drop("snapshot_id")
        .distinct()
        .select("usage_hash", inline(transform("usage", to_edge)))
    )
    schema_length = substring_index("node", ":", 1)
    schema_and_name = substr("node", length(schema_length) + 2)
    rebuild_order = compute_path_length_bounds(
        edges, ["usage_hash"], f"{len(schema)}:{schema}{table}"
    ).select(
        "usage_hash",
        left(schema_and_name, schema_length.cast("int")).alias("view_schema"),
        substr(schema_and_name, schema_length.cast("int") + 1).alias("view_name"),
        col("fewest").alias("depth"),
        col("most").alias("rebuild_round"),
    )
    return lookup_join(snapshots.drop("usage"), rebuild_order, ["usage_hash"]).drop(
        "usage_hash"
    )


def _relation_key(schema: Column, name: Column) -> Column:
    """Build a unique relation key. The length prefix distinguishes ``a.b`` in schema ``x`` from ``b`` in ``x.a``."""
    return concat(length(schema), lit(":"), schema, name)


def _view_key(usage: Column) -> Column:
    return _relation_key(usage["view_schema"], usage["view_name"])
