"""Audits that check whether a replica matches its source and locate where it diverged."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    when,
)

from rowsteward.jobs.replication.replay import (
    INITIAL_SNAPSHOT_SEQ,
    SALE_COLUMNS,
    SALE_KEY,
    SALE_VALUE_COLUMNS,
    get_final_sales,
    row_image,
    is_row_change,
    is_truncate,
)
from rowsteward.operators.compare import bag_difference, digest
from rowsteward.operators.joins import as_of_join
from rowsteward.operators.ordered import LastNonNull, with_running_aggregates
from rowsteward.operators.reconcile import sparse_bag_difference
from rowsteward.plans.shaping import union_all
from rowsteward.sources.inputs import read_table, read_tables
from rowsteward.sources.workspace import Workspace

log = logging.getLogger(__name__)


class ChecksumMismatch(Exception):
    """Raised when rows no longer match their stored digests."""


def table_diff(
    spark: SparkSession,
    input_dir: str,
    *,
    source: str | None = None,
    replica: str | None = None,
    compared: Sequence[str] = ("shop", "good_id", "sales_qty"),
) -> DataFrame:
    """Diff the final sales against a stale replica as multisets of shop, product and quantity, without a join key.

    ``side`` is the table with more occurrences of a row, and ``surplus`` is the difference in counts. ``source`` and
    ``replica`` are optional paths to other Parquet tables with the ``compared`` columns. A stored source is compared
    using sketches, so little more than the difference is shuffled; replaying the feed requires a shuffle anyway.
    """
    replica_df = (
        spark.read.parquet(replica)
        if replica
        else read_table(spark, input_dir, "good_sales")
    ).select(*compared)
    if source:
        diff_df = sparse_bag_difference(
            spark.read.parquet(source).select(*compared), replica_df
        )
    else:
        replayed_df = get_final_sales(
            *read_tables(spark, input_dir, "good_sales", "sale_changes")
        )
        diff_df = bag_difference(replayed_df.select(*compared), replica_df)
    side = when(col("surplus") > 0, "source").otherwise("replica")
    return diff_df.select(
        *compared, side.alias("side"), F.abs("surplus").alias("surplus")
    )


def feed_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find changes that conflict with the previous row state, indicating that an earlier change was lost.

    The conflict kind is ``exists`` for an insert of an existing sale. For an update or delete, it is ``missing`` if
    the sale does not exist, or ``differs`` if the sale does not match the change's before image.
    """
    sales_df, changes_df = read_tables(spark, input_dir, "good_sales", "sale_changes")
    old_columns = [f"old_{name}" for name in SALE_VALUE_COLUMNS]
    events_df = union_all(
        [
            changes_df.filter(is_row_change()).select(
                *SALE_KEY, "seq", "op", *row_image("new"), *old_columns
            ),
            sales_df.select(
                *SALE_COLUMNS,
                lit(INITIAL_SNAPSHOT_SEQ).alias("seq"),
                lit("I").alias("op"),
            ),
        ]
    )
    truncates_df = changes_df.filter(is_truncate()).select(
        "shop", "seq", col("seq").alias("truncated_at")
    )
    row = struct(*SALE_VALUE_COLUMNS).alias("row")
    state_after = struct((col("op") != "D").alias("is_present"), "truncated_at", row)
    with_previous_df = with_running_aggregates(
        as_of_join(events_df, truncates_df, ["shop"], "seq"),
        SALE_KEY,
        ["seq"],
        {"met": LastNonNull(state_after)},
        like=events_df,
    )
    was_present = col("met.is_present").eqNullSafe(True) & col(
        "met.truncated_at"
    ).eqNullSafe(col("truncated_at"))
    conflict_kind = (
        when(col("op") == "I", when(was_present, "exists"))
        .when(~was_present, "missing")
        .when(struct(*row_image("old")) != col("met.row"), "differs")
    )
    return with_previous_df.select(
        "seq", *SALE_KEY, "op", conflict_kind.alias("conflict_kind")
    ).dropna(subset=["conflict_kind"])


def checksum_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    bucket_size: int = 8,
    strict: bool = False,
    accept: str | None = None,
) -> DataFrame:
    """Find the buckets of consecutive sales IDs that no longer match their stored checksums.

    The first run stores baseline ``digests`` of ``good_sales``. The final sales are audited against that baseline only,
    and the results are written as a new version of ``audit``. A mismatch logs a warning, or raises if ``strict`` is set.
    After a warning, digests are refreshed for buckets matching the SQL predicate ``accept``. By default
    none are refreshed, so a mismatch is reported on every run until it is accepted.
    """
    sales_df, changes_df = read_tables(spark, input_dir, "good_sales", "sale_changes")
    workspace = Workspace(spark, output_dir)
    digests_table = workspace.table("digests")
    if not digests_table.exists:
        digests_table.replace(
            compute_bucket_digests(sales_df, bucket_size), bucket_size=bucket_size
        )
    actual_df = compute_bucket_digests(
        get_final_sales(sales_df, changes_df), digests_table.notes["bucket_size"]
    )
    observation = Observation()
    comparison_df = compare_digests(digests_table.read(), actual_df).observe(
        observation, count_if(~col("is_intact")).alias("altered")
    )
    audit_df = workspace.table("audit").replace(comparison_df).read()
    if mismatch_count := observation.get["altered"]:
        message = f"{mismatch_count} buckets do not match their checksums; see {workspace.folder('audit')}"
        if strict:
            raise ChecksumMismatch(message)
        log.warning(message)
        if accept:
            digests_table.replace(refresh_digests(audit_df, expr(accept)))
    return audit_df.drop("stored_digest")


def compute_bucket_digests(sales_df: DataFrame, bucket_size: int) -> DataFrame:
    size = lit(bucket_size)
    bucket = call_function("div", col("sales_id") - pmod("sales_id", size), size)
    return sales_df.groupBy(bucket.alias("bucket")).agg(
        count("*").alias("rows"), digest(SALE_COLUMNS).alias("digest")
    )


def compare_digests(stored_df: DataFrame, actual_df: DataFrame) -> DataFrame:
    joined_df = stored_df.toDF("bucket", "stored_rows", "stored_digest").join(
        actual_df.toDF("bucket", "found_rows", "found_digest"), "bucket", "full"
    )
    is_intact = col("stored_digest").eqNullSafe(col("found_digest"))
    return joined_df.fillna(0, ["stored_rows", "found_rows"]).select(
        "bucket",
        "stored_rows",
        "found_rows",
        is_intact.alias("is_intact"),
        "found_digest",
        "stored_digest",
    )


def refresh_digests(audit_df: DataFrame, is_accepted: Column) -> DataFrame:
    """Return the new baseline: recomputed digests for accepted buckets and stored digests for the rest."""
    baseline_columns = [
        when(is_accepted, col(f"found_{name}"))
        .otherwise(col(f"stored_{name}"))
        .alias(name)
        for name in ("rows", "digest")
    ]
    return audit_df.select("bucket", *baseline_columns).filter(col("rows") > 0)
