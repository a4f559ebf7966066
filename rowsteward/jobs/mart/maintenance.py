"""Jobs that build and incrementally maintain the sales mart."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, greatest, lit, when

from rowsteward.jobs.mart.lots import (
    compute_lot_deltas,
    priced,
    find_stale_ranges,
    aggregate_lots,
)
from rowsteward.jobs.mart.pricing import find_changes_missing_quantity, movements
from rowsteward.jobs.mart.totals import (
    apply_deltas,
    enforce_mart_schema,
    build_opening_mart,
)
from rowsteward.jobs.replication.replay import INITIAL_SNAPSHOT_SEQ
from rowsteward.operators.compare import digest
from rowsteward.operators.joins import lookup_join
from rowsteward.plans.checkpoints import (
    write_scratch_table,
    write_scratch_table_and_measure,
)
from rowsteward.plans.shaping import run_concurrently, union_all
from rowsteward.sources.inputs import read_table, read_tables, stream_table
from rowsteward.sources.workspace import Workspace
from rowsteward.streaming.journal import DELIVERY_COLUMN, Journal
from rowsteward.streaming.runner import finish, start_foreach_batch


class SalesMart:
    """Manages a workspace's ``mart`` table and its supporting tables.

    ``sold`` holds each product's quantity in the sales snapshot, ``movements`` the deduplicated, unpriced changes, and
    ``lots`` those movements priced and aggregated. The mart is committed last and records the versions of the tables
    it was built from, so a crash between writes leaves it unchanged.
    """

    def __init__(self, workspace: Workspace):
        self.table, self.sold, self.lots, self.quarantine = map(
            workspace.table, ["mart", "sold", "lots", "quarantine"]
        )
        self.movements = Journal(
            workspace,
            "movements",
            ["seq"],
            summaries=[count("pinned_at").alias("pinned")],
        )

    @property
    def is_behind(self) -> bool:
        """Whether any received changes are still unmerged, for example after a crash or a rebuild."""
        return self.table.notes["merged"] < self.movements.head

    def fill(
        self, sales: DataFrame, history_df: DataFrame, position: int | None = None
    ) -> None:
        """Overwrite the mart with the opening totals. The mart is left unchanged if any total fails validation.

        The ``sales`` snapshot already includes changes up to ``position``, so those are skipped whenever they arrive.
        """
        quantities_df = (
            sales.dropna(subset=["sales_qty"])
            .groupBy("good_id")
            .agg(F.sum("sales_qty").alias("sales_qty"))
        )
        _, fingerprint = run_concurrently(
            self.table.spark,
            lambda: self.sold.replace(quantities_df),
            lambda: _get_history_fingerprint(history_df),
        )
        metadata = {
            "position": INITIAL_SNAPSHOT_SEQ if position is None else position,
            "filled_at": fingerprint.latest,
            "merged": 0,
        }
        self.table.replace(
            enforce_mart_schema(build_opening_mart(self.sold.read(), history_df)),
            sold=self.sold.version,
            **metadata
        )

    def fill_if_new(self, sales: DataFrame, history_df: DataFrame) -> None:
        if not self.table.exists:
            self.fill(sales, history_df)

    def receive(self, changes: DataFrame, pinned_at: int | None = None) -> None:
        """Record new changes, to be priced as of ``pinned_at`` if given, or as of their own log positions."""
        movements_df = (
            movements(changes)
            .distinct()
            .withColumn("pinned_at", lit(pinned_at).cast("bigint"))
        )
        run_concurrently(
            self.table.spark,
            lambda: self.movements.record(movements_df),
            lambda: self.quarantine.append_missing(
                find_changes_missing_quantity(changes), ["seq"]
            ),
        )

    def merge(self, history_df: DataFrame) -> None:
        """Apply changes received since the last merge and reprice lots affected by new versions in ``history_df``."""
        metadata = self.table.notes
        head = self.movements.head
        history_digest = _get_history_fingerprint(history_df).digest
        has_new_prices = history_digest != metadata.get("prices")
        if not head or (metadata["merged"] == head and not has_new_prices):
            return
        pending_df = self._counted(self.movements.read(after=metadata["merged"]))
        existing_lots_df = (
            self.lots.read(metadata["lots"]) if metadata["merged"] else None
        )
        if existing_lots_df is not None and has_new_prices:
            existing_lots_df, pending_df = self._retract(
                existing_lots_df, pending_df, history_df
            )
        new_lots_df = write_scratch_table(priced(pending_df, history_df))
        self.lots.replace(
            aggregate_lots(
                new_lots_df
                if existing_lots_df is None
                else new_lots_df.unionByName(existing_lots_df)
            )
        )
        updated_df = apply_deltas(
            build_opening_mart(self.sold.read(metadata["sold"]), history_df),
            compute_lot_deltas(self.lots.read()),
        )
        self.table.replace(
            enforce_mart_schema(updated_df),
            lots=self.lots.version,
            merged=head,
            prices=history_digest,
        )

    def read(self) -> DataFrame:
        return self.table.read().select("good_name", "sum_sale")

    def _counted(self, movements_df: DataFrame) -> DataFrame:
        """Return post-snapshot movements with ``priced_at``, clamping pinned positions to at least ``filled_at``."""
        metadata = self.table.notes
        pinned_at = col("pinned_at")
        effective_pinned_at = when(
            pinned_at.isNotNull(), greatest(pinned_at, lit(metadata["filled_at"]))
        )
        return movements_df.filter(col("seq") > metadata["position"]).withColumn(
            "priced_at", coalesce(effective_pinned_at, "seq")
        )

    def _retract(
        self, lots: DataFrame, pending_df: DataFrame, history_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Retract stale lots and requeue their movements. Files that cannot overlap the stale range are skipped."""
        bounds = array(F.min("stale_from"), F.max("stale_to"))
        stale_ranges_df, (min_seq, max_seq) = write_scratch_table_and_measure(
            find_stale_ranges(lots, history_df), bounds
        )
        if min_seq is None:
            return lots, pending_df
        stale_range = (col("stale_from"), col("stale_to"))
        file_ranges = self.movements.ranges
        overlaps = (col("highest") >= min_seq) & (col("lowest") <= max_seq)
        candidates_df = file_ranges.read(
            file_ranges.listing().filter(overlaps | (col("pinned") > 0))
        )
        merged_df = self._counted(
            candidates_df.filter(col(DELIVERY_COLUMN) <= self.table.notes["merged"])
        )
        requeued_df = lookup_join(
            merged_df, stale_ranges_df, ["good_id"], few_match=True
        ).filter(col("priced_at").between(*stale_range))
        valid_lots_df = lookup_join(lots, stale_ranges_df, ["good_id"], "left").filter(
            ~col("first_at").between(*stale_range).eqNullSafe(True)
        )
        return valid_lots_df.select(*lots.columns), pending_df.union(
            requeued_df.select(*pending_df.columns)
        )


def mart_build(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    position: int | None = None
) -> DataFrame:
    """Build the sales mart from the sales snapshot at opening prices, overwriting any existing mart.

    ``position`` is the log position of the last change included in the snapshot; by default none is included. The next
    job that applies changes merges all later ones, including those received before this build.
    """
    mart = SalesMart(Workspace(spark, output_dir))
    mart.fill(*read_tables(spark, input_dir, "good_sales", "goods_history"), position)
    return mart.read()


def mart_on_insert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new sales into the mart at current prices, adding rows for new product names."""
    return _apply_operation(spark, input_dir, output_dir, "I")


def mart_on_delete(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Subtract refunded sales from the mart at current prices. Zero and negative totals are retained."""
    return _apply_operation(spark, input_dir, output_dir, "D")


def mart_on_update(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply quantity corrections to the mart at the current price of each sale's old product."""
    return _apply_operation(spark, input_dir, output_dir, "U")


def mart_apply_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a mixed batch of changes into the mart, each priced as of its own log position.

    Changes missing a required quantity are quarantined, and previously applied changes are skipped.
    """
    changes_df = read_table(spark, input_dir, "sale_changes")
    return _apply_changes(
        spark, input_dir, output_dir, changes_df, at_current_prices=False
    ).read()


def mart_stream(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the mart from streams of sales changes and price versions, handling late and duplicate records."""
    workspace = Workspace(spark, output_dir)
    mart = SalesMart(workspace)
    mart.fill_if_new(*read_tables(spark, input_dir, "good_sales", "goods_history"))

    def merge() -> None:
        mart.merge(read_table(spark, input_dir, "goods_history"))

    def apply_batch(changes: DataFrame, _: int) -> None:
        mart.receive(changes)
        merge()

    if mart.is_behind:
        merge()
    initial_version = mart.table.version
    # Price versions enter the stream as changes with a null op, only to trigger a micro-batch.
    changes_df, versions_df = (
        stream_table(spark, input_dir, name)
        for name in ("sale_changes", "goods_history")
    )
    finish(
        start_foreach_batch(
            union_all([changes_df, versions_df.select("seq")]),
            workspace.progress("mart"),
            apply_batch,
        )
    )
    if mart.table.version == initial_version:
        # A history file overwritten in place does not trigger a micro-batch.
        merge()
    return mart.read()


def _apply_operation(
    spark: SparkSession, input_dir: str, output_dir: str | None, op: str
) -> DataFrame:
    changes_df = read_table(spark, input_dir, "sale_changes").filter(col("op") == op)
    mart = _apply_changes(
        spark, input_dir, output_dir, changes_df, at_current_prices=True
    )
    return mart.table.read().select("good_name", "sum_before", "sum_sale")


def _apply_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    changes: DataFrame,
    at_current_prices: bool,
) -> SalesMart:
    sales_df, history_df = read_tables(spark, input_dir, "good_sales", "goods_history")
    mart = SalesMart(Workspace(spark, output_dir))
    run_concurrently(
        spark,
        lambda: mart.fill_if_new(sales_df, history_df),
        lambda: mart.receive(
            changes,
            _get_history_fingerprint(history_df).latest if at_current_prices else None,
        ),
    )
    mart.merge(history_df)
    return mart


def _get_history_fingerprint(history_df: DataFrame) -> Row:
    """Return the log position of the ``latest`` version and a ``digest`` of all versions."""
    latest_seq = coalesce(F.max("seq"), lit(INITIAL_SNAPSHOT_SEQ))
    return history_df.agg(
        latest_seq.alias("latest"), digest(history_df.columns).alias("digest")
    ).first()
