"""Update and delete flights in a table partitioned by month."""

import hashlib
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rowsteward.jobs.flights.partitions import MONTH_COLUMN, departure_month_label
from rowsteward.jobs.flights.rules import HOME_ZONE
from rowsteward.sources.inputs import read_table
from rowsteward.sources.partitioned import PartitionedTable
from rowsteward.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Postpone by exactly 576 hours. Adding an interval would count wall-clock days in the session time zone instead.
POSTPONE_ASSIGNMENTS = tuple(
    f"{name} = timestamp_micros(unix_micros({name}) + 576 * 3600000000)"
    for name in ("scheduled_departure", "scheduled_arrival")
)


def partition_update(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    delete: str = "status = 'Cancelled' AND scheduled_departure < TIMESTAMP '2017-07-01 00:00:00+05:00'",
    update: str = "status = 'Delayed' AND departure_month = '2017-10'",
    assignments: Sequence[str] = POSTPONE_ASSIGNMENTS,
    change_id: str | None = None,
) -> DataFrame:
    """Delete and update flights, rewriting only the affected monthly partitions.

    The first run loads all flights. ``delete`` and ``update`` are SQL predicates, and ``assignments`` are
    ``column = expression`` strings. A flight whose departure month changes moves to its new partition. Returns the
    full table, with ``is_rewritten`` flagging the affected partitions, and logs updated, moved and deleted row counts.

    Each change is applied only once per table, so reruns are idempotent. Pass a new ``change_id`` to reapply a change.
    """
    table = PartitionedTable(
        spark,
        Workspace(spark, output_dir).folder("flights"),
        MONTH_COLUMN,
        departure_month_label(HOME_ZONE),
    )
    if not table.exists:
        table.replace(read_table(spark, input_dir, "flights"))
    update_exprs = {
        name.strip(): F.expr(expr)
        for name, expr in (entry.split("=", 1) for entry in assignments)
    }
    change_id = (
        change_id
        or hashlib.sha256(repr([delete, update, *assignments]).encode()).hexdigest()[
            :16
        ]
    )
    result = table.modify(change_id, F.expr(delete), F.expr(update), update_exprs)
    log.info("Updated %d rows, moved %d and deleted %d; rewrote the months %s", *result)
    return table.read().withColumn(
        "is_rewritten", col(MONTH_COLUMN).isin(result.rewritten)
    )
