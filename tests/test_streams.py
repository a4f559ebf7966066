"""Tests that streaming results are unaffected by batch boundaries, restarts and batch replay after a crash."""

import time
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from rowsteward import settings
from rowsteward.jobs.catalogue import JOBS
from rowsteward.plans.checkpoints import checkpoint, write_scratch_table
from rowsteward.plans.shaping import run_concurrently
from rowsteward.sources.inputs import stream_table
from rowsteward.sources.stored_table import StoredTable
from rowsteward.sources.text_files import LINE_KEYS
from rowsteward.sources.workspace import Workspace
from rowsteward.streaming.journal import Journal
from rowsteward.streaming.runner import finish, start_foreach_batch
from tests.odd_tables import make_edge_case_tables
from tests.statements import STATEMENTS
from tests.support import (
    assert_matches_sql,
    at,
    corrupt_files,
    write_input_tables,
    split_into_batches,
    collect_sorted,
    open_stored_table,
)

STREAM_SOURCE_TABLES = {
    "mart_stream": ["sale_changes", "goods_history"],
    "subscribe_from_now": ["sale_changes"],
    "subscribe_with_copy": ["sale_changes"],
    "replicate_keyless": ["sale_changes"],
    "replicate_fan_in": ["goods_history", "sale_changes", "account_journal"],
    "transfers_stream": ["account_journal"],
    "postings_stream": ["documents"],
    "bench_progress_stream": ["file_lines"],
    "log_hourly_stream": ["file_lines"],
    "log_errors_stream": ["file_lines"],
    "lock_wait_stream": ["file_lines"],
    "partition_ingest_stream": ["flights"],
    "indexed_sales_stream": ["sale_changes"],
    "product_search_stream": ["goods_history"],
    "open_waits_stream": ["file_lines"],
}

# The sink table that exposes each stream's result to downstream readers.
RESULT_TABLES = {
    "subscribe_from_now": "sales",
    "subscribe_with_copy": "sales",
    "replicate_keyless": "sales",
    "transfers_stream": "balances",
    "bench_progress_stream": "summaries",
    "log_hourly_stream": "hourly_counts",
    "log_errors_stream": "errors",
    "open_waits_stream": "open_waits",
}


def prepare(job_name: str, input_dir: str, num_batches: int) -> list[dict]:
    """Write the static lookup tables and return the job's streaming source tables split into batches."""
    tables = make_edge_case_tables(seed=2)
    source_tables = {
        table: tables.pop(table) for table in STREAM_SOURCE_TABLES[job_name]
    }
    write_input_tables(input_dir, **tables)
    if job_name.startswith("subscribe"):
        # A subscription pins its starting offset on the first run, so that change must be in the first batch.
        changes = source_tables["sale_changes"]
        changes.insert(
            0,
            max(
                (row for row in changes if row[1] < at("2023-05-01")),
                key=lambda row: row[0],
            ),
        )
    return split_into_batches(source_tables, num_batches)


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_result_is_unaffected_by_batching_restarts_and_backdated_files(
    spark, tune, inputs, output, name
):
    tune(settings.STREAM_BATCH_BYTES.key, 1)
    first_batch, *later_batches = prepare(name, inputs, 3)
    for batches, days_old in (([first_batch], 0), (later_batches, 365)):
        for batch in batches:
            write_input_tables(inputs, days_old, **batch)
        assert_matches_sql(JOBS[name](spark, inputs, output), STATEMENTS[name], inputs)
    if name in RESULT_TABLES:
        assert_matches_sql(
            open_stored_table(spark, output, RESULT_TABLES[name]).read(),
            STATEMENTS[name],
            inputs,
        )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("mart_stream", "movements"),
        ("mart_stream", "lots"),
        ("mart_stream", "mart"),
        ("transfers_stream", "entries"),
        ("transfers_stream", "balances"),
        ("log_errors_stream", "lines"),
        ("postings_stream", "postings"),
        ("bench_progress_stream", "summaries"),
        ("replicate_keyless", "sales"),
        ("subscribe_from_now", "sales"),
        ("subscribe_with_copy", "sales"),
        ("lock_wait_stream", "waits"),
        ("indexed_sales_stream", "sales"),
        ("product_search_stream", "by_lexeme"),
        ("open_waits_stream", "open_waits"),
    ],
)
def test_crash_after_commit_preserves_exactly_once_semantics(
    spark, monkeypatch, inputs, output, name, table
):
    first_batch, second_batch = prepare(name, inputs, 2)
    JOBS[name](spark, write_input_tables(inputs, **first_batch), output)
    original_commit = StoredTable._commit

    def commit_and_crash(self, *args):
        original_commit(self, *args)
        if self.path == f"{output}/{table}":
            raise RuntimeError("simulated crash")
        return self

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(StoredTable, "_commit", commit_and_crash)
        JOBS[name](spark, write_input_tables(inputs, **second_batch), output)
    assert_matches_sql(JOBS[name](spark, inputs, output), STATEMENTS[name], inputs)


def test_polling_stream_ingests_new_files_until_stopped(spark, tune, inputs, output):
    tune(settings.STREAM_POLL_SECONDS.key, 1)
    first_batch, second_batch = prepare("lock_wait_stream", inputs, 2)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["lock_wait_stream"],
            spark,
            write_input_tables(inputs, **first_batch),
            output,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_input_tables(inputs, **second_batch)
            # Wait twice: the first call may return based on a file listing that started just before the write.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), STATEMENTS["lock_wait_stream"], inputs)


def test_small_batch_reads_only_overlapping_key_ranges_after_many_batches(
    spark, tune, output
):
    tune("spark.sql.adaptive.coalescePartitions.enabled", False)

    def record_lines(*lines: tuple[str, int]) -> None:
        values = ", ".join(
            f"('{server}', 'a.log', {line_no}L)" for server, line_no in lines
        )
        journal.record(spark.sql(f"VALUES {values}").toDF(*LINE_KEYS))

    journal = Journal(Workspace(spark, output), "lines", LINE_KEYS)
    for batch_id in range(20):
        record_lines(
            *(
                (server, 50_000 * batch_id + offset)
                for server in "abc"
                for offset in (0, 2)
            )
        )
    files = (
        journal.read()
        .selectExpr("_metadata.file_name", "server = 'b' AND line_no = 0 AS is_touched")
        .collect()
    )
    (touched_file,) = (name for name, is_touched in files if is_touched)
    corrupt_files(
        path
        for path in Path(output, "lines").rglob("*.parquet")
        if path.name != touched_file
    )
    previous_head = journal.head
    record_lines(("a", 10**6), ("b", 0), ("b", 1), ("c", 10**6))
    assert collect_sorted(journal.read(after=previous_head), "server", "line_no") == [
        ("a", 10**6),
        ("b", 1),
        ("c", 10**6),
    ]


def generate_feed_rows(batch_id: int) -> dict[str, list]:
    """Generate synthetic rows for each feed, with offsets that increase with ``batch_id`` and rotating log files."""
    offset = 10 * batch_id
    event_time = at("2023-05-08")
    messages = [
        "ERROR:  failed",
        "STATEMENT:  SELECT 1",
        "LOG:  process 1 acquired ShareLock on it after 300.000 ms",
    ]
    log_file = f"{max(batch_id // 2, 1)}.log"
    lines = [
        (log_file, offset + i, f"2023-05-08 10:00:00.000 UTC [1] {message}")
        for i, message in enumerate(messages)
    ]
    return {
        "file_lines": [
            (server, *line)
            for server in "az"
            for line in [*lines, ("run.txt", offset, "1.0, 2.0, 3.0")]
        ],
        "sale_changes": [
            (offset, event_time, "shop", "I", batch_id, None, None, None, 1, None, 1)
        ],
        "account_journal": [
            (offset, batch_id, event_time, "OPEN", 1, Decimal(1)),
            (offset + 1, batch_id, event_time, "COMMIT"),
        ],
    }


@pytest.mark.parametrize(
    ("name", "journal"),
    [
        ("mart_stream", "movements"),
        ("transfers_stream", "entries"),
        ("log_errors_stream", "lines"),
        ("log_errors_stream", "errors"),
        ("log_hourly_stream", "hourly_counts_input"),
        ("bench_progress_stream", "summaries_input"),
        ("lock_wait_stream", "waits"),
    ],
)
def test_late_arriving_row_does_not_rescan_subsequent_history(
    spark, inputs, output, name, journal
):
    def ingest_batches(*batch_ids: int) -> set[Path]:
        for batch_id in batch_ids:
            write_input_tables(inputs, **generate_feed_rows(batch_id))
        JOBS[name](spark, inputs, output)
        return set(Path(output, journal).rglob("*.parquet"))

    write_input_tables(
        inputs,
        goods_history=[(0, 1, "milk", Decimal(1))],
        good_sales=[(0, "shop", 1, None, 1)],
    )
    oldest_files = ingest_batches(1, 3)
    intermediate_files = {
        path: path.read_bytes() for path in ingest_batches(4, 5) - oldest_files
    }
    ingest_batches(6)
    corrupt_files(intermediate_files)
    ingest_batches(2, 3, 7)
    for path, content in intermediate_files.items():
        path.write_bytes(content)
    assert_matches_sql(JOBS[name](spark, inputs, output), STATEMENTS[name], inputs)


def test_streams_quarantine_invalid_records_exactly_once(spark, inputs, output):
    unpriceable_sale = {"seq": 5, "op": "I", "new_good_id": 1}
    write_input_tables(
        inputs,
        goods_history=[],
        good_sales=[],
        flights=[(1, "ZZ0001"), (2, "ZZ0002", at("2017-06-01"))],
    )
    for _ in range(2):
        JOBS["mart_stream"](
            spark,
            write_input_tables(
                inputs, sale_changes=[unpriceable_sale, {"seq": 6, "op": "T"}]
            ),
            f"{output}/mart",
        )
        JOBS["partition_ingest_stream"](spark, inputs, f"{output}/flights")
    assert collect_sorted(
        open_stored_table(spark, output, "mart/quarantine").read(), "seq"
    ) == [(5,)]
    assert collect_sorted(
        spark.read.parquet(f"{output}/flights/quarantine"), "flight_id"
    ) == [(1,)]


def test_each_batch_cleans_up_only_its_own_scratch_data(spark, tune, inputs, output):
    tune(settings.STREAM_BATCH_BYTES.key, 1)
    for i in range(20):
        write_input_tables(inputs, model_bus=[(i, "model")])
    unrelated_df = write_scratch_table(spark.range(3))
    new_dir_counts = []

    def list_scratch_dirs() -> set[Path]:
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        return {
            *checkpoint_dir.glob("rowsteward-scratch-*"),
            *checkpoint_dir.glob("*/rdd-*"),
        }

    def process_batch(batch_df, _) -> None:
        run_concurrently(
            spark, lambda: write_scratch_table(batch_df), lambda: checkpoint(batch_df)
        )
        new_dir_counts.append(len(list_scratch_dirs() - initial_dirs))

    initial_dirs = list_scratch_dirs()
    finish(
        start_foreach_batch(
            stream_table(spark, inputs, "model_bus"), output, process_batch
        )
    )
    assert (
        new_dir_counts == [2] * 20
        and list_scratch_dirs() <= initial_dirs
        and unrelated_df.count() == 3
    )
