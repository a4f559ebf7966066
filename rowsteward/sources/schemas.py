"""DDL schemas for all input tables."""

SCHEMAS = {
    "goods_history": "seq bigint, goods_id bigint, good_name string, good_price decimal(12,2)",
    "good_sales": "sales_id bigint, shop string, good_id bigint, sales_time timestamp, sales_qty int",
    "sale_changes": (
        "seq bigint, committed_at timestamp, shop string, op string, sales_id bigint, "
        "old_good_id bigint, old_sales_time timestamp, old_sales_qty int, "
        "new_good_id bigint, new_sales_time timestamp, new_sales_qty int"
    ),
    "account_journal": (
        "entry_id bigint, txid bigint, logged_at timestamp, kind string, acc_no bigint, amount decimal(18,2)"
    ),
    "flights": (
        "flight_id bigint, flight_no string, scheduled_departure timestamp, scheduled_arrival timestamp, "
        "departure_airport string, arrival_airport string, status string, aircraft_code string, "
        "actual_departure timestamp, actual_arrival timestamp"
    ),
    "airports": "airport_code string, airport_name string, city string, timezone string",
    "ticket_flights": "ticket_no string, flight_id bigint, fare_conditions string, amount decimal(10,2)",
    "bus": "id bigint, route string, id_model bigint, run_days array<int>",
    "model_bus": "id bigint, name string",
    "file_lines": "server string, file_name string, line_no bigint, line string",
    "session_locks": (
        "snapshot_id bigint, server string, taken_at timestamp, pid bigint, backend_type string, "
        "wait_event_type string, wait_event string, locktype string, relation string, tuple_no int, "
        "transactionid bigint, lock_mode string, is_granted boolean"
    ),
    "server_snapshots": (
        "snapshot_id bigint, server string, taken_at timestamp, lsn string, checkpoints_timed bigint, "
        "checkpoint_write_time double, checkpoint_sync_time double, stats_reset timestamp, bench_file string, "
        "settings array<struct<name string, setting string, unit string, vartype string, context string>>, "
        "relations array<struct<nspname string, relname string, relkind string, total_bytes bigint, "
        "n_live_tup bigint>>, "
        "view_usage array<struct<view_schema string, view_name string, table_schema string, table_name string>>"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}
