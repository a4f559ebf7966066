"""Maps each job that has an exact result to the reference SQL statement it must match."""

from rowsteward.jobs.accounts import equivalent_sql as accounts
from rowsteward.jobs.benchmarks import equivalent_sql as benchmarks
from rowsteward.jobs.buses import equivalent_sql as buses
from rowsteward.jobs.flights import equivalent_sql as flights
from rowsteward.jobs.locks import equivalent_sql as locks
from rowsteward.jobs.logs import equivalent_sql as logs
from rowsteward.jobs.mart import equivalent_sql as mart
from rowsteward.jobs.replication import equivalent_sql as replication
from rowsteward.jobs.search import equivalent_sql as search
from rowsteward.jobs.snapshots import equivalent_sql as snapshots
from rowsteward.jobs.tables import equivalent_sql as tables

STATEMENTS = {
    "sales_report": mart.SALES_REPORT_SQL,
    "mart_reconcile": mart.MART_DRIFT_SQL,
    "mart_ledger": mart.MART_LEDGER_SQL,
    "mart_build": mart.OPENING_MART_SQL,
    "mart_on_insert": mart.MART_AFTER_INSERTS_SQL,
    "mart_on_delete": mart.MART_AFTER_DELETES_SQL,
    "mart_on_update": mart.MART_AFTER_UPDATES_SQL,
    "mart_apply_changes": mart.MAINTAINED_MART_SQL,
    "mart_stream": mart.MAINTAINED_MART_SQL,
    "apply_changes": replication.FINAL_SALES_SQL,
    "read_as_of": replication.SALES_AS_OF_SQL,
    "publish_changes": replication.NET_CHANGES_SQL,
    "subscribe_from_now": replication.REPLICA_WITHOUT_COPY_SQL,
    "subscribe_with_copy": replication.REPLICA_WITH_COPY_SQL,
    "replicate_fan_in": replication.REPLICA_OVERVIEW_SQL,
    "replicate_keyless": replication.KEYLESS_REPLICA_SQL,
    "table_diff": replication.MULTISET_DIFFERENCE_SQL,
    "feed_conflicts": replication.FEED_CONFLICTS_SQL,
    "apply_transfers": accounts.SETTLED_ACCOUNTS_SQL,
    "balances_as_of": accounts.PINNED_AND_LATEST_BALANCES_SQL,
    "update_all": accounts.CLEARED_ACCOUNTS_SQL,
    "transfers_stream": accounts.BALANCES_WITH_PENDING_SQL,
    "open_transactions": accounts.OPEN_TRANSACTIONS_SQL,
    "unbalanced_transfers": accounts.UNBALANCED_TRANSFERS_SQL,
    "flights_enriched": flights.ENRICHED_FLIGHTS_SQL,
    "routes": flights.ROUTES_SQL,
    "route_revenue": flights.ROUTE_REVENUE_SQL,
    "route_connections": flights.FEWEST_LEGS_SQL,
    "check_not_null": flights.MISSING_VALUES_SQL,
    "check_predicate": flights.CHECK_VIOLATIONS_SQL,
    "check_unique": flights.DUPLICATE_KEYS_SQL,
    "check_foreign_key": flights.FOREIGN_KEY_VIOLATIONS_SQL,
    "dump_load": flights.DUMPED_FLIGHTS_SQL,
    "guarded_load": flights.LOADED_BATCHES_SQL,
    "partition_plan": flights.PARTITION_PLAN_SQL,
    "partition_range_read": flights.FLIGHTS_IN_RANGE_SQL,
    "partition_ingest_stream": flights.FLIGHTS_BY_MONTH_SQL,
    "partition_migrate": flights.MIGRATED_FLIGHTS_SQL,
    "dump_export": flights.DUMP_LINES_SQL,
    "bus_model_inner": buses.ASSIGNED_MODELS_SQL,
    "bus_model_outer": buses.OUTER_PAIRS_SQL,
    "bus_model_orphans": buses.ORPHANS_SQL,
    "bus_model_pairs": buses.POSSIBLE_ASSIGNMENTS_SQL,
    "timetable": buses.TIMETABLE_SQL,
    "timetable_on_date": buses.SUNDAY_TIMETABLE_SQL,
    "create_and_append": tables.APPENDED_SALES_SQL,
    "insert_with_identity": tables.REENTERED_SALES_SQL,
    "update_where": tables.RESCHEDULED_FLIGHTS_SQL,
    "update_from": tables.REBATED_TICKETS_SQL,
    "delete_where": tables.REMAINING_SALES_SQL,
    "clustered_lookup": tables.SALES_LOOKUPS_SQL,
    "filtered_extract": tables.AMOUNT_LOOKUPS_SQL,
    "sorted_export": tables.SORTED_TICKETS_SQL,
    "top_k": tables.FIRST_ROUTES_SQL,
    "table_profile": tables.FLIGHTS_PROFILE_SQL,
    "text_lexemes": search.DOCUMENT_LEXEMES_SQL,
    "text_match": search.MATCH_FLAGS_SQL,
    "postings_build": search.POSTINGS_SQL,
    "postings_search": search.MATCHING_DOCUMENTS_SQL,
    "postings_stream": search.LEXEME_COUNTS_SQL,
    "progress_series": benchmarks.PROGRESS_SERIES_SQL,
    "bench_progress_stream": benchmarks.LIVE_SUMMARIES_SQL,
    "bench_summary": benchmarks.RUN_SUMMARIES_SQL,
    "bench_compare": benchmarks.RUN_COMPARISONS_SQL,
    "best_settings": benchmarks.FASTEST_SETTINGS_SQL,
    "tuning_steps": benchmarks.TUNING_STEPS_SQL,
    "log_events": logs.LOG_RECORDS_SQL,
    "log_hourly_stream": logs.HOURLY_COUNTS_SQL,
    "log_errors_stream": logs.FAILED_STATEMENTS_SQL,
    "lock_waits": logs.TRANSACTION_WAITS_SQL,
    "lock_wait_stream": logs.LONG_WAITS_SQL,
    "contention_hotspots": logs.CONTENDED_ROWS_SQL,
    "deadlock_cycles": logs.DEADLOCK_CYCLES_SQL,
    "vacuum_activity": logs.VACUUM_ACTIVITY_SQL,
    "checkpoint_activity": logs.CHECKPOINT_ACTIVITY_SQL,
    "lock_labels": locks.LOCK_LABELS_SQL,
    "blocking_sessions": locks.SESSION_BLOCKERS_SQL,
    "root_blockers": locks.ROOT_BLOCKERS_SQL,
    "wait_cycles": locks.DEADLOCKED_GROUPS_SQL,
    "counter_deltas": snapshots.COUNTER_DELTAS_SQL,
    "settings_diff": snapshots.SETTING_CHANGES_SQL,
    "live_row_changes": snapshots.LIVE_ROW_CHANGES_SQL,
    "table_sizes": snapshots.RELATION_SIZES_SQL,
    "dependent_views": snapshots.DEPENDENT_VIEWS_SQL,
    "view_rebuild_order": snapshots.VIEW_REBUILD_ORDER_SQL,
    "sales_constraints": mart.SALES_RULE_VIOLATIONS_SQL,
    "replica_status": replication.REPLICA_LAG_SQL,
    "lock_order_conflicts": accounts.OPPOSITE_LOCK_ORDERS_SQL,
    "throughput_dips": benchmarks.THROUGHPUT_DIPS_SQL,
    "lock_holders": logs.LOCK_HOLDERS_SQL,
    "wait_statements": logs.WAITING_STATEMENT_FINGERPRINTS_SQL,
    "deadlock_statements": logs.DEADLOCKED_STATEMENTS_SQL,
    "settings_audit": snapshots.SETTING_VERDICTS_SQL,
    "partition_update": flights.CHANGED_MONTHS_SQL,
    "curve_lookup": tables.SALES_LOOKUPS_SQL,
    "replica_repair": replication.COPY_REPAIRS_SQL,
    "seal_audit": replication.CHANGES_SINCE_SEAL_SQL,
    "indexed_sales_stream": replication.PRODUCT_AND_TIME_LOOKUPS_SQL,
    "product_search_stream": search.PRODUCT_HITS_SQL,
    "open_waits_stream": logs.OPEN_WAITS_SQL,
}
