"""Registry of the jobs available from the command line, grouped by subject."""

from rowsteward.jobs import adhoc
from rowsteward.jobs.accounts import balances, live_balances, lock_order, transactions
from rowsteward.jobs.benchmarks import dips, progress, runs, significance, tuning
from rowsteward.jobs.buses import fleet, timetables
from rowsteward.jobs.flights import (
    export,
    integrity,
    loading,
    migration,
    partitions,
    rescheduling,
    views,
)
from rowsteward.jobs.locks import blocking
from rowsteward.jobs.logs import causes, errors, events, housekeeping, open_waits, waits
from rowsteward.jobs.mart import maintenance, reports
from rowsteward.jobs.mart.integrity import sales_constraints
from rowsteward.jobs.replication import (
    audits,
    feeds,
    indexed_sales,
    repair,
    sealing,
    status,
    subscriptions,
)
from rowsteward.jobs.search import products, simple, stemmed
from rowsteward.jobs.snapshots import audit, catalogs, history
from rowsteward.jobs.tables import (
    bulk_changes,
    generators,
    inspection,
    live_statistics,
    ordered_copies,
)

JOB_GROUPS = {
    "Sales mart": (
        reports.sales_report,
        reports.mart_reconcile,
        reports.mart_ledger,
        maintenance.mart_build,
        maintenance.mart_on_insert,
        maintenance.mart_on_delete,
        maintenance.mart_on_update,
        maintenance.mart_apply_changes,
        maintenance.mart_stream,
        sales_constraints,
    ),
    "Change feeds": (
        feeds.apply_changes,
        feeds.read_as_of,
        feeds.publish_changes,
        subscriptions.subscribe_from_now,
        subscriptions.subscribe_with_copy,
        subscriptions.replicate_fan_in,
        subscriptions.replicate_keyless,
        indexed_sales.indexed_sales_stream,
        status.replica_status,
        repair.replica_repair,
        audits.table_diff,
        audits.feed_conflicts,
        audits.checksum_audit,
        sealing.seal_audit,
        feeds.read_at_position,
    ),
    "Accounts": (
        balances.apply_transfers,
        balances.balances_as_of,
        balances.update_all,
        live_balances.transfers_stream,
        transactions.open_transactions,
        transactions.unbalanced_transfers,
        lock_order.lock_order_conflicts,
    ),
    "Flights": (
        views.flights_enriched,
        views.routes,
        views.route_revenue,
        views.route_connections,
        integrity.check_not_null,
        integrity.check_predicate,
        integrity.check_unique,
        integrity.check_foreign_key,
        loading.dump_load,
        loading.guarded_load,
        partitions.partition_plan,
        partitions.partition_range_read,
        partitions.partition_ingest_stream,
        rescheduling.partition_update,
        migration.partition_migrate,
        export.dump_export,
    ),
    "Bus routes": (
        fleet.bus_model_inner,
        fleet.bus_model_outer,
        fleet.bus_model_orphans,
        fleet.bus_model_pairs,
        timetables.timetable,
        timetables.timetable_on_date,
        timetables.daily_timetable,
    ),
    "Whole tables": (
        bulk_changes.create_and_append,
        bulk_changes.insert_with_identity,
        bulk_changes.update_where,
        bulk_changes.update_from,
        bulk_changes.delete_where,
        ordered_copies.clustered_lookup,
        ordered_copies.curve_lookup,
        ordered_copies.filtered_extract,
        ordered_copies.sorted_export,
        inspection.table_preview,
        inspection.top_k,
        inspection.table_profile,
        inspection.distinct_estimates,
        inspection.histogram_bounds,
        inspection.common_values,
        live_statistics.statistics_stream,
        generators.gen_flag_table,
        generators.gen_text_orders,
    ),
    "Text search": (
        simple.text_lexemes,
        simple.text_match,
        simple.postings_build,
        simple.postings_search,
        simple.postings_stream,
        stemmed.text_search_stemmed,
        products.product_search_stream,
    ),
    "Benchmarks": (
        progress.progress_series,
        progress.bench_progress_stream,
        runs.bench_summary,
        runs.bench_compare,
        significance.bench_significance,
        dips.throughput_dips,
        runs.best_settings,
        tuning.throughput_model,
        tuning.settings_advice,
        runs.tuning_steps,
    ),
    "Server logs": (
        events.log_events,
        events.log_hourly_stream,
        errors.log_errors_stream,
        waits.lock_waits,
        waits.lock_wait_percentiles,
        waits.lock_wait_stream,
        open_waits.open_waits_stream,
        waits.contention_hotspots,
        waits.deadlock_cycles,
        causes.lock_holders,
        causes.wait_statements,
        causes.deadlock_statements,
        housekeeping.vacuum_activity,
        housekeeping.checkpoint_activity,
    ),
    "Lock snapshots": (
        blocking.lock_labels,
        blocking.blocking_sessions,
        blocking.root_blockers,
        blocking.wait_cycles,
    ),
    "Server snapshots": (
        history.counter_deltas,
        history.settings_diff,
        audit.settings_audit,
        history.live_row_changes,
        catalogs.table_sizes,
        catalogs.dependent_views,
        catalogs.view_rebuild_order,
    ),
    "Ad-hoc queries": (adhoc.sql, adhoc.stored_table),
}

JOBS = {job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs}
