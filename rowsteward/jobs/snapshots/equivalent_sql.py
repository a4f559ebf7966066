"""Reference DuckDB queries for the snapshot jobs. Tests compare each job's output with its query's result."""

from rowsteward.jobs.snapshots.audit import SMALL_SERVER_PROFILE


def unnest_sql(column: str) -> str:
    """Build a subquery that unnests a ``server_snapshots`` array column, with each element's position as ``place``."""
    return f"""(
        SELECT snapshot_id, server, taken_at, unnest({column}, recursive := true),
               generate_subscripts({column}, 1) AS place
        FROM server_snapshots
    )"""


DEDUPLICATED_SETTINGS_SQL = f"""(
    SELECT * FROM {unnest_sql("settings")} WHERE name IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY snapshot_id, name)
)"""

COUNTER_DELTAS_SQL = """
WITH usable AS (
    SELECT *, try_cast('0x' || split_part(lsn, '/', 1) AS BIGINT)::HUGEINT * 4294967296
              + try_cast('0x' || split_part(lsn, '/', 2) AS BIGINT) AS bytes
    FROM server_snapshots
    WHERE stats_reset IS NOT NULL AND regexp_full_match(lsn, '[[:xdigit:]]{1,8}/[[:xdigit:]]{1,8}')
),
deltas AS (
    SELECT snapshot_id, server, lag(snapshot_id) OVER w AS previous_id,
           (bytes - lag(bytes) OVER w)::DECIMAL(20,0) AS wal_bytes,
           checkpoints_timed - lag(checkpoints_timed) OVER w AS checkpoints,
           (checkpoint_write_time - lag(checkpoint_write_time) OVER w)
               + (checkpoint_sync_time - lag(checkpoint_sync_time) OVER w) AS millis
    FROM usable WINDOW w AS (PARTITION BY server ORDER BY taken_at, snapshot_id)
    QUALIFY stats_reset = lag(stats_reset) OVER w
)
SELECT * EXCLUDE (millis), wal_bytes::DOUBLE / nullif(checkpoints, 0) AS bytes_per_checkpoint,
       millis / 1000 / nullif(checkpoints, 0) AS seconds_per_checkpoint
FROM deltas
"""

SETTING_CHANGES_SQL = f"""
WITH pairs AS (
    SELECT snapshot_id, server,
           lag(snapshot_id) OVER (PARTITION BY server ORDER BY taken_at, snapshot_id) AS previous_id
    FROM server_snapshots WHERE settings IS NOT NULL QUALIFY previous_id IS NOT NULL
),
earlier AS (SELECT p.*, name, setting FROM pairs p JOIN {DEDUPLICATED_SETTINGS_SQL} s ON s.snapshot_id = p.previous_id),
later AS (SELECT p.*, name, setting FROM pairs p JOIN {DEDUPLICATED_SETTINGS_SQL} s ON s.snapshot_id = p.snapshot_id)
SELECT snapshot_id, server, previous_id, name,
       CASE WHEN e.name IS NULL THEN 'added' WHEN l.name IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       e.setting AS old_setting, l.setting AS new_setting
FROM earlier e FULL JOIN later l USING (snapshot_id, server, previous_id, name)
WHERE e.name IS NULL OR l.name IS NULL OR e.setting IS DISTINCT FROM l.setting
"""

LIVE_ROW_CHANGES_SQL = f"""
SELECT server, nspname, relname, count(*) AS readings, first(n_live_tup ORDER BY taken_at, snapshot_id) AS first_rows,
       last(n_live_tup ORDER BY taken_at, snapshot_id) AS last_rows, last_rows - first_rows AS row_change
FROM (
    SELECT * FROM {unnest_sql("relations")}
    WHERE relkind = 'r' AND nspname IS NOT NULL AND relname IS NOT NULL AND n_live_tup IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY snapshot_id, nspname, relname)
)
GROUP BY 1, 2, 3
"""

_READABLE_SIZE_CASES = " ".join(
    f"WHEN {rounded_size} < 10240 THEN (sign(total_bytes) * ({rounded_size}))::VARCHAR || ' {unit}'"
    for power, unit in enumerate(("bytes", "kB", "MB", "GB", "TB", "PB"))
    for rounded_size in [
        f"(2 * abs(total_bytes::HUGEINT) + {1024**power}) // {2 * 1024**power}"
    ]
)

RELATION_SIZES_SQL = f"""
SELECT snapshot_id, server,
       (row_number() OVER (PARTITION BY snapshot_id ORDER BY total_bytes DESC NULLS FIRST, place))::INT AS size_rank,
       nspname || '.' || relname AS relation, relkind, total_bytes, CASE {_READABLE_SIZE_CASES} END AS total_size,
       database_bytes
FROM (
    SELECT *, (sum(total_bytes) OVER (PARTITION BY snapshot_id))::DECIMAL(38,0) AS database_bytes
    FROM {unnest_sql("relations")}
)
WHERE relkind <> 'i' AND nspname NOT IN ('pg_catalog', 'information_schema') AND NOT starts_with(nspname, 'pg_toast')
"""

DEPENDENT_VIEWS_SQL = f"""
SELECT DISTINCT u.snapshot_id, u.server, view_schema, view_name, table_schema, table_name
FROM {unnest_sql("view_usage")} u JOIN {unnest_sql("relations")} r
  ON r.snapshot_id = u.snapshot_id AND nspname = view_schema AND relname = view_name
WHERE relkind = 'v' AND table_name = 'flights' AND table_schema NOT IN ('information_schema', 'pg_catalog')
"""

# A path with more edges than there are views must contain a cycle.
VIEW_REBUILD_ORDER_SQL = f"""
WITH RECURSIVE steps AS (
    SELECT *, count(DISTINCT (view_schema, view_name)) OVER (PARTITION BY snapshot_id) AS n
    FROM {unnest_sql("view_usage")} WHERE view_schema || view_name || table_schema || table_name IS NOT NULL
),
walks(snapshot_id, view_schema, view_name, n, taken) AS (
    SELECT snapshot_id, view_schema, view_name, n, 1 FROM steps
    WHERE table_schema = 'bookings' AND table_name = 'flights'
    UNION
    SELECT s.snapshot_id, s.view_schema, s.view_name, s.n, taken + 1
    FROM walks w
    JOIN steps s ON s.snapshot_id = w.snapshot_id AND table_schema = w.view_schema AND table_name = w.view_name
    WHERE taken <= 2 * s.n
)
SELECT snapshot_id, view_schema, view_name, min(taken) AS depth,
       CASE WHEN max(taken) <= max(n) THEN max(taken) END AS rebuild_round
FROM walks GROUP BY 1, 2, 3
"""

SETTING_VERDICTS_SQL = rf"""
WITH units(label, bytes) AS (VALUES ('B', 1), ('kB', 1024), ('8kB', 8192), ('MB', 1048576), ('GB', 1073741824)),
targets AS (
    SELECT split_part(entry, '=', 1) AS name, split_part(entry, '=', 2) AS target
    FROM unnest({list(SMALL_SERVER_PROFILE)}) AS profile(entry)
),
latest AS (
    SELECT server, snapshot_id FROM server_snapshots WHERE settings IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY server ORDER BY taken_at DESC, snapshot_id DESC) = 1
),
compared AS (
    SELECT server, name, setting, unit, context, target,
           CASE WHEN regexp_full_match(setting, '-?\d{{1,18}}(\.\d{{1,9}})?') THEN
               try_cast(setting AS DECIMAL(27,9)) * CASE WHEN wanted.bytes IS NULL THEN 1 ELSE own.bytes END
               - try_cast(rtrim(target, 'kMGB') AS DECIMAL(27,9)) * coalesce(wanted.bytes, 1)
           END AS excess
    FROM latest CROSS JOIN targets LEFT JOIN {DEDUPLICATED_SETTINGS_SQL} USING (server, snapshot_id, name)
    LEFT JOIN units own ON own.label = unit LEFT JOIN units wanted ON wanted.label = right(target, 2)
)
SELECT server, name, setting, unit,
       CASE WHEN setting IS NULL THEN 'missing'
            WHEN name = 'synchronous_commit' THEN if(setting = target, 'equal', 'differs')
            ELSE coalesce(['below', 'equal', 'above'][sign(excess)::INTEGER + 2], 'unreadable') END AS verdict,
       coalesce(verdict <> 'equal' AND context = 'postmaster', false) AS needs_restart
FROM compared
"""
