"""DuckDB reference queries for the lock jobs. Tests compare each job's output with its query."""

_BLOCKS = """
WITH RECURSIVE ranked AS (
    SELECT DISTINCT snapshot_id, pid, locktype, is_granted,
           CASE WHEN locktype = 'transactionid' THEN '' WHEN locktype IN ('relation', 'tuple') THEN relation END AS rel,
           CASE locktype WHEN 'transactionid' THEN transactionid WHEN 'tuple' THEN tuple_no ELSE 0 END AS num,
           list_position(['AccessShareLock', 'RowShareLock', 'RowExclusiveLock', 'ShareUpdateExclusiveLock',
                          'ShareLock', 'ShareRowExclusiveLock', 'ExclusiveLock', 'AccessExclusiveLock'], lock_mode) AS r
    FROM session_locks
),
blocks AS (
    SELECT DISTINCT snapshot_id, h.pid AS blocker, w.pid AS waiter
    FROM ranked w JOIN ranked h USING (snapshot_id, locktype, rel, num)
    WHERE NOT w.is_granted AND h.is_granted AND h.pid <> w.pid
      AND (h.r + w.r >= 9 AND h.r * w.r <> 25 OR [h.r, w.r] IN ([3, 5], [5, 3], [4, 4]))
)
"""

LOCK_LABELS_SQL = """
SELECT snapshot_id, pid, locktype,
       CASE locktype WHEN 'tuple' THEN relation || ':' || tuple_no WHEN 'relation' THEN relation
            ELSE transactionid::VARCHAR END AS lockid,
       lock_mode, is_granted
FROM session_locks WHERE locktype IN ('transactionid', 'tuple') OR locktype = 'relation' AND relation = 'accounts'
"""

SESSION_BLOCKERS_SQL = f"""{_BLOCKS}
SELECT s.*, coalesce(string_agg(blocker, ',' ORDER BY blocker), '') AS blockers,
       count(blocker)::INTEGER AS blocker_count
FROM (
    SELECT DISTINCT snapshot_id, pid, wait_event_type, wait_event FROM session_locks
    WHERE backend_type = 'client backend'
) s
LEFT JOIN blocks b ON b.snapshot_id = s.snapshot_id AND waiter = pid GROUP BY ALL
"""

ROOT_BLOCKERS_SQL = f"""{_BLOCKS},
sizes AS (SELECT snapshot_id, count(DISTINCT waiter) AS waiters FROM blocks GROUP BY 1),
behind(snapshot_id, root_pid, pid, steps) AS (
    SELECT *, 1 FROM blocks b
    WHERE NOT EXISTS (SELECT 1 FROM blocks o WHERE o.snapshot_id = b.snapshot_id AND o.waiter = b.blocker)
    UNION
    SELECT snapshot_id, root_pid, waiter, steps + 1
    FROM behind JOIN blocks USING (snapshot_id) JOIN sizes USING (snapshot_id) WHERE blocker = pid AND steps < waiters
)
SELECT snapshot_id, root_pid, count(*) FILTER (steps = 1) AS direct_waiters, count(*) AS all_waiters,
       max(steps) AS max_depth
FROM (SELECT snapshot_id, root_pid, pid, min(steps) AS steps FROM behind GROUP BY 1, 2, 3) GROUP BY 1, 2
"""

DEADLOCKED_GROUPS_SQL = f"""{_BLOCKS},
reaches(snapshot_id, a, b) AS (
    SELECT * FROM blocks
    UNION
    SELECT snapshot_id, a, waiter FROM reaches JOIN blocks USING (snapshot_id) WHERE blocker = b
)
SELECT x.snapshot_id, x.a AS pid, min(x.b) AS lowest_pid, count(*) AS group_size
FROM reaches x JOIN reaches y ON x.snapshot_id = y.snapshot_id AND x.a = y.b AND x.b = y.a GROUP BY 1, 2
"""
