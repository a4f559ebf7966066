"""DuckDB reference queries for the log jobs with exact results. Tests compare each job's output to its query."""

PARSED_LOGS = r"""
WITH RECURSIVE matched AS (
    SELECT *, regexp_extract(
        line,
        '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}) (UTC|[+-]\d\d) \[(\d{1,10})\] '
        || '(([^ @]*)@([^ @]*) )?([A-Z]+):  (.*)$',
        ['clock', 'tz', 'pid', 'who', 'usr', 'db', 'lvl', 'txt']
    ) AS h
    FROM (SELECT DISTINCT * FROM file_lines WHERE ends_with(file_name, '.log'))
),
headers AS (
    SELECT server, file_name, line_no,
           CASE WHEN abs(hours_ahead) <= 18 AND h.clock[12:13] < '24' AND h.clock[18:19] < '60'
                THEN (try_cast(h.clock AS TIMESTAMP) - to_hours(hours_ahead)) AT TIME ZONE 'UTC' END AS logged_at,
           h.pid::BIGINT AS pid, CASE WHEN h.who <> '' THEN h.usr END AS user_name,
           CASE WHEN h.who <> '' THEN h.db END AS db_name, h.lvl AS log_level, h.txt AS txt
    FROM (SELECT *, coalesce(try_cast(h.tz AS INTEGER), 0) AS hours_ahead FROM matched WHERE h.lvl <> '')
),
message_lines AS (
    SELECT m.server, m.file_name, hd.line_no, m.line_no AS own_no,
           CASE WHEN m.line_no = hd.line_no THEN hd.txt ELSE m.line END AS piece
    FROM matched m
    ASOF JOIN headers hd ON hd.server = m.server AND hd.file_name = m.file_name AND m.line_no >= hd.line_no
),
records AS (
    SELECT * EXCLUDE (txt) FROM headers NATURAL JOIN (
        SELECT server, file_name, line_no, string_agg(piece, chr(10) ORDER BY own_no) AS message
        FROM message_lines GROUP BY ALL
    )
),
waits AS (
    SELECT server, file_name, line_no, logged_at, try_cast(w.pid AS BIGINT) AS pid,
           CASE w.state[1] WHEN 's' THEN 'waiting' WHEN 'a' THEN 'acquired' ELSE 'deadlock' END AS wait_state,
           w.mode AS lock_mode, w.target AS lock_target, try_cast(w.ms AS DECIMAL(15,3)) AS wait_ms
    FROM (
        SELECT *, regexp_extract(
            txt,
            '(?s)^process (\d{1,10}) (still waiting for|acquired|detected deadlock while waiting for) ([A-Za-z]+)'
            || ' on (.*) after (\d{1,12}\.\d{3}) ms$',
            ['pid', 'state', 'mode', 'target', 'ms']
        ) AS w
        FROM headers WHERE log_level = 'LOG'
    )
    WHERE w.state <> ''
)
"""

LOG_RECORDS_SQL = f"{PARSED_LOGS} SELECT * FROM records"

LONG_WAITS_SQL = f"{PARSED_LOGS} SELECT * FROM waits WHERE wait_ms > 200"

TRANSACTION_WAITS_SQL = rf"""{PARSED_LOGS}
SELECT server, pid, try_cast(lock_target[13:] AS BIGINT) AS txid, max(wait_ms) AS wait_ms, count(*) AS wait_lines,
       arg_max(wait_state, list_position(['waiting', 'acquired', 'deadlock'], wait_state)) AS outcome
FROM waits WHERE regexp_full_match(lock_target, 'transaction \d{{1,18}}') GROUP BY 1, 2, 3
"""

HOURLY_COUNTS_SQL = f"""{PARSED_LOGS}
SELECT server, date_trunc('hour', make_timestamp(epoch_us(hd.logged_at))) AT TIME ZONE 'UTC' AS hour_start,
       count(*) AS records, count(*) FILTER (log_level IN ('ERROR', 'FATAL')) AS errors,
       count(*) FILTER (wait_state = 'waiting') AS lock_waits,
       count(*) FILTER (log_level = 'ERROR' AND txt = 'deadlock detected') AS deadlocks
FROM headers hd LEFT JOIN waits USING (server, file_name, line_no) WHERE hd.logged_at IS NOT NULL GROUP BY 1, 2
"""

CONTENDED_ROWS_SQL = rf"""{PARSED_LOGS},
followed AS (
    SELECT server, file_name, line_no, lead(log_level) OVER process AS next_level,
           regexp_extract(
               lead(txt) OVER process, '(?s)^while [A-Za-z]+ tuple \((\d+,\d+)\) in relation "(.*)"$', ['tid', 'rel']
           ) AS place
    FROM headers WINDOW process AS (PARTITION BY server, file_name, pid ORDER BY line_no)
)
SELECT server, place.rel AS relation, place.tid AS tuple_id, count(*) AS waits, sum(wait_ms) AS total_ms,
       max(wait_ms) AS max_ms
FROM waits JOIN followed USING (server, file_name, line_no)
WHERE wait_state = 'acquired' AND next_level = 'CONTEXT' AND place.tid <> '' GROUP BY 1, 2, 3
"""

DEADLOCK_CYCLES_SQL = rf"""{PARSED_LOGS},
edges AS (
    SELECT server, file_name, line_no, try_cast(e.a AS BIGINT) AS a, arg_min(try_cast(e.b AS BIGINT), own_no) AS b
    FROM (
        SELECT *, regexp_extract(
            ltrim(piece, ' ' || chr(9)),
            '(?s)^Process (\d{{1,10}}) waits for .*; blocked by process (\d{{1,10}})\.$',
            ['a', 'b']
        ) AS e
        FROM message_lines NATURAL JOIN headers WHERE log_level = 'DETAIL'
    )
    WHERE e.a <> '' GROUP BY 1, 2, 3, 4
),
walks AS (
    SELECT server, file_name, line_no, [a] AS visited, b AS head FROM edges
    UNION ALL
    SELECT server, file_name, line_no, list_append(visited, a), b
    FROM walks JOIN edges USING (server, file_name, line_no)
    WHERE a = head AND a > visited[1] AND NOT list_contains(visited, a)
)
SELECT server, file_name, line_no, head AS lowest_pid, array_to_string(visited, ',') AS cycle_path,
       len(visited)::INTEGER AS cycle_length
FROM walks WHERE head = visited[1]
"""

FAILED_STATEMENTS_SQL = f"""{PARSED_LOGS}
SELECT server, file_name, line_no, pid, log_level, message,
       CASE WHEN lead(log_level) OVER process = 'STATEMENT' THEN lead(message) OVER process END AS failed_statement
FROM records WHERE log_level NOT IN ('DETAIL', 'HINT', 'CONTEXT')
WINDOW process AS (PARTITION BY server, file_name, pid ORDER BY line_no)
QUALIFY log_level IN ('ERROR', 'FATAL')
"""

VACUUM_ACTIVITY_SQL = rf"""{PARSED_LOGS}
SELECT server, txt[19:-3] AS relation, count(*) FILTER (own_no = line_no) AS cleanups,
       coalesce(sum(try_cast(regexp_extract(piece, '^[\t ]+pages: (\d{{1,12}}) freed$', 1) AS BIGINT)), 0)::BIGINT
           AS pages_freed,
       coalesce(sum(try_cast(regexp_extract(piece, '^[\t ]+rows: (\d{{1,12}}) dropped$', 1) AS BIGINT)), 0)::BIGINT
           AS rows_dropped,
       max(logged_at) AS last_cleanup_at
FROM message_lines NATURAL JOIN headers WHERE log_level = 'LOG' AND txt LIKE 'cleanup of table "_%":' GROUP BY 1, 2
"""

CHECKPOINT_ACTIVITY_SQL = rf"""{PARSED_LOGS},
finished AS (
    SELECT server, regexp_extract_all(txt, '[0-9.]+')::DOUBLE[] AS figures,
           (epoch_us(logged_at) - lag(epoch_us(logged_at)) OVER in_time) // 1000000 AS gap
    FROM headers
    WHERE log_level = 'LOG' AND logged_at IS NOT NULL AND regexp_full_match(
        txt, 'checkpoint done: \d{{1,12}} buffers, write=\d{{1,9}}\.\d{{3}} s, sync=\d{{1,9}}\.\d{{3}} s'
    )
    WINDOW in_time AS (PARTITION BY server ORDER BY logged_at, file_name, line_no)
)
SELECT server, count(*) AS checkpoints, sum(figures[1])::BIGINT AS buffers_written,
       avg(figures[2] + figures[3]) AS mean_duration_s, max(figures[2] + figures[3]) AS max_duration_s,
       min(gap) AS shortest_gap_s, max(gap) AS longest_gap_s
FROM finished GROUP BY 1
"""

_SESSIONIZED_WAITS = rf"""{PARSED_LOGS},
holders AS (
    SELECT server, file_name, line_no,
           lead(CASE WHEN log_level = 'DETAIL' THEN try_cast(
               regexp_extract(txt, '(?s)^Process holding the lock: (\d{{1,10}})\. Wait queue: .*\.$', 1) AS BIGINT
           ) END) OVER (PARTITION BY server, file_name, pid ORDER BY line_no) AS holder_pid
    FROM headers
),
statements AS (
    SELECT server, file_name, line_no,
           lead(CASE WHEN log_level = 'STATEMENT' THEN message END)
               OVER (PARTITION BY server, file_name, pid ORDER BY line_no) AS statement
    FROM records WHERE log_level NOT IN ('DETAIL', 'HINT', 'CONTEXT')
),
whole_waits AS (
    SELECT server, pid, max(wait_ms) AS wait_ms, bool_or(wait_state = 'deadlock') AS is_deadlock,
           last(holder_pid ORDER BY file_name, line_no) FILTER (holder_pid IS NOT NULL) AS holder_pid,
           last(statement ORDER BY file_name, line_no) AS statement
    FROM (
        SELECT *, count(*) FILTER (wait_state <> 'waiting') OVER (
            PARTITION BY server, pid, lock_mode, lock_target ORDER BY file_name DESC, line_no DESC
        ) AS endings_to_come
        FROM waits NATURAL JOIN holders NATURAL JOIN statements
    )
    GROUP BY server, pid, lock_mode, lock_target, endings_to_come
)
"""

LOCK_HOLDERS_SQL = f"""{_SESSIONIZED_WAITS}
SELECT server, holder_pid, count(*) AS waits, count(DISTINCT pid) AS waiters,
       count(*) FILTER (is_deadlock) AS deadlocks, sum(wait_ms) AS total_ms, max(wait_ms) AS max_ms
FROM whole_waits GROUP BY 1, 2
"""

WAITING_STATEMENT_FINGERPRINTS_SQL = rf"""{_SESSIONIZED_WAITS}
SELECT server,
       regexp_replace(statement, '\x27[^\x27]*\x27', '?', 'g').regexp_replace('\d+', '?', 'g')
           .regexp_replace('\?(, \?)+', '?', 'g') AS statement_shape,
       count(*) AS waits, sum(wait_ms) AS total_ms, max(wait_ms) AS max_ms
FROM whole_waits GROUP BY 1, 2
"""

DEADLOCKED_STATEMENTS_SQL = rf"""{PARSED_LOGS},
report_lines AS (
    SELECT server, file_name, line_no, own_no, piece,
           regexp_extract(
               piece, '(?s)^[\t ]*Process (\d{{1,10}}) waits for (.*); blocked by process (\d{{1,10}})\.$',
               ['a', 'x', 'b']
           ) AS e,
           regexp_extract(piece, '(?s)^[\t ]*Process (\d{{1,10}}): (.*)$', ['a', 'rest']) AS s
    FROM message_lines NATURAL JOIN headers WHERE log_level = 'DETAIL'
),
sections AS (
    SELECT *,
        lead(own_no, 1, 9223372036854775807) OVER (PARTITION BY server, file_name, line_no ORDER BY own_no) AS stop
    FROM report_lines WHERE e.a <> '' OR s.a <> ''
),
quoted AS (
    SELECT server, file_name, line_no, try_cast(s.a AS BIGINT) AS waiter,
           arg_min(s.rest || coalesce(more, ''), own_no) AS statement
    FROM sections q, LATERAL (
        SELECT string_agg(chr(10) || l.piece, '' ORDER BY l.own_no) AS more FROM report_lines l
        WHERE (l.server, l.file_name, l.line_no) = (q.server, q.file_name, q.line_no)
          AND l.own_no > q.own_no AND l.own_no < q.stop
    )
    WHERE s.a <> '' GROUP BY 1, 2, 3, 4
),
edges AS (
    SELECT server, file_name, line_no, try_cast(e.a AS BIGINT) AS waiter, arg_min(e, own_no) AS edge
    FROM sections WHERE e.a <> '' GROUP BY 1, 2, 3, 4
)
SELECT server, file_name, line_no, logged_at, waiter AS pid, edge.x AS awaited_lock, edge.b::BIGINT AS blocked_by,
       statement, waiter = headers.pid AS is_victim
FROM edges NATURAL JOIN headers NATURAL LEFT JOIN quoted
"""

OPEN_WAITS_SQL = f"""{PARSED_LOGS},
last_events AS (
    SELECT server, h.pid, file_name, line_no, lock_mode, lock_target, wait_state,
           h.logged_at - to_microseconds((wait_ms * 1000)::BIGINT) AS waiting_since
    FROM headers h LEFT JOIN waits USING (server, file_name, line_no)
    WHERE wait_state IS NOT NULL OR log_level IN ('ERROR', 'FATAL')
    QUALIFY row_number() OVER (PARTITION BY server, h.pid ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT * EXCLUDE (wait_state, latest), (epoch_us(latest) - epoch_us(waiting_since)) // 1000000 AS open_s
FROM last_events JOIN (SELECT server, max(logged_at) AS latest FROM headers GROUP BY 1) USING (server)
WHERE wait_state = 'waiting'
"""
