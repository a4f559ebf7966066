"""DuckDB reference queries for the benchmark jobs with exact results. Tests compare job output against them."""

from rowsteward.jobs.snapshots.equivalent_sql import DEDUPLICATED_SETTINGS_SQL

_RUNS = r"""
WITH parsed AS (
    SELECT server, file_name, line_no,
           try_cast(regexp_extract(split_part(line, ',', 1), '[0-9]+[.][0-9]+') AS DOUBLE) AS time_s,
           try_cast(regexp_extract(split_part(line, ',', 2), '[0-9]+[.][0-9]+') AS DOUBLE) AS tps,
           try_cast(regexp_extract(split_part(line, ',', 3), '[0-9]+[.][0-9]+') AS DOUBLE) AS lat_ms,
           time_s + tps + lat_ms IS NOT NULL AS is_good
    FROM (SELECT DISTINCT * FROM file_lines WHERE ends_with(file_name, '.txt') AND line LIKE '%,%,%')
),
series AS (SELECT * EXCLUDE (is_good) FROM parsed QUALIFY bool_and(is_good) OVER (PARTITION BY server, file_name)),
runs AS (
    SELECT server, file_name, count(*) AS samples, avg(tps) AS mean_tps, min(tps) AS min_tps, max(tps) AS max_tps,
           stddev_samp(tps) AS stddev_tps, sum(tps * lat_ms) / nullif(sum(tps), 0) AS mean_lat_ms
    FROM series GROUP BY 1, 2
),
configured AS (
    SELECT r.server, file_name, mean_tps, max(snapshot_id) AS snapshot_id
    FROM runs r JOIN server_snapshots s ON s.server = r.server AND bench_file = file_name
    WHERE settings IS NOT NULL GROUP BY ALL
)
"""

PROGRESS_SERIES_SQL = f"{_RUNS} SELECT * FROM series"

RUN_SUMMARIES_SQL = f"{_RUNS} SELECT * FROM runs"

RUN_COMPARISONS_SQL = f"""{_RUNS}
SELECT server, file_name, mean_tps, mean_lat_ms, lag(mean_tps) OVER w AS previous_tps,
       lag(mean_lat_ms) OVER w AS previous_lat_ms, mean_tps / nullif(first_value(mean_tps) OVER w, 0) AS ratio_to_first,
       rank() OVER (PARTITION BY server ORDER BY round(mean_tps, 6) DESC) AS tps_rank
FROM runs WINDOW w AS (PARTITION BY server ORDER BY file_name)
"""

LIVE_SUMMARIES_SQL = f"""{_RUNS}
SELECT server, file_name, count(*) FILTER (is_good) AS samples, count(*) FILTER (NOT is_good) AS bad_lines,
       avg(tps) FILTER (is_good) AS mean_tps, arg_max(time_s, line_no) FILTER (is_good) AS last_time_s,
       arg_max(tps, line_no) FILTER (is_good) AS last_tps, arg_max(lat_ms, line_no) FILTER (is_good) AS last_lat_ms
FROM parsed GROUP BY 1, 2
"""

FASTEST_SETTINGS_SQL = f"""{_RUNS}
SELECT best.server, name, setting, unit, file_name, mean_tps
FROM (
    SELECT * FROM configured
    QUALIFY row_number() OVER (PARTITION BY server ORDER BY round(mean_tps, 6) DESC, file_name) = 1
) best
JOIN {DEDUPLICATED_SETTINGS_SQL} USING (snapshot_id)
"""

TUNING_STEPS_SQL = f"""{_RUNS},
pairs AS (
    SELECT *, lag(file_name) OVER w AS previous_file, lag(snapshot_id) OVER w AS previous_id,
           mean_tps / nullif(lag(mean_tps) OVER w, 0) AS ratio_to_previous
    FROM configured WINDOW w AS (PARTITION BY server ORDER BY file_name) QUALIFY previous_id IS NOT NULL
),
earlier AS (SELECT p.snapshot_id, name, setting FROM pairs p JOIN {DEDUPLICATED_SETTINGS_SQL} s ON s.snapshot_id = p.previous_id),
later AS (SELECT snapshot_id, name, setting FROM {DEDUPLICATED_SETTINGS_SQL})
SELECT server, file_name, previous_file, name,
       CASE WHEN e.name IS NULL THEN 'added' WHEN l.name IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       e.setting AS old_setting, l.setting AS new_setting, mean_tps, ratio_to_previous
FROM earlier e FULL JOIN later l USING (snapshot_id, name) JOIN pairs USING (snapshot_id)
WHERE e.name IS NULL OR l.name IS NULL OR e.setting IS DISTINCT FROM l.setting
"""

# The holdout runs that the throughput model must score, without the predictions.
HELD_OUT_RUNS_SQL = f"""{_RUNS}
SELECT server, file_name, mean_tps FROM configured
QUALIFY row_number() OVER (PARTITION BY server ORDER BY file_name) % 4 = 0
"""

THROUGHPUT_DIPS_SQL = f"""{_RUNS},
judged AS (
    SELECT *, tps::DECIMAL(24,8) < 0.8 * median(tps::DECIMAL(24,8)) OVER run AS is_low,
           median(tps) OVER run AS median_tps, max(line_no) OVER run AS last_no,
           lag(time_s, 1, 0) OVER (run ORDER BY line_no) AS before_s, row_number() OVER (run ORDER BY line_no) AS place
    FROM series WINDOW run AS (PARTITION BY server, file_name)
)
SELECT server, file_name, min(line_no) AS line_no, arg_min(before_s, line_no) AS start_s,
       arg_max(time_s, line_no) - start_s AS duration_s, count(*) AS samples, min(tps) AS min_tps, median_tps,
       max(line_no) < last_no AS is_recovered
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY server, file_name ORDER BY line_no) AS dip
    FROM judged WHERE is_low
)
GROUP BY server, file_name, dip, median_tps, last_no
"""
