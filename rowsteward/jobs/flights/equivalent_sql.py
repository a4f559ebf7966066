"""DuckDB reference queries for the flight jobs. Tests compare each job's output with its query."""

_STATUSES = "('On Time', 'Delayed', 'Departed', 'Arrived', 'Scheduled', 'Cancelled')"
_AIRCRAFT = "('K10', 'K12', 'L40', 'M7X', 'R20', 'T55', 'V3A', 'Z90')"
_REQUIRED_COLUMNS = (
    "flight_id flight_no scheduled_departure scheduled_arrival departure_airport arrival_airport status aircraft_code"
).split()
_HOME_TIME = "(make_timestamp(epoch_us(scheduled_departure)) + INTERVAL 5 HOUR)"
_MONTH = f"strftime({_HOME_TIME}, '%Y-%m')"
_IS_VALID = f"""coalesce(
    {" AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS)} AND scheduled_arrival > scheduled_departure
    AND (actual_arrival IS NULL OR actual_arrival > actual_departure) AND status IN {_STATUSES}, false)"""


def _duration_seconds_sql(prefix: str) -> str:
    return f"(epoch_us({prefix}_arrival) - epoch_us({prefix}_departure)) // 1000000"


def _flight_violations_sql(condition: str, detail_columns: str) -> str:
    key_columns = "'flights' AS table_name, flight_id, NULL::VARCHAR AS ticket_no"
    return f"SELECT {key_columns}, {detail_columns} FROM flights WHERE {condition}"


def _ticket_violations_sql(condition: str, detail_columns: str) -> str:
    return f"SELECT 'ticket_flights', flight_id, ticket_no, {detail_columns} FROM ticket_flights WHERE {condition}"


ENRICHED_FLIGHTS_SQL = f"""
WITH places AS (
    SELECT *, CASE WHEN timezone IN (SELECT name FROM pg_timezone_names()) THEN timezone END AS tz FROM airports
)
SELECT flight_id, flight_no,
       scheduled_departure, scheduled_departure AT TIME ZONE o.tz AS scheduled_departure_local,
       scheduled_arrival, scheduled_arrival AT TIME ZONE d.tz AS scheduled_arrival_local,
       {_duration_seconds_sql("scheduled")} AS scheduled_duration_s,
       departure_airport, o.airport_name AS departure_airport_name, o.city AS departure_city,
       arrival_airport, d.airport_name AS arrival_airport_name, d.city AS arrival_city, status, aircraft_code,
       actual_departure, actual_departure AT TIME ZONE o.tz AS actual_departure_local,
       actual_arrival, actual_arrival AT TIME ZONE d.tz AS actual_arrival_local,
       {_duration_seconds_sql("actual")} AS actual_duration_s
FROM flights JOIN places o ON o.airport_code = departure_airport JOIN places d ON d.airport_code = arrival_airport
"""

ROUTES_SQL = f"""
SELECT flight_no, departure_airport, o.airport_name AS departure_airport_name, o.city AS departure_city,
       arrival_airport, d.airport_name AS arrival_airport_name, d.city AS arrival_city, aircraft_code,
       {_duration_seconds_sql("scheduled")} AS duration_s,
       coalesce(array_to_string(list_sort(list_distinct(list(isodow({_HOME_TIME})))), ','), '') AS days_of_week
FROM flights JOIN airports o ON o.airport_code = departure_airport JOIN airports d ON d.airport_code = arrival_airport
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
"""

ROUTE_REVENUE_SQL = f"""
WITH usable AS (
    SELECT * FROM (SELECT DISTINCT flight_id, scheduled_departure, departure_airport, arrival_airport FROM flights)
    QUALIFY count(*) OVER (PARTITION BY flight_id) = 1
)
SELECT {_MONTH} AS departure_month, o.city AS departure_city, d.city AS arrival_city, count(*) AS legs,
       count(DISTINCT flight_id) AS flights_sold, sum(amount) AS revenue
FROM usable JOIN (SELECT DISTINCT * FROM ticket_flights) USING (flight_id)
JOIN airports o ON o.airport_code = departure_airport JOIN airports d ON d.airport_code = arrival_airport
WHERE amount IS NOT NULL AND scheduled_departure IS NOT NULL GROUP BY ALL
"""

FEWEST_LEGS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT departure_airport AS origin, arrival_airport AS destination FROM flights
    WHERE departure_airport IN (SELECT airport_code FROM airports)
      AND arrival_airport IN (SELECT airport_code FROM airports)
),
trips(origin, destination, legs) AS (
    SELECT *, 1 FROM links
    UNION
    SELECT t.origin, l.destination, legs + 1 FROM trips t JOIN links l ON l.origin = t.destination
    WHERE legs < (SELECT count(*) FROM airports)
)
SELECT origin, destination, min(legs) AS min_legs FROM trips WHERE origin <> destination GROUP BY ALL
"""

MISSING_VALUES_SQL = " UNION ALL ".join(
    [
        _flight_violations_sql(f"{name} IS NULL", f"'{name}' AS column_name")
        for name in _REQUIRED_COLUMNS
    ]
    + [
        _ticket_violations_sql(f"{name} IS NULL", f"'{name}'")
        for name in "ticket_no flight_id fare_conditions amount".split()
    ]
)

CHECK_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        _flight_violations_sql(
            "scheduled_arrival <= scheduled_departure", "'schedule_order' AS rule_name"
        ),
        _flight_violations_sql(
            "coalesce(actual_departure, actual_arrival) >= actual_arrival",
            "'actual_order'",
        ),
        _flight_violations_sql(f"status NOT IN {_STATUSES}", "'status'"),
        _ticket_violations_sql("amount < 0", "'amount'"),
        _ticket_violations_sql(
            "fare_conditions NOT IN ('Economy', 'Comfort', 'Business')",
            "'fare_conditions'",
        ),
    ]
)

DUPLICATE_KEYS_SQL = """
SELECT rule_name, flight_id, flight_no, scheduled_departure, ticket_no, count(*) AS row_count
FROM (
    SELECT 'flight_id' AS rule_name, flight_id FROM flights WHERE flight_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'flight_departure' AS rule_name, flight_no, scheduled_departure FROM flights
    WHERE flight_no IS NOT NULL AND scheduled_departure IS NOT NULL
    UNION ALL BY NAME
    SELECT 'ticket_leg' AS rule_name, ticket_no, flight_id FROM ticket_flights
    WHERE ticket_no IS NOT NULL AND flight_id IS NOT NULL
)
GROUP BY ALL HAVING count(*) > 1
"""

FOREIGN_KEY_VIOLATIONS_SQL = " UNION ALL ".join(
    [
        _flight_violations_sql(
            f"{name} IS NOT NULL AND {name} NOT IN {valid_values}",
            f"'{name}' AS column_name, {name} AS missing_value",
        )
        for name, valid_values in (
            ("departure_airport", "(SELECT airport_code FROM airports)"),
            ("arrival_airport", "(SELECT airport_code FROM airports)"),
            ("aircraft_code", _AIRCRAFT),
        )
    ]
    + [
        _ticket_violations_sql(
            "flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM flights)",
            "'flight_id', flight_id::VARCHAR",
        )
    ]
)

LOADED_BATCHES_SQL = f"""
WITH judged AS (
    SELECT flight_no, coalesce(
        {_IS_VALID} AND aircraft_code IN {_AIRCRAFT}
        AND departure_airport IN (SELECT airport_code FROM airports)
        AND arrival_airport IN (SELECT airport_code FROM airports)
        AND count(*) OVER (PARTITION BY flight_id) = 1
        AND count(*) OVER (PARTITION BY flight_no, scheduled_departure) = 1, false) AS is_good
    FROM flights
)
SELECT flight_no, count(*) AS offered_rows, count(*) FILTER (NOT is_good) AS bad_rows,
       CASE WHEN bool_and(is_good) THEN count(*) ELSE 0 END AS stored_rows
FROM judged GROUP BY 1
"""


def _parse_dump_timestamp_sql(field_index: int) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:[0-5]\d[+-](0\d|1[0-8])"
    return f"""CASE WHEN regexp_full_match(f[{field_index}], '{pattern}')
        THEN try_cast(f[{field_index}] AS TIMESTAMPTZ) END"""


DUMPED_FLIGHTS_SQL = rf"""
WITH placed AS (
    SELECT *, starts_with(line, 'COPY ') OR line = '\.' AS is_marker,
           last_value(CASE WHEN is_marker THEN line END IGNORE NULLS)
               OVER (PARTITION BY server, file_name ORDER BY line_no) AS marker,
           string_split(line, chr(9)) AS f
    FROM (SELECT DISTINCT * FROM file_lines WHERE ends_with(file_name, '.sql'))
),
typed AS (
    SELECT server, file_name, line_no, try_cast(f[1] AS BIGINT) AS flight_id, rpad(f[2], 6, ' ') AS flight_no,
           {_parse_dump_timestamp_sql(3)} AS scheduled_departure, {_parse_dump_timestamp_sql(4)} AS scheduled_arrival,
           rpad(f[5], 3, ' ') AS departure_airport, rpad(f[6], 3, ' ') AS arrival_airport, left(f[7], 20) AS status,
           rpad(f[8], 3, ' ') AS aircraft_code, {_parse_dump_timestamp_sql(9)} AS actual_departure,
           {_parse_dump_timestamp_sql(10)} AS actual_arrival, f
    FROM placed WHERE NOT is_marker AND starts_with(marker, 'COPY flights ') AND len(f) = 10
)
SELECT * EXCLUDE (f) FROM typed
WHERE NOT list_contains(f[1:8], '\N') AND regexp_full_match(f[1], '\d+') AND flight_id IS NOT NULL
  AND scheduled_departure IS NOT NULL AND scheduled_arrival IS NOT NULL
  AND (actual_departure IS NOT NULL OR f[9] = '\N') AND (actual_arrival IS NOT NULL OR f[10] = '\N')
  AND regexp_full_match(f[2][7:] || f[5][4:] || f[6][4:] || f[7][21:] || f[8][4:], ' *')
"""

PARTITION_PLAN_SQL = f"""
WITH dated AS (SELECT *, date_trunc('month', {_HOME_TIME})::TIMESTAMP AS opens FROM flights),
months AS (
    SELECT unnest(generate_series(min(opens), max(opens) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS opens FROM dated
)
SELECT strftime(opens, '%Y-%m') AS departure_month, (opens - INTERVAL 5 HOUR) AT TIME ZONE 'UTC' AS range_from,
       (opens + INTERVAL 1 MONTH - INTERVAL 5 HOUR) AT TIME ZONE 'UTC' AS range_to,
       count(scheduled_departure) AS row_count, min(scheduled_departure) AS first_departure,
       max(scheduled_departure) AS last_departure,
       coalesce(string_agg(DISTINCT aircraft_code, ',' ORDER BY aircraft_code), '') AS aircraft_codes
FROM months LEFT JOIN dated USING (opens) GROUP BY opens
"""

FLIGHTS_BY_MONTH_SQL = f"SELECT {_MONTH} AS departure_month, * FROM flights WHERE scheduled_departure IS NOT NULL"

FLIGHTS_IN_RANGE_SQL = f"""{FLIGHTS_BY_MONTH_SQL}
AND scheduled_departure >= TIMESTAMPTZ '2017-06-15 00:00:00+05'
AND scheduled_departure < TIMESTAMPTZ '2017-08-01 00:00:00+05'
"""

MIGRATED_FLIGHTS_SQL = f"{FLIGHTS_BY_MONTH_SQL} AND {_MONTH} BETWEEN '2017-05' AND '2017-12' AND {_IS_VALID}"

_DUMP_FIELDS = ", ".join(
    (
        rf"coalesce(make_timestamp(epoch_us({name})) || '+00', '\N')"
        if is_timestamp
        else rf"coalesce({name}::VARCHAR, '\N')"
    )
    for name in (*_REQUIRED_COLUMNS, "actual_departure", "actual_arrival")
    for is_timestamp in [name.startswith(("scheduled", "actual"))]
)

DUMP_LINES_SQL = rf"""
SELECT concat_ws(chr(9), {_DUMP_FIELDS}) AS line FROM flights
WHERE NOT regexp_matches(concat(flight_no, departure_airport, arrival_airport, status, aircraft_code), '[\t\n\r\\\x00]')
  AND flight_id >= 0 AND length(flight_no) = 6 AND length(status) <= 20
  AND length(departure_airport) = 3 AND length(arrival_airport) = 3 AND length(aircraft_code) = 3
  AND epoch_us(scheduled_departure) % 1000000 = 0 AND epoch_us(scheduled_arrival) % 1000000 = 0
  AND coalesce(epoch_us(actual_departure), 0) % 1000000 = 0 AND coalesce(epoch_us(actual_arrival), 0) % 1000000 = 0
"""

CHANGED_MONTHS_SQL = f"""
WITH marked AS (
    SELECT *, {_MONTH} AS old_month,
           coalesce(status = 'Cancelled' AND scheduled_departure < '2017-07-01 00:00:00+05', false) AS is_deleted,
           coalesce(status = 'Delayed' AND old_month = '2017-10', false) AS is_postponed
    FROM flights
),
changed AS (
    SELECT coalesce({_MONTH}, 'none') AS departure_month, * FROM (
        SELECT * REPLACE (scheduled_departure + to_hours(576 * is_postponed::INT) AS scheduled_departure,
                          scheduled_arrival + to_hours(576 * is_postponed::INT) AS scheduled_arrival)
        FROM marked
    )
),
touched AS (SELECT unnest([old_month, departure_month]) FROM changed WHERE is_deleted OR is_postponed)
SELECT * EXCLUDE (old_month, is_deleted, is_postponed), departure_month IN (FROM touched) AS is_rewritten
FROM changed WHERE NOT is_deleted
"""
