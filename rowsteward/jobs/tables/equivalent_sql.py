"""Reference DuckDB queries for the table jobs with exact results. Tests compare job output with the query results."""

APPENDED_SALES_SQL = """
SELECT shop, sales_id, good_id, sales_time, sales_qty FROM good_sales
UNION ALL
SELECT shop, sales_id, new_good_id, new_sales_time, new_sales_qty
FROM (SELECT DISTINCT * FROM sale_changes) WHERE op = 'I'
"""

REENTERED_SALES_SQL = """
SELECT seq AS source_seq, shop,
       coalesce(greatest((SELECT max(sales_id) FROM good_sales), (SELECT max(sales_id) FROM sale_changes)), 0)
           + row_number() OVER (ORDER BY seq) AS sales_id,
       old_good_id AS good_id, TIMESTAMPTZ '2023-07-01 00:00:00+00' AS sales_time, old_sales_qty AS sales_qty
FROM (SELECT DISTINCT * FROM sale_changes) WHERE op = 'D'
"""

RESCHEDULED_FLIGHTS_SQL = """
SELECT * EXCLUDE (delay) REPLACE (
    CASE WHEN is_updated THEN actual_departure ELSE scheduled_departure END AS scheduled_departure,
    CASE WHEN is_updated THEN scheduled_arrival + to_microseconds(delay) ELSE scheduled_arrival END AS scheduled_arrival
)
FROM (
    SELECT *, epoch_us(actual_departure) - epoch_us(scheduled_departure) AS delay,
           coalesce(delay > 3600000000, false) AS is_updated
    FROM flights
)
"""

REBATED_TICKETS_SQL = """
SELECT * REPLACE ((amount - CASE WHEN is_updated THEN 100 ELSE 0 END)::DECIMAL(10,2) AS amount)
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM flights f WHERE f.flight_id = t.flight_id AND status IN ('Delayed', 'Cancelled')
    ) AS is_updated
    FROM ticket_flights t
)
"""

REMAINING_SALES_SQL = """
SELECT shop, sales_id, good_id, sales_time, sales_qty FROM good_sales
WHERE (sales_time < TIMESTAMPTZ '2023-01-15 00:00:00+00' OR sales_qty > 100) IS NOT TRUE
"""

_SHOP_PREDICATE = "shop = 'shop-00001'"
_WEEK_PREDICATE = "sales_time >= TIMESTAMPTZ '2023-02-01 00:00:00+00' AND sales_time < TIMESTAMPTZ '2023-02-08 00:00:00+00'"

SALES_LOOKUPS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS lookup_name, shop, sales_id, good_id, sales_time, sales_qty FROM good_sales WHERE {predicate}"
    for name, predicate in (
        ("first_key", _SHOP_PREDICATE),
        ("second_key", _WEEK_PREDICATE),
        ("both_keys", f"{_SHOP_PREDICATE} AND {_WEEK_PREDICATE}"),
    )
)

AMOUNT_LOOKUPS_SQL = """
SELECT 'low' AS lookup_name, 'extract' AS served_from, * FROM ticket_flights WHERE amount < 5000
UNION ALL
SELECT 'high', 'table', * FROM ticket_flights WHERE amount > 50000
"""

SORTED_TICKETS_SQL = """
SELECT row_number() OVER (
    ORDER BY fare_conditions NULLS LAST, amount DESC NULLS FIRST, ticket_no NULLS LAST, flight_id NULLS LAST
) AS row_no, *
FROM ticket_flights
"""

FIRST_ROUTES_SQL = """
SELECT (row_number() OVER (ORDER BY route NULLS LAST, id))::INTEGER AS row_no, id, route FROM bus QUALIFY row_no <= 10
"""


def _column_profile_sql(column: str) -> str:
    is_timestamp = column.startswith(("scheduled", "actual"))
    cast_template = (
        "strftime(make_timestamp(epoch_us({})), '%Y-%m-%d %H:%M:%S')"
        if is_timestamp
        else "{}::VARCHAR"
    )
    return f"""
    SELECT '{column}' AS column_name, count(*) AS row_count, count(*) - count({column}) AS null_count,
           count(DISTINCT {column}) AS distinct_count, {cast_template.format(f"min({column})")} AS min_value,
           {cast_template.format(f"max({column})")} AS max_value
    FROM flights
    """


FLIGHTS_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(column)
    for column in (
        "flight_id flight_no scheduled_departure scheduled_arrival departure_airport arrival_airport status "
        "aircraft_code actual_departure actual_arrival"
    ).split()
)
