"""DuckDB reference queries for the bus jobs. Tests compare job output against them."""

_BUS_MODEL_COLUMNS = (
    "b.id AS bus_id, route, id_model, m.id AS model_id, m.name AS model_name"
)
_RUNS = "(SELECT route, id_model, unnest(run_days) AS entry FROM bus) LEFT JOIN model_bus m ON m.id = id_model"

ASSIGNED_MODELS_SQL = (
    f"SELECT {_BUS_MODEL_COLUMNS} FROM bus b JOIN model_bus m ON m.id = id_model"
)

OUTER_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{join_type}' AS join_kind, {_BUS_MODEL_COLUMNS} FROM bus b {join_type} JOIN model_bus m ON m.id = id_model"
    for join_type in ("left", "right", "full")
)

ORPHANS_SQL = f"""
SELECT CASE WHEN m.id IS NULL THEN 'bus' ELSE 'model' END AS side, {_BUS_MODEL_COLUMNS}
FROM bus b FULL JOIN model_bus m ON m.id = id_model WHERE b.id IS NULL OR m.id IS NULL
"""

POSSIBLE_ASSIGNMENTS_SQL = f"SELECT {_BUS_MODEL_COLUMNS} FROM bus b, model_bus m"

TIMETABLE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{direction}' AS direction, route,
           CASE WHEN entry BETWEEN 0 AND 6 THEN ['ВС', 'ПН', 'ВТ', 'СР', 'ЧТ', 'ПТ', 'СБ'][entry + 1] END AS day_name,
           m.name AS model_name
    FROM {_RUNS} WHERE {condition}
    """
    for direction, condition in (
        ("from", "starts_with(route, 'Тумарск')"),
        ("to", "ends_with(route, 'Ольвянка')"),
    )
)

SUNDAY_TIMETABLE_SQL = f"SELECT route, m.name AS model_name FROM {_RUNS} WHERE entry = dayofweek(DATE '2023-04-16')"
