"""Reference DuckDB SQL for the mart jobs. Tests compare each job's output against these queries."""

from rowsteward.jobs.replication.equivalent_sql import FINAL_SALES_SQL

_GOODS = """
WITH versions AS (SELECT seq, goods_id, good_name, good_price::DECIMAL(24,2) AS price FROM goods_history),
first_goods AS (SELECT * FROM versions QUALIFY seq = min(seq) OVER (PARTITION BY goods_id)),
current_goods AS (SELECT * FROM versions QUALIFY seq = max(seq) OVER (PARTITION BY goods_id)),
opening AS (
    SELECT good_name, sum(price * sales_qty) AS amount
    FROM good_sales JOIN first_goods ON goods_id = good_id WHERE sales_qty IS NOT NULL GROUP BY 1
)
"""

_MOVES = f"""{_GOODS},
moves AS (
    SELECT seq, op, new_good_id AS good_id, new_sales_qty::BIGINT AS quantity FROM sale_changes WHERE op = 'I'
    UNION SELECT seq, op, old_good_id, -old_sales_qty::BIGINT FROM sale_changes WHERE op = 'D'
    UNION SELECT seq, op, old_good_id, new_sales_qty::BIGINT - old_sales_qty FROM sale_changes WHERE op = 'U'
)
"""

_LEDGER = f"""{_MOVES},
ledger AS (
    SELECT m.seq, v.good_name, op, price * quantity AS delta, coalesce(o.amount, 0) AS opening_amount
    FROM moves m ASOF JOIN versions v ON v.goods_id = m.good_id AND m.seq >= v.seq
    LEFT JOIN opening o ON o.good_name = v.good_name
    WHERE quantity IS NOT NULL
    QUALIFY o.amount IS NOT NULL OR bool_or(op = 'I') OVER (PARTITION BY v.good_name ORDER BY m.seq)
),
mart AS (
    SELECT good_name, sum(amount)::DECIMAL(16,2) AS sum_sale
    FROM (FROM opening UNION ALL SELECT good_name, delta FROM ledger) GROUP BY 1
)
"""


def _mart_after_operation_sql(op: str, join_type: str) -> str:
    return f"""{_MOVES},
    batch AS (
        SELECT good_name, sum(price * quantity) AS delta
        FROM moves JOIN current_goods ON goods_id = good_id WHERE op = '{op}' AND quantity IS NOT NULL GROUP BY 1
    )
    SELECT good_name, amount::DECIMAL(16,2) AS sum_before,
           (coalesce(amount, 0) + coalesce(delta, 0))::DECIMAL(16,2) AS sum_sale
    FROM opening {join_type} JOIN batch USING (good_name)
    """


SALES_REPORT_SQL = f"""{_GOODS}
SELECT good_name, sum(price * sales_qty) AS total FROM good_sales JOIN current_goods ON goods_id = good_id GROUP BY 1
"""

OPENING_MART_SQL = (
    f"{_GOODS} SELECT good_name, amount::DECIMAL(16,2) AS sum_sale FROM opening"
)

MART_AFTER_INSERTS_SQL = _mart_after_operation_sql("I", "FULL")

MART_AFTER_DELETES_SQL = _mart_after_operation_sql("D", "LEFT")

MART_AFTER_UPDATES_SQL = _mart_after_operation_sql("U", "LEFT")

MAINTAINED_MART_SQL = f"{_LEDGER} SELECT * FROM mart"

MART_LEDGER_SQL = f"""{_LEDGER}
SELECT seq, good_name, op, delta::DECIMAL(38,2) AS delta,
       (opening_amount + sum(delta) OVER (PARTITION BY good_name ORDER BY seq))::DECIMAL(38,2) AS sum_after
FROM ledger
"""

MART_DRIFT_SQL = f"""{_LEDGER},
report AS (
    SELECT good_name, sum(price * sales_qty) AS report_sum
    FROM ({FINAL_SALES_SQL}) JOIN current_goods ON goods_id = good_id WHERE sales_qty IS NOT NULL GROUP BY 1
)
SELECT good_name, sum_sale AS mart_sum, report_sum,
       (coalesce(sum_sale, 0) - coalesce(report_sum, 0))::DECIMAL(38,2) AS drift
FROM mart FULL JOIN report USING (good_name)
"""

SALES_RULE_VIOLATIONS_SQL = """
WITH written AS (SELECT DISTINCT * FROM sale_changes WHERE op IN ('I', 'U'))
SELECT 'goods_history' AS table_name, seq AS row_id, 'price' AS rule_name, goods_id AS good_id, good_price,
       NULL::INTEGER AS sales_qty
FROM goods_history WHERE good_price <= 0
UNION ALL SELECT 'good_sales', sales_id, 'quantity', good_id, NULL, sales_qty FROM good_sales WHERE sales_qty <= 0
UNION ALL SELECT 'good_sales', sales_id, 'product', good_id, NULL, sales_qty FROM good_sales
          WHERE good_id IS NOT NULL AND good_id NOT IN (SELECT goods_id FROM goods_history)
UNION ALL SELECT 'sale_changes', seq, 'quantity', new_good_id, NULL, new_sales_qty FROM written WHERE new_sales_qty <= 0
UNION ALL SELECT 'sale_changes', seq, 'product', new_good_id, NULL, new_sales_qty FROM written w
          WHERE new_good_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM goods_history g WHERE goods_id = new_good_id AND g.seq <= w.seq)
"""
