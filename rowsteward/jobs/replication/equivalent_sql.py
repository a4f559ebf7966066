"""DuckDB SQL equivalents of the replication jobs, used as expected results in tests."""


def build_replay_sql(change_filter: str = "true", copy: str = "true") -> str:
    """Build a subquery that applies changes matching ``change_filter`` to snapshot rows matching ``copy``."""
    return f"""(
        WITH feed AS (SELECT DISTINCT * FROM sale_changes WHERE {change_filter}),
        steps AS (
            SELECT shop, sales_id, good_id, sales_time, sales_qty, NULL::BIGINT AS seq, 'I' AS op
            FROM good_sales WHERE {copy}
            UNION ALL
            SELECT shop, sales_id, new_good_id, new_sales_time, new_sales_qty, seq, op
            FROM feed WHERE op IN ('I', 'U', 'D') AND sales_id IS NOT NULL
        ),
        last_step AS (
            SELECT * FROM steps
            QUALIFY row_number() OVER (PARTITION BY shop, sales_id ORDER BY seq DESC NULLS LAST) = 1
        )
        SELECT shop, sales_id, good_id, sales_time, sales_qty, seq AS last_seq
        FROM last_step s
        WHERE op <> 'D' AND NOT EXISTS (
            SELECT 1 FROM feed t WHERE t.op = 'T' AND t.shop = s.shop AND (s.seq IS NULL OR t.seq > s.seq)
        )
    )"""


def build_repairs_sql(replica: str) -> str:
    """Build a query for the inserts, updates and deletes that reconcile a replica with the final sales."""
    return f"""
        SELECT shop, sales_id,
               CASE WHEN r.shop IS NULL THEN 'insert' WHEN s.shop IS NULL THEN 'delete' ELSE 'update' END
               AS repair_kind, s.good_id, s.sales_time, s.sales_qty
        FROM {replica} r FULL JOIN {build_replay_sql()} s USING (shop, sales_id)
        WHERE r.shop IS NULL OR s.shop IS NULL OR r.good_id IS DISTINCT FROM s.good_id
           OR r.sales_time IS DISTINCT FROM s.sales_time OR r.sales_qty IS DISTINCT FROM s.sales_qty
    """


def _position(cutoff_date: str) -> str:
    return f"(SELECT max(seq) FROM sale_changes WHERE committed_at < TIMESTAMPTZ '{cutoff_date} 00:00:00+00')"


_START_POSITION = _position("2023-05-01")

FINAL_SALES_SQL = (
    f"SELECT shop, sales_id, good_id, sales_time, sales_qty FROM {build_replay_sql()}"
)

SALES_AS_OF_SQL = (
    f"SELECT * FROM {build_replay_sql('seq <= ' + _position('2023-04-15'))}"
)

NET_CHANGES_SQL = f"""
SELECT row_number() OVER (ORDER BY shop, sales_id) AS seq, shop, sales_id,
       CASE WHEN a.sales_id IS NULL THEN 'I' WHEN b.sales_id IS NULL THEN 'D' ELSE 'U' END AS op,
       a.good_id AS old_good_id, a.sales_time AS old_sales_time, a.sales_qty AS old_sales_qty,
       b.good_id AS new_good_id, b.sales_time AS new_sales_time, b.sales_qty AS new_sales_qty
FROM good_sales a FULL JOIN ({FINAL_SALES_SQL}) b USING (shop, sales_id)
WHERE a.sales_id IS NULL OR b.sales_id IS NULL OR a.good_id IS DISTINCT FROM b.good_id
   OR a.sales_time IS DISTINCT FROM b.sales_time OR a.sales_qty IS DISTINCT FROM b.sales_qty
"""

CHANGES_SINCE_SEAL_SQL = f"""
SELECT shop, sales_id, CASE WHEN a.sales_id IS NULL THEN 'I' WHEN b.sales_id IS NULL THEN 'D' ELSE 'U' END AS op,
       a.good_id AS old_good_id, a.sales_time AS old_sales_time, a.sales_qty AS old_sales_qty,
       b.good_id AS new_good_id, b.sales_time AS new_sales_time, b.sales_qty AS new_sales_qty
FROM good_sales a FULL JOIN {build_replay_sql('seq <= ' + _position('2023-03-02'))} b USING (shop, sales_id)
WHERE a.sales_id IS NULL OR b.sales_id IS NULL OR a.good_id IS DISTINCT FROM b.good_id
   OR a.sales_time IS DISTINCT FROM b.sales_time OR a.sales_qty IS DISTINCT FROM b.sales_qty
"""

REPLICA_WITHOUT_COPY_SQL = f"SELECT * FROM {build_replay_sql(f'coalesce(seq > {_START_POSITION}, true)', 'false')}"

REPLICA_WITH_COPY_SQL = f"""
SELECT shop, sales_id, good_id, sales_time, sales_qty,
       CASE WHEN last_seq IS NOT NULL AND coalesce(last_seq > {_START_POSITION}, true) THEN 'stream' ELSE 'copy' END AS origin
FROM {build_replay_sql()}
"""

REPLICA_OVERVIEW_SQL = f"""
SELECT 'goods' AS table_name, '' AS shop, goods_id AS row_id,
       arg_max(good_price, seq)::DECIMAL(18,2) AS row_value, max(seq) AS last_seq
FROM goods_history GROUP BY goods_id
UNION ALL
SELECT 'sales', shop, sales_id, sales_qty::DECIMAL(18,2), last_seq FROM {build_replay_sql(copy="false")}
UNION ALL
SELECT DISTINCT 'journal', '', entry_id, amount, entry_id FROM account_journal
"""

KEYLESS_REPLICA_SQL = """
SELECT shop, new_good_id AS good_id, new_sales_qty AS sales_qty
FROM (SELECT DISTINCT * FROM sale_changes WHERE op = 'I') i
WHERE NOT EXISTS (SELECT 1 FROM sale_changes t WHERE t.op = 'T' AND t.shop = i.shop AND t.seq > i.seq)
"""

MULTISET_DIFFERENCE_SQL = f"""
WITH source AS (SELECT shop, good_id, sales_qty FROM {build_replay_sql()}),
replica AS (SELECT shop, good_id, sales_qty FROM good_sales)
SELECT *, 'source' AS side, count(*) AS surplus FROM (FROM source EXCEPT ALL FROM replica) GROUP BY ALL
UNION ALL
SELECT *, 'replica', count(*) FROM (FROM replica EXCEPT ALL FROM source) GROUP BY ALL
"""

FEED_CONFLICTS_SQL = """
WITH steps AS (
    SELECT DISTINCT * FROM sale_changes WHERE op IN ('I', 'U', 'D') AND sales_id IS NOT NULL
    UNION ALL BY NAME
    SELECT shop, sales_id, 'copy' AS op, good_id AS new_good_id, sales_time AS new_sales_time,
           sales_qty AS new_sales_qty
    FROM good_sales
),
paired AS (
    SELECT *, lag(op) OVER sale AS met_op, lag(seq) OVER sale AS met_seq,
           lag(new_good_id) OVER sale IS NOT DISTINCT FROM old_good_id
           AND lag(new_sales_time) OVER sale IS NOT DISTINCT FROM old_sales_time
           AND lag(new_sales_qty) OVER sale IS NOT DISTINCT FROM old_sales_qty AS fits
    FROM steps WINDOW sale AS (PARTITION BY shop, sales_id ORDER BY seq NULLS FIRST)
),
judged AS (
    SELECT *, coalesce(met_op <> 'D', false) AND NOT EXISTS (
        SELECT 1 FROM sale_changes t
        WHERE t.op = 'T' AND t.shop = p.shop AND t.seq < p.seq AND (p.met_seq IS NULL OR t.seq > p.met_seq)
    ) AS present
    FROM paired p WHERE op <> 'copy'
)
SELECT seq, shop, sales_id, op,
       CASE WHEN op = 'I' THEN 'exists' WHEN present THEN 'differs' ELSE 'missing' END AS conflict_kind
FROM judged WHERE CASE WHEN op = 'I' THEN present ELSE NOT (present AND fits) END
"""

# Omits the audit's digest column because its format is implementation-specific.
INTACT_BUCKETS_SQL = f"""
SELECT floor(sales_id / 8)::BIGINT AS bucket, count(a.sales_id) AS stored_rows, count(b.sales_id) AS found_rows,
       bool_and(a.sales_id IS NOT DISTINCT FROM b.sales_id AND a.good_id IS NOT DISTINCT FROM b.good_id
                AND a.sales_time IS NOT DISTINCT FROM b.sales_time
                AND a.sales_qty IS NOT DISTINCT FROM b.sales_qty) AS is_intact
FROM good_sales a FULL JOIN ({FINAL_SALES_SQL}) b USING (shop, sales_id)
GROUP BY 1
"""

_REPLICA_POSITION = _position("2023-06-15")

REPLICA_LAG_SQL = f"""
WITH replica AS (SELECT * EXCLUDE (last_seq) FROM {build_replay_sql(f"seq <= {_REPLICA_POSITION}")}),
source AS ({FINAL_SALES_SQL}),
pending AS (SELECT DISTINCT * FROM sale_changes WHERE coalesce(seq > {_REPLICA_POSITION}, true))
SELECT shop, (SELECT count(*) FROM replica WHERE shop = s.shop) AS replica_rows,
       (SELECT count(*) FROM source WHERE shop = s.shop) AS source_rows,
       (SELECT count(*) FROM source ANTI JOIN replica USING (shop, sales_id) WHERE shop = s.shop) AS missing_rows,
       (SELECT count(*) FROM replica ANTI JOIN source USING (shop, sales_id) WHERE shop = s.shop) AS extra_rows,
       (SELECT count(*) FROM (FROM replica EXCEPT FROM source) SEMI JOIN source USING (shop, sales_id)
        WHERE shop = s.shop) AS stale_rows,
       (SELECT count(*) FROM pending WHERE shop = s.shop) AS pending_changes,
       coalesce(((SELECT epoch_us(max(committed_at)) FROM sale_changes)
                 - (SELECT epoch_us(min(committed_at)) FROM pending WHERE shop = s.shop)) // 1000000, 0) AS lag_s
FROM (SELECT shop FROM good_sales UNION SELECT shop FROM sale_changes) s
"""

COPY_REPAIRS_SQL = build_repairs_sql("good_sales")

PRODUCT_AND_TIME_LOOKUPS_SQL = f"""
WITH sales AS ({FINAL_SALES_SQL}),
in_range AS (FROM sales WHERE sales_time >= '2023-02-25 00:00:00+00' AND sales_time < '2023-03-05 00:00:00+00')
SELECT 'product' AS lookup_name, * FROM sales WHERE good_id = 2
UNION ALL SELECT 'time', * FROM in_range
UNION ALL SELECT 'both', * FROM in_range WHERE good_id = 2
"""
