"""Reference DuckDB queries for the account jobs. Tests compare each job's output against them."""

_LEGS = """
WITH legs AS (
    SELECT txid, logged_at, acc_no, kind, amount IS NULL AS lacks_amount, coalesce(amount, 0) AS amount,
           txid IN (SELECT txid FROM account_journal WHERE kind = 'COMMIT') AS is_committed,
           txid NOT IN (SELECT txid FROM account_journal WHERE kind IN ('COMMIT', 'ROLLBACK')) AS is_pending,
           txid IN (SELECT txid FROM account_journal
                    WHERE kind = 'COMMIT' AND logged_at < TIMESTAMPTZ '2023-05-01 00:00:00+00') AS is_pinned
    FROM (SELECT DISTINCT * FROM account_journal) WHERE kind IN ('OPEN', 'ADD') AND acc_no IS NOT NULL
)
"""

SETTLED_ACCOUNTS_SQL = f"""{_LEGS}
SELECT acc_no, (sum(amount) FILTER (kind = 'OPEN'))::DECIMAL(28,2) AS opening, sum(amount)::DECIMAL(28,2) AS balance,
       count(*) FILTER (kind = 'ADD') AS legs
FROM legs WHERE is_committed GROUP BY 1 HAVING bool_or(kind = 'OPEN')
"""

PINNED_AND_LATEST_BALANCES_SQL = f"""{_LEGS}
SELECT acc_no,
       CASE WHEN bool_or(is_pinned AND kind = 'OPEN') THEN sum(amount) FILTER (is_pinned) END::DECIMAL(28,2)
           AS pinned_balance,
       sum(amount)::DECIMAL(28,2) AS latest_balance
FROM legs WHERE is_committed GROUP BY 1 HAVING bool_or(kind = 'OPEN')
"""

CLEARED_ACCOUNTS_SQL = f"""{_LEGS}
SELECT acc_no, sum(amount)::DECIMAL(28,2) AS old_amount, 0::DECIMAL(18,2) AS amount
FROM legs WHERE is_committed AND kind = 'OPEN' GROUP BY 1
"""

BALANCES_WITH_PENDING_SQL = f"""{_LEGS}
SELECT acc_no, (sum(amount) FILTER (is_committed))::DECIMAL(28,2) AS balance,
       coalesce(sum(amount) FILTER (is_pending AND kind = 'ADD'), 0)::DECIMAL(28,2) AS pending_amount
FROM legs GROUP BY 1 HAVING bool_or(is_committed AND kind = 'OPEN')
"""

OPEN_TRANSACTIONS_SQL = """
SELECT txid, min(logged_at) AS started_at, count(acc_no) FILTER (kind IN ('OPEN', 'ADD')) AS legs,
       count(DISTINCT acc_no) FILTER (kind IN ('OPEN', 'ADD')) AS locked_accounts,
       ((SELECT epoch_us(max(logged_at)) FROM account_journal) - epoch_us(min(logged_at))) // 1000000 AS open_s
FROM (SELECT DISTINCT * FROM account_journal) GROUP BY 1 HAVING NOT bool_or(kind IN ('COMMIT', 'ROLLBACK'))
"""

UNBALANCED_TRANSFERS_SQL = f"""{_LEGS},
transfers AS (
    SELECT *, acc_no IN (SELECT acc_no FROM legs WHERE is_committed AND kind = 'OPEN') AS is_open
    FROM legs WHERE is_committed AND kind = 'ADD'
)
SELECT txid, (SELECT min(logged_at) FROM account_journal j WHERE j.txid = t.txid AND kind = 'COMMIT') AS committed_at,
       count(*) AS legs, count(*) FILTER (lacks_amount) AS legs_without_amount,
       count(*) FILTER (NOT is_open) AS legs_without_account,
       (sum(amount) FILTER (is_open))::DECIMAL(28,2) AS imbalance
FROM transfers t GROUP BY txid HAVING imbalance <> 0
"""

OPPOSITE_LOCK_ORDERS_SQL = """
WITH locks AS (SELECT txid, acc_no, min(entry_id) AS place FROM account_journal WHERE kind = 'ADD' GROUP BY 1, 2)
SELECT a.acc_no AS low_acc_no, b.acc_no AS high_acc_no, count(*) FILTER (a.place < b.place) AS low_first,
       count(*) FILTER (a.place > b.place) AS high_first, min(txid) FILTER (a.place < b.place) AS low_first_txid,
       min(txid) FILTER (a.place > b.place) AS high_first_txid
FROM locks a JOIN locks b USING (txid) WHERE a.acc_no < b.acc_no GROUP BY 1, 2 HAVING low_first > 0 AND high_first > 0
"""
