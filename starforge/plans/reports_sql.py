"""The reports stated in plain SQL over the warehouse tables, as checks.

Each constant is a DuckDB query over the ten warehouse tables and the landed logs, all under
their own names. Tests compare the Spark reports with them.
"""

from __future__ import annotations

from starforge.plans.reports import FOREIGN_KEYS

AMOUNT_BY_TYPE_ACCOUNT_SQL = """
SELECT transaction_type_code, account_number, sum(transaction_amount) AS total_amount
FROM transactions_fact JOIN transaction_types_dim USING (transaction_type_skey) JOIN accounts_dim USING (account_skey)
WHERE transaction_timestamp >= TIMESTAMP '2024-01-01'
GROUP BY ALL
"""

CUSTOMERS_BY_BRANCH_DAY_SQL = """
SELECT c.sys_partition, b.branch_id, count(DISTINCT c.customer_id) AS customer_count
FROM customers_dim c JOIN branches_dim b USING (branch_skey)
GROUP BY ALL
"""

FIRST_CUSTOMERS_BY_BRANCH_DAY_SQL = f"""
{CUSTOMERS_BY_BRANCH_DAY_SQL} ORDER BY 1 NULLS FIRST, 2 NULLS FIRST LIMIT 10
"""

AVERAGE_BALANCE_AT_QUARTER_END_SQL = """
SELECT month_str, account_number, average_balance
FROM monthly_account_average_balance_mart WHERE sys_partition = '20240331'
"""

STAR_WALK_SQL = """
SELECT f.transaction_id, f.transaction_timestamp, a.account_number, c.customer_id, b.branch_id, d.city
FROM transactions_fact f
JOIN accounts_dim a ON f.account_skey = a.account_skey
JOIN customers_dim c ON a.customer_skey = c.customer_skey
JOIN branches_dim b ON c.branch_skey = b.branch_skey
JOIN addresses_dim d ON b.address_skey = d.address_skey
"""

CUSTOMERS_MID_FEBRUARY_SQL = """
SELECT customer_id, updated_time, date_of_birth, description FROM customers_dim
WHERE sys_valid_from <= TIMESTAMP '2024-02-15' AND TIMESTAMP '2024-02-15' < sys_valid_to
"""

TRANSACTION_TYPE_LOOKUP_SQL = """
SELECT t.transaction_id, t.transaction_timestamp, coalesce(d.transaction_type_skey, -1), d.description
FROM transaction_log t LEFT JOIN transaction_types_dim d ON t.transaction_type_code = d.transaction_type_code
"""

TRANSACTION_ACCOUNT_VERSIONS_SQL = """
SELECT t.transaction_id, t.transaction_timestamp, t.account_number, a.sys_valid_from
FROM transaction_log t LEFT JOIN accounts_dim a
  ON t.account_number IS NOT DISTINCT FROM a.account_number
 AND a.sys_valid_from <= t.transaction_timestamp AND t.transaction_timestamp < a.sys_valid_to
"""

MONTH_END_AVERAGES_SQL = """
SELECT account_number, substr(date_str, 1, 7), avg(closing_balance), count(closing_balance)
FROM daily_account_closing_balance_mart GROUP BY ALL
"""

UNRESOLVED_KEY_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', sys_partition, count(*) FILTER ({column} = -1), count(*) FROM {table} GROUP BY ALL"
    for table, column, _, _ in FOREIGN_KEYS
)

ACCOUNT_VERSIONS_READ_BACK_SQL = "SELECT account_number, sys_valid_from, sys_valid_to, sys_is_current FROM accounts_dim"

PRIOR_DAY_SNAPSHOT_SQL = """
SELECT account_number, closing_balance, updated_time, date_str
FROM daily_account_closing_balance_mart WHERE sys_partition = '20240330'
"""

BRANCHES_CLOSED_IN_MARCH_SQL = """
WITH stored AS (
  SELECT branch_id, updated_time AS t
  FROM (SELECT *, row_number() OVER (PARTITION BY branch_id ORDER BY updated_time DESC NULLS LAST) AS rn
        FROM branch_log WHERE ymd < '20240301')
  WHERE rn = 1)
SELECT s.branch_id, s.t, s.t, min(i.updated_time), false
FROM stored s JOIN branch_log i
  ON i.branch_id IS NOT DISTINCT FROM s.branch_id AND i.ymd >= '20240301' AND i.updated_time > s.t
GROUP BY ALL
"""

MONTHLY_STATEMENTS_SQL = """
WITH s AS (SELECT account_number, substr(date_str, 1, 7) AS month_str, arg_max(closing_balance, date_str) AS closing, max(date_str) AS last
           FROM (SELECT account_number, date_str, {'b': closing_balance} AS closing_balance FROM daily_account_closing_balance_mart) GROUP BY ALL),
t AS (SELECT a.account_number, strftime(transaction_timestamp, '%Y-%m') AS month_str, count(*) AS n,
        count(*) FILTER (transaction_status = 'SUCCESS') AS ok, sum(transaction_amount) FILTER (transaction_status = 'SUCCESS') AS amount
      FROM transactions_fact f JOIN accounts_dim a ON a.account_skey = f.account_skey GROUP BY ALL),
k AS (SELECT account_number, month_str FROM s UNION SELECT account_number, month_str FROM t)
SELECT k.account_number, k.month_str, o.closing_balance, s.closing.b, coalesce(t.n, 0), coalesce(t.ok, 0), t.amount
FROM k
LEFT JOIN s ON s.account_number IS NOT DISTINCT FROM k.account_number AND s.month_str = k.month_str
LEFT JOIN t ON t.account_number IS NOT DISTINCT FROM k.account_number AND t.month_str = k.month_str
LEFT JOIN daily_account_closing_balance_mart o ON o.account_number IS NOT DISTINCT FROM k.account_number
  AND o.date_str = strftime(CAST(k.month_str || '-01' AS DATE) - 1, '%Y-%m-%d')
"""

BRANCH_DAY_BALANCES_SQL = """
SELECT s.sys_partition, b.branch_id, count(*), sum(s.closing_balance)
FROM daily_account_closing_balance_mart s
JOIN accounts_dim a ON a.account_skey = s.account_skey
JOIN customers_dim c ON c.customer_skey = a.customer_skey
JOIN branches_dim b ON b.branch_skey = c.branch_skey
GROUP BY ALL
"""

# Customer versions after those whose current accounts are all closed were erased.
CUSTOMERS_AFTER_ERASURE_SQL = """
WITH gone AS (
  SELECT c.customer_id FROM customers_dim c JOIN accounts_dim a ON a.customer_skey = c.customer_skey AND a.sys_is_current
  WHERE c.customer_id IS NOT NULL GROUP BY 1 HAVING bool_and(coalesce(a.account_status_code = 'CLOSED', false))),
marked AS (SELECT *, customer_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM gone) AS erased FROM customers_dim)
SELECT customer_id, updated_time, erased, CASE WHEN NOT erased THEN date_of_birth END, CASE WHEN NOT erased THEN description END,
       NOT erased AND address_skey <> -1
FROM marked
"""
