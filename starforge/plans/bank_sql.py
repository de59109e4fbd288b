"""The warehouse tables stated in plain SQL over the landed logs, as checks.

Each constant is a DuckDB query over the eight logs registered as tables
under their own names. It gives the table's content (without the load time
``sys_created_time``) straight from the definition: one pass over all
arrival days, a child seeing a parent only if the parent landed on or
before the child's own day. Tests compare the Spark loads with them.
"""

from __future__ import annotations

from starforge.functions.keys import surrogate_key_sql

_END = "TIMESTAMP '9999-12-31 23:59:59.999'"


def _type1(log: str, key: str, skey: str, cols: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in cols)
    sel = ", ".join(cols)
    return f"""
SELECT {surrogate_key_sql([(key, 'string')])} AS {skey}, {key}, {sel}, updated_time,
       strftime(updated_time, '%Y%m%d') AS sys_partition
FROM (SELECT *, row_number() OVER (PARTITION BY {key}
                                   ORDER BY updated_time DESC NULLS LAST, ymd DESC, {order}) AS rn
      FROM {log})
WHERE rn = 1
"""


BRANCH_TYPES_DIM_SQL = _type1("branch_type_log", "branch_type_code", "branch_type_skey", ["description"])
ACCOUNT_TYPES_DIM_SQL = _type1("account_type_log", "account_type_code", "account_type_skey", ["description"])
TRANSACTION_TYPES_DIM_SQL = _type1(
    "transaction_type_log", "transaction_type_code", "transaction_type_skey", ["description"]
)
ADDRESSES_DIM_SQL = _type1(
    "address_log", "address_id", "address_skey", ["line_1", "line_2", "district", "city", "country"]
)


def _landed(log: str, key: str) -> str:
    return f"(SELECT {key}, min(ymd) AS landed FROM {log} WHERE {key} IS NOT NULL GROUP BY {key})"


def _resolved(alias: str, row: str, key: str) -> str:
    k = surrogate_key_sql([(f"{row}.{key}", "string")])
    return f"CASE WHEN {alias}.landed IS NOT NULL AND {alias}.landed <= {row}.ymd THEN {k} ELSE -1 END"


def _once(log: str, key: str, time: str, rest: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in rest)
    return f"""(SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY {key}, {time} ORDER BY ymd DESC, {order}) AS rn FROM {log})
    WHERE rn = 1)"""


def _intervals(key: str) -> str:
    nxt = f"lead(updated_time) OVER (PARTITION BY {key} ORDER BY updated_time NULLS FIRST)"
    return (
        f"updated_time AS sys_valid_from, coalesce({nxt}, {_END}) AS sys_valid_to, "
        f"{nxt} IS NULL AS sys_is_current, strftime(updated_time, '%Y%m%d') AS sys_partition"
    )


BRANCH_VERSIONS_SQL = f"""
SELECT r.branch_id, r.updated_time, r.ymd, r.address_id, r.branch_type_code,
       {surrogate_key_sql([('r.branch_id', 'string'), ('r.updated_time', 'timestamp')])} AS branch_skey,
       {_resolved('a', 'r', 'address_id')} AS address_skey,
       {_resolved('t', 'r', 'branch_type_code')} AS branch_type_skey,
       (SELECT min(l.ymd) FROM branch_log l
        WHERE l.branch_id IS NOT DISTINCT FROM r.branch_id AND l.updated_time = r.updated_time) AS landed
FROM {_once('branch_log', 'branch_id', 'updated_time', ['address_id', 'branch_type_code'])} r
LEFT JOIN {_landed('address_log', 'address_id')} a ON r.address_id = a.address_id
LEFT JOIN {_landed('branch_type_log', 'branch_type_code')} t ON r.branch_type_code = t.branch_type_code
"""

BRANCHES_DIM_SQL = f"""
SELECT branch_skey, branch_id, address_skey, branch_type_skey, updated_time, {_intervals('branch_id')}
FROM ({BRANCH_VERSIONS_SQL})
"""

# Good customer feed lines as typed records (the rules of the feed parser).
CUSTOMER_RECORDS_SQL = r"""
SELECT json_extract_string(j, '$.customer_id') AS customer_id,
       json_extract_string(j, '$.address_id') AS address_id,
       json_extract_string(j, '$.branch_id') AS branch_id,
       CASE WHEN regexp_full_match(json_extract_string(j, '$.date_of_birth'), '\d{4}-\d{2}-\d{2}')
            THEN try_strptime(json_extract_string(j, '$.date_of_birth'), '%Y-%m-%d')::DATE END AS date_of_birth,
       json_extract_string(j, '$.description') AS description,
       strptime(json_extract_string(j, '$.updated_time'), '%Y-%m-%d %H:%M:%S.%g') AS updated_time,
       ymd
FROM (SELECT ymd, regexp_replace(line, '^\s+|\s+$', '', 'g') AS j FROM customer_feed)
WHERE j <> '' AND json_valid(j) AND json_type(j) = 'OBJECT'
  AND regexp_full_match(json_extract_string(j, '$.updated_time'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
  AND try_strptime(json_extract_string(j, '$.updated_time'), '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL
"""

CUSTOMER_VERSIONS_SQL = f"""
WITH c AS ({CUSTOMER_RECORDS_SQL}),
r AS {_once('c', 'customer_id', 'updated_time', ['address_id', 'branch_id', 'date_of_birth', 'description'])},
b AS ({BRANCH_VERSIONS_SQL})
SELECT r.customer_id, r.updated_time, r.ymd, r.date_of_birth, r.description,
       {surrogate_key_sql([('r.customer_id', 'string'), ('r.updated_time', 'timestamp')])} AS customer_skey,
       {_resolved('a', 'r', 'address_id')} AS address_skey,
       coalesce((SELECT arg_max(b.branch_skey, b.updated_time) FROM b
                 WHERE b.branch_id IS NOT DISTINCT FROM r.branch_id AND b.updated_time <= r.updated_time
                   AND b.landed <= r.ymd), -1) AS branch_skey,
       (SELECT min(c2.ymd) FROM c c2
        WHERE c2.customer_id IS NOT DISTINCT FROM r.customer_id AND c2.updated_time = r.updated_time) AS landed
FROM r LEFT JOIN {_landed('address_log', 'address_id')} a ON r.address_id = a.address_id
"""

CUSTOMERS_DIM_SQL = f"""
SELECT customer_skey, customer_id, address_skey, branch_skey, date_of_birth, description, updated_time,
       {_intervals('customer_id')}
FROM ({CUSTOMER_VERSIONS_SQL})
"""

ACCOUNT_VERSIONS_SQL = f"""
WITH r AS {_once('account_log', 'account_number', 'updated_time',
                 ['account_status_code', 'account_type_code', 'customer_id', 'current_balance'])},
cv AS ({CUSTOMER_VERSIONS_SQL}),
k AS (
  SELECT r.*, {_resolved('t', 'r', 'account_type_code')} AS account_type_skey,
         coalesce((SELECT arg_max(cv.customer_skey, cv.updated_time) FROM cv
                   WHERE cv.customer_id IS NOT DISTINCT FROM r.customer_id AND cv.updated_time <= r.updated_time
                     AND cv.landed <= r.ymd), -1) AS customer_skey
  FROM r LEFT JOIN {_landed('account_type_log', 'account_type_code')} t ON r.account_type_code = t.account_type_code),
f AS (
  SELECT *,
    row_number() OVER (PARTITION BY account_number, ymd, account_status_code, account_type_skey, customer_skey
                       ORDER BY updated_time) AS first_rn,
    row_number() OVER (PARTITION BY account_number, ymd ORDER BY updated_time DESC) AS last_rn
  FROM k)
SELECT account_number, updated_time, ymd, account_status_code, account_type_skey, customer_skey,
       {surrogate_key_sql([('account_number', 'int'), ('updated_time', 'timestamp')])} AS account_skey
FROM f WHERE first_rn = 1 OR last_rn = 1
"""

ACCOUNTS_DIM_SQL = f"""
SELECT account_skey, account_number, account_type_skey, customer_skey, account_status_code, updated_time,
       {_intervals('account_number')}
FROM ({ACCOUNT_VERSIONS_SQL})
"""

TRANSACTIONS_FACT_SQL = f"""
WITH r AS {_once('transaction_log', 'transaction_id', 'transaction_timestamp',
                 ['transaction_type_code', 'account_number', 'transaction_status', 'transaction_amount'])},
av AS ({ACCOUNT_VERSIONS_SQL})
SELECT {surrogate_key_sql([('r.transaction_id', 'string'), ('r.transaction_timestamp', 'timestamp')])}
         AS transaction_skey,
       r.transaction_id, {_resolved('t', 'r', 'transaction_type_code')} AS transaction_type_skey,
       coalesce((SELECT arg_max(av.account_skey, av.updated_time) FROM av
                 WHERE av.account_number = r.account_number AND av.updated_time <= r.transaction_timestamp
                   AND av.ymd <= r.ymd), -1) AS account_skey,
       r.transaction_status, r.transaction_amount, r.transaction_timestamp,
       strftime(r.transaction_timestamp, '%Y%m%d') AS sys_partition
FROM r LEFT JOIN {_landed('transaction_type_log', 'transaction_type_code')} t
  ON r.transaction_type_code = t.transaction_type_code
"""

# The latest account row landed by each day, from the account's first arrival
# day through the last arrival day of the log.
CLOSING_BALANCES_SQL = """
WITH days AS (
  SELECT unnest(generate_series(min(strptime(ymd, '%Y%m%d'))::DATE, max(strptime(ymd, '%Y%m%d'))::DATE,
                                INTERVAL 1 DAY))::DATE AS day FROM account_log),
rows AS (SELECT *, strptime(ymd, '%Y%m%d')::DATE AS arrived FROM account_log),
ranked AS (
  SELECT d.day, r.*, row_number() OVER (
      PARTITION BY r.account_number, d.day
      ORDER BY r.updated_time DESC NULLS LAST, r.ymd DESC, r.account_status_code ASC NULLS FIRST,
               r.account_type_code ASC NULLS FIRST, r.customer_id ASC NULLS FIRST,
               r.current_balance ASC NULLS FIRST) AS rn
  FROM days d JOIN rows r ON r.arrived <= d.day)
SELECT account_number, current_balance AS closing_balance, updated_time, strftime(day, '%Y-%m-%d') AS date_str,
       strftime(day, '%Y%m%d') AS sys_partition, day
FROM ranked WHERE rn = 1
"""

DAILY_ACCOUNT_CLOSING_BALANCE_MART_SQL = f"""
SELECT {surrogate_key_sql([('account_number', 'int'), ('updated_time', 'timestamp'), ('date_str', 'string')])}
         AS account_closing_balance_skey,
       {surrogate_key_sql([('account_number', 'int'), ('updated_time', 'timestamp')])} AS account_skey,
       account_number, closing_balance, updated_time, date_str, sys_partition
FROM ({CLOSING_BALANCES_SQL})
"""

MONTHLY_ACCOUNT_AVERAGE_BALANCE_MART_SQL = f"""
SELECT {surrogate_key_sql([('account_number', 'int'), ('updated_time', 'timestamp'), ('date_str', 'string'),
                           ('month_str', 'string')])} AS account_average_balance_skey,
       {surrogate_key_sql([('account_number', 'int'), ('updated_time', 'timestamp')])} AS account_skey,
       account_number,
       CAST(sum(closing_balance) OVER w AS DOUBLE) / nullif(count(closing_balance) OVER w, 0) AS average_balance,
       updated_time, month_str, sys_partition
FROM (SELECT *, strftime(day, '%Y-%m') AS month_str FROM ({CLOSING_BALANCES_SQL}))
WINDOW w AS (PARTITION BY account_number, month_str ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Table name -> its content as SQL, in load order.
TABLE_SQL = {
    "branch_types_dim": BRANCH_TYPES_DIM_SQL,
    "account_types_dim": ACCOUNT_TYPES_DIM_SQL,
    "transaction_types_dim": TRANSACTION_TYPES_DIM_SQL,
    "addresses_dim": ADDRESSES_DIM_SQL,
    "branches_dim": BRANCHES_DIM_SQL,
    "customers_dim": CUSTOMERS_DIM_SQL,
    "accounts_dim": ACCOUNTS_DIM_SQL,
    "transactions_fact": TRANSACTIONS_FACT_SQL,
    "daily_account_closing_balance_mart": DAILY_ACCOUNT_CLOSING_BALANCE_MART_SQL,
    "monthly_account_average_balance_mart": MONTHLY_ACCOUNT_AVERAGE_BALANCE_MART_SQL,
}
