"""Each operator job over the landed logs equals its SQL statement."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import duck, rows
from starforge.operators import changes
from starforge.plans import logs

CASES = [
    (logs.account_rows_once, logs.ACCOUNT_ROWS_ONCE_SQL),
    (logs.latest_address_images, logs.LATEST_ADDRESS_IMAGES_SQL),
    (logs.first_account_rows, logs.FIRST_ACCOUNT_ROWS_SQL),
    (logs.last_account_rows, logs.LAST_ACCOUNT_ROWS_SQL),
    (logs.compressed_account_changes, logs.COMPRESSED_ACCOUNT_CHANGES_SQL),
    (logs.consecutive_account_changes, logs.CONSECUTIVE_ACCOUNT_CHANGES_SQL),
    (logs.address_validity, logs.ADDRESS_VALIDITY_SQL),
    (logs.address_validity_flags, logs.ADDRESS_VALIDITY_FLAGS_SQL),
    (logs.account_average_on_rows, logs.ACCOUNT_AVERAGE_ON_ROWS_SQL),
    (logs.amount_by_account_type_status, logs.AMOUNT_BY_ACCOUNT_TYPE_STATUS_SQL),
    (logs.distinct_per_day, logs.DISTINCT_PER_DAY_SQL),
    (logs.union_branches_addresses, logs.UNION_BRANCHES_ADDRESSES_SQL),
    (logs.projected_transactions, logs.PROJECTED_TRANSACTIONS_SQL),
    (logs.february_deposits_and_treasury, logs.FEBRUARY_DEPOSITS_AND_TREASURY_SQL),
    (logs.transactions_with_known_account, logs.TRANSACTIONS_WITH_KNOWN_ACCOUNT_SQL),
    (logs.transaction_day_labels, logs.TRANSACTION_DAY_LABELS_SQL),
    (logs.stamped_addresses, logs.STAMPED_ADDRESSES_SQL),
    (logs.day_labels, logs.DAY_LABELS_SQL),
    (logs.day_neighbours, logs.DAY_NEIGHBOURS_SQL),
    (logs.arrival_calendar, logs.ARRIVAL_CALENDAR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_dir, scale, job, sql):
    folder = f"{data_dir}/{scale}"
    got = rows(job(spark, folder).collect())
    assert got == rows(duck(folder).sql(sql).fetchall())


def test_surrogate_keys_are_distinct_and_repeatable(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    a = logs.account_version_keys(spark, folder)
    n = a.count()
    assert a.select("skey").distinct().count() == n
    assert a.where("skey < 0").count() == 0
    b = logs.account_version_keys(spark, folder)
    assert rows(a.collect()) == rows(b.collect())


def test_heavy_accounts_are_exact_shares(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.account_number: r.share for r in logs.heavy_accounts(spark, folder).collect()}
    exact = duck(folder).sql(
        """
        WITH once AS (
          SELECT * FROM (SELECT *, row_number() OVER (
            PARTITION BY transaction_id, transaction_timestamp
            ORDER BY ymd DESC, transaction_type_code ASC NULLS FIRST, account_number ASC NULLS FIRST,
                     transaction_status ASC NULLS FIRST, transaction_amount ASC NULLS FIRST) AS rn
            FROM transaction_log) WHERE rn = 1 AND account_number IS NOT NULL)
        SELECT account_number, count(*) / sum(count(*)) OVER () AS share FROM once GROUP BY account_number
        """
    ).fetchall()
    for acct, share in exact:
        if share >= 0.01:
            assert abs(got[acct] - share) < 1e-9
        if share < 0.005:
            assert acct not in got


def test_feed_splits_into_good_and_bad_lines(spark, data_dir):
    folder = f"{data_dir}/odd"
    good = logs.customer_records(spark, folder)
    bad = logs.customer_quarantine(spark, folder)
    feed = logs.read_log(spark, folder, "customer_feed")
    assert good.count() + bad.count() == feed.count()
    assert {r.reason for r in bad.select("reason").distinct().collect()} <= {"blank", "not_json", "bad_time"}
    assert good.where("updated_time IS NULL").count() == 0


def test_neighbours_across_pieces_of_a_busy_group(spark):
    """Made-up times, many to a day and none on some days, with a row without a time."""
    rng = random.Random(4)
    times = [None, *sorted({dt.datetime(2024, 1, rng.choice([1, 2, 5, 9]), rng.randint(0, 3), rng.randint(0, 59)) for _ in range(90)})]
    shuffled = rng.sample(times, len(times))
    table = spark.createDataFrame([(k, t) for k in ("a", None) for t in shuffled], "k string, t timestamp_ntz")
    for ahead in (True, False):
        found = changes.beside(table, ["k"], "t", F.to_date("t"), F.struct("k", "t"), "near", ahead=ahead)
        near = times[1:] + ["none"] if ahead else ["none", *times[:-1]]
        want = {(k, t, "none" if n == "none" else (k, n)) for k in ("a", None) for t, n in zip(times, near)}
        assert {(r["k"], r["t"], "none" if r["near"] is None else tuple(r["near"])) for r in found.collect()} == want
