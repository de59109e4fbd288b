"""Each storage job reads back what its SQL says it stored."""

import pytest

from conftest import duck, rows
from starforge.plans import storage

CASES = [
    (storage.format_round_trip, storage.FORMAT_ROUND_TRIP_SQL),
    (storage.save_modes, storage.SAVE_MODES_SQL),
    (storage.day_range_read, storage.DAY_RANGE_READ_SQL),
    (storage.partitioned_round_trip, storage.PARTITIONED_ROUND_TRIP_SQL),
    (storage.address_upsert, storage.ADDRESS_UPSERT_SQL),
    (storage.address_upsert_moving, storage.ADDRESS_UPSERT_MOVING_SQL),
    (storage.daily_appends, storage.DAILY_APPENDS_SQL),
    (storage.compacted, storage.COMPACTED_SQL),
    (storage.address_upsert_stopped, storage.ADDRESS_UPSERT_STOPPED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_dir, job, sql):
    folder = f"{data_dir}/odd"
    assert rows(job(spark, folder).collect()) == rows(duck(folder).sql(sql).fetchall())


def test_writers_are_capped_and_lose_no_rows(spark, data_dir):
    folder = f"{data_dir}/odd"
    files, n = storage.capped_writers(spark, folder, writers=3).first()
    assert 1 <= files <= 3 and n == duck(folder).sql("SELECT count(*) FROM transaction_log").fetchall()[0][0]


def test_nested_records_keep_their_values(spark, data_dir):
    folder = f"{data_dir}/odd"
    back = storage.nested_round_trip(spark, folder).selectExpr(
        "id", "tags[0]", "tags[1]", "attrs['day']", "owner.name", "CAST(owner.credit AS double)"
    )
    want = """SELECT account_number, account_status_code, account_type_code, CAST(ymd AS INT), customer_id,
              round(current_balance, 2) FROM account_log"""
    assert rows(back.collect()) == rows(duck(folder).sql(want).fetchall())
