"""Day loads on top of stored tables leave the same tables as one full load."""

import datetime as dt

import pytest

from conftest import duck, rows
from starforge.plans import storage, warehouse


def test_partition_overwrite_keeps_other_days(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = storage.snapshot_days_overwritten(spark, folder)
    assert rows(got.collect()) == rows(duck(folder).sql(storage.SNAPSHOT_DAYS_OVERWRITTEN_SQL).fetchall())


def bank_sql_accounts():
    from starforge.plans import bank_sql

    return bank_sql.ACCOUNTS_DIM_SQL
