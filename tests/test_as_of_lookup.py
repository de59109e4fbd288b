"""The as-of lookup against a plain search over all versions of a key, on made-up rows."""

import datetime as dt
import random

import pytest
from starforge.operators.lookups import lookup_as_of

DAY = dt.datetime(2024, 1, 1)


def label(time):
    return time.strftime("%Y%m%d")


@pytest.mark.parametrize("null_safe", [True, False])
@pytest.mark.parametrize("arrivals", [True, False])
def test_lookup_equals_a_plain_search(spark, null_safe, arrivals):
    """Ties, midnights, late and early landings, NULL keys and times, keys without versions."""
    rng = random.Random(7)

    def moment():
        return DAY + dt.timedelta(days=rng.randint(0, 9), hours=rng.choice([0, 6, 12]))

    def landed(time):
        return label(time + dt.timedelta(days=rng.choice([0, 0, 0, 2, -2])))

    keys = ["a", "b", None]
    versions = {(k, t): landed(t) for k in keys for t in (moment() for _ in range(14))}
    versions = [(k, t, a, i) for i, ((k, t), a) in enumerate(versions.items())] + [("a", None, "20240101", 99)]
    times = [moment() for _ in range(200)]
    children = [(i, rng.choice([*keys, "c"]), t, landed(t)) for i, t in enumerate(times)] + [(200, "a", None, "20240105")]

    def best(key, at, ymd):
        seen = [
            (t, i) for k, t, a, i in versions
            if k == key and (k is not None or null_safe) and t is not None and at is not None and t <= at and (not arrivals or a <= ymd)
        ]
        return max(seen)[1] if seen else -1

    found = lookup_as_of(
        spark.createDataFrame(children, "id long, key string, at timestamp_ntz, ymd string"),
        spark.createDataFrame(versions, "key string, since timestamp_ntz, landed string, skey long"),
        on="key", at="at", name="found", version_on="key", version_time="since", version_skey="skey", null_safe=null_safe,
        arrival="ymd" if arrivals else None, version_arrival="landed" if arrivals else None,
    )
    assert found.columns == ["id", "key", "at", "ymd", "found"]
    assert {r["id"]: r["found"] for r in found.collect()} == {i: best(k, t, a) for i, k, t, a in children}


def test_rows_are_shuffled_once_to_find_late_versions(spark):
    """A row and two versions, one landed late; neither side is small enough to be sent to all tasks."""
    child = spark.createDataFrame([("a", DAY + dt.timedelta(days=5), "20240106", "payload")], "key string, at timestamp_ntz, ymd string, text string")
    versions = [("a", DAY, "20240101", 1), ("a", DAY + dt.timedelta(days=1), "20240103", 2)]
    versions = spark.createDataFrame(versions, "key string, since timestamp_ntz, landed string, skey long")
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lookup_as_of(
            child, versions, on="key", at="at", name="found", version_on="key", version_time="since", version_skey="skey",
            arrival="ymd", version_arrival="landed",
        )
        assert found.first()["found"] == 2
        plan = found._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert plan.count("Join") <= 1  # with the versions of rows that landed before their own day
