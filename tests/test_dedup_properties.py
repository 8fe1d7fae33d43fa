"""The keep-newest rule against a brute-force sort, on random feeds with NULLs, ties and copies."""

from __future__ import annotations

import datetime as _dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillstar.operators.dedup import keep_latest, ordering_struct

SCHEMA = "id string, day date, landed timestamp_ntz, a string, b int"

ids = st.sampled_from(["A", "B", "C", None])
days = st.one_of(st.none(), st.dates(_dt.date(2025, 1, 1), _dt.date(2025, 1, 4)))
landed = st.datetimes(_dt.datetime(2025, 1, 1), _dt.datetime(2025, 1, 2)).map(lambda t: t.replace(microsecond=0))
texts = st.one_of(st.none(), st.sampled_from(["", "a", "b", "B", "é"]))
ints = st.one_of(st.none(), st.integers(-2, 2))
rows = st.lists(st.tuples(ids, days, landed, texts, ints), min_size=1, max_size=30)


def brute_force(data):
    """Newest first: date descending with NULL newest, landing descending, then a and b ascending, NULLs last."""
    best = {}
    for row in data:
        key = (
            row[1] is not None, -(row[1].toordinal() if row[1] else 0), -row[2].timestamp(),
            row[3] is None, row[3] or "", row[4] is None, row[4] or 0,
        )
        if row[0] not in best or key < best[row[0]][0]:
            best[row[0]] = (key, row)
    return sorted((r for _, r in best.values()), key=repr)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_keep_latest_matches_brute_force(spark, data):
    df = spark.createDataFrame(data, SCHEMA).repartition(3)
    got = sorted((tuple(r) for r in keep_latest(df, ["id"], ["day", "landed"]).collect()), key=repr)
    assert got == brute_force(data)


def test_hot_key_over_many_partitions(spark):
    # One made-up id carries a third of the rows, spread over every partition.
    base = _dt.datetime(2025, 1, 1)
    data = [("HOT" if i % 3 == 0 else f"ID-{i}", _dt.date(2025, 1, 1 + i % 5), base + _dt.timedelta(seconds=i), "x", i)
            for i in range(3000)]
    df = spark.createDataFrame(data, SCHEMA).repartition(16)
    got = {r["id"]: tuple(r) for r in keep_latest(df, ["id"], ["day", "landed"]).collect()}
    assert len(got) == 2001
    assert got["HOT"] == tuple(brute_force([r for r in data if r[0] == "HOT"])[0])


def test_newest_columns_are_carried_once(spark):
    rows = spark.createDataFrame([("A", _dt.date(2025, 1, 2), None), ("A", _dt.date(2025, 1, 1), None), ("B", None, _dt.datetime(2025, 1, 1, 0, 0, 0, 7))],
                                 "id string, day date, landed timestamp_ntz")
    fields = rows.select(ordering_struct(rows, ["day", "landed"], []).alias("s")).schema["s"].dataType.fieldNames()
    assert fields == ["n0_known", "n0_key", "n1_known", "n1_key"]
    got = {tuple(r) for r in keep_latest(rows, ["id"], ["day", "landed"]).collect()}
    assert got == {("A", _dt.date(2025, 1, 2), None), ("B", None, _dt.datetime(2025, 1, 1, 0, 0, 0, 7))}
