"""Sets of values, test groups, log owners and churn, against plain versions on rows made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from itertools import combinations

from pyspark.sql import functions as F

from tagloom.operators import activity, targeting


def test_frequent_sets_of_every_size(spark):
    draw = random.Random(3)
    held = {m: {f"t{k}={draw.choice('ab' if k % 2 else 'abc')}" for k in range(7) if draw.random() < 0.8} for m in range(150)}
    held |= {m: {f"t{k}=z" for k in range(7)} for m in range(150, 160)} | {200 + m: set() for m in range(40)}
    cells = [(m, *(i.split("="))) for m, items in held.items() for i in items] + [(m, "t0", None) for m in held]
    found = targeting.frequent_value_sets(spark.createDataFrame(cells, "member long, tag_code string, tag_value string"), 20)
    expected = {}
    for items in held.values():
        for size in range(2, len(items) + 1):
            for part in combinations(sorted(items), size):
                expected[part] = expected.get(part, 0) + 1
    # 200 members: ten of them are exactly one in twenty.
    assert {tuple(r["items"]): r["users"] for r in found.collect()} == {s: n for s, n in expected.items() if n >= 10}
    assert max(map(len, (s for s, n in expected.items() if n >= 10))) == 7


def test_groups_are_exact_random_and_independent_of_the_layout(spark):
    sizes = {"high": 1, "low": 5, "mid": 4003, None: 33}
    rows = [(1000 * k + n, s) for k, (s, count) in enumerate(sizes.items()) for n in range(count)]
    members = spark.createDataFrame(rows, "member long, stratum string")

    def controls(frame, seed):
        found = targeting.random_split(frame, seed).collect()
        assert sorted((r.member, r.stratum) for r in found) == sorted(rows, key=lambda r: r[0]) if None not in sizes else len(found) == len(rows)
        return {(r.member, r.stratum) for r in found if r.arm == "control"}

    first = controls(members, 1)
    for stratum, size in sizes.items():
        assert sum(s == stratum for _, s in first) in (size // 5, -(-size // 5))
    assert controls(members.repartition(5, F.rand(2)).orderBy(F.rand(3)), 1) == first
    other = controls(members, 2)
    assert other != first
    # About one in 25 is in the control group both times, whatever the id.
    assert 90 < len(first & other) < 240
    assert 1800 < sum(m - 2000 for m, s in first if s == "mid") / len([1 for _, s in first if s == "mid"]) < 2200


def _owner(rows, mid, user, ts):
    if user is not None:
        return user
    logins = [(t, u) for m, u, t in rows if m == mid and u is not None]
    before = [(t, -u) for t, u in logins if t <= ts]
    return -max(before)[1] if before else min(logins)[1] if logins else None


def test_log_rows_belong_to_the_last_login_of_their_device(spark):
    draw, start = random.Random(5), datetime(2026, 11, 1)
    rows = [(f"m{draw.choice('aaaab')}", draw.choice([None, None, None, 1, 2, 3]), start + timedelta(minutes=draw.randrange(0, 900, 20)))
            for _ in range(400)] + [("never", None, start), ("tie", 9, start), ("tie", 4, start), ("tie", None, start)]
    rows += rows[:50]
    log = spark.createDataFrame(rows, "mid string, user_id long, ts timestamp_ntz")
    found = sorted(map(tuple, activity.log_owners(log.repartition(7)).collect()), key=str)
    assert found == sorted([(m, u, t, _owner(rows, m, u, t)) for m, u, t in rows], key=str)
