"""Audiences on random member sets equal plain Python set algebra, for any index encoding."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.operators import audience as A
from tagloom.operators.index import bitmap_index, bitmap_members, with_member

# Ids around bucket edges and far apart, so buckets are shared, single and empty.
IDS = st.sampled_from([0, 1, 2, 32766, 32767, 32768, 32769, 65535, 65536, 100000, 2**32 + 1, 2**40 + 7])
VALUES = ("x", "y", "z")


@st.composite
def cells(draw):
    rows = draw(st.lists(st.tuples(IDS, st.sampled_from(("a", "b")), st.sampled_from(VALUES)),
                         min_size=1, max_size=30))
    # One value per (user, tag), as in a profile.
    return list({(m, t): v for m, t, v in rows}.items())


def expected(cells_, cond):
    def holds(c, m):
        if isinstance(c, A.Has):
            return any(mm == m and t == c.tag_code and v in c.values for (mm, t), v in cells_)
        if isinstance(c, A.AnyOf):
            return any(holds(p, m) for p in c.parts)
        pos = [p for p in c.parts if not isinstance(p, A.Not)]
        neg = [p.part for p in c.parts if isinstance(p, A.Not)]
        return all(holds(p, m) for p in pos) and not any(holds(n, m) for n in neg)

    return {m for (m, _), _ in cells_ if holds(cond, m)}


CONDITIONS = [
    A.all_of(A.has("a", "x"), A.has("b", "y", "z")),
    A.any_of(A.has("a", "x"), A.has("b", "x")),
    A.all_of(A.has("a", "x", "y"), A.Not(A.has("b", "x"))),
    A.all_of(A.any_of(A.has("a", "y"), A.has("b", "y")), A.Not(A.has("a", "z")), A.Not(A.has("b", "z"))),
]


@settings(max_examples=6, deadline=None)
@given(cells(), st.sampled_from([0, 2, 512]))
def test_audiences_equal_set_algebra(spark, rows, limit):
    df = spark.createDataFrame([(str(m), t, v) for (m, t), v in rows],
                               "uid string, tag_code string, tag_value string")
    index = bitmap_index(with_member(df), sparse_limit=limit).cache()
    decoded = {(r.tag_code, r.tag_value, r.member) for r in bitmap_members(index).collect()}
    assert decoded == {(t, v, m) for (m, t), v in rows}
    for cond in CONDITIONS:
        got = {r.member for r in A.audience_members(index, cond).collect()}
        assert got == expected(rows, cond), cond
        assert A.audience_size(index, cond).first().users == len(got)
    index.unpersist()
