"""Generic operators against plain-Python statements of their results on
random data with many ties."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobmart.operators import global_rank, greatest_per_key, histogram_percentiles, top_k_per_group

rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-5, 5), st.text(alphabet="xyz", max_size=2)),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows)
def test_global_rank_numbers_rows_in_order(spark, data):
    df = spark.createDataFrame(data, "g string, v int, s string").distinct()
    ranked = global_rank(df, [F.col("v").desc(), F.col("g").asc(), F.col("s").asc()], 4).collect()
    expected = sorted(set(data), key=lambda r: (-r[1], r[0], r[2]))
    assert [(r.g, r.v, r.s) for r in sorted(ranked, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in ranked) == list(range(1, len(expected) + 1))


@SETTINGS
@given(rows, st.floats(0.01, 1.0))
def test_histogram_percentiles_match_definition(spark, data, q):
    df = spark.createDataFrame(data, "g string, v int, s string")
    got = {r.g: r.p for r in histogram_percentiles(df, ["g"], "v", {"p": q}).collect()}
    for g in {r[0] for r in data}:
        values = sorted(r[1] for r in data if r[0] == g)
        need = q * len(values)
        expected = min(v for v in values if sum(1 for x in values if x <= v) >= need - 1e-9)
        assert got[g] == expected


@SETTINGS
@given(rows)
def test_greatest_per_key_takes_max_then_row_order(spark, data):
    df = spark.createDataFrame(data, "g string, v int, s string")
    got = {r.g: (r.v, r.s) for r in greatest_per_key(df, ["g"], [F.col("v")], ["v", "s"]).collect()}
    expected = {}
    for g, v, s in data:
        if g not in expected or (v, s) > expected[g]:
            expected[g] = (v, s)
    assert got == expected


@SETTINGS
@given(rows, st.integers(1, 4))
def test_top_k_per_group_breaks_ties_by_order(spark, data, k):
    df = spark.createDataFrame(data, "g string, v int, s string")
    got = sorted(
        (r.g, r["rank"], r.v, r.s)
        for r in top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("s").asc()], k).collect()
    )
    expected = []
    for g in {r[0] for r in data}:
        ordered = sorted((r for r in data if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected += [(g, i + 1, r[1], r[2]) for i, r in enumerate(ordered[:k])]
    assert got == sorted(expected)


def _plan(df) -> str:
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_checked_broadcast_join_uses_measured_size(spark):
    from jobmart.operators.joins import checked_broadcast_join

    large = spark.range(1000).select((F.col("id") % 10).alias("k"), F.col("id").alias("v"))
    small = spark.range(10).select(F.col("id").alias("k"), (F.col("id") * 2).alias("w"))
    under = checked_broadcast_join(large, small, "k", limit_bytes=1 << 30)
    over = checked_broadcast_join(large, small, "k", limit_bytes=1)
    assert "BroadcastHashJoin" in _plan(under)
    assert "BroadcastHashJoin" not in _plan(over) and "SortMergeJoin" in _plan(over)
    assert sorted(tuple(r) for r in under.collect()) == sorted(tuple(r) for r in over.collect())
    assert under.count() == 1000
