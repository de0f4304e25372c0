"""Exact rounding and the distributed ranks, against plain Python on rows the tests build."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from souk.functions.expressions import full_name, line_amount, ratio_half_up
from souk.functions.ranking import dense_rank_global, ntile_global, row_number_global


def _half_up(num: Decimal, den: Decimal, times: int = 1) -> Decimal | None:
    if den == 0:
        return None
    scaled = Decimal(times) * num * 100 / den
    return (scaled.to_integral_value(rounding=ROUND_HALF_UP) / 100).quantize(Decimal("0.01"))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-500, 500)), min_size=1, max_size=40))
def test_ratio_half_up_is_exact(spark, pairs):
    rows = [(Decimal(n) / 100, d) for n, d in pairs] + [(Decimal("6.03"), 6), (Decimal("1.005"), 1)]
    df = spark.createDataFrame(rows, "num decimal(20,2), den int")
    got = df.select(ratio_half_up("num", "den", num_scale=2, den_scale=0).alias("r")).collect()
    for (num, den), row in zip(rows, got):
        assert row.r == _half_up(num, Decimal(den)), (num, den, row.r)


def test_known_roundings(spark):
    df = spark.createDataFrame([(1751, 1787), (6, 6), (1, 3), (2, 3), (-1, 3), (5, 0)], "c long, t long")
    got = [r.p for r in df.select(ratio_half_up("c", "t", num_scale=0, den_scale=0, times=100).alias("p")).collect()]
    assert got == [Decimal("97.99"), Decimal("100.00"), Decimal("33.33"), Decimal("66.67"), Decimal("-33.33"), None]


def test_full_name_and_line_amount(spark):
    df = spark.createDataFrame([("Ann", None, 3, Decimal("1.10")), (None, None, None, Decimal("2.00"))],
                               "first_name string, last_name string, quantity int, price decimal(12,2)")
    rows = df.select(full_name().alias("n"), line_amount("quantity", "price").alias("a")).collect()
    assert rows[0].n == "Ann " and rows[0].a == Decimal("3.30")
    assert rows[1].n == " " and rows[1].a is None


def _rows(seed: int, n: int = 200):
    rnd = random.Random(seed)
    return [(i, rnd.choice([None, 1, 2, 2, 3, 5, 5, 5, 8])) for i in range(n)]


def test_row_number_global_matches_sort(spark):
    rows = _rows(1)
    df = spark.createDataFrame(rows, "id long, v int")
    got = row_number_global(df, [F.col("v").desc_nulls_last(), F.col("id").asc()], "rn", partitions=5)
    expect = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert {r.id: r.rn for r in got.collect()} == {r[0]: i + 1 for i, r in enumerate(expect)}


def test_dense_rank_global_matches_brute_force(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "id long, v int")
    got = dense_rank_global(df, ["v"], [F.col("v").desc_nulls_first()], "dr", partitions=4)
    values = sorted({r[1] for r in rows}, key=lambda v: (v is not None, -(v or 0)))
    rank_of = {v: i + 1 for i, v in enumerate(values)}
    assert {r.id: r.dr for r in got.collect()} == {i: rank_of[v] for i, v in rows}


def test_ntile_global_matches_sql_ntile(spark):
    for n, buckets in [(10, 4), (7, 3), (3, 4), (200, 4)]:
        rows = _rows(3, n)
        df = spark.createDataFrame(rows, "id long, v int")
        got = ntile_global(df, [F.col("v").desc_nulls_last(), F.col("id")], buckets, "q", partitions=3)
        order = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
        base, extra = divmod(n, buckets)
        sizes = [base + (1 if b < extra else 0) for b in range(buckets)]
        expect, pos = {}, 0
        for b, size in enumerate(sizes):
            for r in order[pos:pos + size]:
                expect[r[0]] = b + 1
            pos += size
        assert {r.id: r.q for r in got.collect()} == expect


def test_numbering_of_many_rows_matches_plain_windows(spark):
    from pyspark.sql import Window

    from souk.functions.ranking import rank_within_groups

    rows = spark.range(0, 400_000, 1, 7).select(
        "id", (F.xxhash64("id") % 50_000).alias("v"), (F.xxhash64("id", F.lit(1)) % 3).alias("g"), F.lit("kept").alias("extra"))
    by_value, in_group = Window.orderBy("v", "id"), Window.partitionBy("g").orderBy("v")
    cases = [
        (row_number_global(rows, [F.col("v"), F.col("id")], "n"), F.row_number().over(by_value)),
        (dense_rank_global(rows, ["v"], [F.col("v")], "n"), F.dense_rank().over(Window.orderBy("v"))),
        (ntile_global(rows, [F.col("v"), F.col("id")], 7, "n"), F.ntile(7).over(by_value)),
        (rank_within_groups(rows, ["g"], ["v"], [F.col("v")], "n"), F.rank().over(in_group)),
        (rank_within_groups(rows, ["g"], ["v"], [F.col("v")], "n", dense=True), F.dense_rank().over(in_group)),
    ]
    for got, plain in cases:
        expected = rows.select("id", plain.alias("m"))
        assert got.count() == 400_000
        assert got.join(expected, "id").where("n <> m or extra <> 'kept'").count() == 0
