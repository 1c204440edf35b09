"""Dense ids and bucketed ordering against brute-force answers."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.keys import dense_ids, number_rows
from starloom.operators.ordering import ordered_positions, with_rank


def _rows():
    # Includes a group of 25 identical rows, nulls and near-duplicates.
    rows = [(1, "a", Decimal("1.50")), (2, None, Decimal("2.00")), (2, None, None), (3, "c", Decimal("3.00"))]
    rows += [(9, "hot", Decimal("9.99"))] * 25
    rows += [(i, f"x{i % 3}", Decimal(i) / 4) for i in range(40)]
    return rows


def test_dense_ids_cover_one_to_n_and_keep_rows(spark):
    df = spark.createDataFrame(_rows(), "k int, s string, v decimal(10,2)")
    out = dense_ids(df, "id", buckets=8, chunk=4).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(1, len(_rows()) + 1))
    assert sorted(((r["k"], r["s"], r["v"]) for r in out), key=repr) == sorted(_rows(), key=repr)


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(_rows(), "k int, s string, v decimal(10,2)")
    def assignment(frame):
        # Identical rows are interchangeable: compare the id multiset per row value.
        got = {}
        for r in dense_ids(frame, "id", buckets=8, chunk=4).collect():
            got.setdefault((r["k"], r["s"], r["v"]), []).append(r["id"])
        return {k: sorted(v) for k, v in got.items()}
    assert assignment(df.repartition(1)) == assignment(df.repartition(7)) == assignment(df.coalesce(3))


def test_ordered_positions_match_a_single_window(spark):
    rows = [(i, float((i * 37) % 11)) for i in range(60)] + [(100, None), (101, 5.0), (102, 5.0)]
    df = spark.createDataFrame(rows, "key int, value double")
    got = ordered_positions(df, "value", tie_breakers=["key"], rank_col="r", position_col="p",
                            running=[("value", "cum")], total=[("value", "all")], buckets=4)
    w = Window.orderBy(F.col("value").desc_nulls_last(), F.col("key"))
    expected = df.select(
        "key", "value",
        F.rank().over(Window.orderBy(F.col("value").desc_nulls_last())).alias("r"),
        F.row_number().over(w).alias("p"),
        F.sum("value").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("value").over(Window.partitionBy()).alias("all"),
    )
    a = {r["key"]: (r["r"], r["p"], r["cum"], r["all"]) for r in got.collect()}
    b = {r["key"]: (r["r"], r["p"], r["cum"], r["all"]) for r in expected.collect()}
    assert a == b


_ROW = st.tuples(st.one_of(st.none(), st.integers(-3, 3)), st.sampled_from([None, "", "a", "a ", "b"]))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_ROW, max_size=40), chunk=st.integers(1, 5), buckets=st.integers(1, 6))
def test_dense_ids_property(spark, rows, chunk, buckets):
    df = spark.createDataFrame(rows, "k int, s string")
    out = dense_ids(df, "id", buckets=buckets, chunk=chunk).collect()
    assert sorted(r["id"] for r in out) == list(range(1, len(rows) + 1))
    assert sorted(((r["k"], r["s"]) for r in out), key=repr) == sorted(rows, key=repr)


def test_rows_are_numbered_where_they_lie(spark):
    df = spark.range(1000).repartition(7).sortWithinPartitions("id")
    got = [(r.n, r.id) for r in number_rows(df, "n", start=5).orderBy("n").collect()]
    assert [n for n, _ in got] == list(range(6, 1006))
    assert [i for _, i in got] == [r.id for r in df.collect()]
    assert number_rows(df.where("id < 0"), "n").count() == 0


def test_many_equal_values_rank_and_split(spark):
    rows = [("a", 5, i) for i in range(900)] + [("a", 7, 900), ("a", None, 901), ("b", 1, 902), ("b", 5, 903), (None, 5, 904)]
    df = spark.createDataFrame(rows, "g string, v int, k int")
    ranks = {r.k: r.r for r in with_rank(df, "v", "r", within=["g"]).collect()}
    assert len(ranks) == len(rows)
    assert {ranks[i] for i in range(900)} == {2}
    assert [ranks[i] for i in range(900, 905)] == [1, 902, 2, 1, 1]
    placed = ordered_positions(df, "v", tie_breakers=["k"], position_col="p", buckets=8)
    assert [r.k for r in placed.orderBy("p").collect()] == [900, *range(900), 903, 904, 902, 901]
    # Equal values are sorted in several parts, none of which holds them all.
    from starloom.operators.keys import in_written_order
    parts = in_written_order(df.repartitionByRange(8, "v", "k")).where("v = 5").groupBy("_file").count().collect()
    assert max(r["count"] for r in parts) < 300


def test_two_ranks_at_once_equal_windows(spark):
    from starloom.operators.ordering import with_ranks

    rows = [(i, i % 4 or None, -i // 3) for i in range(20)]
    df = spark.createDataFrame(rows, "k int, a int, b int")
    got = {r.k: (r.a_rank, r.b_rank) for r in with_ranks(df, {"a": "a_rank", "b": "b_rank"}).collect()}

    def earlier(values, own):
        return 1 + sum(v is not None and (own is None or v > own) for v in values)

    assert got == {k: (earlier([r[1] for r in rows], a), earlier([r[2] for r in rows], b)) for k, a, b in rows}
