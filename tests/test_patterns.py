"""Baskets, product history, visits, the revenue cube, unusual days, active customers and
persons against reference SQL or brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom import jobs
from starloom import schemas as S
from starloom.operators import staging as stg
from starloom.operators.identity import resolve_customers
from starloom.plans.baskets import shared_baskets
from starloom.plans.patterns_sql import PATTERNS_SQL, SIGNUP_TO_PURCHASE
from starloom.plans.visits import merge_visits, visit_parts
from starloom.sources.tables import RawTables
from starloom.streaming import event_stream as es
from starloom.streaming import sales_stream as ss

from .compare import assert_same_rows, compare_with_sql
from .conftest import duck


@pytest.mark.parametrize("name", sorted(PATTERNS_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    compare_with_sql(getattr(jobs, name)(spark, data_dir).drop("version_key"), duck(data_dir), PATTERNS_SQL[name])


def test_current_versions_are_the_merged_catalog(spark, sf001):
    history = jobs.catalog_history(spark, sf001)
    current = history.where("valid_to is null").select("product_id", "product_model", "product_type", "product_price")
    assert sorted(current.collect(), key=repr) == sorted(jobs.catalog_upsert(spark, sf001).collect(), key=repr)
    assert history.agg(F.sum("sales")).first()[0] == jobs.valid_sales(spark, sf001).count()
    assert history.select("version_key").distinct().count() == history.count()


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _persons(records):
    """Groups of records, by comparing all pairs."""
    names = [f"{r[1].strip()} {r[2].strip()}".lower() for r in records]
    mails = [(r[3] or "").strip().lower() for r in records]
    group = list(range(len(records)))
    for i, j in itertools.combinations(range(len(records)), 2):
        if (records[i][0] == records[j][0] or mails[i] and mails[i] == mails[j]) and _edits(names[i], names[j]) <= 2:
            old, new = group[i], group[j]
            group = [new if g == old else g for g in group]
    return group


def test_persons_equal_a_comparison_of_all_pairs(spark, odd_dir):
    # Made-up people, some sharing an address, an id or nearly a name.
    made_up = [(i % 7, first, last, mail, "Consumer") for i, (first, last, mail) in enumerate(itertools.product(
        ["Ann", " anne ", "Änn", "Bob", "A"], ["Lee", "Leigh", "Li"], ["a@example.net", " A@example.net", "b@example.net", "", None]))]
    for rows in (made_up * 2, [tuple(r) for r in RawTables(spark, odd_dir).customers.collect()]):
        records = sorted(set(rows), key=repr)
        expected = defaultdict(set)
        for record, g in zip(records, _persons(records)):
            expected[g].add(record)
        found, counts = defaultdict(set), {}
        for r in resolve_customers(spark.createDataFrame(rows, S.CUSTOMERS)).collect():
            found[r.person_id].add(tuple(r)[:5])
            counts[r.person_id] = (r.person_records, r.person_customer_ids)
        assert set(map(frozenset, found.values())) == set(map(frozenset, expected.values()))
        assert all(counts[p] == (len(members), len({m[0] for m in members})) for p, members in found.items())


def test_visits_from_a_stream_equal_those_of_the_table(spark, sf0001, scratch):
    raw, root = RawTables(spark, sf0001), os.path.join(scratch, "visits-" + uuid.uuid4().hex[:8])
    products, buyers = stg.product_dimension(stg.stage_catalog(raw.catalog_docs)), stg.stage_customers(raw.customers)
    for part in range(2):  # late sales reach back into visits of the first part
        raw.sales_data.where(F.pmod(F.hash("time_stamp", "product_id"), F.lit(2)) == part).write.parquet(f"{root}/feed/part={part}")
        ss.shopping_visits(spark, f"{root}/feed/*", products, buyers, f"{root}/parts", f"{root}/checkpoint").awaitTermination()
    streamed = merge_visits(spark.read.parquet(f"{root}/parts"))
    assert_same_rows(streamed.collect(), jobs.shopping_visits(spark, sf0001).collect())


@pytest.mark.parametrize("blocks", [1, 3, 50])
def test_pairs_of_large_baskets_are_counted_in_groups(spark, blocks):
    baskets = [sorted({(i * i * k) % 97 - 5 for i in range(60)}) for k in range(1, 9)] + [[1, 2], [1, 2], [7], []]
    counts = Counter(pair for products in baskets for pair in itertools.combinations(products, 2))
    found = shared_baskets(spark.createDataFrame([(b,) for b in baskets], "products array<bigint>"), 3, blocks).collect()
    assert len(found) == len({frozenset((r.low, r.high)) for r in found})
    assert {(*sorted((r.low, r.high)), r.baskets) for r in found} == {(*pair, n) for pair, n in counts.items() if n >= 3}


def test_half_an_hour_belongs_to_a_visit(spark):
    noon = dt.datetime(2024, 5, 1, 23, 45)
    times = [0, 30, 60, 91, 200]
    sales = spark.createDataFrame([(1, 7 + i, noon + dt.timedelta(minutes=m), 1, None) for i, m in enumerate(times)],
                                  "customer_id long, product_id long, time_stamp timestamp_ntz, quantity int, price decimal(10,2)")
    assert [r.sales for r in merge_visits(visit_parts(sales)).orderBy("visit_start").collect()] == [3, 1, 1]


def test_days_of_two_customers_are_dealt_evenly(spark):
    sales = spark.range(3000).selectExpr(
        "id % 2 AS customer_id", "id % 5 AS product_id", "timestamp_ntz '2024-05-01' + make_interval(0, 0, 0, CAST(id % 300 AS int)) AS time_stamp",
        "1 AS quantity", "CAST(5 AS decimal(10,2)) AS price")
    parts = visit_parts(sales)
    assert parts.select(F.spark_partition_id()).distinct().count() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert [(r.sales, len(r.bought)) for r in parts.collect()] == [(10, 1)] * 300


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_signups_followed_as_a_stream(spark, request, folder, scratch):
    data_dir, root = request.getfixturevalue(folder), os.path.join(scratch, "signups-" + uuid.uuid4().hex[:8])
    events = spark.read.parquet(f"{data_dir}/events.parquet")
    for part in range(2):
        events.where(F.pmod(F.hash("event_id"), F.lit(2)) == part).write.parquet(f"{root}/feed/part={part}")
        es.follow_signups(spark, f"{root}/feed/*", events.schema, f"{root}/matches", f"{root}/checkpoint").awaitTermination()
    found = es.first_purchases(events, spark.read.parquet(f"{root}/matches"))
    compare_with_sql(found, duck(data_dir), SIGNUP_TO_PURCHASE)
