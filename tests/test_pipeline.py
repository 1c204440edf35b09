"""Staging, the star refresh, publication, reruns and increments on the hand
fixture."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.operators import star as st
from starloom.plans import refresh as rf
from starloom.plans import reports as rp
from starloom.plans.warehouse import PublishError

from .fixture import BAD_REASONS, frames


@pytest.fixture()
def warehouse(spark, scratch):
    return rf.Warehouse(spark, os.path.join(scratch, "wh-" + uuid.uuid4().hex[:8]))


def _counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_refresh_publishes_the_star(spark, warehouse):
    sales, customers, docs = frames(spark)
    rf.load_staging(warehouse, sales, customers, docs)
    assert _counts(rf.staging_row_counts(warehouse)) == {"sales_data": 14, "customers": 4, "catalog": 4}
    rf.refresh_star(warehouse, sales)
    assert _counts(rf.star_row_counts(warehouse)) == {
        "dim_channel": 3, "dim_customer": 4, "dim_date": 5, "dim_product": 4, "dim_promotion": 4, "fact_sales": 12}
    quarantined = warehouse.analytics.read("quarantine_sales")
    assert sorted(r["reason"] for r in quarantined.collect()) == BAD_REASONS
    star = warehouse.star()
    ids = sorted(r[0] for r in star.fact_sales.select("sales_id").collect())
    assert ids == list(range(1, 13))
    channels = {r["channel_name"]: r["channel_id"] for r in star.dim_channel.collect()}
    assert sorted(channels.values()) == [1, 2, 3]
    # Reports over the published star equal reports straight from staging.
    staged = st.Staging.from_raw(sales, customers, docs)
    a = sorted(rp.category_revenue_quantity(star.enriched()).collect())
    b = sorted(rp.category_revenue_quantity(st.enriched_sales(staged)).collect())
    assert a == b
    tiers = {r["buyer_type"]: r["count"] for r in rp.buyer_type_distribution(rp.customer_behavior(star.enriched())).collect()}
    assert tiers == {"One-Time": 1, "Repeat (2-5)": 1, "Loyal (6+)": 1}


def test_rerun_gives_the_same_tables(spark, warehouse):
    sales, customers, docs = frames(spark)
    rf.full_refresh(warehouse, sales, customers, docs)
    first = {name: sorted(df.collect()) for name, df in warehouse.star().tables().items()}
    audit = rf.full_refresh(warehouse, sales, customers, docs)
    second = {name: sorted(df.collect()) for name, df in warehouse.star().tables().items()}
    assert first == second
    assert audit.count() == 9
    assert spark.table("dim_modeling_info").count() == 6


def test_failed_publication_leaves_the_last_star(spark, warehouse):
    sales, customers, docs = frames(spark)
    rf.load_staging(warehouse, sales, customers, docs)
    rf.refresh_star(warehouse)
    before = sorted(warehouse.star().fact_sales.collect())

    def always_fails(layer, pending):
        return ["refused for the test"]

    bigger = sales.unionByName(sales)
    rf.load_staging(warehouse, bigger, customers, docs)
    star = warehouse.staged()
    with pytest.raises(PublishError):
        warehouse.analytics.publish({"fact_sales": st.build_star(star).fact_sales}, full=True,
                                    checks=[always_fails])
    assert sorted(rf.Warehouse(spark, warehouse.root).star().fact_sales.collect()) == before


def test_increments_equal_a_full_refresh(spark, warehouse, scratch):
    sales, customers, docs = frames(spark)
    early = sales.filter(F.col("time_stamp") < F.lit("2024-02-01").cast("timestamp_ntz"))
    late = sales.filter(F.col("time_stamp") >= F.lit("2024-02-01").cast("timestamp_ntz"))
    rf.load_staging(warehouse, early, customers, docs)
    rf.refresh_star(warehouse)
    rf.append_sales(warehouse, late.filter(F.col("channel") != "Online"))
    rf.append_sales(warehouse, late.filter(F.col("channel") == "Online"))
    incremental = sorted(rf.star_sales_view(warehouse.star()).collect())
    full = rf.Warehouse(spark, os.path.join(scratch, "full-" + uuid.uuid4().hex[:8]))
    rf.load_staging(full, sales, customers, docs)
    rf.refresh_star(full)
    assert incremental == sorted(rf.star_sales_view(full.star()).collect())
    ids = sorted(r[0] for r in warehouse.star().fact_sales.select("sales_id").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_refresh_after_an_append_keeps_every_sale(spark, warehouse):
    sales, customers, docs = frames(spark)
    rf.load_staging(warehouse, sales.where("channel != 'Online'"), customers, docs)
    rf.refresh_star(warehouse)
    late = sales.where("channel = 'Online'")
    broken = late.limit(1).withColumn("price", F.lit(None).cast(late.schema["price"].dataType))
    orphan = late.limit(1).withColumn("product_id", F.lit(-1).cast("long"))
    already = warehouse.analytics.count("quarantine_sales")
    rf.append_sales(warehouse, late.unionByName(broken).unionByName(orphan))
    appended = sorted(rf.star_sales_view(warehouse.star()).collect())
    reasons = [r.reason for r in warehouse.analytics.read("quarantine_sales").collect()]
    assert "null_value" in reasons and len(reasons) >= already + 2
    assert "null_value" in [r.reason for r in warehouse.staging.read("quarantine_sales").collect()]
    again = rf.Warehouse(spark, warehouse.root)
    rf.refresh_star(again)
    assert sorted(rf.star_sales_view(again.star()).collect()) == appended
    for layer, table, key in ((again.staging, "sales_data", "id"), (again.analytics, "fact_sales", "sales_id")):
        ids = sorted(r[0] for r in layer.read(table).select(key).collect())
        assert ids == list(range(1, len(ids) + 1)) and layer.largest_id(table) == len(ids)


def test_a_refused_append_changes_neither_layer(spark, warehouse, monkeypatch):
    sales, customers, docs = frames(spark)
    rf.load_staging(warehouse, sales, customers, docs)
    rf.refresh_star(warehouse)
    before = [warehouse.staging.count("sales_data"), warehouse.analytics.count("fact_sales")]
    monkeypatch.setattr(rf, "_increment_check", lambda layer, pending: ["refused for the test"])
    with pytest.raises(PublishError):
        rf.append_sales(warehouse, sales)
    again = rf.Warehouse(spark, warehouse.root)
    assert [again.staging.count("sales_data"), again.analytics.count("fact_sales")] == before


def test_answers_run_accepted_statements_only(spark, warehouse):
    from starloom.plans import adhoc

    sales, customers, docs = frames(spark)
    rf.load_staging(warehouse, sales, customers, docs)
    rf.refresh_star(warehouse)
    adhoc.create_layers(spark, warehouse)
    # Made-up generated SQL answers for the test.
    asks = spark.createDataFrame([
        (1, "revenue by channel", "```sql\nSELECT channel_id, count(*) AS n FROM analytics.fact_sales GROUP BY channel_id```"),
        (2, "drop it", "DROP TABLE analytics.fact_sales"),
        (3, "broken", "SELECT nothing FROM nowhere"),
        (4, "same as 1", "SELECT channel_id, count(*) AS n FROM analytics.fact_sales GROUP BY channel_id;"),
    ], "request_id bigint, question string, response_sql string").withColumn(
        "asked_at", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    out = adhoc.answer(spark, asks, warehouse.root + "/answers").collect()
    by_request = {}
    for r in out:
        by_request.setdefault(r["request_id"], []).append(r)
    assert set(by_request) == {1, 3, 4}
    assert len(by_request[1]) == 3 and all(r["record"] for r in by_request[1])
    assert sorted(r["record"] for r in by_request[1]) == sorted(r["record"] for r in by_request[4])
    assert by_request[3][0]["error"] and by_request[3][0]["record"] is None
    assert warehouse.star().fact_sales.count() == 12
    with pytest.raises(ValueError):
        adhoc.select(spark, "DELETE FROM analytics.fact_sales")
    assert adhoc.select(spark, "select count(*) from analytics.dim_channel").first()[0] == 3


def test_legacy_rows_are_refused_and_clean_rows_append(spark, warehouse):
    from starloom.operators import staging as stg

    sales, customers, docs = frames(spark)
    rf.load_staging(warehouse, sales, customers, docs)
    before = warehouse.staging.read("sales_data").count()
    legacy = spark.createDataFrame([(1, 2, Decimal("9.99"), 1, dt.datetime(2019, 11, 14, 1, 2, 3))],
                                   "product_id bigint, customer_id bigint, price decimal(10,2), quantity int, "
                                   "time_stamp timestamp_ntz")
    mapped = stg.legacy_as_current(legacy, warehouse.staging.read("catalog"), warehouse.staging.read("customers"))
    with pytest.raises(rf.StagingRefused):
        rf.append_staged_sales(warehouse, mapped)
    assert warehouse.staging.read("sales_data").count() == before
    rf.append_staged_sales(warehouse, sales.filter(F.col("channel") == "Online").limit(2))
    ids = sorted(r[0] for r in warehouse.staging.read("sales_data").select("id").collect())
    assert ids == list(range(1, before + 3))
    assert warehouse.staging.read("customers").count() == 4


def test_replica_builds_an_equal_star_with_short_day_names(spark, warehouse, scratch):
    sales, customers, docs = frames(spark)
    rf.full_refresh(warehouse, sales, customers, docs)
    replica = rf.Warehouse(spark, os.path.join(scratch, "replica-" + uuid.uuid4().hex[:8]), day_names="short")
    for _ in range(2):  # a second copy replaces the first
        shapes = {r.table_name: (r.row_count, r.column_count) for r in rf.replicate_staging(warehouse, replica).collect()}
        assert shapes == {"sales_data": (14, 9), "customers": (4, 5), "catalog": (4, 4)}
        rf.refresh_star(replica)
    for name in ("sales_data", "customers", "catalog"):
        assert sorted(replica.staging.read(name).collect()) == sorted(warehouse.staging.read(name).collect())
    assert sorted(rf.star_sales_view(replica.star()).collect()) == sorted(rf.star_sales_view(warehouse.star()).collect())
    assert sorted(r.reason for r in replica.analytics.read("quarantine_sales").collect()) == BAD_REASONS
    days = {r.date_id: r.day_of_week for r in replica.star().dim_date.collect()}
    assert days == {20231231: "Sun", 20240101: "Mon", 20240103: "Wed", 20240229: "Thu", 20240302: "Sat"}


def test_reload_replaces_values(spark, warehouse):
    sales, customers, docs = frames(spark)
    rf.load_staging(warehouse, sales, customers, docs)
    rf.truncate_reload(warehouse, sales.where("channel = 'Online'"), customers.where("customer_id = 1"), docs)
    staged = warehouse.staged()
    assert {r.channel for r in staged.sales.collect()} == {"Online"}
    assert [r.customer_id for r in staged.customers.collect()] == [1]


def test_layers_are_declared_before_the_first_load(spark, warehouse):
    rf.declare_layers(spark, warehouse, replace=True)
    assert spark.table("staging.sales_data").columns[0] == "id"
    for view, tables in (("staging_info", 3), ("dim_modeling_info", 6)):
        assert [r.row_count for r in spark.table(view).collect()] == [0] * tables
    rf.publish_all(warehouse, *frames(spark))
    assert spark.table("analytics.fact_sales").count() == 12
    assert _counts(spark.table("staging_info")) == {"sales_data": 14, "customers": 4, "catalog": 4}
    rf.declare_layers(spark, warehouse)
    assert spark.table("analytics.fact_sales").count() == 12
    columns = {(r.table_name, r.column_name): r for r in rf.describe_columns(warehouse).collect()}
    assert len(columns) == 45
    channel = columns["sales_data", "channel"]
    assert (channel.position, channel.data_type, channel.nullable) == (7, "string", False)
    assert (channel.row_count, channel.null_count, channel.distinct_count) == (14, 0, 3)
    assert columns["catalog", "product_price"].nullable


def test_quarters_land_together_and_survive_a_rebuild(spark, warehouse):
    sales, customers, docs = frames(spark)
    landed = F.when(F.col("channel") == "Online", "2024-02-01").when(F.col("channel") == "In-Store", "2024-12-31 23:59:59")
    sales = sales.withColumn("loaded_at", F.coalesce(landed, F.lit("2023-05-05")).cast("timestamp_ntz"))
    steps = rf.load_by_quarter(warehouse, sales, customers, docs, dt.date(2024, 1, 1)).orderBy("load_no").collect()
    assert [r.kind for r in steps] == ["initial", "append", "append", "rebuild"]
    seen = 0
    for r in steps:
        seen += r.landed_rows
        assert r.fact_rows + r.quarantine_rows == seen
    assert tuple(steps[-1])[3:] == tuple(steps[-2])[3:] == (14, 5, 12)
    # The rebuild reads staging alone and still knows when each refused sale landed.
    kept = warehouse.analytics.read("quarantine_sales")
    assert {r.reason for r in kept.where("loaded_at is not null").collect()} == set(BAD_REASONS)
    assert kept.where("loaded_at is null").count() == 0
    assert "loaded_at" not in warehouse.staging.read("sales_data").columns


def test_each_quarter_reads_its_own_sales_only(spark, warehouse):
    sales, customers, docs = frames(spark)
    months = F.add_months(F.lit("2024-02-01"), (3 * (F.col("product_id") % 4)).cast("int"))
    sales = sales.withColumn("loaded_at", months.cast("timestamp_ntz"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    steps = rf.load_by_quarter(warehouse, sales.mapInArrow(counted, sales.schema), customers, docs, dt.date(2024, 1, 1))
    assert steps.where("kind = 'append'").count() > 2
    # To find the quarters, to deal the sales to them, and for the history.
    assert read.value <= 3 * sales.count()


def test_two_warehouses_keep_their_own_views(spark, warehouse, scratch):
    sales, customers, docs = frames(spark)
    other = rf.Warehouse(spark, os.path.join(scratch, "other-" + uuid.uuid4().hex[:8]))
    rf.declare_layers(spark, warehouse, replace=True)
    rf.declare_layers(spark, other, replace=True, prefix="other_")
    rf.load_staging(warehouse, sales, customers, docs)
    rf.load_staging(other, sales.where("channel = 'Online'"), customers, docs)
    rf.load_staging(warehouse, sales, customers, docs)
    assert spark.table("staging.sales_data").count() == 14
    assert {r.channel for r in spark.table("other_staging.sales_data").collect()} == {"Online"}
    assert _counts(spark.table("staging_info"))["sales_data"] == 14
    assert _counts(spark.table("other_staging_info"))["sales_data"] < 14


def test_columns_are_described_without_spreading_their_values(spark, warehouse):
    rf.publish_all(warehouse, *frames(spark))
    described = rf.describe_columns(warehouse)
    assert "Generate" not in described._jdf.queryExecution().executedPlan().toString()
    found = {(r.table_name, r.column_name): (r.row_count, r.null_count, r.distinct_count) for r in described.collect()}
    assert found["fact_sales", "sales_id"] == (12, 0, 12) and found["fact_sales", "customer_id"] == (12, 0, 3)


def test_statements_are_taken_in_bounded_batches(spark, scratch, monkeypatch):
    from starloom.plans import adhoc

    taken, most_ahead = [], []
    run = adhoc.run_concurrently
    monkeypatch.setattr(adhoc, "STATEMENTS_AT_ONCE", 2)

    def watched(tasks):
        most_ahead.append(len(tasks))
        return run(tasks)

    def statements():
        for i in range(5):
            taken.append(i)
            yield f"SELECT {i} AS n"

    monkeypatch.setattr(adhoc, "run_concurrently", watched)
    answers = adhoc.run_statements(spark, statements(), os.path.join(scratch, "batches-" + uuid.uuid4().hex[:8]))
    assert sorted(r.record for r in answers.collect()) == [f'{{"n":{i}}}' for i in range(5)]
    assert most_ahead == [2, 2, 1] and taken == list(range(5))
    assert adhoc.run_statements(spark, iter(()), os.path.join(scratch, "none")).count() == 0


def test_statements_that_mean_the_same_run_once(spark, scratch, monkeypatch):
    from starloom.plans import adhoc

    ran, run = [], adhoc.run_concurrently
    monkeypatch.setattr(adhoc, "run_concurrently", lambda tasks: ran.append(len(tasks)) or run(tasks))
    # Made-up generated SQL for the test: the first three differ in case, blanks and a comment only.
    asked = ["SELECT id AS n FROM range(3);", "select id AS n  FROM range(3) -- three rows\n;", "SELECT r.id AS n FROM range(3) r;",
             "SELECT id AS m FROM range(3);", "SELECT id AS n FROM range(2);", "SELECT nothing;"]
    rows = adhoc.run_statements(spark, asked, os.path.join(scratch, "alike-" + uuid.uuid4().hex[:8])).collect()
    found = [sorted(r.record for r in rows if r.statement == s and not r.error) for s in asked]
    three = ['{"n":0}', '{"n":1}', '{"n":2}']
    assert found == [three, three, three, [r.replace("n", "m") for r in three], three[:2], []]
    assert [r.statement for r in rows if r.error] == asked[-1:] and ran == [3]


def test_a_refused_star_leaves_staging_unchanged(spark, warehouse, monkeypatch):
    sales, customers, docs = frames(spark)
    monkeypatch.setattr(rf, "STAR_CHECKS", [lambda *_: ["refused for the test"]])
    with pytest.raises(PublishError):
        rf.publish_all(warehouse, sales, customers, docs)
    assert rf.Warehouse(spark, warehouse.root).staging.head() is None


def test_reports_are_served_from_the_published_star(spark, warehouse):
    from starloom.plans.serving import serve_reports

    rf.publish_all(warehouse, *frames(spark))
    served = serve_reports(warehouse.star(), warehouse.root + "/reports").orderBy("report", "position").collect()
    categories = [(r.position, r.record) for r in served if r.report == "revenue_by_category"]
    assert categories == [(1, '{"product_type":"phones","total_revenue":3250.00}'),
                          (2, '{"product_type":"tablets","total_revenue":3003.35}')]
    assert [r.record[:16] for r in served if r.report == "customer_behavior"] == [
        '{"customer_id":1', '{"customer_id":2', '{"customer_id":3']
