"""Column expressions: calendar keys, money, text, cipher and SQL screening."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions import calendar, cipher, money, sqltext, text


def test_calendar_attributes(spark):
    days = [dt.datetime(2024, 2, 29, 8), dt.datetime(2023, 12, 31, 23, 59, 59), dt.datetime(2024, 3, 2, 9)]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    rows = df.select(*calendar.calendar_columns("ts")).collect()
    assert [r["date_id"] for r in rows] == [20240229, 20231231, 20240302]
    assert [r["day_of_week"] for r in rows] == ["Thursday ", "Sunday   ", "Saturday "]
    assert [r["weekday_indicator"] for r in rows] == ["Weekday", "Weekend", "Weekend"]


def test_discounted_price_is_half_up_in_decimal(spark):
    cases = [("199.00", "15", "169.15"), ("500.00", "10", "450.00"), ("0.05", "10", "0.05"),
             ("0.15", "50", "0.08"), ("227.00", "12.50", "198.63")]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b, _ in cases], "p decimal(10,2), pct decimal(5,2)")
    got = [r[0] for r in df.select(money.discounted_price("p", "pct")).collect()]
    assert got == [Decimal(c) for _, _, c in cases]


def test_price_text(spark):
    texts = ["227.0", " 450 ", "12.5", "n/a", None, "\t1137.99\n", "1e2", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(money.price_from_text("t")).collect()]
    assert got == [Decimal("227.00"), Decimal("450.00"), Decimal("12.50"), None, None, Decimal("1137.99"),
                   Decimal("100.00"), None]


def test_names_are_trimmed_and_alphabetic(spark):
    names = [(" Ann\t", True), ("Zoë", True), ("O'Neil", False), ("Anne-Marie", False), ("R2", False),
             (" Bo ", True), ("", False), ("Mary Ann", False)]
    df = spark.createDataFrame([(n,) for n, _ in names], "n string")
    got = [r[0] for r in df.select(text.is_alphabetic(text.strip_space("n"))).collect()]
    assert got == [ok for _, ok in names]


def test_cipher_vector_and_round_trip(spark):
    key = cipher.derive_key("fixture-key", "fixture-salt")
    iv = b"0123456789abcdef"
    # Made-up addresses for the test.
    emails = ["AdaLovelace@example.com", "Zoë.Ünal@example.com", "x" * 300 + "@example.com", None]
    df = spark.createDataFrame([(e,) for e in emails], "email string")
    enc = df.select("email", cipher.encrypt(F.col("email"), key, iv).alias("c"))
    rows = enc.collect()
    assert rows[0]["c"] == "E8SR9f3dOs1RdLn/+uUHzz3C2VggRZW/d0nAAgFIBgQ="
    assert all("\n" not in r["c"] for r in rows if r["c"])
    back = enc.select("email", cipher.decrypt(F.col("c"), key, iv).alias("d")).collect()
    assert all(r["email"] == r["d"] for r in back)
    random_iv = df.select("email", cipher.encrypt(F.col("email"), key).alias("c"))
    again = random_iv.select("email", cipher.decrypt(F.col("c"), key).alias("d")).collect()
    assert all(r["email"] == r["d"] for r in again)


def test_sql_screening(spark):
    # Made-up generated SQL answers for the test.
    cases = [
        ("```sql\n  SELECT 'a;b' FROM t; DROP TABLE t```", "SELECT 'a;b' FROM t;", True),
        ("  with t as (select 1) select * from t", "with t as (select 1) select * from t;", False),
        ("select ';' ; select 2", "select ';';", True),
        ("DELETE FROM x", "DELETE FROM x;", False),
        ("", ";", False),
        (None, None, False),
        ("```sql\nselect 1\n``` and some prose", "select 1\n and some prose;", True),
        ("SELECT 'it''s; here' AS x; SELECT 2", "SELECT 'it''s; here' AS x;", True),
    ]
    df = spark.createDataFrame([(c,) for c, _, _ in cases], "s string")
    rows = df.select(sqltext.screen_statement("s").alias("st")).select("st", sqltext.is_select("st")).collect()
    assert [(r[0], r[1]) for r in rows] == [(st, ok) for _, st, ok in cases]


def test_wall_clock_round_trip_in_any_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on this day does not exist in New York local time.
        times = [dt.datetime(2024, 3, 10, 2, 30), dt.datetime(2024, 11, 3, 1, 30), dt.datetime(2024, 1, 1)]
        df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz")
        back = df.select(calendar.instant_as_wall_clock(calendar.wall_clock_as_instant("ts")).alias("b"))
        assert [r["b"] for r in back.collect()] == times
        hours = df.select(F.window(calendar.wall_clock_as_instant("ts"), "1 hour").start.alias("w")).select(
            calendar.instant_as_wall_clock("w").alias("h"))
        assert [r["h"] for r in hours.collect()] == [t.replace(minute=0) for t in times]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
