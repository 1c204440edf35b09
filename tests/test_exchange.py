"""Exchange files and snapshots: exact round trips, failures on bad input."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from decimal import Decimal

import pytest

from starloom import schemas as S
from starloom.sources import exchange as ex

from .fixture import frames


def _path(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def _odd_sales(spark):
    rows = [
        (1, 2, 3, Decimal("1.10"), dt.datetime(2024, 1, 1, 0, 0, 0), ' In-Store', 'None', Decimal("0")),
        (1, 2, 3, Decimal("1.10"), dt.datetime(2024, 1, 1, 0, 0, 0), ' In-Store', 'None', Decimal("0")),
        (None, 2, None, None, dt.datetime(2024, 1, 1, 0, 0, 0, 500000), "", None, None),
        (4, 5, -1, Decimal("-9999999999.99"), dt.datetime(2025, 12, 31, 23, 59, 59, 123456),
         'say "hi", then', "a,b", Decimal("12.50")),
        (6, 7, 0, Decimal("0.00"), None, "Mobile App ", "Holiday Sale", Decimal("10")),
    ]
    return spark.createDataFrame(rows, S.SALES_EXCHANGE)


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = _odd_sales(spark)
    path = _path(scratch, "csv")
    ex.csv_export(df, path)
    back = ex.csv_load(spark, path, S.SALES_EXCHANGE)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)
    ex.csv_export(df.limit(1), path)
    assert ex.csv_load(spark, path, S.SALES_EXCHANGE).count() == 1


def test_csv_load_fails_on_a_malformed_line(spark, scratch):
    path = _path(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("a,b,c,d,e,f,g,h\n1,2,3,1.00,2024-01-01 00:00:00,Online,None,0\n1,2,3\n")
    with pytest.raises(Exception):
        ex.csv_load(spark, path, S.SALES_EXCHANGE).collect()
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("a,b,c,d,e,f,g,h\n1,2,x,1.00,2024-01-01 00:00:00,Online,None,0\n")
    with pytest.raises(Exception):
        ex.csv_load(spark, path, S.SALES_EXCHANGE).collect()


def test_json_arrays_and_records(spark, scratch):
    _, _, docs = frames(spark)
    path = _path(scratch, "arrays")
    ex.json_array_export(docs, path, rows_per_file=2)
    files = [os.path.join(d, f) for d, _, fs in os.walk(path) for f in fs if f.endswith(".txt")]
    assert len(files) >= 2 and all(json.load(open(f)) for f in files)
    back = ex.json_array_load(spark, path, S.CATALOG_DOCS).select(*S.CATALOG_DOCS.fieldNames())
    assert sorted(back.collect()) == sorted(docs.collect())
    records = _path(scratch, "records")
    catalog = spark.createDataFrame([(1, "A  b", "phones", Decimal("1.50")), (2, "Zoë", None, None)],
                                    S.STAGED_CATALOG)
    ex.json_export(catalog, records)
    assert sorted(ex.json_load(spark, records, S.STAGED_CATALOG).collect()) == sorted(catalog.collect())


def test_result_records_parse_back(spark):
    df = spark.createDataFrame([("phones", Decimal("12.50")), (None, None)], "product_type string, total_revenue decimal(31,2)")
    records = [json.loads(r["record"]) for r in ex.result_records(df).collect()]
    assert records == [{"product_type": "phones", "total_revenue": 12.5}, {"product_type": None, "total_revenue": None}]


def test_snapshot_restores_the_same_table(spark, scratch):
    sales, _, _ = frames(spark)
    path = _path(scratch, "snap")
    ex.snapshot(sales, path)
    back = ex.restore(spark, path)
    assert back.schema == sales.schema
    assert sorted(back.collect(), key=repr) == sorted(sales.collect(), key=repr)


def test_collection_replace_drops_earlier_documents(spark, scratch):
    _, _, docs = frames(spark)
    target = _path(scratch, "coll")
    ex.replace_collection(docs.limit(2).withColumnRenamed("_id", "_id"), target)
    ex.replace_collection(docs, target)
    assert sorted(ex.read_collection(spark, target, S.CATALOG_DOCS).collect()) == sorted(docs.collect())
