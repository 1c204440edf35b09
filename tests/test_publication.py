"""Rows of refused runs, repeated positions, and exact values written by hand."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from starloom import schemas as S
from starloom.functions.money import price_from_text
from starloom.operators.generate import expand_product_models
from starloom.plans.warehouse import Layer, PublishError
from starloom.sources import exchange

ONE = T.StructType([T.StructField("x", T.LongType())])


def test_refused_rows_stay_hidden_after_later_commits(spark, scratch):
    layer = Layer(spark, os.path.join(scratch, "publication"), "layer", {"a": ONE, "b": ONE})

    def rows(*values):
        return spark.createDataFrame([(v,) for v in values], ONE)

    def seen():
        return [sorted(r.x for r in layer.read(name).collect()) for name in ("a", "b")]

    layer.publish({"a": rows(1), "b": rows(2)}, full=True)
    for full in (False, True):
        with pytest.raises(PublishError):
            layer.publish({"a": rows(8), "b": rows(9)}, full=full, checks=[lambda *_: ["refused"]])
        assert seen() == [[1], [2]]
    layer.publish({"a": rows()}, full=False)  # leaves out one table, empties the other
    assert seen() == [[1], [2]]
    layer.publish({"a": rows(3)}, full=False)
    assert seen() == [[1, 3], [2]]
    assert Layer(spark, os.path.dirname(layer.path), "layer", layer.schemas).read("a").count() == 2


def test_rows_at_one_position_keep_all_models(spark):
    specs = spark.createDataFrame(
        [(1, "watches", 1, "Arc", ["1", "2"], [""]), (1, "watches", 1, "Arc", ["3"], ["", " S"]), (1, "watches", 1, "Bow", ["1"], [""])],
        "category_pos int, category string, family_pos int, family string, versions array<string>, suffixes array<string>")
    rows = expand_product_models(specs).orderBy("product_id").collect()
    assert [r.product_id for r in rows] == list(range(1000, 1005))
    assert [r.product_model for r in rows] == ["Arc 1", "Arc 2", "Arc 3", "Arc 3 S", "Bow 1"]


def test_price_text_is_rounded_once(spark):
    rows = spark.createDataFrame([("1.2349999",), (" 1.235 ",), ("n/a",)], "p string").select(price_from_text("p").alias("p")).collect()
    assert [r.p for r in rows] == [Decimal("1.23"), Decimal("1.24"), None]


def test_json_keeps_null_keys(spark, scratch):
    path = os.path.join(scratch, "null-keys")
    exchange.json_export(spark.createDataFrame([(None,)], ONE), path)
    assert [r.value for r in spark.read.text(path).collect()] == ['{"x":null}']


def test_malformed_csv_fails_before_a_narrow_query(spark, scratch):
    path = os.path.join(scratch, "bad-csv")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("a,b,c,d,e,f,g,h\n1,2,many,1.00,2024-01-01 00:00:00,Online,None,0\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        exchange.csv_load(spark, path, S.SALES_EXCHANGE)
