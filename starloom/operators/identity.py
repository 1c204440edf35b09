"""Customer records that describe the same person.

Records are compared within blocks: those of one customer id, and those of one email.
Within a block, two names at most two edits apart become equal once up to two characters
are deleted from each. Names are therefore joined by what is left after such deletions,
and only these pairs are compared in full. However many records share an email, no block
is compared pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import strip_space
from starloom.operators.components import connected_components
from starloom.session import written

MOST_EDITS = 2


def _without_one(text: Column) -> Column:
    """All texts that arise from deleting one character."""
    return F.when(F.length(text) == 0, F.array(text)).otherwise(F.transform(
        F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))))


def deletions(text: Column) -> Column:
    """``text`` and all texts that arise from deleting one or two of its characters."""
    once = _without_one(text)
    return F.array_distinct(F.concat(F.array(text), once, F.flatten(F.transform(once, _without_one))))


def resolve_customers(customers: DataFrame) -> DataFrame:
    """Every distinct customer record with ``person_id``, equal for records of one person.

    Two records are linked if they share a customer id or an email and their names differ by
    at most two edits; links chain. White space around names and emails and their case don't
    matter, and a null or empty email links nothing. ``person_records`` and
    ``person_customer_ids`` count the person's records and different ids.
    """
    fields = ["customer_id", "first_name", "last_name", "email", "segment"]
    name = F.lower(F.concat_ws(" ", strip_space("first_name"), strip_space("last_name")))
    email = F.lower(strip_space("email"))
    records = written(customers.select(*fields).distinct().select(
        "*", F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256).alias("record"), name.alias("name"), email.alias("mail")), "records")
    blocks = F.filter(F.array(F.concat(F.lit("id "), F.col("customer_id").cast("string")),
                              F.when(F.col("mail") != "", F.concat(F.lit("mail "), F.col("mail")))), lambda b: b.isNotNull())
    placed = written(records.select("record", "name", F.explode(blocks).alias("block")).withColumn(
        "spelling", F.sha2(F.concat_ws("\n", "block", "name"), 256)), "blocks")

    names = written(placed.select("block", "name", "spelling").distinct(), "spellings")
    several = names.groupBy("block").agg(F.count(F.lit(1)).alias("names")).where("names > 1").select("block")
    left = names.join(several, "block", "left_semi").select("block", "name", "spelling", F.explode(deletions(F.col("name"))).alias("rest"))
    left = written(left, "deletions")
    right = left.select(F.col("block").alias("block_b"), F.col("rest").alias("rest_b"), F.col("name").alias("name_b"), F.col("spelling").alias("v"))
    near = left.join(right, (F.col("block") == F.col("block_b")) & (F.col("rest") == F.col("rest_b")) & (F.col("name") < F.col("name_b"))).where(
        F.levenshtein("name", "name_b", MOST_EDITS) >= 0).select(F.col("spelling").alias("u"), "v")
    links = placed.select(F.col("record").alias("u"), F.col("spelling").alias("v")).unionByName(near.distinct())
    person = written(connected_components(links).select(F.col("node").alias("record"), "component"), "persons")

    found = written(records.join(person, "record", "left").select(*fields, F.coalesce("component", "record").alias("component")), "resolved")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("person_records"), F.count_distinct("customer_id").alias("person_customer_ids"))
    numbered = written(sizes.withColumn("person_id", F.monotonically_increasing_id()), "person-ids")
    return found.join(numbered, "component").select(*fields, "person_id", "person_records", "person_customer_ids")
