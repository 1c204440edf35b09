"""Reading the raw tables of a data folder under their declared schemas.

Each raw table is one Parquet dataset ``<root>/<name>.parquet``. Reading with
the declared schema keeps types stable and lets Catalyst push filters and
column selections down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas as S

RAW_SCHEMAS = {
    "sales_data": S.RAW_SALES,
    "customers": S.CUSTOMERS,
    "catalog_docs": S.CATALOG_DOCS,
    "catalog_updates": S.CATALOG_UPDATES,
    "product_specs": S.PRODUCT_SPECS,
    "legacy_sales": S.LEGACY_SALES,
    "ask_log": S.ASK_LOG,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``root`` with its declared schema."""
    df = spark.read.parquet(table_path(root, name))
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class RawTables:
    """Lazy handles on the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.root, name)
        raise AttributeError(name)
