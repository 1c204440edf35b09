"""starloom: a retail sales warehouse on Spark.

The library reads raw sales, customer and product data, checks it against
declared table contracts, lands typed staging tables, builds and publishes a
star schema (five dimensions and a sales fact), and answers business questions
about revenue, customers, channels and promotions with DataFrame plans.

Layout:

* ``starloom.schemas``   - table contracts: types, length limits, keys.
* ``starloom.sources``   - readers and writers (Parquet, CSV, JSON, snapshots).
* ``starloom.functions`` - column expressions (calendar keys, money, text, cipher).
* ``starloom.operators`` - DataFrame -> DataFrame building blocks (staging,
  checks, dimensions, fact, dense ids, generators).
* ``starloom.plans``     - reports, the refresh pipeline and ad-hoc SQL.
* ``starloom.streaming`` - Structured Streaming ingest and live reports.
* ``starloom.jobs``      - runnable jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
