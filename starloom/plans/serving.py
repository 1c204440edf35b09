"""Reports answered from a published star, as ordered JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.operators.keys import number_rows
from starloom.operators.star import Star
from starloom.plans import reports
from starloom.session import run_concurrently
from starloom.sources.exchange import result_records

# Each report's columns of the star, and its order where it has none of its own.
SERVED = {
    "revenue_by_category": (["product_type", "line_revenue"], []),
    "monthly_category_revenue": (["calendar_year", "calendar_month", "product_type", "line_revenue"], []),
    "customer_behavior": (["customer_id", "segment", "line_revenue"], ["customer_id"]),
    "top_products": (["product_model", "line_revenue"], []),
    "channel_promotion_impact": (["channel_name", "promo_code", "product_quantity", "line_revenue"],
                                 ["channel_name", "promo_code"]),
}


def serve_reports(star: Star, out_dir: str) -> DataFrame:
    """Write every served report below ``out_dir`` and return them: ``report``, ``position``
    (from 1 in the report's order) and ``record``. Each joins only the dimensions it needs."""

    def write(name: str) -> None:
        columns, order = SERVED[name]
        rows = getattr(reports, name)(star.enriched(*columns))
        records = result_records(rows.orderBy(*order) if order else rows)
        number_rows(records, "position").write.parquet(f"{out_dir}/report={name}")

    run_concurrently([lambda name=name: write(name) for name in SERVED])
    return star.fact_sales.sparkSession.read.parquet(out_dir).select("report", "position", "record")
