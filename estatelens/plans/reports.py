"""Publishing the market reports and running ad hoc SQL on the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import filters, reports
from estatelens.schema import CLEAN_COLUMNS
from estatelens.sources.tables import read_table, write_table_counted

REPORT_ORDER = ["market_overview", "price_by_location", "price_by_type", "price_by_bedrooms",
                "furnished_premium", "price_outliers"]


def refresh_market_reports(spark: SparkSession, clean_table: str, out_dir: str) -> DataFrame:
    """Recompute the six market reports from the clean table and replace their tables.

    The clean table is read once per report from Parquet, where the
    report's filters and columns are pushed into the scan. Returns a
    manifest of (report, rows written). A clean table that was never
    written is an error naming its path.
    """
    clean = read_table(spark, clean_table, "clean listings table").select(CLEAN_COLUMNS)
    valid = filters.valid_listings(clean)
    built = {
        "market_overview": reports.market_overview(valid),
        "price_by_location": reports.price_by_location(valid, top_n=15),
        "price_by_type": reports.price_by_type(valid),
        "price_by_bedrooms": reports.price_by_bedrooms(clean),
        "furnished_premium": reports.furnished_premium(clean),
        "price_outliers": reports.price_outliers(valid),
    }
    rows = [(name, write_table_counted(built[name].coalesce(1), f"{out_dir}/{name}")) for name in REPORT_ORDER]
    return spark.createDataFrame(rows, "report STRING, rows BIGINT")


def run_sql(spark: SparkSession, clean_table: str, statement: str, args: dict | None = None) -> DataFrame:
    """Run a caller's Spark SQL statement with the clean table exposed as ``properties``.

    ``args`` binds named parameters (``:name``) safely instead of
    formatting values into the text.
    """
    read_table(spark, clean_table, "clean listings table").createOrReplaceTempView("properties")
    return spark.sql(statement, args or {})
