"""Profiling report over the modelling dataset and row counts per preparation stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import features, filters, profiling
from estatelens.schema import CLEAN_COLUMNS, type_name
from estatelens.sources.tables import read_table, write_table_counted

# Column layouts of each preparation stage, as published.
STAGE_COLUMNS = {
    "raw": ["listing_id", "scraped_at", "ingested_at", "source_file", "price", "size_sqft", "bedroom", "bathroom",
            "address", "propert_type", "furnishing", "purpose"],
    "clean": ["listing_id", "scraped_at", "price", "area_sqft", "bedrooms", "bathrooms", "location",
              "property_type", "furnished", "purpose"],
    "modelling": ["listing_id", "price", "area_sqft", "bedrooms", "bathrooms", "location", "property_type",
                  "furnished"],
    "trimmed": ["listing_id", "price", "area_sqft", "bedrooms", "bathrooms", "location", "property_type",
                "furnished", "log_price", "price_per_sqft"],
    "complete": features.COMPLETE_COLUMNS,
}
STAGE_COLUMNS["valid"] = STAGE_COLUMNS["clean"]
STAGE_ORDER = ["raw", "clean", "valid", "modelling", "trimmed", "complete"]


def stage_counts(raw: DataFrame, clean: DataFrame, bounds: tuple[float | None, float | None] | None = None) -> dict[str, int]:
    """Rows at each stage from raw rows to complete model rows.

    The trim bounds and the luxury threshold are exact percentiles found
    first; then one conditional aggregation over the clean rows counts
    every stage at once. Raw rows are counted in their own table, so that rows
    lost while cleaning show.
    """
    modelling = filters.modelling_dataset(clean)
    lo, hi = bounds if bounds is not None else features.price_per_sqft_bounds(modelling)
    in_model = filters.in_modelling_range()
    if "purpose" in clean.columns:
        in_model = in_model & filters.is_for_sale()
    ratio = F.try_divide(F.col("price"), F.col("area_sqft"))
    trimmed_cond = F.lit(False) if lo is None else in_model & ratio.between(F.lit(lo), F.lit(hi))
    complete_cond = trimmed_cond & features.bucket_expr(F.col("bedrooms")).isNotNull()
    for c in ["area_sqft", "bedrooms", "bathrooms", "location", "property_type", "furnished"]:
        complete_cond = complete_cond & F.col(c).isNotNull()
    row = clean.agg(
        F.count(F.lit(1)).alias("clean"),
        F.count_if(filters.is_valid()).alias("valid"),
        F.count_if(in_model).alias("modelling"),
        F.count_if(trimmed_cond).alias("trimmed"),
        F.count_if(complete_cond).alias("complete"),
    ).first()
    counts = {k: int(row[k]) for k in ["clean", "valid", "modelling", "trimmed", "complete"]}
    return {"raw": raw.count(), **counts}


def stage_schemas(raw: DataFrame, clean: DataFrame) -> dict[str, dict]:
    """Column types of every stage, read from the plans without running them."""
    modelling = filters.modelling_dataset(clean)
    trimmed = features.percentile_trim(modelling, (0.0, 0.0))
    complete = features.complete_cases(features.with_luxury_flag(features.with_bedroom_bucket(trimmed), 0.0))
    frames = {"raw": raw, "clean": clean, "valid": filters.valid_listings(clean), "modelling": modelling,
              "trimmed": trimmed, "complete": complete}
    return {k: {f.name: f.dataType for f in v.schema.fields} for k, v in frames.items()}


def table_profile(spark: SparkSession, raw: DataFrame, clean: DataFrame,
                  bounds: tuple[float | None, float | None] | None = None) -> DataFrame:
    """One row per stage: rows, column count and 'name:TYPE' of each column."""
    counts = stage_counts(raw, clean, bounds)
    types = stage_schemas(raw, clean)
    rows = []
    for stage in STAGE_ORDER:
        cols = STAGE_COLUMNS[stage]
        rows.append((stage, counts[stage], len(cols), [f"{c}:{type_name(types[stage][c])}" for c in cols]))
    return spark.createDataFrame(rows, "stage STRING, row_count BIGINT, column_count INT, column_types ARRAY<STRING>")


def eda_profile_report(spark: SparkSession, raw: DataFrame, clean_table: str, out_dir: str,
                       sample_size: int = 5000, seed: int = 42) -> DataFrame:
    """Write the ten profiling tables of the modelling dataset; return a manifest of row counts."""
    clean = read_table(spark, clean_table, "clean listings table").select(CLEAN_COLUMNS)
    modelling = filters.modelling_dataset(clean)
    log_p = F.log1p(F.col("price"))
    bounds = profiling.exact_bounds(modelling)
    results: dict[str, DataFrame] = {
        "table_profile": table_profile(spark, raw, clean, bounds[1:]),
        "missing_values": profiling.missing_values(modelling),
        "price_histogram": profiling.histogram(modelling, "price"),
        "log_price_histogram": profiling.histogram(modelling, log_p),
        "price_skewness": profiling.skewness_stats(modelling, {"price": F.col("price"), "log_price": log_p}),
        "area_price_correlation": profiling.area_price_correlation(modelling),
        "correlation_matrix": profiling.correlation_matrix(modelling),
        "price_per_sqft_bounds": profiling.price_per_sqft_bounds(spark, modelling, bounds=bounds),
        "outlier_share": profiling.outlier_share(spark, modelling, bounds=bounds),
        "seeded_sample": profiling.seeded_sample(
            modelling.select("listing_id", "area_sqft", "price"), sample_size, seed).withColumn("log_price", log_p),
    }
    manifest = [(name, write_table_counted(df, f"{out_dir}/{name}")) for name, df in results.items()]
    return spark.createDataFrame(manifest, "result STRING, rows BIGINT")
