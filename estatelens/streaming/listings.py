"""Structured Streaming jobs over listing drop files as they arrive.

Sources are folders that receive headed CSV drop files; the schema is
declared up front (all text), as a file stream requires. Progress and
state live in checkpoint folders under the shared checkpoint location, so
a stopped job restarts where it left off:

* the clean-table ingest appends to a Parquet sink, whose commit log
  writes every file exactly once;
* the market overview and the daily counts keep their running aggregates
  in the state store and rewrite a small result table on every trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelens.functions.cleaning import (
    CLEAN_LISTINGS_SQL,
    area_sql,
    bathrooms_sql,
    bedrooms_sql,
    missing_sql,
    null_if_missing,
    price_sql,
)
from estatelens.functions.numeric import round_half_up, utc_date
from estatelens.operators.filters import is_valid
from estatelens.schema import RAW_TEXT_SCHEMA
from estatelens.sources.listings import clean_listings


def read_listing_drops(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of raw listing rows from CSV drop files, oldest files first, all text.

    Files may sit in sub-folders (for example one per delivery day).
    """
    reader = (
        spark.readStream.schema(RAW_TEXT_SCHEMA)
        .option("header", True).option("escape", '"').option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.csv(source_dir)
    return raw.select([null_if_missing(F.col(c)).alias(c) for c in raw.columns])


def clean_listing_stream(raw: DataFrame) -> DataFrame:
    """Clean streaming rows exactly as the batch ingest does, keeping ``source_file``."""
    return clean_listings(raw, passthrough=("listing_id", "scraped_at", "source_file"))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest_listing_stream(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                          files_per_batch: int | None = None, until_caught_up: bool = True) -> StreamingQuery:
    """Append cleaned drop files to the clean listings table, exactly once per row.

    With ``until_caught_up`` the query processes every file present and
    stops (an ``availableNow`` trigger); otherwise it keeps running.
    """
    clean = clean_listing_stream(read_listing_drops(spark, source_dir, files_per_batch))
    writer = (
        clean.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", table_path)
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if until_caught_up:
        _run(query)
    return query


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def overview_partials(clean: DataFrame) -> DataFrame:
    """Running per-(location, property type) partials of the valid rows."""
    return (
        clean.filter(is_valid())
        .groupBy("location", "property_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("price").alias("price_sum"),
            F.min("price").alias("price_min"),
            F.max("price").alias("price_max"),
            F.sum("area_sqft").alias("area_sum"),
        )
    )


def overview_from_partials(parts: DataFrame) -> DataFrame:
    """The one-row market overview from per-(location, type) partials."""
    total = F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")
    return parts.agg(
        total.alias("total_listings"),
        F.count_distinct("location").alias("unique_locations"),
        F.count_distinct("property_type").alias("property_types"),
        round_half_up(F.min("price_min")).alias("min_price_aed"),
        round_half_up(F.max("price_max")).alias("max_price_aed"),
        round_half_up(F.try_divide(F.sum("price_sum"), F.sum("n"))).alias("avg_price_aed"),
        round_half_up(F.try_divide(F.sum("area_sum"), F.sum("n"))).alias("avg_area_sqft"),
    )


def market_overview_stream(spark: SparkSession, source_dir: str, partials_path: str, checkpoint: str,
                           files_per_batch: int | None = None, until_caught_up: bool = True) -> StreamingQuery:
    """Keep per-(location, type) partials of valid listings current as files arrive.

    Distinct counts cannot be kept incrementally, but the set of
    (location, type) groups can: the state store holds one row per group,
    and each trigger rewrites the partials table, from which
    :func:`overview_from_partials` gives the overview. Rows are counted
    however late they arrive, repeats each time.
    """
    clean = clean_listing_stream(read_listing_drops(spark, source_dir, files_per_batch))
    writer = (
        overview_partials(clean).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(partials_path))
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if until_caught_up:
        _run(query)
    return query


def daily_partials(clean: DataFrame) -> DataFrame:
    """Running counts per UTC scrape day: rows, valid rows and the valid price sum."""
    valid = is_valid()
    return (
        clean.withColumn("day", utc_date(F.col("scraped_at")))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_if(valid).alias("valid_listings"),
            F.sum(F.when(valid, F.col("price"))).alias("price_sum"),
        )
    )


def daily_from_partials(parts: DataFrame) -> DataFrame:
    return parts.select(
        "day", F.col("listings").cast("bigint").alias("listings"),
        F.col("valid_listings").cast("bigint").alias("valid_listings"),
        round_half_up(F.try_divide(F.col("price_sum"), F.col("valid_listings"))).alias("avg_price_aed"),
    ).orderBy("day")


def daily_listings_stream(spark: SparkSession, source_dir: str, result_path: str, checkpoint: str,
                          files_per_batch: int | None = None, until_caught_up: bool = True) -> StreamingQuery:
    """Daily listing counts and prices by scrape day, late rows updating their own day.

    The state is one row per calendar day, so it stays small without a
    watermark, and every row counts in its own day however late its file.
    """
    clean = clean_listing_stream(read_listing_drops(spark, source_dir, files_per_batch))
    writer = (
        daily_partials(clean).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_overwrite_each_batch(result_path))
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if until_caught_up:
        _run(query)
    return query


# Final results of the streams, stated over the delivered raw_listings table.
INGEST_LISTING_STREAM_SQL = f"""
SELECT listing_id, scraped_at, source_file, {price_sql('price')} AS price, {area_sql('size_sqft')} AS area_sqft,
       {bedrooms_sql('bedroom')} AS bedrooms, {bathrooms_sql('bathroom')} AS bathrooms,
       {missing_sql('address')} AS location, {missing_sql('propert_type')} AS property_type,
       {missing_sql('furnishing')} AS furnished, {missing_sql('purpose')} AS purpose
FROM raw_listings
"""

DAILY_LISTINGS_SQL = f"""
WITH clean AS ({CLEAN_LISTINGS_SQL})
SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS day, count(*) AS listings,
       count(*) FILTER (WHERE price > 0 AND area_sqft > 0) AS valid_listings,
       round(avg(price) FILTER (WHERE price > 0 AND area_sqft > 0), 0) AS avg_price_aed
FROM clean GROUP BY 1 ORDER BY 1
"""
