"""Scoring pricing requests continuously as they arrive."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from estatelens.operators.ridge import RidgeModel
from estatelens.operators.scoring import (
    predict_price,
    request_features,
    with_implied_price_per_sqft,
    with_price_band,
)
from estatelens.operators.trees import TreeModels

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("area_sqft", T.DoubleType()),
    T.StructField("bedrooms", T.LongType()),
    T.StructField("bathrooms", T.LongType()),
    T.StructField("is_luxury", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("furnished", T.StringType()),
])

SCORED_COLUMNS = ["request_id", "requested_at", "bedroom_bucket", "is_luxury", "in_range",
                  "predicted_price_aed", "low_aed", "high_aed", "price_per_sqft"]


def streaming_price_scoring(spark: SparkSession, source_dir: str, model: RidgeModel | TreeModels, model_id: int | None,
                            mae: float | None, table_path: str, checkpoint: str,
                            files_per_batch: int | None = None, until_caught_up: bool = True) -> StreamingQuery:
    """Score request files as they land and append each scored request once.

    Scoring is stateless, so late or out-of-order requests are scored like
    any other; the Parquet sink's commit log and the checkpointed source
    offsets make a restart neither drop nor repeat a request.
    """
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    requests = reader.parquet(source_dir)
    features = request_features(requests, keep=("requested_at",))
    scored = with_implied_price_per_sqft(
        with_price_band(predict_price(features, model), model_id, mae), name="price_per_sqft")
    writer = (
        scored.select(SCORED_COLUMNS).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).option("path", table_path)
    )
    writer = writer.trigger(availableNow=True) if until_caught_up else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if until_caught_up:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query
