"""Monthly retraining: a new model is released only if it beats the one in service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators.models import RIDGE, SETTINGS, fit_model, format_params, holdout_metrics
from estatelens.plans.training import prepare_model_rows
from estatelens.schema import CATEGORICAL_FEATURES, NUMERICAL_FEATURES
from estatelens.sources.models import load_model, metadata_frame, save_model, write_metadata
from estatelens.sources.tables import read_table, write_table
from estatelens.workspace import stored

RELEASES = ("month DATE, training_rows BIGINT, test_rows BIGINT, candidate_r2 DOUBLE, in_service_month DATE, "
            "in_service_r2 DOUBLE, released BOOLEAN")


def release_monthly(spark: SparkSession, clean: DataFrame, out_dir: str, name: str = RIDGE) -> None:
    """Replay the deliveries month by month and write the ``releases`` table and every released model.

    A month's candidate learns from all rows delivered before the month and is
    tested on the month's new listings, beside the model in service. Only
    earlier deliveries count, so a month's row never changes later.
    """
    month = F.trunc(F.to_date("ingested_at"), "month")
    first = clean.groupBy("listing_id").agg(F.min(month).alias("first_month"))
    rows = stored(clean.withColumn("month", month).join(first, "listing_id"))
    months = [r["month"] for r in rows.select("month").distinct().orderBy("month").collect()]

    log, serving, serving_month = [], None, None
    for this in months:
        train = stored(prepare_model_rows(rows.filter(F.col("month") < F.lit(this))).rows)
        test = stored(prepare_model_rows(rows.filter((F.col("month") == F.lit(this)) & (F.col("first_month") == F.lit(this)))).rows)
        n_train, n_test = train.count(), test.count()
        if not n_train or not n_test:
            continue
        candidate = fit_model(name, train)
        new = holdout_metrics(candidate.transform(test)).first()
        old_r2 = holdout_metrics(serving.transform(test)).first()["r2_log"] if serving is not None else None
        better = serving is None or (None not in (new["r2_log"], old_r2) and new["r2_log"] > old_r2)
        log.append((this, n_train, n_test, new["r2_log"], serving_month, old_r2, better))
        if better:
            save_model(candidate, f"{out_dir}/{this}/model")
            write_metadata(metadata_frame(spark, name, format_params(SETTINGS[name]), new["r2_log"], new["rmse_aed"], new["mae_aed"],
                                          NUMERICAL_FEATURES, CATEGORICAL_FEATURES), f"{out_dir}/{this}/model")
            serving, serving_month = candidate, this
    write_table(spark.createDataFrame(log, RELEASES).coalesce(1), f"{out_dir}/releases")


def model_in_service(spark: SparkSession, out_dir: str):
    """The model released last, as a later session finds it; None if none was released."""
    last = read_table(spark, f"{out_dir}/releases").filter("released").agg(F.max("month")).first()[0]
    return None if last is None else load_model(spark, f"{out_dir}/{last}/model")
