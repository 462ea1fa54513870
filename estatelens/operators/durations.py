"""How long homes stay on the market, counting those that are still there."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.ranks import running_totals

LIMITS = (30, 60, 90)
DAY = 86_400 * 1_000_000  # in microseconds


def time_to_sale(offers: DataFrame, sales: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Per location: offers, how many of them sold, and the share expected to sell within 30, 60 and 90 days.

    ``offers`` are listings for sale, one row each. The shares are Kaplan-Meier
    estimates: a home that is unsold when the data end counts for as long as it
    was watched. A share is NULL where homes are unsold and none was watched that
    long. ``scrapes`` holds every ``scraped_at``; it and the sales tell when the
    data end.
    """
    sold = sales.select("listing_id", "sold_at")
    end = scrapes.agg(F.max("scraped_at")).first()[0], sold.agg(F.max("sold_at")).first()[0]
    end = max((t for t in end if t is not None), default=None)
    started = offers.select("listing_id", "location", "first_scraped_at")
    # One join, so that the offers are made and sent to their listings only once.
    first_sale = (
        started.join(sold.withColumnRenamed("listing_id", "sold_id"),
                     (F.col("listing_id") == F.col("sold_id")) & (F.col("sold_at") >= F.col("first_scraped_at")), "left")
        .groupBy("listing_id", "location", "first_scraped_at").agg(F.min("sold_at").alias("sold_at"))
    )
    until = F.coalesce("sold_at", F.lit(end).cast("timestamp"))
    lasted = first_sale.select(
        "location", F.col("sold_at").isNotNull().cast("long").alias("sold"),
        (F.unix_micros(until) - F.unix_micros("first_scraped_at")).cast("double").alias("duration"))
    counts = lasted.groupBy("location", "duration").agg(F.count(F.lit(1)).alias("n"), F.sum("sold").alias("sold"))
    ranked = running_totals(counts, ["location"], "duration", ["n"])

    at_risk = F.col("all_n") - F.col("upto_n") + F.col("n")
    shares = []
    for days in LIMITS:
        unsold = F.coalesce(F.product(F.when(F.col("duration") <= days * DAY, 1 - F.col("sold") / at_risk)), F.lit(1.0))
        known = (F.sum("sold") == F.sum("n")) | (F.max("duration") >= days * DAY)
        shares.append(F.when(known, 100 * (1 - unsold)).alias(f"sold_{days}d_pct"))
    return ranked.groupBy("location").agg(F.sum("n").alias("listings"), F.sum("sold").alias("sold"), *shares)
