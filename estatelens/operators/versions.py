"""Current-listings table: idempotent upserts of cleaned listing batches.

Each listing may be scraped many times. The store keeps two tables under
one folder:

* ``versions`` - every distinct (listing_id, scraped_at) version seen,
  partitioned by the batch that first delivered it;
* ``current/v=<n>`` - one row per listing: its latest version, the first
  scrape time and the number of versions, one snapshot per committed batch.

A batch is merged by anti-joining its versions against those already
stored (so re-delivered copies add nothing), aggregating the new versions
per listing, and combining them with the previous snapshot in a full
outer join. Every step is associative, so the final table is the same for
any batch size, and a late older version never replaces a newer one.
:meth:`ListingVersionStore.merge` takes whatever is new in a table that
grows, whenever it arrived. A commit marker per batch makes replays no-ops;
a batch interrupted before its marker is redone from scratch, overwriting
only its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.functions.cleaning import CLEAN_LISTINGS_SQL
from estatelens.workspace import path_exists

VALUE_COLUMNS = ["price", "area_sqft", "bedrooms", "bathrooms", "location", "property_type", "furnished", "purpose"]
CURRENT_COLUMNS = ["listing_id", "scraped_at", "first_scraped_at", "version_count", *VALUE_COLUMNS]


class ListingVersionStore:
    """Upserts batches of clean listing rows into a current-listings table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    # -- commit log ---------------------------------------------------------------
    # One empty marker file per merged batch, named "<seq>.<key>", written
    # last; listing the folder gives the merged batches and the latest
    # snapshot without running a Spark job.
    def _log(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _entries(self) -> list[tuple[int, str]]:
        fs, path = self._log()
        if not fs.exists(path):
            return []
        out = []
        for status in fs.listStatus(path):
            seq, _, key = status.getPath().getName().partition(".")
            out.append((int(seq), key))
        return sorted(out)

    def committed(self, key: str) -> bool:
        return any(k == key for _, k in self._entries())

    def _snapshots(self) -> list[int]:
        return [seq for seq, _ in self._entries()]

    def _commit(self, seq: int, key: str) -> None:
        fs, path = self._log()
        jvm = self.spark.sparkContext._jvm
        fs.mkdirs(path)
        fs.create(jvm.org.apache.hadoop.fs.Path(path, f"{seq}.{key}"), True).close()

    def current_path(self) -> str | None:
        seqs = self._snapshots()
        return f"{self.root}/current/v={seqs[-1]}" if seqs else None

    # -- reading ----------------------------------------------------------------------
    def current(self) -> DataFrame:
        """The latest committed current-listings snapshot (empty before the first batch)."""
        path = self.current_path()
        if path is None:
            return self._empty_current()
        return self.spark.read.parquet(path).select(CURRENT_COLUMNS)

    def _empty_current(self) -> DataFrame:
        schema = ("listing_id BIGINT, scraped_at TIMESTAMP, first_scraped_at TIMESTAMP, version_count BIGINT, "
                  "price DOUBLE, area_sqft DOUBLE, bedrooms BIGINT, bathrooms BIGINT, location STRING, "
                  "property_type STRING, furnished STRING, purpose STRING")
        return self.spark.createDataFrame([], schema)

    def _stored_versions(self, exclude_key: str) -> DataFrame | None:
        path = f"{self.root}/versions"
        if not path_exists(self.spark, path):
            return None
        stored = self.spark.read.schema("listing_id BIGINT, scraped_at TIMESTAMP, batch STRING").parquet(path)
        return stored.filter(F.col("batch") != exclude_key).select("listing_id", "scraped_at")

    # -- merging ----------------------------------------------------------------------
    def merge(self, rows: DataFrame) -> bool:
        """Merge every version in ``rows`` that is not stored yet; returns False when there is none.

        No arrival date is trusted: a late row of an old day is as new as any.
        """
        return self.upsert(rows, f"merge-{(self._snapshots() or [0])[-1] + 1}")

    def upsert(self, batch: DataFrame, key: str) -> bool:
        """Merge one batch of clean rows; returns False when ``key`` was already merged or adds nothing."""
        if self.committed(key):
            return False
        versions = batch.select("listing_id", "scraped_at", *VALUE_COLUMNS).dropDuplicates(["listing_id", "scraped_at"])
        stored = self._stored_versions(key)
        new = versions if stored is None else versions.join(stored, ["listing_id", "scraped_at"], "left_anti")
        new_schema = ", ".join(f"{name} {kind}" for name, kind in new.dtypes)
        (new.withColumn("batch", F.lit(key))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(f"{self.root}/versions"))

        written = self.spark.read.schema(f"{new_schema}, batch STRING").parquet(f"{self.root}/versions").filter(F.col("batch") == key)
        if written.isEmpty():
            return False
        added = (
            written.groupBy("listing_id")
            .agg(
                F.max(F.struct("scraped_at", *VALUE_COLUMNS)).alias("latest"),
                F.min("scraped_at").alias("first"),
                F.count(F.lit(1)).alias("n"),
            )
        )
        prev = self.current().select(
            "listing_id", F.struct("scraped_at", *VALUE_COLUMNS).alias("latest"),
            F.col("first_scraped_at").alias("first"), F.col("version_count").alias("n"),
        )
        merged = prev.alias("p").join(added.alias("a"), "listing_id", "full_outer").select(
            "listing_id",
            F.greatest(F.col("p.latest"), F.col("a.latest")).alias("latest"),
            F.least(F.col("p.first"), F.col("a.first")).alias("first_scraped_at"),
            (F.coalesce(F.col("p.n"), F.lit(0)) + F.coalesce(F.col("a.n"), F.lit(0))).alias("version_count"),
        ).select(
            "listing_id", F.col("latest.scraped_at").alias("scraped_at"), "first_scraped_at",
            F.col("version_count").cast("bigint").alias("version_count"),
            *[F.col(f"latest.{c}").alias(c) for c in VALUE_COLUMNS],
        )
        seq = (self._snapshots() or [0])[-1] + 1
        merged.write.mode("overwrite").parquet(f"{self.root}/current/v={seq}")
        self._commit(seq, key)
        return True


def latest_versions(clean: DataFrame, columns: list[str] = VALUE_COLUMNS) -> DataFrame:
    """The current-listings table computed in one pass over all rows (no batches), with the given value columns.

    Each task keeps only its latest version of a listing before rows are sent
    to the per-listing aggregation, so a listing scraped very often, or delivered
    in many copies, does not gather in one task. Rows travel once, or twice
    where ``version_count`` is read.
    """
    return clean.groupBy("listing_id").agg(
        F.max(F.struct("scraped_at", *columns)).alias("latest"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.count_distinct(F.struct("scraped_at")).alias("version_count"),
    ).select(
        "listing_id", F.col("latest.scraped_at").alias("scraped_at"), "first_scraped_at", "version_count",
        *[F.col(f"latest.{c}").alias(c) for c in columns],
    )


MERGE_LISTING_VERSIONS_SQL = f"""
WITH clean AS ({CLEAN_LISTINGS_SQL}),
v AS (
  SELECT listing_id, max(scraped_at) AS scraped_at, min(scraped_at) AS first_scraped_at,
         count(DISTINCT scraped_at) AS version_count,
         max_by({{'price': price, 'area_sqft': area_sqft, 'bedrooms': bedrooms, 'bathrooms': bathrooms,
                 'location': location, 'property_type': property_type, 'furnished': furnished,
                 'purpose': purpose}}, scraped_at) AS latest
  FROM clean GROUP BY listing_id
)
SELECT listing_id, scraped_at, first_scraped_at, version_count, latest.price AS price,
       latest.area_sqft AS area_sqft, latest.bedrooms AS bedrooms, latest.bathrooms AS bathrooms,
       latest.location AS location, latest.property_type AS property_type, latest.furnished AS furnished,
       latest.purpose AS purpose
FROM v
"""


def listing_price_changes(clean: DataFrame) -> DataFrame:
    """Listings scraped more than once: first and latest asking price and the change.

    Exact copies collapse on (listing_id, scraped_at) before the
    per-listing aggregation, and both aggregations combine map-side, so a
    listing re-scraped very often does not gather in one task.
    """
    versions = clean.groupBy("listing_id", "scraped_at").agg(F.first("price").alias("price"))
    per = versions.groupBy("listing_id").agg(
        F.min(F.struct("scraped_at", "price")).alias("first"),
        F.max(F.struct("scraped_at", "price")).alias("latest"),
        F.count(F.lit(1)).alias("version_count"),
    )
    return (
        per.filter(F.col("version_count") > 1)
        .select(
            "listing_id", "version_count",
            F.col("first.scraped_at").alias("first_scraped_at"),
            F.col("latest.scraped_at").alias("latest_scraped_at"),
            F.col("first.price").alias("first_price"),
            F.col("latest.price").alias("latest_price"),
            (F.col("latest.price") - F.col("first.price")).alias("price_change"),
            F.try_divide(F.col("latest.price") - F.col("first.price"), F.col("first.price")).alias("change_share"),
        )
        .orderBy("listing_id")
    )


LISTING_PRICE_CHANGES_SQL = f"""
WITH clean AS ({CLEAN_LISTINGS_SQL}),
v AS (SELECT listing_id, scraped_at, any_value(price) AS price FROM clean GROUP BY listing_id, scraped_at),
per AS (
  SELECT listing_id, count(*) AS version_count,
         min_by({{'t': scraped_at, 'p': price}}, scraped_at) AS f, max_by({{'t': scraped_at, 'p': price}}, scraped_at) AS l
  FROM v GROUP BY listing_id
)
SELECT listing_id, version_count, f.t AS first_scraped_at, l.t AS latest_scraped_at, f.p AS first_price,
       l.p AS latest_price, l.p - f.p AS price_change,
       CASE WHEN f.p <> 0 THEN (l.p - f.p) / f.p END AS change_share
FROM per WHERE version_count > 1 ORDER BY listing_id
"""


def _distinct_versions(clean: DataFrame) -> DataFrame:
    return clean.groupBy("listing_id", "scraped_at").agg(*[F.first(c).alias(c) for c in VALUE_COLUMNS])


def listing_history(clean: DataFrame) -> DataFrame:
    """Every period in which a listing kept the same values, with its start, end and number of versions.

    ``valid_to`` is the start of the listing's next period, NULL for the last
    one. A value that returns after a change starts a new period. Repeated
    deliveries collapse before the shuffle by listing.
    """
    by_time = Window.partitionBy("listing_id").orderBy("scraped_at")
    values, number = F.struct(*VALUE_COLUMNS), F.row_number().over(by_time)
    seen = _distinct_versions(clean).withColumns({
        "number": number,
        "total": F.count(F.lit(1)).over(Window.partitionBy("listing_id")),
        "changed": (number == 1) | ~values.eqNullSafe(F.lag(values).over(by_time)),
    })
    return seen.filter("changed").select(
        "listing_id",
        F.col("scraped_at").alias("valid_from"),
        F.lead("scraped_at").over(by_time).alias("valid_to"),
        (F.coalesce(F.lead("number").over(by_time), F.col("total") + 1) - F.col("number")).cast("bigint").alias("versions"),
        *VALUE_COLUMNS,
    )


def with_listing_as_of(events: DataFrame, clean: DataFrame, at: str) -> DataFrame:
    """Add to each event the values of its listing as last scraped at or before the time ``at``.

    Events and versions are sorted together by listing and time, so the work
    grows with their sum and not with their pairs. Events without an earlier
    version keep NULL values.
    """
    seen = _distinct_versions(clean).select("listing_id", F.col("scraped_at").alias("at"), F.struct(*VALUE_COLUMNS).alias("listing"))
    asked = events.select("listing_id", F.col(at).alias("at"), F.struct("*").alias("event"))
    earlier = Window.partitionBy("listing_id").orderBy("at", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = seen.unionByName(asked, allowMissingColumns=True).withColumn("listing", F.last("listing", ignorenulls=True).over(earlier))
    return both.filter("event IS NOT NULL").select("event.*", "listing.*")
