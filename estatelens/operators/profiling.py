"""Profiling statistics of the modelling dataset.

Every statistic is one or two aggregation passes; only scalars (bounds,
minimum and maximum) travel to the driver, and small fixed-size results
(80 histogram bins, 16 correlation pairs) are built from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.numeric import round_half_even, safe_ratio
from estatelens.operators.filters import MODELLING_SQL
from estatelens.operators.quantiles import exact_quantiles

PROFILE_COLUMNS = ["price", "area_sqft", "bedrooms", "bathrooms", "location", "property_type", "furnished"]
CORRELATION_COLUMNS = ["price", "area_sqft", "bedrooms", "bathrooms"]
HISTOGRAM_BINS = 80


def missing_values(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Percentage of NULLs per column, 2 decimals (halves to even), non-zero shares only."""
    columns = [c for c in (columns or PROFILE_COLUMNS) if c in df.columns]
    counts = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(columns)],
    )
    entries = F.array(*[
        F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
                 round_half_even(safe_ratio(F.col(f"m{i}") * 100.0, F.col("n")), 2).alias("pct_missing"))
        for i, c in enumerate(columns)
    ])
    return (
        counts.select(F.inline(entries))
        .filter(F.col("pct_missing") > 0)
        .orderBy("pos")
        .select("column_name", "pct_missing")
    )


def histogram(df: DataFrame, value: Column | str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram from minimum to maximum, empty bins included.

    Bin i (1-based) covers [lo + (i-1)w, lo + iw); the maximum falls in the
    last bin. A constant column is widened by 0.5 on each side. NULLs are
    skipped.
    """
    spark = df.sparkSession
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(v.cast("double").alias("x")).filter(F.col("x").isNotNull())
    lo, hi = vals.agg(F.min("x"), F.max("x")).first()
    if lo is not None and lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins if lo is not None else None
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if width is None:
        counts = spark.createDataFrame([], "bin INT, count BIGINT")
    else:
        bin_of = F.least(F.lit(bins).cast("bigint"), F.floor((F.col("x") - F.lit(lo)) / F.lit(width)) + 1)
        counts = vals.groupBy(bin_of.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    lo_c = F.lit(lo).cast("double")
    w_c = F.lit(width).cast("double")
    return (
        all_bins.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (lo_c + (F.col("bin") - 1) * w_c).alias("bin_low"),
            (lo_c + F.col("bin") * w_c).alias("bin_high"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        )
        .orderBy("bin")
    )


def skewness_stats(df: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Sample skewness G1 of each measure: rows measure, n, skewness, recommend_log.

    G1 = sqrt(n(n-1))/(n-2) * m3 / m2^1.5; NULL for n < 3 and 0 for a
    constant column. A value above 1 suggests a log transform.
    """
    aggs = []
    for i, (_, expr) in enumerate(measures.items()):
        x = expr.cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.skewness(x).alias(f"g{i}"), F.var_pop(x).alias(f"v{i}")]
    row = df.agg(*aggs)
    entries = []
    for i, name in enumerate(measures):
        n = F.col(f"n{i}")
        x = n.cast("double")  # n * n exceeds BIGINT from about 3 billion rows
        corrected = F.col(f"g{i}") * F.sqrt(x * (x - 1)) / (x - 2)
        skew = F.when(n < 3, F.lit(None).cast("double")).when(F.col(f"v{i}") == 0, F.lit(0.0)).otherwise(corrected)
        entries.append(F.struct(F.lit(name).alias("measure"), n.alias("n"), skew.alias("skewness")))
    return row.select(F.inline(F.array(*entries))).withColumn("recommend_log", F.col("skewness") > 1)


def pearson(x: Column, y: Column) -> Column:
    """Pearson r with pairwise NULL deletion; NULL when undefined, never an error."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def area_price_correlation(df: DataFrame) -> DataFrame:
    """One row: rows with both area and price, and their Pearson r."""
    x, y = F.col("area_sqft").cast("double"), F.col("price").cast("double")
    return df.agg(F.regr_count(y, x).alias("n"), pearson(x, y).alias("r"))


def correlation_matrix(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of the numeric columns present.

    Each pair uses the rows where both values are present; the matrix is
    computed once per unordered pair in a single aggregation, so r(a,b) and
    r(b,a) are the same number.
    """
    cols = [c for c in (columns or CORRELATION_COLUMNS) if c in df.columns]
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            key = f"{i}_{j}"
            aggs.append(F.regr_count(y, x).alias(f"n{key}"))
            if i == j:
                aggs.append(F.when((F.regr_count(y, x) >= 2) & (F.regr_sxx(y, x) > 0), F.lit(1.0)).alias(f"r{key}"))
            else:
                aggs.append(pearson(x, y).alias(f"r{key}"))
            pairs.append((i, j, key))
    row = df.agg(*aggs)
    entries = []
    for i, j, key in pairs:
        for (p, q) in ({(i, j), (j, i)}):
            entries.append(F.struct(
                F.lit(p * len(cols) + q).alias("pos"), F.lit(cols[p]).alias("col_a"), F.lit(cols[q]).alias("col_b"),
                F.col(f"n{key}").cast("bigint").alias("n_pairs"), F.col(f"r{key}").cast("double").alias("r"),
            ))
    return row.select(F.inline(F.array(*entries))).orderBy("pos").drop("pos")


def price_per_sqft(df: DataFrame) -> Column:
    """Price per square foot, true division."""
    return safe_ratio(F.col("price"), F.col("area_sqft"))


def exact_bounds(modelling: DataFrame, lower: float = 0.01, upper: float = 0.99) -> tuple[int, float, float]:
    """n and the exact lower and upper percentiles of price per sqft."""
    n, (p01, p99) = exact_quantiles(modelling, price_per_sqft(modelling), [lower, upper])
    return n, p01, p99


def price_per_sqft_bounds(spark: SparkSession, modelling: DataFrame, lower: float = 0.01, upper: float = 0.99,
                          bounds: tuple[int, float, float] | None = None) -> DataFrame:
    """One row: n and the exact 1st and 99th percentiles of price per sqft."""
    n, p01, p99 = bounds or exact_bounds(modelling, lower, upper)
    return spark.createDataFrame([(n, p01, p99)], "n BIGINT, p01 DOUBLE, p99 DOUBLE")


def outlier_share(spark: SparkSession, modelling: DataFrame, lower: float = 0.01, upper: float = 0.99,
                  bounds: tuple[int, float, float] | None = None) -> DataFrame:
    """Share of rows strictly outside the exact percentile bounds of price per sqft."""
    _, p01, p99 = bounds or exact_bounds(modelling, lower, upper)
    r = price_per_sqft(modelling)
    row = modelling.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(r < F.lit(p01).cast("double")).alias("low_count"),
        F.count_if(r > F.lit(p99).cast("double")).alias("high_count"),
    )
    return row.select(
        "n", "low_count", "high_count",
        safe_ratio((F.col("low_count") + F.col("high_count")) * 100.0, F.col("n")).alias("outlier_pct"),
    )


def seeded_sample(df: DataFrame, size: int = 5000, seed: int = 42) -> DataFrame:
    """Exactly min(size, n) row occurrences drawn without replacement.

    Each row gets a hash of the seed and its whole content; the sample is
    the ``size`` rows with the smallest hashes. A first pass counts rows so
    that only rows whose hash falls below a threshold (a small multiple of
    the sample size) reach the final top-k, which then never gathers more
    than about ``size`` rows in one task. The choice depends only on seed and
    data, never on partitioning; identical rows are interchangeable.
    """
    cols = df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    keyed = df.withColumn("_h", (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53))
    n = keyed.count()
    if n <= size:
        return keyed.drop("_h")
    share = min(1.0, (size + 10.0 * size ** 0.5 + 100.0) / n)
    while True:
        cand = keyed.filter(F.col("_h") < F.lit(share))
        if share >= 1.0 or cand.count() >= size:
            break
        share = min(1.0, share * 2)
    return cand.orderBy("_h", *cols).limit(size).drop("_h")


PRICE_PER_SQFT_BOUNDS_SQL = f"""{MODELLING_SQL}
SELECT count(*) AS n, quantile_cont(price / area_sqft, 0.01) AS p01,
       quantile_cont(price / area_sqft, 0.99) AS p99
FROM modelling
"""

OUTLIER_SHARE_SQL = f"""{MODELLING_SQL},
b AS (SELECT quantile_cont(price / area_sqft, 0.01) AS p01, quantile_cont(price / area_sqft, 0.99) AS p99
      FROM modelling)
SELECT count(*) AS n,
       CAST(count(*) FILTER (WHERE price / area_sqft < p01) AS BIGINT) AS low_count,
       CAST(count(*) FILTER (WHERE price / area_sqft > p99) AS BIGINT) AS high_count,
       CASE WHEN count(*) > 0 THEN 100.0 * (count(*) FILTER (WHERE price / area_sqft < p01)
            + count(*) FILTER (WHERE price / area_sqft > p99)) / count(*) END AS outlier_pct
FROM modelling, b
"""

MISSING_VALUES_SQL = f"""{MODELLING_SQL},
m AS (
  SELECT * FROM (VALUES {", ".join(f"({i}, '{c}')" for i, c in enumerate(PROFILE_COLUMNS))}) t(pos, column_name)
),
shares AS (
  SELECT 0 AS pos, round_even(100.0 * count(*) FILTER (WHERE price IS NULL) / count(*), 2) AS p FROM modelling
  {"".join(f" UNION ALL SELECT {i}, round_even(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 2) FROM modelling"
           for i, c in enumerate(PROFILE_COLUMNS) if i > 0)}
)
SELECT column_name, p AS pct_missing FROM m JOIN shares USING (pos) WHERE p > 0 ORDER BY pos
"""


def _histogram_sql(expr: str) -> str:
    return f"""{MODELLING_SQL},
vals AS (SELECT {expr} AS x FROM modelling WHERE {expr} IS NOT NULL),
mm AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
              CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM vals),
w AS (SELECT lo, (hi - lo) / 80 AS w FROM mm),
b AS (SELECT CAST(least(80, floor((x - lo) / w) + 1) AS INTEGER) AS bin, count(*) AS c FROM vals, w GROUP BY 1),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 81))
SELECT bins.bin, lo + (bins.bin - 1) * w AS bin_low, lo + bins.bin * w AS bin_high,
       CAST(coalesce(c, 0) AS BIGINT) AS count
FROM bins CROSS JOIN w LEFT JOIN b ON bins.bin = b.bin ORDER BY bins.bin
"""


PRICE_HISTOGRAM_SQL = _histogram_sql("price")
LOG_PRICE_HISTOGRAM_SQL = _histogram_sql("ln(1 + price)")

PRICE_SKEWNESS_SQL = f"""{MODELLING_SQL},
s AS (
  SELECT 0 AS pos, 'price' AS measure, count(price) AS n, skewness(price) AS g, var_pop(price) AS v FROM modelling
  UNION ALL
  SELECT 1, 'log_price', count(price), skewness(ln(1 + price)), var_pop(ln(1 + price)) FROM modelling
)
SELECT measure, n, CASE WHEN n < 3 THEN NULL WHEN v = 0 THEN 0.0 ELSE g END AS skewness,
       CASE WHEN n < 3 THEN NULL WHEN v = 0 THEN false ELSE g > 1 END AS recommend_log
FROM s ORDER BY pos
"""

AREA_PRICE_CORRELATION_SQL = f"""{MODELLING_SQL}
SELECT regr_count(price, area_sqft) AS n,
       CASE WHEN regr_sxx(price, area_sqft) > 0 AND regr_syy(price, area_sqft) > 0
            THEN regr_sxy(price, area_sqft) / sqrt(regr_sxx(price, area_sqft) * regr_syy(price, area_sqft)) END AS r
FROM modelling
"""


def _corr_pair_sql(a: str, b: str) -> str:
    if a == b:
        return f"CASE WHEN regr_count({a}, {a}) >= 2 AND regr_sxx({a}, {a}) > 0 THEN 1.0 END"
    return (f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
            f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END")


CORRELATION_MATRIX_SQL = f"""{MODELLING_SQL}
SELECT col_a, col_b, n_pairs, r FROM (
{" UNION ALL ".join(
    f"SELECT {i * 4 + j} AS pos, '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a}) AS n_pairs, "
    f"{_corr_pair_sql(a, b)} AS r FROM modelling"
    for i, a in enumerate(CORRELATION_COLUMNS) for j, b in enumerate(CORRELATION_COLUMNS))}
) ORDER BY pos
"""
