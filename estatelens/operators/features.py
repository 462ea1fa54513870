"""Model features: label, trimming, buckets, luxury flag, split and encoding.

The order matters and follows the modelling method: modelling dataset ->
log price and price per sqft -> percentile trim -> bedroom bucket and luxury
flag -> complete cases -> split -> scaling and one-hot encoding fitted on
the training rows only.

Preprocessing is a ``pyspark.ml`` Pipeline of stock, saveable stages
(``SQLTransformer``, ``StringIndexer``, ``OneHotEncoder``,
``VectorAssembler``) so it refits inside every cross-validation fold and
is saved together with the regressor.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.numeric import bedroom_bucket as bucket_expr
from estatelens.functions.numeric import hash_fraction, hash_fraction_sql, safe_ratio
from estatelens.operators.filters import MODELLING_SQL
from estatelens.operators.quantiles import exact_quantiles
from estatelens.operators.ranks import numbered
from estatelens.schema import CATEGORICAL_FEATURES, NUMERICAL_FEATURES

TEST_SHARE = 0.2
SPLIT_SEED = 42
N_FOLDS = 5


def with_log_price(df: DataFrame) -> DataFrame:
    """Add the model label: natural log of one plus the price."""
    return df.withColumn("log_price", F.log1p(F.col("price").cast("double")))


def with_price_per_sqft(df: DataFrame) -> DataFrame:
    """Add price per square foot (true division; NULL for a zero or NULL area)."""
    return df.withColumn("price_per_sqft", safe_ratio(F.col("price"), F.col("area_sqft")))


def price_per_sqft_bounds(modelling: DataFrame, lower: float = 0.01, upper: float = 0.99) -> tuple[float, float]:
    """Exact (interpolated) lower and upper percentiles of price per sqft."""
    _, (lo, hi) = exact_quantiles(modelling, safe_ratio(F.col("price"), F.col("area_sqft")), [lower, upper])
    return lo, hi


def percentile_trim(modelling: DataFrame, bounds: tuple[float, float] | None = None) -> DataFrame:
    """Keep rows whose price per sqft lies within the percentile bounds, both included.

    Adds ``log_price`` and ``price_per_sqft``. ``bounds`` defaults to the
    exact 1st and 99th percentiles over all the given rows.
    """
    lo, hi = bounds if bounds is not None else price_per_sqft_bounds(modelling)
    out = with_price_per_sqft(with_log_price(modelling))
    if lo is None:
        return out.limit(0)
    return out.filter(F.col("price_per_sqft").between(F.lit(lo), F.lit(hi)))


def with_bedroom_bucket(df: DataFrame) -> DataFrame:
    """Add the Studio .. 5BR+ bucket of the bedroom count."""
    return df.withColumn("bedroom_bucket", bucket_expr(F.col("bedrooms")))


def luxury_threshold(trimmed: DataFrame, q: float = 0.8) -> float | None:
    """Exact 80th percentile of price per sqft over the trimmed rows."""
    _, (thr,) = exact_quantiles(trimmed, "price_per_sqft", [q])
    return thr


def with_luxury_flag(trimmed: DataFrame, threshold: float | None = None) -> DataFrame:
    """Add ``luxury_threshold`` and ``is_luxury`` (price per sqft at or above it).

    The flag is derived from the price being predicted, as the modelling
    method defines it; see the leak-free training variant for a model
    without it.
    """
    thr = threshold if threshold is not None else luxury_threshold(trimmed)
    return (
        trimmed.withColumn("luxury_threshold", F.lit(thr).cast("double"))
        .withColumn("is_luxury", (F.col("price_per_sqft") >= F.col("luxury_threshold")).cast("int"))
    )


COMPLETE_COLUMNS = ["listing_id", "area_sqft", "bedrooms", "bathrooms", "is_luxury", "location",
                    "property_type", "furnished", "bedroom_bucket", "log_price"]


def complete_cases(featured: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight features and the label (and columns to ``keep``), without rows that miss one of the nine."""
    return featured.select(*COMPLETE_COLUMNS, *keep).na.drop(subset=COMPLETE_COLUMNS[1:])


def split_flag(seed: int = SPLIT_SEED, test_share: float = TEST_SHARE, key: Column | None = None) -> Column:
    """True for test rows: a seeded hash of listing_id below the test share.

    Every row of one listing falls on the same side, at any partitioning.
    """
    return hash_fraction(seed, key if key is not None else F.col("listing_id")) < F.lit(test_share)


def fold_of(seed: int = SPLIT_SEED, folds: int = N_FOLDS, key: Column | None = None) -> Column:
    """Cross-validation fold 0..folds-1 from an independent seeded hash of listing_id."""
    frac = hash_fraction(seed, key if key is not None else F.col("listing_id"), salt="fold")
    return F.floor(frac * folds).cast("int")


def train_test_split(df: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``is_test`` (an unstratified, seeded 80/20 split) and the CV ``fold``."""
    return df.withColumn("is_test", split_flag(seed, test_share)).withColumn("fold", fold_of(seed))


# --------------------------------------------------------------------------
# Preprocessing stages


def _double_sql(x: float) -> str:
    return f"CAST('{float(x)!r}' AS DOUBLE)"


class PopulationScaler(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Z-scores with the mean and population deviation of the fitting rows.

    A zero deviation divides by 1. Fitting is one aggregation; the fitted
    stage is a plain ``SQLTransformer`` that adds ``<column>_z`` columns.
    """

    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", TypeConverters.toListString)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None) -> None:
        super().__init__()
        self._setDefault(inputCols=NUMERICAL_FEATURES)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        cols = self.getOrDefault(self.inputCols)
        stats = dataset.agg(*[
            e for c in cols for e in (F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                                      F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}"))
        ]).first()
        exprs = []
        for c in cols:
            mean = stats[f"m_{c}"] or 0.0
            sd = stats[f"s_{c}"] or 0.0
            sd = sd if sd != 0 else 1.0
            exprs.append(f"(CAST({c} AS DOUBLE) - {_double_sql(mean)}) / {_double_sql(sd)} AS {c}_z")
        return SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__")


def preprocessing_stages(
    numeric: list[str] | None = None, categorical: list[str] | None = None,
) -> list:
    """Scaling, category slots, one-hot blocks and the assembled ``features`` vector.

    Categories are the distinct training values sorted ascending; a value
    never seen in training maps to the slot past the end, which the
    one-hot encoder drops, so it contributes nothing.
    """
    numeric = numeric if numeric is not None else NUMERICAL_FEATURES
    categorical = categorical if categorical is not None else CATEGORICAL_FEATURES
    stages: list = []
    if numeric:
        stages.append(PopulationScaler(inputCols=numeric))
    if categorical:
        stages.append(StringIndexer(
            inputCols=categorical, outputCols=[f"{c}_idx" for c in categorical],
            stringOrderType="alphabetAsc", handleInvalid="keep",
        ))
        stages.append(OneHotEncoder(
            inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_ohe" for c in categorical],
        ))
    stages.append(VectorAssembler(
        inputCols=[f"{c}_z" for c in numeric] + [f"{c}_ohe" for c in categorical],
        outputCol="features", handleInvalid="keep",
    ))
    return stages


def preprocessing_pipeline(numeric: list[str] | None = None, categorical: list[str] | None = None) -> Pipeline:
    return Pipeline(stages=preprocessing_stages(numeric, categorical))


@dataclass(frozen=True)
class FeatureLayout:
    """Positions and names of the encoded features of a fitted preprocessing."""

    numeric: list[str]
    categorical: list[str]
    categories: list[list[str]]

    @property
    def names(self) -> list[str]:
        return list(self.numeric) + [f"{col}_{cat}" for col, cats in zip(self.categorical, self.categories)
                                     for cat in cats]


def feature_layout(model: PipelineModel) -> FeatureLayout:
    """Read the feature layout back from a fitted preprocessing (or full) pipeline."""
    numeric: list[str] = []
    categorical: list[str] = []
    categories: list[list[str]] = []
    for stage in model.stages:
        if isinstance(stage, VectorAssembler):
            numeric = [c[: -len("_z")] for c in stage.getInputCols() if c.endswith("_z")]
        elif stage.__class__.__name__ == "StringIndexerModel":
            categorical = list(stage.getInputCols())
            categories = [list(x) for x in stage.labelsArray]
    return FeatureLayout(numeric, categorical, categories)


@dataclass(frozen=True)
class CategorySlots:
    """Numbered training categories: a table of any length, and how many each feature has.

    ``table`` has ``feature``, ``category`` and ``slot``, the category's place
    among its feature's values by code point.
    """

    table: DataFrame
    counts: dict[str, int]

    def join_to(self, rows: DataFrame) -> DataFrame:
        """Add ``<feature>_slot`` to rows, NULL for a value never seen in training.

        Each feature is one equality join: short lists are broadcast and a
        busy district is split, both decided while the query runs.
        """
        for feature in self.counts:
            own = self.table.filter(F.col("feature") == feature)
            own = own.select(F.col("category").alias(f"_{feature}"), F.col("slot").alias(f"{feature}_slot"))
            rows = rows.join(own, F.col(feature) == F.col(f"_{feature}"), "left").drop(f"_{feature}")
        return rows


def category_slots(train: DataFrame, categorical: list[str] | None = None) -> CategorySlots:
    """Number the distinct training values of each categorical feature."""
    categorical = categorical if categorical is not None else CATEGORICAL_FEATURES
    values = F.inline(F.array(*[F.struct(F.lit(i).alias("block"), F.col(c).cast("string").alias("category"))
                                for i, c in enumerate(categorical)]))
    found = numbered(train.select(values).filter(F.col("category").isNotNull()).distinct(), "block", "category")
    blocks = {r["block"]: r for r in found.groupBy("block").agg(F.count(F.lit(1)).alias("n"),
                                                               F.min("number").alias("first")).collect()}
    names = F.array(*[F.lit(c) for c in categorical])
    firsts = F.array(*[F.lit(blocks[i]["first"] if i in blocks else 0) for i in range(len(categorical))])
    table = found.select(names[F.col("block")].alias("feature"), "category",
                         (F.col("number") - firsts[F.col("block")]).cast("int").alias("slot"))
    return CategorySlots(table, {c: blocks[i]["n"] if i in blocks else 0 for i, c in enumerate(categorical)})


def slots_by_feature(rows: DataFrame, slots: CategorySlots, keep: list[str]) -> DataFrame:
    """One row per input row and categorical feature: category, slot and list length."""
    entries = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("category"),
                        F.col(f"{c}_slot").alias("slot"), F.lit(n).cast("int").alias("n_categories"))
               for c, n in slots.counts.items()]
    return slots.join_to(rows).select(*keep, F.inline(F.array(*entries)))


def _block_starts(slots: CategorySlots, numeric: list[str]) -> dict[str, int]:
    """Position of each categorical feature's first indicator; the numeric features come before all."""
    ends = accumulate(slots.counts.values(), initial=len(numeric))
    return dict(zip(slots.counts, ends))


def feature_names(slots: CategorySlots, numeric: list[str]) -> DataFrame:
    """``position`` and ``feature``, the name, of every encoded feature."""
    starts = F.create_map(*[F.lit(x) for item in _block_starts(slots, numeric).items() for x in item])
    first = slots.table.sparkSession.createDataFrame(list(enumerate(numeric)), "position INT, feature STRING")
    return first.unionByName(slots.table.select(
        (F.col("slot") + starts[F.col("feature")]).cast("int").alias("position"),
        F.concat_ws("_", "feature", "category").alias("feature")))


def feature_arrays(scaled: DataFrame, slots: CategorySlots, numeric: list[str]) -> DataFrame:
    """Add ``size``, ``indices`` and ``values`` of each row's sparse model input.

    Indices are the numeric positions, then each known category's position;
    values are the z-scores, then 1.0 per known category.
    """
    positions = [(F.col(f"{c}_slot") + start).cast("int") for c, start in _block_starts(slots, numeric).items()]
    known = F.array_compact(F.array(*positions))
    return slots.join_to(scaled).withColumns({
        "size": F.lit(len(numeric) + sum(slots.counts.values())).cast("int"),
        "indices": F.concat(F.array(*[F.lit(i) for i in range(len(numeric))]).cast("array<int>"), known),
        "values": F.concat(F.array(*[F.col(f"{c}_z") for c in numeric]).cast("array<double>"),
                           F.transform(known, lambda _: F.lit(1.0))),
    })


# DuckDB statements of the feature steps, over the delivered raw_listings.
LOG_PRICE_SQL = f"{MODELLING_SQL}\nSELECT listing_id, price, ln(1 + price) AS log_price FROM modelling"

PRICE_PER_SQFT_SQL = f"{MODELLING_SQL}\nSELECT listing_id, price, area_sqft, price / area_sqft AS price_per_sqft FROM modelling"

_TRIMMED_SQL = f"""{MODELLING_SQL},
bounds AS (SELECT quantile_cont(price / area_sqft, 0.01) AS lo, quantile_cont(price / area_sqft, 0.99) AS hi
           FROM modelling),
trimmed AS (
  SELECT m.*, ln(1 + price) AS log_price, price / area_sqft AS price_per_sqft
  FROM modelling m, bounds WHERE price / area_sqft BETWEEN lo AND hi
),
featured AS (
  SELECT *, CASE WHEN bedrooms IS NULL OR bedrooms <= -1 OR bedrooms > 100 THEN NULL
                 WHEN bedrooms <= 0 THEN 'Studio' WHEN bedrooms <= 1 THEN '1BR' WHEN bedrooms <= 2 THEN '2BR'
                 WHEN bedrooms <= 3 THEN '3BR' WHEN bedrooms <= 4 THEN '4BR' ELSE '5BR+' END AS bedroom_bucket,
         (SELECT quantile_cont(price_per_sqft, 0.8) FROM trimmed) AS luxury_threshold
  FROM trimmed
),
flagged AS (SELECT *, CAST(price_per_sqft >= luxury_threshold AS INTEGER) AS is_luxury FROM featured),
complete AS (
  SELECT listing_id, area_sqft, bedrooms, bathrooms, is_luxury, location, property_type, furnished,
         bedroom_bucket, log_price
  FROM flagged
  WHERE area_sqft IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL AND is_luxury IS NOT NULL
    AND location IS NOT NULL AND property_type IS NOT NULL AND furnished IS NOT NULL
    AND bedroom_bucket IS NOT NULL AND log_price IS NOT NULL
),
split AS (SELECT *, {hash_fraction_sql(SPLIT_SEED, 'listing_id')} < {TEST_SHARE} AS is_test FROM complete)"""

PERCENTILE_TRIM_SQL = f"{_TRIMMED_SQL}\nSELECT * FROM trimmed"
BEDROOM_BUCKET_SQL = f"{_TRIMMED_SQL}\nSELECT listing_id, bedrooms, bedroom_bucket FROM featured"
LUXURY_FLAG_SQL = f"{_TRIMMED_SQL}\nSELECT listing_id, price_per_sqft, luxury_threshold, is_luxury FROM flagged"
COMPLETE_CASES_SQL = f"{_TRIMMED_SQL}\nSELECT * FROM complete"
TRAIN_TEST_SPLIT_SQL = f"{_TRIMMED_SQL}\nSELECT listing_id, is_test FROM split"

STANDARD_SCALE_SQL = f"""{_TRIMMED_SQL},
stats AS (
  SELECT avg(area_sqft) AS ma, coalesce(nullif(stddev_pop(area_sqft), 0), 1) AS sa,
         avg(bedrooms) AS mb, coalesce(nullif(stddev_pop(bedrooms), 0), 1) AS sb,
         avg(bathrooms) AS mh, coalesce(nullif(stddev_pop(bathrooms), 0), 1) AS sh,
         avg(is_luxury) AS ml, coalesce(nullif(stddev_pop(is_luxury), 0), 1) AS sl
  FROM split WHERE NOT is_test
)
SELECT listing_id, is_test, (area_sqft - ma) / sa AS area_sqft_z, (bedrooms - mb) / sb AS bedrooms_z,
       (bathrooms - mh) / sh AS bathrooms_z, (is_luxury - ml) / sl AS is_luxury_z
FROM split, stats
"""


def _slots_sql(feature: str) -> str:
    return f"""
  SELECT s.listing_id, s.is_test, '{feature}' AS feature, s.{feature} AS category,
         CAST(c.slot AS INTEGER) AS slot, CAST((SELECT count(*) FROM cats_{feature}) AS INTEGER) AS n_categories
  FROM split s LEFT JOIN cats_{feature} c ON s.{feature} = c.value"""


ONE_HOT_ENCODE_SQL = f"""{_TRIMMED_SQL},
{", ".join(f"cats_{f} AS (SELECT value, row_number() OVER (ORDER BY value) - 1 AS slot FROM "
           f"(SELECT DISTINCT {f} AS value FROM split WHERE NOT is_test))" for f in CATEGORICAL_FEATURES)}
{" UNION ALL ".join(_slots_sql(f) for f in CATEGORICAL_FEATURES)}
"""
