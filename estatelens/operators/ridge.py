"""Ridge regression over features with very many categories.

Indicators of one feature never overlap, so their block of the normal
equations is diagonal. The feature with most categories (the address) is
eliminated: its categories' totals are combined by Spark, the small system that
remains is solved on the driver, and the categories' coefficients follow from it
as a table. No list of addresses leaves the executors.

The training rows are read once for all folds and penalties. What is kept of
them are sums per fold and combination of categories, from which models and
their errors on held-out folds are computed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.ranks import numbered
from estatelens.schema import CATEGORICAL_FEATURES, LABEL, NUMERICAL_FEATURES
from estatelens.workspace import stored

# A spread below this part of the values' size is rounding, and the column a constant.
ROUNDING = 1e-12


@dataclass(frozen=True)
class NumericTerm:
    """A standardised number: ``coefficient * (value - mean) / deviation``."""

    feature: str
    mean: float
    deviation: float
    coefficient: float


@dataclass
class RidgeModel:
    """A fitted equation of the log price.

    ``narrow`` holds the coefficients of features with few values, ``effects``
    (``category``, ``coefficient``) those of the feature ``wide``.
    """

    categorical: list[str]
    intercept: float
    numeric: list[NumericTerm]
    narrow: dict[str, dict[str, float]]
    wide: str
    effects: DataFrame

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``: NULL where a number is missing; a category that is missing or new adds nothing."""
        total = F.lit(self.intercept)
        for t in self.numeric:
            total = total + (F.col(t.feature).cast("double") - t.mean) / t.deviation * t.coefficient
        for feature, effects in self.narrow.items():
            if effects:
                known = F.create_map(*[F.lit(v) for item in effects.items() for v in item])
                total = total + F.coalesce(F.try_element_at(known, F.col(feature)), F.lit(0.0))
        effects = self.effects.select(F.col("category").alias("_category"), F.col("coefficient").alias("_effect"))
        return rows.join(effects, F.col(self.wide) == F.col("_category"), "left").select(
            *[F.col(f"`{c}`") for c in rows.columns], (total + F.coalesce("_effect", F.lit(0.0))).alias("prediction"))

    def terms(self) -> DataFrame:
        """``position``, ``term`` and ``coefficient``: the intercept at -1, numbers, then each feature's categories by code point."""
        spark = self.effects.sparkSession
        first = [(-1, "intercept", self.intercept), *[(i, t.feature, t.coefficient) for i, t in enumerate(self.numeric)]]
        few = [(self.categorical.index(f), c, w) for f, effects in self.narrow.items() for c, w in effects.items()]
        found = self.effects.select(F.lit(self.categorical.index(self.wide)).alias("block"), "category", "coefficient").unionByName(
            spark.createDataFrame(few, "block INT, category STRING, coefficient DOUBLE"))
        names = F.array(*[F.lit(c) for c in self.categorical])
        return spark.createDataFrame(first, "position INT, term STRING, coefficient DOUBLE").unionByName(
            numbered(found, "block", "category").select(
                (F.col("number") + len(self.numeric)).cast("int").alias("position"),
                F.concat_ws("_", names[F.col("block")], "category").alias("term"), "coefficient"))


@dataclass
class RidgeTotals:
    """Sums of the training rows, enough to fit any penalty with any fold left out.

    The columns of all sums are one (the row count), the numbers, an indicator
    for each category of the narrow features, and the label. ``products`` holds
    the sums of their products in each fold; ``by_category`` the sums of the
    columns in each fold for every category of the wide feature. Numbers and
    label are centred by ``means`` and scaled by ``scales``, so that nothing is
    lost to rounding.
    """

    numeric: list[str]
    categorical: list[str]
    wide: str
    indicators: list[tuple[str, str]]
    means: np.ndarray
    scales: np.ndarray
    products: np.ndarray
    by_category: DataFrame

    @property
    def fold_sizes(self) -> list[int]:
        return [int(round(p[0, 0])) for p in self.products]

    def model(self, alpha: float) -> RidgeModel:
        """The model of all training rows: least SSE + alpha * (sum of squared coefficients), intercept free."""
        (w, mean, deviation), = self._solve([(None, alpha)])
        p, folds, width = len(self.numeric), *self.products.shape[:2]
        scaled = (w[1:p + 1] * deviation).tolist()
        numeric = [NumericTerm(*t) for t in zip(self.numeric, (self.means[:p] + self.scales[:p] * mean).tolist(),
                                                (self.scales[:p] * deviation).tolist(), scaled)]
        narrow: dict[str, dict[str, float]] = {f: {} for f in self.categorical if f != self.wide}
        for (feature, category), weight in zip(self.indicators, w[p + 1:].tolist()):
            narrow[feature][category] = weight

        def coefficients(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                effects = _effects(category_sums(batch, folds, width).sum(axis=1), w, alpha)
                yield pa.RecordBatch.from_arrays([batch.column("category"), pa.array(effects)], ["category", "coefficient"])

        effects = stored(self.by_category.mapInArrow(coefficients, "category string, coefficient double"))
        intercept = float(self.means[-1] + w[0] + w[1:p + 1] @ mean)
        return RidgeModel(self.categorical, intercept, numeric, narrow, self.wide, effects)

    def errors(self, alphas: list[float]) -> np.ndarray:
        """Mean squared error of each fold (row) and penalty (column), fitted on the other folds."""
        folds, width = self.products.shape[:2]
        cases = [(k, a) for k in range(folds) for a in alphas]
        weights = [w for w, _, _ in self._solve(cases)]

        def from_categories(sums: np.ndarray) -> np.ndarray:
            found = np.zeros((len(cases), 1))
            everything = sums.sum(axis=1)
            for i, ((k, alpha), w) in enumerate(zip(cases, weights)):
                own = sums[:, k]
                effect = _effects(everything - own, w, alpha)
                found[i] = np.sum(effect * (2 * (own[:, :-1] @ w - own[:, -1]) + own[:, 0] * effect))
            return found

        added = self._total(from_categories, len(cases), 1)[:, 0]
        out = np.full(len(cases), np.nan)
        for i, ((k, _), w) in enumerate(zip(cases, weights)):
            if self.products[k][0, 0]:
                full = np.append(w, -1.0)
                out[i] = (full @ self.products[k] @ full + added[i]) / self.products[k][0, 0]
        return out.reshape(folds, len(alphas))

    def remaining_equations(self) -> np.ndarray:
        """The normal equations without a penalty, after elimination: products of all columns, the label last."""
        return self.products.sum(axis=0) - self._eliminated([(None, 0.0)])[0]

    def _eliminated(self, cases: list[tuple[int | None, float]]) -> np.ndarray:
        """What elimination of the wide feature takes from the products, for each fold to leave out and penalty."""
        width = self.products.shape[1]

        def eliminated(sums: np.ndarray) -> np.ndarray:
            everything = sums.sum(axis=1)
            found = np.empty((len(cases), width * width))
            for i, (k, alpha) in enumerate(cases):
                fitted = everything if k is None else everything - sums[:, k]
                found[i] = ((fitted / (fitted[:, :1] + alpha)).T @ fitted).ravel()
            return found

        return self._total(eliminated, len(cases), width * width).reshape(-1, width, width)

    def _solve(self, cases: list[tuple[int | None, float]]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each fold to leave out (None: none) and penalty: the weights of the columns, and the numbers' mean and deviation."""
        width, p = self.products.shape[1], len(self.numeric)
        solved = []
        for (k, alpha), taken in zip(cases, self._eliminated(cases)):
            products = self.products.sum(axis=0) - (0 if k is None else self.products[k])
            n = products[0, 0]
            if n < 0.5:
                raise ValueError("no complete rows to fit a model on")
            mean, square = products[0, 1:p + 1] / n, np.diag(products)[1:p + 1] / n
            spread = square - mean ** 2
            deviation = np.sqrt(np.where(spread > ROUNDING * square, spread, 1.0))
            # The penalty applies to standardised numbers, which are this change of the columns.
            change = np.eye(width - 1)
            change[range(1, p + 1), range(1, p + 1)] = 1 / deviation
            change[0, 1:p + 1] = -mean / deviation
            rest = products - taken
            penalty = np.diag([0.0] + [alpha] * (width - 2))
            w = np.linalg.solve(change.T @ rest[:-1, :-1] @ change + penalty, change.T @ rest[:-1, -1])
            solved.append((change @ w, mean, deviation))
        return solved

    def _total(self, of_categories, rows: int, columns: int) -> np.ndarray:
        """Sum a matrix over all categories of the wide feature; each task adds up its own first."""
        folds, width = self.products.shape[:2]

        def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((rows, columns))
            for batch in batches:
                total += of_categories(category_sums(batch, folds, width))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["at", "value"])

        parts = self.by_category.mapInArrow(partial, "at long, value double")
        found = parts.groupBy("at").agg(F.sum("value").alias("value")).toArrow()
        total = np.zeros(rows * columns)
        total[found.column("at").to_numpy()] = found.column("value").to_numpy()
        return total.reshape(rows, columns)


def category_sums(batch: pa.RecordBatch, folds: int, width: int) -> np.ndarray:
    """The sums of a batch of categories as an array of category, fold and column."""
    lists = batch.column("sums")
    parts = lists.flatten()
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
    out = np.zeros((len(lists), folds, width))
    out[owner, parts.field("fold").to_numpy()] = parts.field("columns").flatten().to_numpy().reshape(-1, width)
    return out


def _effects(sums: np.ndarray, w: np.ndarray, alpha: float) -> np.ndarray:
    """Coefficients of the wide feature's categories, given the weights of all other columns."""
    return (sums[:, -1] - sums[:, :-1] @ w) / (sums[:, 0] + alpha)


def ridge_totals(train: DataFrame, folds: int = 1, numeric: list[str] | None = None,
                 categorical: list[str] | None = None) -> RidgeTotals:
    """Sum up training rows for ridge models; with more than one fold, rows carry theirs in ``fold``.

    Rows with a missing number or label are left out. Penalties must be positive.
    """
    numeric = numeric if numeric is not None else NUMERICAL_FEATURES
    categorical = categorical if categorical is not None else CATEGORICAL_FEATURES
    rows = train.select((F.col("fold") if folds > 1 else F.lit(0)).cast("int").alias("fold"), *categorical,
                        *[F.col(c).cast("double").alias(c) for c in [*numeric, LABEL]]).na.drop(subset=[*numeric, LABEL])
    values = [*numeric, LABEL]
    stats = rows.agg(*[F.avg(c) for c in values], *[F.stddev_pop(c) for c in numeric],
                     *[F.approx_count_distinct(c) for c in categorical]).first()
    means = np.array([m or 0.0 for m in stats[:len(values)]])
    scales = np.array([s or 1.0 for s in stats[len(values):len(values) + len(numeric)]] + [1.0])
    wide = categorical[int(np.argmax(stats[-len(categorical):]))]
    narrow = [c for c in categorical if c != wide]

    columns = [F.lit(1.0), *[(F.col(c) - m) / s for c, m, s in zip(values, means.tolist(), scales.tolist())]]
    upper = list(zip(*np.triu_indices(len(columns))))
    cells = stored(rows.groupBy("fold", *categorical).agg(
        F.array(*[F.sum(columns[i] * columns[j]) for i, j in upper]).alias("products")))

    few = cells.groupBy("fold", *narrow).agg(
        F.array(*[F.sum(F.col("products")[i]) for i in range(len(upper))]).alias("products")).collect()
    indicators = [(c, v) for c in narrow for v in sorted({r[c] for r in few if r[c] is not None})]
    place = {item: i + 1 + len(numeric) for i, item in enumerate(indicators)}
    width = len(columns) + len(indicators)
    own = [*range(len(numeric) + 1), width - 1]
    products = np.zeros((folds, width, width))
    for r in few:
        block = np.zeros((len(columns), len(columns)))
        block[np.triu_indices(len(columns))] = r["products"]
        block += np.triu(block, 1).T
        known = [place[c, r[c]] for c in narrow if r[c] is not None]
        total = products[r["fold"]]
        total[np.ix_(own, own)] += block
        total[np.ix_(known, own)] += block[0]
        total[np.ix_(own, known)] += block[:, :1]
        total[np.ix_(known, known)] += block[0, 0]

    sums = [F.sum(F.col("products")[i]) for i in range(len(columns))]
    counts = [F.sum(F.when(F.col(c) == v, F.col("products")[0]).otherwise(0.0)) for c, v in indicators]
    in_folds = cells.filter(F.col(wide).isNotNull()).groupBy(F.col(wide).alias("category"), "fold").agg(
        F.array(*sums[:-1], *counts, sums[-1]).alias("columns"))
    by_category = stored(in_folds.groupBy("category").agg(F.collect_list(F.struct("fold", "columns")).alias("sums")))
    return RidgeTotals(numeric, categorical, wide, indicators, means, scales, products, by_category)
