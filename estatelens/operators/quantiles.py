"""Exact quantiles that scale to very large tables.

Spark's exact ``percentile`` aggregate gathers every value of a group into
one task. :func:`exact_quantiles` brackets each target rank with a quantile
sketch, then counts the rows in equal cells of the bracket and goes on with
the cell that holds the rank, until it has a single value. All ranks are
followed in the same scans. The same steps run at every size and for any number
of equal values; a bounded number of cell counts reaches the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative rank accuracy of the sketches used to bracket exact quantiles.
SKETCH_ACCURACY = 10_000
# Cells that a bracket is cut into at each step.
CELLS = 4096


def exact_quantiles(df: DataFrame, value: Column | str, qs: list[float]) -> tuple[int, list[float | None]]:
    """Exact linearly interpolated quantiles of a column, NULLs skipped.

    For sorted values v[0..n-1] and q, h = (n-1)q and the result is
    v[floor h] + (h - floor h)(v[floor h + 1] - v[floor h]).
    Returns the count of non-NULL values and one result per q (None when
    the column is empty).
    """
    v = F.col(value) if isinstance(value, str) else value
    vals = df.select(v.cast("double").alias("v")).filter(F.col("v").isNotNull())
    margin = 4.0 / SKETCH_ACCURACY
    near = [min(1.0, max(0.0, q + side)) for q in qs for side in (-margin, margin)]
    n, sketch = vals.agg(F.count(F.lit(1)), F.percentile_approx("v", near, SKETCH_ACCURACY)).first()
    if n == 0:
        return 0, [None for _ in qs]

    places = [(n - 1) * q for q in qs]
    brackets = {rank: (sketch[2 * i], sketch[2 * i + 1]) for i, h in enumerate(places) for rank in (math.floor(h), math.ceil(h))}
    at = _values_at(vals, brackets)
    return n, [at[math.floor(h)] + (h - math.floor(h)) * (at[math.ceil(h)] - at[math.floor(h)]) for h in places]


def _values_at(vals: DataFrame, brackets: dict[int, tuple[float, float]]) -> dict[int, float]:
    """The value at each 0-based rank, expected within the rank's bracket.

    Values on either side of a bracket are cells too, so a rank that the sketch
    misplaced is looked for there.
    """
    found: dict[int, float] = {}
    while brackets:
        distinct = sorted(set(brackets.values()))
        cells = [F.struct(F.lit(i).alias("bracket"), _cell(F.col("v"), lo, hi).alias("cell")) for i, (lo, hi) in enumerate(distinct)]
        counts = (
            vals.select("v", F.inline(F.array(*cells))).groupBy("bracket", "cell")
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).toPandas().sort_values("cell")
        )
        narrower = {}
        for rank, bracket in brackets.items():
            own = counts[counts["bracket"] == distinct.index(bracket)]
            cell = own.iloc[int(np.searchsorted(own["n"].cumsum(), rank, side="right"))]
            if cell["lo"] == cell["hi"]:
                found[rank] = float(cell["lo"])
            else:
                narrower[rank] = (float(cell["lo"]), float(cell["hi"]))
        brackets = narrower
    return found


def _cell(v: Column, lo: float, hi: float) -> Column:
    """Number of the cell of [lo, hi] that holds a value; -1 below it and ``CELLS`` above it."""
    width = (hi / CELLS - lo / CELLS) or math.ulp(0.0)
    inside = F.least(F.floor((v - lo) / width), F.lit(CELLS - 1))
    return F.when(v < lo, -1).when(v > hi, CELLS).otherwise(inside)
