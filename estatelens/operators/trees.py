"""Regression trees, forests and boosting on category codes.

Trees split a number at a threshold and a category into one value against all
others, just as on one-hot columns, but the columns are never made: a row is its
four numbers and four category codes. What a tree needs to know of equal rows is
how many there are and the sum of their labels, so they travel as one.

A node with more rows than fit one task is split by Spark aggregates over all of
its rows. Once a node fits, its rows go to one task, which grows the rest of the
tree there, all nodes of a level at a time. Several models (the folds of a
cross-validation and the final fit, or points of a grid) grow in the same jobs.

Labels and leaf values are rounded to multiples of 2^-32. Their sums are then
exact in any order, so the same rows give the same trees at any partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators.features import CategorySlots, category_slots
from estatelens.schema import CATEGORICAL_FEATURES, LABEL, NUMERICAL_FEATURES
from estatelens.workspace import stored

#: Distinct feature rows of a node that one task takes.
TASK_ROWS = 200_000
UNIT = 2.0 ** -32
NODE = ["model", "tree", "node"]
#: A node's number holds its level above so many bits and its place in the level below.
LEVEL_BITS = 40
TREE_SCHEMA = ("model int, tree int, node long, feature array<int>, threshold array<double>, child array<int>, "
               "value array<double>, gain array<double>")
#: Chances of drawing a row at most 0, 1, 2, ... times when as many rows are drawn as there are.
DRAWN_AT_MOST = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)]).tolist()


@dataclass(frozen=True)
class TreeSetting:
    """One model to grow: the fold it must not learn from, its smallest leaf and its greatest depth."""

    held_out: int | None = None
    min_leaf: int = 1
    max_depth: int | None = None


def exact(values):
    """Round numbers so that their sums are exact."""
    return np.round(np.asarray(values) / UNIT) * UNIT


# -- one node's subtree, in one task ------------------------------------------------------

def value_cells(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number the values of all features, feature after feature: each row's cell per feature, and each cell's value."""
    values, cells = zip(*[np.unique(column, return_inverse=True) for column in x.T])
    starts = np.cumsum([0, *map(len, values[:-1])])
    return np.stack(cells) + starts[:, None], np.concatenate(values)


def grow_tree(x: np.ndarray, n_numeric: int, weight: np.ndarray, total: np.ndarray, min_leaf: int = 1,
              max_depth: int | None = None, cells: tuple[np.ndarray, np.ndarray] | None = None) -> dict[str, np.ndarray]:
    """Grow a tree by least squares until its leaves are pure or their rows alike.

    ``x`` holds numbers and then category codes, ``weight`` how many rows each
    line stands for (none: it is left out) and ``total`` the sum of their labels.
    Of equally good splits the first feature wins, then the lowest value. A row
    goes to the second child if it exceeds the threshold or, in a category,
    equals it. ``cells``, if given, is ``value_cells`` of ``x``.

    All nodes of a level and all features are searched at once. Rows that are
    equal in feature, node and value form a cell, with their count and sum of
    labels. Of two children the one with fewer rows gets new cells, and the other
    keeps its parent's less those rows. So a row is counted anew only when its
    node has at least halved, however deep the tree.
    """
    cell, value = value_cells(x) if cells is None else cells
    n_features, rows = len(cell), np.flatnonzero(weight)
    table = _CellTable(cell.copy(), value, weight, total)
    listed = np.flatnonzero(table.weight[:len(value)])
    group = np.searchsorted(cell.max(1), listed)
    mean, node, n_nodes, first, levels = total / np.maximum(weight, 1), np.zeros(len(rows), np.int64), 1, 0, []
    while True:
        size, label = np.bincount(node, weight[rows], n_nodes), np.bincount(node, total[rows], n_nodes)
        feature, threshold, gain = np.full(n_nodes, -1, np.int32), np.zeros(n_nodes), np.zeros(n_nodes)
        split = np.zeros(n_nodes, bool)
        if max_depth is None or len(levels) < max_depth:
            here, one = mean[rows], np.empty(n_nodes)
            one[node] = here
            split[node[here != one[node]]] = True
        if split.any():
            w, s, value, of = table.weight[listed], table.total[listed], table.value[listed], group % n_nodes
            last = np.flatnonzero(np.append(np.diff(group) != 0, True))
            start = np.append(0, last[:-1] + 1)
            # A split of a number takes all cells of the node up to its own.
            numeric = int(last[n_numeric * n_nodes - 1]) + 1 if n_numeric else 0
            for sums in (w, s):
                upto = np.cumsum(sums[:numeric])
                sums[:numeric] = upto - np.append(0, upto)[start[group[:numeric]]]
            rest, other = size[of] - w, label[of] - s
            allowed = (w >= min_leaf) & (rest >= min_leaf)
            score = np.full(len(w), -np.inf)
            score[allowed] = (s * s)[allowed] / w[allowed] + (other * other)[allowed] / rest[allowed]
            top = np.maximum.reduceat(score, start)
            best = top.reshape(n_features, n_nodes)
            split &= best.max(0) > -np.inf
            chosen = np.flatnonzero(split)
            feature[chosen] = best.argmax(0)[chosen]
            gain[chosen] = np.maximum(best.max(0) - label * label / size, 0)[chosen]
            hits = np.flatnonzero(score == top[group])
            hits = hits[np.flatnonzero(np.diff(group[hits], prepend=-1))]
            end = hits[feature[chosen] * n_nodes + chosen]
            here, above = value[end], value[np.minimum(end + 1, len(value) - 1)]
            middle = here + (above - here) / 2
            threshold[chosen] = np.where((feature[chosen] < n_numeric) & (middle < above), middle, here)
        pair = 2 * (np.cumsum(split) - 1)
        levels.append((feature, threshold, np.where(split, first + n_nodes + pair, 0).astype(np.int32), exact(label / size), gain))
        if not split.any():
            return dict(zip(("feature", "threshold", "child", "value", "gain"), map(np.concatenate, zip(*levels))))
        kept = np.flatnonzero(split[node])
        rows, node = rows[kept], node[kept]
        second = _second(x, rows, n_numeric, feature[node], threshold[node])
        first, n_children = first + n_nodes, 2 * len(chosen)
        if len(levels) != max_depth:
            sizes = np.bincount(pair[node] + second, minlength=n_children)
            fewer = np.zeros(n_nodes, np.int64)
            fewer[chosen] = sizes[1::2] < sizes[::2]
            # A node's cells are listed twice, for its first and its second child.
            width = (last + 1 - start)[group]
            place = np.arange(len(listed)) + start[group]
            listed, taken, new = table.split(listed, rows, rows[second == fewer[node]])
            slots, groups = np.full(2 * len(listed), -1), np.empty(2 * len(listed), np.int64)
            child = group // n_nodes * n_children + pair[of]
            stay, move = np.flatnonzero(split[of] & (table.weight[listed] > 0)), np.flatnonzero(taken)
            for some, ids, side in ((stay, listed[stay], 1 - fewer[of[stay]]), (move, new, fewer[of[move]])):
                at = place[some] + side * width[some]
                slots[at], groups[at] = ids, child[some] + side
            used = np.flatnonzero(slots >= 0)
            listed, group = slots[used], groups[used]
        node, n_nodes = pair[node] + second, n_children


class _CellTable:
    """Count, label sum and value of each cell, and the cell of each feature and row."""

    def __init__(self, cell: np.ndarray, value: np.ndarray, weight: np.ndarray, total: np.ndarray):
        self.cell, self.rows, self.used = cell, (weight, total), len(value)
        room = 2 * cell.size + len(value)
        self.weight, self.total, self.value = np.zeros(room), np.zeros(room), np.zeros(room)
        self.number, self.value[:len(value)] = np.full(room, -1), value
        for sums, amount in zip((self.weight, self.total), self.rows):
            sums[:len(value)] = np.bincount(cell.ravel(), np.tile(amount, len(cell)), len(value))

    def split(self, listed: np.ndarray, rows: np.ndarray, moving: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Give ``moving`` rows new cells; returns the listed cells, which of them lost rows, and the new cell of each of those."""
        if self.used + len(listed) > len(self.value):
            self.number[listed] = np.arange(len(listed))
            self.cell[:, rows] = self.number[self.cell[:, rows]]
            for column in (self.weight, self.total, self.value):
                column[:len(listed)] = column[listed]
            self.number[:], self.used, listed = -1, len(listed), np.arange(len(listed))
        old = self.cell[:, moving]
        self.number[old] = 0
        taken = self.number[listed] == 0
        source = listed[taken]
        self.number[source] = np.arange(len(source))
        place, new = self.number[old], self.used + np.arange(len(source))
        self.number[source] = -1
        for sums, amount in zip((self.weight, self.total), self.rows):
            sums[new] = np.bincount(place.ravel(), np.tile(amount[moving], len(old)), len(source))
            sums[source] -= sums[new]
        self.value[new] = self.value[source]
        self.cell[:, moving] = place + self.used
        self.used += len(source)
        return listed, taken, new


def _second(x: np.ndarray, rows: np.ndarray, n_numeric: int, feature: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    """Which of the rows go to the second child."""
    value = x[rows, feature]
    return np.where(feature < n_numeric, value > threshold, value == threshold)


def tree_values(tree: dict[str, np.ndarray], x: np.ndarray, n_numeric: int, depths: tuple[int | None, ...] = (None,)) -> list[np.ndarray]:
    """A tree's value for each row, also as if it had been grown to smaller depths only."""
    at, found, step = np.zeros(len(x), np.int64), {}, 0
    while True:
        if step in depths:
            found[step] = tree["value"][at]
        inner = np.flatnonzero(tree["child"][at])
        if not len(inner):
            break
        here = at[inner]
        at[inner] = tree["child"][here] + _second(x, inner, n_numeric, tree["feature"][here], tree["threshold"][here])
        step += 1
    return [found.get(d, tree["value"][at]) for d in depths]


def _matrix(table: pa.Table, columns: list[str]) -> np.ndarray:
    return np.stack([table.column(c).to_numpy() for c in columns], 1) if table.num_rows else np.empty((0, len(columns)))


# -- splitting large nodes over all tasks --------------------------------------------------

def best_splits(points: DataFrame, x: list[str], n_numeric: int, min_leaf: Column) -> DataFrame:
    """The best split of every node of ``points``: ``feature``, ``threshold``, ``gain``, and the node's ``mean``; no row for a node without one.

    A node's rows are totalled by value before anything is sorted, so a window
    holds one row for each value of one column.
    """
    each = points.select(*NODE, "weight", "total", F.posexplode(F.array(*x)).alias("feature", "value"))
    sums = each.groupBy(*NODE, "feature", "value").agg(F.sum("weight").alias("w"), F.sum("total").alias("s"))
    column = Window.partitionBy(*NODE, "feature")
    upto, numeric = column.orderBy("value"), F.col("feature") < n_numeric
    sums = sums.select(
        *NODE, "feature", "value", F.lead("value").over(upto).alias("above"),
        F.when(numeric, F.sum("w").over(upto)).otherwise(F.col("w")).alias("w"),
        F.when(numeric, F.sum("s").over(upto)).otherwise(F.col("s")).alias("s"),
        F.sum("w").over(column).alias("size"), F.sum("s").over(column).alias("label"))
    rest, other = F.col("size") - F.col("w"), F.col("label") - F.col("s")
    allowed = sums.filter((F.col("w") >= min_leaf) & (rest >= min_leaf))
    score = F.col("s") * F.col("s") / F.col("w") + other * other / rest
    middle = F.col("value") + (F.col("above") - F.col("value")) / 2
    threshold = F.when(numeric & (middle < F.col("above")), middle).otherwise(F.col("value"))
    gain = F.greatest(score - F.col("label") * F.col("label") / F.col("size"), F.lit(0.0))
    split = F.struct("feature", threshold.alias("threshold"), gain.alias("gain"), (F.col("label") / F.col("size")).alias("mean"))
    first = F.min_by(split, F.struct(-score, "feature", "value"))
    return allowed.groupBy(*NODE).agg(first.alias("best")).select(*NODE, "best.*")


def _go_down(points: DataFrame, splits: DataFrame, x: list[str], n_numeric: int) -> DataFrame:
    """Move rows of split nodes to the child they belong to."""
    value = F.array(*x)[F.col("feature")]
    second = F.when(F.col("feature") < n_numeric, value > F.col("threshold")).otherwise(value == F.col("threshold"))
    moved = points.join(splits.select(*NODE, "feature", "threshold", "child"), NODE, "left")
    return moved.withColumn("node", F.coalesce(F.col("child") + second.cast("long"), "node")).select(points.columns)


def _split_large(points: DataFrame, x: list[str], n_numeric: int, settings: list[TreeSetting], task_rows: int):
    """Split nodes over all tasks until every node fits one; returns the moved rows and the splits of each level."""
    levels: list[DataFrame] = []
    leaf = F.array(*[F.lit(s.min_leaf) for s in settings])[F.col("model")]
    deepest = F.array(*[F.lit(s.max_depth).cast("int") for s in settings])[F.col("model")]
    while True:
        large = points.filter(F.shiftright("node", LEVEL_BITS) == len(levels)).groupBy(*NODE).agg(F.count(F.lit(1)).alias("_n"))
        large = large.filter((F.col("_n") > task_rows) & (deepest.isNull() | (deepest > len(levels))))
        splits = best_splits(points.join(large.select(NODE), NODE, "left_semi"), x, n_numeric, leaf)
        number = F.row_number().over(Window.partitionBy("model", "tree").orderBy("node")) - 1
        splits = stored(splits.withColumn("child", F.lit((len(levels) + 1) << LEVEL_BITS).cast("long") + 2 * number))
        if splits.isEmpty():
            return points, levels
        levels.append(splits)
        points = stored(_go_down(points, splits, x, n_numeric))


# -- rows as numbers and codes ----------------------------------------------------------------

def _columns(n: int) -> list[str]:
    return [f"_x{i}" for i in range(n)]


def coded(rows: DataFrame, slots: CategorySlots, numeric: list[str]) -> DataFrame:
    """Add the columns that trees read: the numbers, then a code for each category (-1 if never seen)."""
    names = [F.col(c).cast("double") for c in numeric]
    names += [F.when(F.col(c).isNotNull(), F.coalesce(F.col(f"{c}_slot"), F.lit(-1))).cast("double") for c in slots.counts]
    return slots.join_to(rows).select(*rows.columns, *[c.alias(n) for c, n in zip(names, _columns(len(names)))])


def _by_model(points: DataFrame, settings: list[TreeSetting]) -> DataFrame:
    """Give each model the rows of the folds that it learns from."""
    held_out = F.array(*[F.lit(s.held_out).cast("int") for s in settings])
    models = F.explode(F.array(*[F.lit(i) for i in range(len(settings))])).alias("model")
    return points.select("*", models).filter(~held_out[F.col("model")].eqNullSafe(F.col("fold"))).drop("fold")


def _drawn(rows: DataFrame, x: list[str], mean: float, trees: int, seed: int) -> DataFrame:
    """A bootstrap sample for each tree: as many rows as there are on average, each drawn any number of times.

    How often a row is drawn follows from a hash of its values, the tree and,
    among equal rows, its number. Equal rows of a sample become one, with the
    sum of their labels less the mean.
    """
    counted = rows.groupBy(*x, "fold", "_label").agg(F.count(F.lit(1)).alias("_n"))
    # Rows that are equal in x stay together from here on, so each tree's totals need no shuffle.
    conf = rows.sparkSession.conf
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, int(conf.get("spark.sql.shuffle.partitions")))
    copies = counted.repartition(tasks, *x).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    copies = copies.withColumn("_row", F.xxhash64(*x, "_label", "fold", "_copy", F.lit(seed)))
    each = copies.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
    chance = F.shiftrightunsigned(F.xxhash64("_row", "tree"), 11) / float(1 << 53)
    times = reduce(Column.__add__, [(chance >= c).cast("int") for c in DRAWN_AT_MOST])
    each = each.withColumn("_times", times).filter(F.col("_times") > 0)
    return each.groupBy(*x, "fold", "tree").agg(
        F.sum("_times").cast("double").alias("weight"), F.sum(F.col("_times") * (F.col("_label") - mean)).alias("total"))


# -- fitted models ---------------------------------------------------------------------------

@dataclass(frozen=True)
class TreeModels:
    """Numbered models grown together; ``transform`` adds the last one's ``prediction``, as a fitted pipeline does.

    A prediction is the model's ``start`` plus the sum of its trees' values, or
    their average in a forest. Trees of a forest grow with the data: rows are sent
    to the trees. Trees of limited depth are small, so they are sent to the rows.
    """

    numeric: list[str]
    slots: CategorySlots
    start: list[float]
    trees: int
    forest: bool
    levels: list[DataFrame]
    subtrees: DataFrame

    def transform(self, rows: DataFrame, model: Column | None = None, trees: int | None = None,
                  depth: int | None = None) -> DataFrame:
        """Add ``prediction``, NULL where a feature is missing.

        ``model`` numbers the model that each row is given to. With ``trees`` or
        ``depth`` only the first trees count, each as if grown to that depth.
        """
        model = F.lit(len(self.start) - 1) if model is None else model
        x, n = _columns(len(self.numeric) + len(self.slots.counts)), trees or self.trees
        ready = coded(rows, self.slots, self.numeric).withColumn("_model", model.cast("int"))
        if self.forest:
            points = ready.select(F.col("_model").alias("model"), *x).na.drop().distinct()
            values = self._sent_to_trees(points, x, n, depth)
            same = [F.col(f"_model") == F.col("model"), *[F.col(c) == F.col(f"{c}_") for c in x]]
            ready = ready.join(values.select("model", "_sum", *[F.col(c).alias(f"{c}_") for c in x]), same, "left")
            total = F.col("_sum") / n
        else:
            ready = self._with_small_trees(ready, x, n, depth)
            total = F.col("_sum")
        return ready.select(*rows.columns, (F.array(*[F.lit(s) for s in self.start])[F.col("_model")] + total).alias("prediction"))

    def _sent_to_trees(self, points: DataFrame, x: list[str], trees: int, depth: int | None) -> DataFrame:
        n_numeric = len(self.numeric)
        at = points.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"), F.lit(0).cast("long").alias("node"))
        for level, splits in enumerate(self.levels):
            if level == depth:
                break
            at = _go_down(at, splits, x, n_numeric)
        early = at.limit(0).select("model", *x, F.lit(0.0).alias("_value"))
        if depth is not None and depth < len(self.levels):
            means = self.levels[depth].select(*NODE, "mean")
            early = at.join(means, NODE).select("model", *x, F.col("mean").alias("_value"))

        def values(key: tuple, rows: pa.Table, tree: pa.Table) -> pa.Table:
            found = np.empty(0)
            if rows.num_rows and tree.num_rows:
                left = None if depth is None else depth - (key[2].as_py() >> LEVEL_BITS)
                found = tree_values(_arrays(tree, 0), _matrix(rows, x), n_numeric, (left,))[0]
            rows = rows.slice(0, len(found))
            return pa.table({"model": rows.column("model"), **{c: rows.column(c) for c in x}, "_value": found})

        schema = ", ".join(["model int", *[f"{c} double" for c in x], "_value double"])
        met = at.groupBy(*NODE).cogroup(self.subtrees.filter(F.col("tree") < trees).groupBy(*NODE)).applyInArrow(values, schema)
        return met.unionByName(early).groupBy("model", *x).agg(F.sum("_value").alias("_sum"))

    def _with_small_trees(self, ready: DataFrame, x: list[str], trees: int, depth: int | None) -> DataFrame:
        table = self.subtrees.filter(F.col("tree") < trees).orderBy("model", "tree").toArrow()
        grown: dict[int, list] = {}
        for i, model in enumerate(table.column("model").to_pylist()):
            grown.setdefault(model, []).append(_arrays(table, i))
        shared, n_numeric = ready.sparkSession.sparkContext.broadcast(grown), len(self.numeric)

        def add(batches):
            for batch in batches:
                rows = pa.Table.from_batches([batch])
                matrix, of = _matrix(rows, x), rows.column("_model").to_numpy()
                total = np.zeros(len(of))
                for model, some in shared.value.items():
                    mine = np.flatnonzero(of == model)
                    for tree in some:
                        total[mine] += tree_values(tree, matrix[mine], n_numeric, (depth,))[0]
                sums = pa.array(total, mask=np.isnan(matrix).any(1))
                yield from rows.append_column("_sum", sums).to_batches()

        return ready.mapInArrow(add, ready.withColumn("_sum", F.lit(None).cast("double")).schema)

    def only(self, model: int) -> "TreeModels":
        """One of the models by itself."""
        def own(table: DataFrame) -> DataFrame:
            return table.filter(F.col("model") == model).withColumn("model", F.lit(0))

        return TreeModels(self.numeric, self.slots, [self.start[model]], self.trees, self.forest,
                          [own(splits) for splits in self.levels], own(self.subtrees))

    def importances(self) -> DataFrame:
        """``position`` and ``importance`` of every encoded feature that the last model splits on; they sum to 1."""
        mine = F.col("model") == len(self.start) - 1
        nodes = self.subtrees.filter(mine).select(F.inline(F.arrays_zip("feature", "threshold", "gain"))).filter("feature >= 0")
        for splits in self.levels:
            nodes = nodes.unionByName(splits.filter(mine).select("feature", "threshold", "gain"))
        starts, at = [], len(self.numeric)
        for n in self.slots.counts.values():
            starts, at = [*starts, at], at + n
        block = F.array(*[F.lit(s) for s in starts])[F.col("feature") - len(self.numeric)]
        position = F.when(F.col("feature") < len(self.numeric), F.col("feature")).otherwise(block + F.col("threshold")).cast("int")
        gains = nodes.groupBy(position.alias("position")).agg(F.sum("gain").alias("gain"))
        whole = gains.agg(F.sum("gain")).first()[0]
        return gains.select("position", (F.col("gain") / F.lit(whole)).alias("importance"))


def _arrays(table: pa.Table, i: int) -> dict[str, np.ndarray]:
    return {c: table.column(c)[i].values.to_numpy() for c in ("feature", "threshold", "child", "value", "gain")}


def _prepared(rows: DataFrame, numeric: list[str] | None) -> tuple[DataFrame, list[str], list[str], CategorySlots, float]:
    """Coded rows with ``_label`` and ``fold``, and the mean label."""
    numeric = numeric if numeric is not None else NUMERICAL_FEATURES
    slots = category_slots(rows, CATEGORICAL_FEATURES)
    slots = CategorySlots(stored(slots.table), slots.counts)
    mean = float(exact(rows.agg(F.avg(LABEL)).first()[0] or 0.0))
    x = _columns(len(numeric) + len(slots.counts))
    label = F.round(F.col(LABEL) / UNIT) * UNIT
    fold = F.col("fold") if "fold" in rows.columns else F.lit(0)
    return coded(rows, slots, numeric).select(*x, fold.alias("fold"), label.alias("_label")), x, numeric, slots, mean


def grow_forests(rows: DataFrame, settings: list[TreeSetting] | None = None, trees: int = 100, seed: int = 42,
                 numeric: list[str] | None = None, task_rows: int = TASK_ROWS) -> TreeModels:
    """Grow a forest for each setting: every tree on its own bootstrap sample, trying all features at each split."""
    settings = settings or [TreeSetting()]
    ready, x, numeric, slots, mean = _prepared(rows, numeric)
    n_numeric = len(numeric)
    bags = _by_model(_drawn(ready, x, mean, trees, seed), settings).withColumn("node", F.lit(0).cast("long"))
    bags, levels = _split_large(stored(bags), x, n_numeric, settings, task_rows)

    def finish(key: tuple, rows: pa.Table) -> pa.Table:
        model, tree, node = (k.as_py() for k in key)
        own = settings[model]
        depth = None if own.max_depth is None else own.max_depth - (node >> LEVEL_BITS)
        grown = grow_tree(_matrix(rows, x), n_numeric, rows.column("weight").to_numpy(), rows.column("total").to_numpy(), own.min_leaf, depth)
        return _tree_rows([(model, tree, node, grown)])

    # A task for about every tree: they take much longer than their few bytes suggest.
    dealt = bags.repartition(len(settings) * trees, *NODE)
    return TreeModels(numeric, slots, [mean] * len(settings), trees, True, levels,
                      stored(dealt.groupBy(*NODE).applyInArrow(finish, TREE_SCHEMA)))


def grow_boosted(rows: DataFrame, settings: list[TreeSetting] | None = None, stages: int = 200, rate: float = 0.1,
                 max_depth: int = 3, subsample: float = 1.0, seed: int = 42, numeric: list[str] | None = None,
                 task_rows: int = TASK_ROWS) -> TreeModels:
    """Boost small trees for each setting: start from the mean, and add ``rate`` times a tree fitted to what is left.

    Each stage needs the one before it. Models whose rows fit one task go
    through all stages there; larger ones are split and updated by Spark
    aggregates over all tasks, stage by stage.
    """
    settings = [TreeSetting(s.held_out, s.min_leaf, max_depth) for s in settings or [TreeSetting()]]
    ready, x, numeric, slots, _ = _prepared(rows, numeric)
    points = ready.groupBy(*x, "fold", "_label").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    points = stored(_by_model(points, settings))
    sizes = {r["model"]: r for r in points.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), (F.sum(F.col("weight") * F.col("_label")) / F.sum("weight")).alias("mean")).collect()}
    starts = [float(exact(sizes[i]["mean"])) if i in sizes else 0.0 for i in range(len(settings))]
    left = F.col("_label") - F.array(*[F.lit(s) for s in starts])[F.col("model")]
    points = points.select("model", *x, "weight", (F.col("weight") * left).alias("total"))
    if max((r["n"] for r in sizes.values()), default=0) > task_rows:
        grown = _boost_over_all_tasks(points, x, len(numeric), settings, stages, rate, subsample, seed)
    else:
        def boost(key: tuple, rows: pa.Table) -> pa.Table:
            return _boost(key[0].as_py(), rows, x, len(numeric), settings, stages, rate, subsample, seed)

        grown = stored(points.repartition(len(settings), "model").groupBy("model").applyInArrow(boost, TREE_SCHEMA))
    return TreeModels(numeric, slots, starts, stages, False, [], grown)


def _boost(model: int, rows: pa.Table, x: list[str], n_numeric: int, settings: list[TreeSetting], stages: int, rate: float,
           subsample: float, seed: int) -> pa.Table:
    """All stages of one model."""
    matrix, weight, total = _matrix(rows, x), rows.column("weight").to_numpy(), rows.column("total").to_numpy()
    # Draws go by the rows' values, not by the order in which they came.
    sort = np.lexsort((total, *matrix.T))
    matrix, weight, left = matrix[sort], weight[sort], (total / weight)[sort]
    rng, cells, trees = np.random.default_rng(seed), value_cells(matrix), []
    for stage in range(stages):
        drawn = weight if subsample == 1 else rng.binomial(weight.astype(np.int64), subsample).astype(float)
        if not drawn.any():
            drawn = weight
        tree = grow_tree(matrix, n_numeric, drawn, drawn * left, settings[model].min_leaf, settings[model].max_depth, cells)
        tree["value"] = exact(tree["value"] * rate)
        left = left - tree_values(tree, matrix, n_numeric)[0]
        trees.append((model, stage, 0, tree))
    return _tree_rows(trees)


def _boost_over_all_tasks(points: DataFrame, x: list[str], n_numeric: int, settings: list[TreeSetting], stages: int,
                          rate: float, subsample: float, seed: int) -> DataFrame:
    """All stages of all models; only their few splits and leaf values reach the driver."""
    trees = []
    for stage in range(stages):
        points = points.withColumns({"tree": F.lit(stage), "node": F.lit(0).cast("long")})
        drawn = points
        if subsample < 1:
            copies = F.sequence(F.lit(1), F.col("weight").cast("int"))
            times = F.size(F.filter(copies, lambda i: F.pmod(F.xxhash64(*x, "total", i, F.lit(seed + stage)), F.lit(1000)) < 1000 * subsample))
            drawn = points.withColumn("_times", times.cast("double")).filter(F.col("_times") > 0).withColumns(
                {"total": F.col("total") / F.col("weight") * F.col("_times"), "weight": F.col("_times")}).drop("_times")
        ends, levels = _split_large(drawn, x, n_numeric, settings, 0)
        nodes = {(r["model"], r["node"]): (r["feature"], r["threshold"], r["child"], r["mean"], r["gain"])
                 for splits in levels for r in splits.collect()}
        for r in ends.groupBy("model", "node").agg((F.sum("total") / F.sum("weight")).alias("mean")).collect():
            nodes[r["model"], r["node"]] = (-1, 0.0, None, r["mean"], 0.0)
        for model in sorted({m for m, _ in nodes}):
            numbers = sorted(n for m, n in nodes if m == model)
            feature, threshold, child, value, gain = zip(*(nodes[model, n] for n in numbers))
            trees.append((model, stage, 0, list(feature), list(threshold), [0 if c is None else numbers.index(c) for c in child],
                          exact(np.array(value) * rate).tolist(), list(gain)))
        values = points.sparkSession.createDataFrame(
            [(m, n, float(exact(v[3] * rate))) for (m, n), v in nodes.items() if v[2] is None], "model int, node long, _value double")
        for splits in levels:
            points = _go_down(points, splits, x, n_numeric)
        points = stored(points.join(F.broadcast(values), ["model", "node"]).select(
            "model", *x, "weight", (F.col("total") - F.col("weight") * F.col("_value")).alias("total")))
    return stored(points.sparkSession.createDataFrame(trees, TREE_SCHEMA))


def _tree_rows(trees: list[tuple]) -> pa.Table:
    head = {c: pa.array([t[i] for t in trees], kind) for i, (c, kind) in enumerate(zip(NODE, (pa.int32(), pa.int32(), pa.int64())))}
    return pa.table(head | {c: [t[3][c] for t in trees] for c in ("feature", "threshold", "child", "value", "gain")})
