"""Mixing the sources of a corpus to target weights.

The mix is a schedule of equal slots. The points of a golden-ratio sequence,
mapped through the sources' cumulative target shares, name the source of each
slot, so that every stretch of the schedule has nearly the target shares. The
r-th slot of a source takes the r-th stretch of words of its shuffled
documents, which start over when they are used up. Slots that the points leave
a source short of follow at the end, so that each source, however small, gets
its target to the word. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.common import WORD_PATTERN, read_table, running_total, saved, word_count
from estatelens.workspace import cut_lineage

#: The golden ratio's fraction, times 2^64.
GOLDEN = 0x9E3779B97F4A7C15
#: A slot has at most this many words; small corpora have smaller slots, so that there are ``SLOTS``.
SLOT_WORDS = 64
SLOTS = 1 << 17
#: Slots that are ranked by one task.
STRETCH = 1 << 17
#: Cells of the unit interval by which points find their source.
CELLS = 4096
#: Sources up to this number are broadcast; more are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_passes: int) -> DataFrame:
    """``source``, ``number``, ``source_size`` and ``target`` words per source.

    Sources are numbered by code point, NULL last, and take the weights in
    turn. Together they get ``share`` times all words in proportion to their
    weights, but none more than ``most_passes`` times its size: what is over
    goes to the others by weight. The sources with the smallest limit per
    weight reach their limit first; ``level`` is what the others get per
    weight once the first ones are full.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("number", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("number") % len(weights) + 1).cast("int"))
    sources = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size").cast("double") * most_passes)
    order = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    full = F.col("limit") <= F.col("weight") * F.col("level")
    sources = sources.withColumn("level", level)
    shared_level = F.max(F.when(~full, F.col("level"))).over(everything)
    target = F.when(full | shared_level.isNull(), F.col("limit")).otherwise(F.col("weight") * shared_level)
    return sources.select("source", "number", "source_size", target.alias("target"))


def slot_schedule(spark: SparkSession, sources: DataFrame, slot_words: int) -> DataFrame:
    """``slot``, ``number`` of its source, and its ``rank`` among the slots of that source.

    ``sources`` has ``number`` and ``words``, what each is to have in the mix.
    """
    sources = sources.where("words > 0").withColumn("needed", F.ceil(F.col("words") / slot_words))
    count, slots = sources.agg(F.count(F.lit(1)), F.coalesce(F.sum("needed"), F.lit(0))).first()
    total = F.sum("words").over(Window.partitionBy())
    end = F.sum("words").over(Window.orderBy("number")) / total
    shares = sources.withColumn("high", end).withColumn("low", F.coalesce(F.lag("high").over(Window.orderBy("number")), F.lit(0.0)))
    cells = F.sequence(F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))
    shares = shares.withColumn("cell", F.explode(cells))
    # The last source also takes points that rounding leaves above its share.
    last = F.col("number") == F.max("number").over(Window.partitionBy())
    shares = shares.withColumn("high", F.when(last, 2.0).otherwise(F.col("high"))).select("number", "low", "high", "cell")
    shares = F.broadcast(shares) if count <= BROADCAST_SOURCES else shares
    # Two short products keep the fraction exact where one long product would lose it.
    point = F.col("stretch") * (GOLDEN * STRETCH % 2**64 / 2**64) % 1.0 + F.col("id") % STRETCH * (GOLDEN / 2**64) + 0.5
    points = spark.range(slots).withColumn("stretch", F.shiftright("id", STRETCH.bit_length() - 1)).withColumn("point", point % 1.0)
    named = points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(shares, "cell").where("point >= low and point < high")
    earlier = Window.partitionBy("number").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    counts = named.groupBy("number", "stretch").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))))
    within = F.row_number().over(Window.partitionBy("number", "stretch").orderBy("id")) - 1
    ranked = named.withColumn("within", within).join(counts, ["number", "stretch"])
    ranked = ranked.select(F.col("id").alias("slot"), "number", (F.col("before") + F.col("within")).alias("rank"))
    given = counts.groupBy("number").agg(F.sum("n").alias("given"))
    short = sources.join(given, "number", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < needed")
    short = short.withColumn("rank", F.explode(F.sequence("given", F.col("needed") - 1)))
    place = F.row_number().over(Window.orderBy(F.col("rank") - F.col("given"), "number")) - 1
    return ranked.unionByName(short.select((place + slots).alias("slot"), "number", "rank"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most_passes: int = 2,
    slots: int = SLOTS,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the schedule that mixes them.

    The first table has each row of ``docs`` as struct ``doc`` with ``row``,
    ``size`` (words), ``source_size`` and ``target``. The second has a row for
    each part of a document in a slot: ``slot``, ``row``, ``pass``,
    ``from_word`` and ``words``. NULL is a source of its own; documents
    without words are never part of the mix; repeated rows are separate
    documents. The same rows give the same mix. There are at least about
    ``slots`` slots, and more as the corpus grows.
    """
    spark = docs.sparkSession
    key = F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text")
    docs = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")))
    sized = cut_lineage(docs.select("row", F.col("doc.source").alias("source"), word_count("doc.text").alias("size"), key.alias("key")))
    sources = cut_lineage(source_targets(sized, weights, share, most_passes))
    sources = sources.withColumn("words", F.least(F.ceil("target"), F.col("source_size") * most_passes))
    facts = sources.agg(F.count(F.lit(1)), F.sum("words")).first()
    slot_words = min(SLOT_WORDS, max(1, -int(-(facts[1] or 0) // max(slots, 256 * facts[0]))))
    named = sources.withColumnsRenamed({"source": "_source", "words": "share"})
    named = F.broadcast(named) if facts[0] <= BROADCAST_SOURCES else named
    sized = sized.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("source", "_source")
    placed = running_total(sized.where("size > 0 and share > 0").select("row", "number", "size", "key", "source_size", "share"), "number", "key", "size", "before")
    # Words are counted on through the passes over a source, up to its share of the mix.
    passes = placed.withColumn("pass", F.explode(F.expr("sequence(0L, (share - 1) div source_size)")))
    passes = passes.withColumn("at", F.expr("before + pass * source_size")).withColumn("end", F.expr("least(at + size, share)")).where("at < end")
    parts = (
        passes.withColumn("rank", F.explode(F.expr(f"sequence(at div {slot_words}, (end - 1) div {slot_words})")))
        .withColumn("start", F.greatest("at", F.col("rank") * slot_words))
        .withColumn("words", F.least("end", (F.col("rank") + 1) * slot_words) - F.col("start"))
    )
    mix = parts.join(slot_schedule(spark, sources, slot_words), ["number", "rank"])
    mix = mix.select("slot", "row", "pass", (F.col("start") - F.col("at")).alias("from_word"), "words")
    return docs.join(sized.select("row", "size", "source_size", "target"), "row"), mix


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as documents: each pass over a document is a row with the columns of ``docs``.

    A document that the schedule takes in part, at the end of a source's
    share, keeps the words taken, joined by one space; all others keep their
    text as it is. ``n_chars`` follows the text where the table has it.
    """
    sized, mix = mix_sources(docs, **settings)
    taken = mix.groupBy("row", "pass").agg(F.min("from_word").alias("from_word"), F.sum("words").alias("words"))
    words = F.regexp_extract_all(F.col("doc.text"), F.lit(f"({WORD_PATTERN})"), F.lit(1))
    part = F.array_join(F.slice(words, (F.col("from_word") + 1).cast("int"), F.col("words").cast("int")), " ")
    whole = F.col("words") == F.col("size")
    rows = sized.join(taken, "row")
    new = {"text": F.when(whole, F.col("doc.text")).otherwise(part)}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(whole, F.col("doc.n_chars")).otherwise(F.length(part)).cast(docs.schema["n_chars"].dataType)
    return rows.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes from each document, and its source's size and target."""
    docs = read_table(spark, folder, "documents")
    sized, mix = mix_sources(docs)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return sized.join(taken, "row", "left").select(
        "doc.doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
