"""A Merkle manifest of a document table: one digest that vouches for every document.

Each document is a leaf. Per group (a source, say) the leaves stand in the
order of their ids, and runs of 16 nodes are hashed together until one node
remains; the groups' last nodes make one more tree of the same kind, whose last
node is the root. With the siblings on its way up, a single document can be
checked against the root without reading any other.

No leaf is sorted to find its place. The ids of a group form a bitmap, kept as
its non-empty 64-bit words; directories above them hold how many ids come before
each word. A leaf's place is that number plus the set bits below its own, and the
places then are the keys by which runs are put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.common import in_fold, read_table, saved
from estatelens.operators.ranks import numbered

#: Nodes that are hashed together, as a power of two: runs of 16.
RUN_BITS = 4
#: Words of a bitmap, and entries of a directory, that one entry above them counts: 4,096.
DIRECTORY_BITS = 12
#: The word of leaves without an id. It lies below every word of 64 ids, so they come first.
NO_ID = -(1 << 58)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def field(value: str | Column) -> Column:
    """A value as text that cannot run into its neighbour: its UTF-8 length, a colon and itself; NULL is ``-``."""
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _starts(counts: DataFrame, low: int, high: int) -> DataFrame:
    """Add ``start``, the sum of ``n`` over the group's smaller keys; all keys lie between low and high.

    Keys are summed up to a directory of 4,096 times fewer, until a group has
    at most 4,096 entries, so a window never holds more than that.
    """
    if high - low < 1 << DIRECTORY_BITS:
        earlier = Window.partitionBy("tree").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
        return counts.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    counts = counts.withColumn("above", F.shiftright("key", DIRECTORY_BITS))
    directory = counts.groupBy("tree", F.col("above").alias("key")).agg(F.sum("n").alias("n"))
    directory = _starts(directory, low >> DIRECTORY_BITS, high >> DIRECTORY_BITS)
    earlier = Window.partitionBy("tree", "above").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    return (
        counts.withColumn("_within", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(directory.select("tree", F.col("key").alias("above"), F.col("start").alias("_start")), ["tree", "above"])
        .withColumn("start", F.col("_within") + F.col("_start"))
        .drop("above", "_within", "_start")
    )


def placed(leaves: DataFrame) -> DataFrame:
    """Add ``position``, the leaf's place in its tree by ``id``, and ``width``, the tree's number of leaves.

    ``leaves`` has ``tree``, ``id``, ``digest`` and any other columns. Leaves
    without an id come first. An id that occurs more than once has a place for
    each of its leaves, in the order of their digests; only those few words of
    the bitmap are sorted.
    """
    key = F.coalesce(F.shiftright("id", 6), F.lit(NO_ID))
    leaves = leaves.withColumn("_bit", F.coalesce(F.col("id").bitwiseAND(F.lit(63)), F.lit(0)).cast("int"))
    leaves = leaves.withColumn("_word", key)
    words = saved(leaves.groupBy("tree", F.col("_word").alias("key")).agg(
        F.expr("bit_or(shiftleft(1L, _bit))").alias("bits"), F.count(F.lit(1)).alias("n")))
    low, high = words.agg(F.min("key"), F.max("key")).first()
    widths = words.groupBy("tree").agg(F.sum("n").alias("width"))
    ranks = _starts(words, low or 0, high or 0).join(widths, "tree").withColumnRenamed("key", "_word")
    single = F.col("n") == F.bit_count("bits")
    below = F.expr("bit_count(bits & ~shiftleft(-1L, _bit))")
    by_id = Window.partitionBy("tree", "_word").orderBy("id", "digest")
    columns = [c for c in leaves.columns if c not in ("_bit", "_word")]
    alone = leaves.join(ranks.filter(single), ["tree", "_word"]).select(
        *columns, (F.col("start") + below).alias("position"), "width")
    repeated = leaves.join(ranks.filter(~single), ["tree", "_word"]).select(
        *columns, (F.col("start") + F.row_number().over(by_id) - 1).alias("position"), "width")
    return alone.unionByName(repeated)


def _runs(nodes: DataFrame, payload: list[str]) -> DataFrame:
    """Put neighbouring nodes together: their slots in order and the digest of the run.

    A tree of one leaf has nothing to hash: the leaf is its last node.
    """
    slots = F.sort_array(F.collect_list(F.struct("position", "digest", *payload)))
    together = F.when(F.col("width") > 1, digest(F.array_join("slots.digest", ""))).otherwise(F.col("slots")[0]["digest"])
    return (
        nodes.groupBy("tree", "width", F.shiftright("position", RUN_BITS).alias("run")).agg(slots.alias("slots"))
        .withColumn("digest", together)
    )


def _next_width(width: Column) -> Column:
    return F.shiftright(width + ((1 << RUN_BITS) - 1), RUN_BITS)


def _siblings(index: Column) -> Column:
    """What stands before and after a slot in its run; nothing at all for a tree of one leaf."""
    digests = F.col("slots.digest")
    pair = F.struct(F.array_join(F.slice(digests, F.lit(1), index), "").alias("before"),
                    F.array_join(F.slice(digests, index + 2, F.size(digests)), "").alias("after"))
    return F.when(F.col("width") > 1, F.array(pair)).otherwise(F.array().cast("array<struct<before:string,after:string>>"))


def hashed_up(nodes: DataFrame, payload: list[str]) -> DataFrame:
    """Hash trees up to their last node, and hand each run its way there.

    ``nodes`` has ``tree``, ``position``, ``width``, ``digest`` and ``payload``.
    Returns the runs of leaves: ``tree``, ``width``, ``slots``, ``top`` (the
    tree's last node) and ``path`` (the siblings above the run, level by level).
    Each level is written once and has a sixteenth of the nodes below it.
    """
    levels = [saved(_runs(nodes, payload))]
    widest = levels[0].agg(F.max("width")).first()[0] or 0
    while (widest := (widest + 15) >> RUN_BITS) > 1:
        above = levels[-1].select("tree", _next_width(F.col("width")).alias("width"), F.col("run").alias("position"), "digest")
        levels.append(saved(_runs(above.filter(F.col("width") > 1), [])))
    no_path = F.array().cast("array<struct<before:string,after:string>>")
    found = levels[-1].select("*", F.col("digest").alias("top"), no_path.alias("path"))
    for runs in reversed(levels[:-1]):
        up = found.select("tree", "width", "slots", "top", "path", F.posexplode("slots").alias("_i", "_slot")).select(
            "tree", F.col("_slot.position").alias("run"), F.col("top").alias("_top"),
            F.concat(_siblings(F.col("_i")), "path").alias("_path"))
        found = runs.join(up, ["tree", "run"], "left").select(
            *runs.columns, F.coalesce("_top", "digest").alias("top"), F.coalesce("_path", no_path).alias("path"))
    return found


def manifest(leaves: DataFrame) -> DataFrame:
    """The manifest of ``leaves``, and whether what is found now still fits it.

    ``leaves`` has ``tree`` (text, NULL is a tree of its own and comes first),
    ``id`` (long), ``digest`` (hex text, as recorded) and ``found`` (the digest
    of the document as it is now). Returns one row per leaf: ``tree``, ``id``,
    ``position``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of all
    siblings on the way up), ``folded_root`` (the root that ``found`` leads to)
    and ``verified`` (whether that is the root). No leaves give no rows.
    """
    # Joins on text without NULLs; the empty key sorts before all others.
    tree = F.coalesce(F.concat(F.lit("."), F.col("tree")), F.lit(""))
    leaves = leaves.select(tree.alias("tree"), "id", "digest", "found")
    runs = hashed_up(placed(leaves), ["id", "found"])
    tops = numbered(runs.select("tree", F.col("top").alias("digest")).distinct(), "tree")
    forest = tops.select(F.lit("").alias("tree"), F.col("number").alias("position"), F.lit(tops.count()).alias("width"),
                         "digest", F.col("tree").alias("name"))
    upper = hashed_up(forest, ["name"]).select("width", "slots", "top", "path", F.posexplode("slots").alias("_i", "_slot"))
    upper = upper.select(F.col("_slot.name").alias("tree"), F.col("top").alias("root"),
                         F.concat(_siblings(F.col("_i")), "path").alias("_upper"))
    proofs = runs.join(upper, "tree").select("*", F.posexplode("slots").alias("_i", "_slot"))
    proofs = proofs.withColumn("_way", F.concat(_siblings(F.col("_i")), "path", "_upper"))
    folded = F.aggregate("_way", F.col("_slot.found"), lambda at, x: digest(F.concat(x["before"], at, x["after"])))
    siblings = F.array_join(F.transform("_way", lambda x: F.concat(x["before"], x["after"])), "")
    return proofs.select(
        F.when(F.col("tree") != "", F.substring("tree", 2, 1 << 30)).alias("tree"), F.col("_slot.id").alias("id"),
        F.col("_slot.position").alias("position"), F.col("_slot.digest").alias("leaf"), F.col("top").alias("subroot"),
        "root", digest(siblings).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_leaf(text: str | Column = "text") -> Column:
    """The digest of a document's id, source, language, length and text."""
    return digest(F.concat(field("doc_id"), field("source"), field("lang"), field("n_chars"), field(text)))


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """The manifest of ``documents`` by source, checked against texts of which a fifth lost their capitals.

    Documents whose text was changed by that fail the check; all others pass.
    """
    changed = F.when(in_fold("doc_id", 5, 0), document_leaf(F.translate("text", UPPER, LOWER)))
    leaves = read_table(spark, tables, "documents").select(
        F.col("source").alias("tree"), F.col("doc_id").alias("id"), document_leaf().alias("digest"),
        F.coalesce(changed, document_leaf()).alias("found"))
    return manifest(saved(leaves)).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified",
        F.col("tree").alias("source"), "position")
