"""Mixing sources to target weights by weighted sampling without replacement.

Each document draws an exponential key scaled by its quality weight
(Efraimidis-Spirakis), and the documents of a source are taken in the order of
their keys until the source's word budget is spent.  A budget above the source's
size first takes complete passes over the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlens.llm.batches import documents
from cartlens.session import materialize

#: Width of a bucket of keys, on the scale of their logarithm.  Whatever the
#: weights, a bucket this wide holds less than one row in 2,700 of its source.
_BUCKETS_PER_UNIT = 1000


def count_words(text: Column) -> Column:
    """Runs of characters other than space and \\t, \\n, \\v, \\f, \\r; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, cap: float = 3.0) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target``.

    Sources in order of their code points, null last, weigh 1, 2, 3, 1, ...  The
    targets share the total size by weight, but none is above ``cap`` times its
    source's size; what a capped source leaves is shared again by weight.  The
    capped sources are those with the least room for their weight, so running
    sums over the sources in that order settle all targets at once.  The table
    has one row for each source, and one task orders it.
    """
    name = [F.col("source").isNull(), F.col("source").cast("binary")]
    room = Window.orderBy(F.col("limit") / F.col("weight"), *name)
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(room.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("weight", (F.row_number().over(Window.orderBy(*name)) - 1) % 3 + 1)
            .withColumn("limit", F.col("source_size") * float(cap))
            .withColumn("place", F.row_number().over(room))
            .withColumn("level", (F.sum("source_size").over(everything) - before) / weight_left)
            # From the first source with room for its share on, all have that level.
            .withColumn("shared", F.min(F.when(F.col("limit") / F.col("weight") >= F.col("level"), F.struct("place", "level"))).over(everything))
            .select("source", "source_size", F.least("limit", F.coalesce(F.col("weight") * F.col("shared.level"), "limit")).alias("target")))


def quality_weight(size: Column) -> Column:
    """Longer documents are drawn earlier, up to 200 words: 0.1 to 1."""
    return F.greatest(F.lit(0.1), F.least(F.lit(1.0), F.log1p(size) / F.log1p(F.lit(200.0))))


def _last_taken(drawn: DataFrame, cap: float) -> DataFrame:
    """For each source its target, its complete passes, and the document at
    which the last, partial pass ends, with the words taken from that one."""
    buckets = materialize(drawn.groupBy("source", "bucket").agg(F.sum("size").alias("words")), "mixing-buckets")
    sizes = buckets.groupBy("source").agg(F.sum("words").alias("source_size"))
    budget = F.round("target").cast("long")
    passes = F.coalesce(F.try_divide(budget, F.col("source_size")).cast("long"), F.lit(0))
    targets = materialize(source_targets(sizes, cap).withColumn("passes", passes)
                          .withColumn("rest", budget - F.col("passes") * F.col("source_size")), "mixing-targets")
    running = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    ends = (buckets.withColumn("before", running).alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source")))
            .where("before <= rest and rest < before + words").select("b.source", "bucket", (F.col("rest") - F.col("before")).alias("rest")))
    # Only the one bucket in which a source's budget ends is put in order.
    order = Window.partitionBy("source").orderBy("key", "doc_id", "size")
    last = (drawn.alias("d").join(ends.alias("e"), F.col("d.source").eqNullSafe(F.col("e.source")) & (F.col("d.bucket") == F.col("e.bucket")))
            .groupBy("d.source", "key", "doc_id", "size", "rest").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("before", F.sum(F.col("size") * F.col("n")).over(order) - F.col("size") * F.col("n"))
            .where("before <= rest and rest < before + size * n")
            .select("source", F.struct("key", "doc_id", "size").alias("last"), F.floor((F.col("rest") - F.col("before")) / F.col("n")).alias("part")))
    last = last.withColumnRenamed("source", "_of")
    return materialize(targets.join(last, F.col("source").eqNullSafe(F.col("_of")), "left")
                       .select(F.col("source").alias("_source"), "source_size", "target", "passes", "last", "part"), "mixing-limits")


def mix_sources(docs: DataFrame, cap: float = 3.0, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` with ``size``, ``source_size``, ``target`` and
    ``taken``, in words.  ``docs`` has doc_id, text and source.

    ``taken`` counts repeats: a document taken twice has taken = 2 x size.  The
    one document at the end of a source's budget may be taken in part, so that
    the source meets its target.  Null and empty texts have size 0 and are never
    taken; a null source is a source of its own; identical rows are taken alike.
    Keys depend on doc_id and ``seed`` only, so reruns agree.  Columns that
    already have the new names are replaced.

    A source may hold most of the rows.  Its budget is first followed through
    sums over buckets of keys, and only one bucket of rows is sorted.
    """
    chance = (F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)).cast("double") + 0.5) / float(1 << 52)
    keyed = (docs.drop("size", "source_size", "target", "taken").withColumn("size", count_words(F.col("text")))
             .withColumn("_key", -F.log(chance) / quality_weight(F.col("size"))))
    drawn = materialize(keyed.select("doc_id", "source", "size", F.col("_key").alias("key"),
                                     F.floor(F.log("_key") * _BUCKETS_PER_UNIT).cast("int").alias("bucket")), "mixing-keys")
    limits = _last_taken(drawn, cap)
    place = F.struct(F.col("_key").alias("key"), "doc_id", "size")
    fraction = F.when(place < F.col("last"), F.col("size")).when(place == F.col("last"), F.col("part")).otherwise(0)
    return (keyed.join(limits, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("taken", (F.col("passes") * F.col("size") + fraction).cast("long"))
            .select(*(F.col(f"`{c}`") for c in keyed.columns if c != "_key"), "source_size", "target", "taken"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mix_sources(documents(spark, data_dir).select("doc_id", "text", "source")).drop("text", "source")
