"""Mix sources to target weights by capped water-filling.

Every source has a weight, and all sources together share the size of the whole
collection. A source whose share exceeds ``max_epochs`` times its own size is
clamped there; what it cannot take goes to the others by weight, again and again
until no share is too large.

A target of 2.4 times a source's size then takes each of its documents twice and
a seeded sample of them a third time. The sample is cut where its documents' sizes
add up to the missing part, so the words taken meet the target exactly: the last
sampled document of each source counts with a part of its words.

Defined results: a null text has size 0 and takes nothing. Null is a source of its
own, after all others. A source of empty texts has target 0. Rows repeated in full are
treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.plans.tables import table_file
from contrail.session import pin

#: High bits of the seeded order that cut it into slices, and those of them that cut it into groups of slices.
SLICE_BITS, GROUP_BITS = 20, 10


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``sources``, which has ``source_size`` and ``weight``.

    Each round is one aggregation to two numbers: what clamped sources take, and the weight of the rest.
    """
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    cap, share, clamped = F.col("source_size") * max_epochs, 0.0, -1
    while True:
        over = F.lit(share) * F.col("weight") > cap
        sums = sources.agg(F.count_if(over).alias("clamped"), F.sum(F.when(over, cap)).alias("taken"),
                           F.sum(F.when(~over, F.col("weight"))).alias("weight")).first()
        if sums["clamped"] == clamped or not sums["weight"]:
            return sources.withColumn("target", F.least(cap, F.lit(share) * F.col("weight")).cast("double"))
        clamped = sums["clamped"]
        share = (total - (sums["taken"] or 0.0)) / sums["weight"]


def _draw(seed: int, id_column: str, text_column: str) -> Column:
    """Place of a document in its source's seeded order."""
    return F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))


def _holding(parts: DataFrame, by: str) -> DataFrame:
    """The part of each source in which the sizes, added up in the order of ``by``, pass ``room``, and the room left in it."""
    before = F.sum("size").over(Window.partitionBy("source").orderBy(by)) - F.col("size")
    return parts.withColumn("room", F.col("room") - before).filter("room >= 0 and room < size")


def plan_mix(documents: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0), max_epochs: float = 3.0,
             seed: int = 0, id_column: str = "doc_id", source_column: str = "source",
             text_column: str = "text") -> DataFrame:
    """What the mix takes of each source, one row per source.

    The sources in ascending order get ``weights``, repeated as often as needed. Every document is taken
    ``whole`` times, and once more if it comes before ``cut`` in the seeded order; the document at ``cut``
    gives ``cut_words`` words.
    """
    sized = pin(documents.select(F.col(source_column).cast("string").alias("source"),
                                 word_count(F.col(text_column)).alias("size"),
                                 _draw(seed, id_column, text_column).alias("draw"))
                .withColumns({"slice": F.shiftright("draw", 64 - SLICE_BITS), "group": F.shiftright("draw", 64 - GROUP_BITS)}))
    groups = sized.groupBy("source", "group").agg(F.sum("size").alias("size"))
    # One row per source from here on.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = groups.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(place, F.lit(len(weights))) + 1).cast("int")))
    # Rounded first, so that a target just below a whole repetition is one.
    goal = F.round("target").cast("long")
    targets = water_fill(pin(sources), max_epochs).withColumn(
        "whole", F.coalesce(F.floor(F.try_divide(goal, F.col("source_size"))), F.lit(0))).withColumn(
        "part", goal - F.col("whole") * F.col("source_size"))

    # The place of the cut is narrowed down, so that no task sorts more than a group's slices or a slice's documents.
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    inside = lambda rows, found, part: rows.alias("s").join(
        found.alias("t"), same & (F.col(f"s.{part}") == F.col(f"t.{part}"))).select("s.*", "room")
    at_group = _holding(groups.alias("s").join(targets.alias("t"), same).select("s.*", F.col("part").alias("room")), "group")
    at_slice = _holding(inside(sized, at_group, "group").groupBy("source", "slice").agg(
        F.sum("size").alias("size"), F.first("room").alias("room")), "slice")
    at_cut = _holding(inside(sized, at_slice, "slice").groupBy("source", "draw").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows"), F.first("room").alias("room")), "draw") \
        .select("source", F.col("draw").alias("cut"), F.floor(F.col("room") / F.col("rows")).alias("cut_words"))
    return pin(targets.alias("s").join(at_cut.alias("t"), same, "left").select(
        F.col("s.source").alias("mix_source"), "source_size", "target", "whole", "cut", "cut_words"))


def _with_plan(documents: DataFrame, plan: DataFrame, source_column: str) -> DataFrame:
    return documents.join(plan, documents[source_column].cast("string").eqNullSafe(plan["mix_source"]))


def mix_sources(documents: DataFrame, seed: int = 0, id_column: str = "doc_id", source_column: str = "source",
                text_column: str = "text", **settings) -> DataFrame:
    """Words that the mix takes of every document: ``(id, size, source_size, target, taken)``."""
    plan = plan_mix(documents, seed=seed, id_column=id_column, source_column=source_column, text_column=text_column,
                    **settings)
    sized = documents.select(id_column, source_column, word_count(F.col(text_column)).alias("size"),
                             _draw(seed, id_column, text_column).alias("draw"))
    extra = F.when(F.col("draw") < F.col("cut"), F.col("size")) \
        .when(F.col("draw") == F.col("cut"), F.least("size", "cut_words")).otherwise(F.lit(0))
    return _with_plan(sized, plan, source_column).select(
        id_column, "size", "source_size", "target", (F.col("whole") * F.col("size") + extra).cast("long").alias("taken"))


def repeat_documents(documents: DataFrame, seed: int = 0, id_column: str = "doc_id", source_column: str = "source",
                     text_column: str = "text", **settings) -> DataFrame:
    """The mix itself: every document as often as it is taken, to the nearest whole document."""
    plan = plan_mix(documents, seed=seed, id_column=id_column, source_column=source_column, text_column=text_column,
                    **settings)
    row = F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document")
    keyed = documents.select(row, F.col(source_column).alias("row_source"),
                             _draw(seed, id_column, text_column).alias("draw"), word_count(F.col(text_column)).alias("size"))
    once_more = F.coalesce((F.col("draw") < F.col("cut")) |
                           ((F.col("draw") == F.col("cut")) & (F.col("cut_words") * 2 > F.col("size"))), F.lit(False))
    copies = (F.col("whole") + once_more.cast("long")).cast("int")
    return _with_plan(keyed, plan, "row_source").withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies))) \
        .select(*(F.col(f"document.`{c}`") for c in documents.columns))


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix of all documents with sources weighing 5, 2, 1 in turn, none repeated more than three times."""
    return mix_sources(spark.read.parquet(table_file(tables_dir, "documents")))
