"""Mix document sources to target weights that change over the training run.

Every source has a weight schedule: its weight moves linearly from a start to an
end value while training runs from time 0 to 1.  The integral of the schedule is the
source's overall weight and fixes how many words the mix takes from it.  Read the
other way round, the running integral says when the source's n-th word is due, which
gives every document its training position.  All work is done by DataFrame
operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.session import work_root

WORD = r"[^\x20\x09-\x0D]+"

# Start and end weights, dealt to the sources in turn.  They average 5, 2 and 1:
# heavy sources fade out, light ones come in towards the end of training.
SCHEDULES = ((7.5, 2.5), (2.0, 2.0), (0.5, 1.5))


def source_targets(sources: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES,
                   share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``first``, ``last`` (scaled schedule) and ``target`` to (no_source, source, source_size).

    The targets add up to ``share`` times all sizes and follow the schedules'
    integrals.  None exceeds ``most`` times its source's size; what is cut off goes
    to the others by weight.  A source is held at its limit exactly if the common
    level reaches limit / weight, so with the sources sorted by that ratio one
    running sum finds the level.  The table has one row per source.
    """
    ramps = F.array(*(F.array(F.lit(float(a)), F.lit(float(b))) for a, b in schedules))
    turn = F.row_number().over(Window.orderBy("no_source", "source"))
    ranked = (sources.withColumn("ramp", F.get(ramps, (turn - 1) % len(schedules)))
              .withColumn("weight", (F.get("ramp", F.lit(0)) + F.get("ramp", F.lit(1))) / 2)
              .withColumn("limit", F.lit(float(most)) * F.col("source_size")))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), "no_source", "source")
    before, everything = by_ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    wanted = F.lit(float(share)) * F.sum("source_size").over(everything)
    held = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    levels = (ranked.withColumn("level", (wanted - held) / weight_left)
              .withColumn("limited", F.col("level") * F.col("weight") >= F.col("limit")))
    # The first source below its limit has the level of all that are.
    level = F.min(F.when(~F.col("limited"), F.struct(F.col("limit") / F.col("weight"), "level")))
    return (levels.withColumn("common", level.over(everything)["level"])
            .select("no_source", "source", "source_size",
                    (F.get("ramp", F.lit(0)) / F.col("weight")).alias("first"),
                    (F.get("ramp", F.lit(1)) / F.col("weight")).alias("last"),
                    F.when(F.col("limited"), F.col("limit"))
                    .otherwise(F.col("common") * F.col("weight")).alias("target")))


def _due(words: Column) -> Column:
    """The time at which the source's schedule has asked for ``words`` words.

    Solves first * t + (last - first) * t^2 / 2 = words / target for t.
    """
    part = words / F.col("target")
    slope = F.col("last") - F.col("first")
    return 2 * part / (F.col("first") + F.sqrt(F.greatest(
        F.col("first") * F.col("first") + 2 * slope * part, F.lit(0.0))))


def mix_plan(docs: DataFrame, schedules: Sequence[tuple[float, float]] = SCHEDULES,
             share: float = 1.5, most: int = 2, slots: int = 1024, seed: int = 17) -> DataFrame:
    """Say how many words of every document the mix takes, and when.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` (its
    source's), ``taken`` (words taken, repeats counted), ``first_taken`` and
    ``second_taken`` (words taken in each pass over the source) and ``position`` and
    ``second_position`` (training time from 0 to 1; null for a pass that takes nothing).

    Documents of a source are read in an order drawn from a hash of their id, once or
    twice, until its target is reached; the last one is cut to fit.  Running sums are
    taken per source and hash slot and then over the slots, so a source that holds
    most rows is spread over many tasks.  A null text has no words and is not taken.  A
    null source is a source of its own, sorted last.  Rows without ``doc_id`` are
    left out.  Repeated rows count each.  Other columns are ignored.
    """
    work_root(docs.sparkSession)
    sizes = (docs.where(F.col("doc_id").isNotNull())
             .select("doc_id", F.col("source").isNull().alias("no_source"),
                     F.coalesce("source", F.lit("")).alias("source"),
                     F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                     F.xxhash64("doc_id", F.lit(seed)).alias("draw"))
             .withColumn("slot", F.pmod("draw", F.lit(slots)))
             .checkpoint())
    per_slot = sizes.groupBy("no_source", "source", "slot").agg(F.sum("size").alias("slot_size"))
    sources = per_slot.groupBy("no_source", "source").agg(F.sum("slot_size").alias("source_size"))
    targets = source_targets(sources, schedules, share, most)
    earlier_slots = (Window.partitionBy("no_source", "source").orderBy("slot")
                     .rowsBetween(Window.unboundedPreceding, -1))
    starts = (per_slot.withColumn("slot_start", F.coalesce(F.sum("slot_size").over(earlier_slots), F.lit(0)))
              .drop("slot_size").join(targets, ["no_source", "source"]))
    earlier = (Window.partitionBy("no_source", "source", "slot").orderBy("draw", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("slot_start") + F.coalesce(F.sum("size").over(earlier), F.lit(0))
    placed = (sizes.join(starts, ["no_source", "source", "slot"]).withColumn("start", start)
              .withColumn("wanted", F.round("target").cast("long")))

    def taken(begin: Column) -> Column:
        return F.greatest(F.least(F.col("wanted") - begin, F.col("size")), F.lit(0))

    again = F.col("start") + F.col("source_size")
    return (placed.withColumn("first_taken", taken(F.col("start")))
            .withColumn("second_taken", taken(again) if most > 1 else F.lit(0).cast("long"))
            .select("doc_id", F.when(~F.col("no_source"), F.col("source")).alias("source"),
                    "size", "source_size", "target",
                    (F.col("first_taken") + F.col("second_taken")).alias("taken"),
                    "first_taken", "second_taken",
                    F.when(F.col("first_taken") > 0, _due(F.col("start"))).alias("position"),
                    F.when(F.col("second_taken") > 0, _due(again)).alias("second_position")))


def mixed_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The training stream: documents as often as the plan takes them, in order.

    A document taken twice comes twice; one that is cut keeps its first words, joined
    by blanks.  The columns are those of ``docs``; rows are range-sorted by position.
    """
    passes = (plan.select(F.col("doc_id").alias("__doc"), F.col("size").alias("__size"), F.explode(F.array(
        *(F.struct(F.col(position).alias("__position"), F.col(taken).alias("__words"))
          for position, taken in (("position", "first_taken"), ("second_position", "second_taken")))))
        .alias("__pass"))
        .select("__doc", "__size", "__pass.*").where("__words > 0").distinct())
    first_words = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)),
                                       F.lit(1), F.col("__words").cast("int")), " ")
    joined = docs.join(passes, docs["doc_id"] == passes["__doc"])
    cut = joined.withColumn("text", F.when(F.col("__words") < F.col("__size"), first_words)
                            .otherwise(F.col("text")))
    return cut.orderBy("__position", "__doc").select(*docs.columns)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from every document when sources are mixed 5 : 2 : 1."""
    plan = mix_plan(spark.read.parquet(f"{root}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source",
                       "position", "second_position").orderBy("position", "doc_id")
