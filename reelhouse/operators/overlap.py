"""Sets that share elements: joint pairs, similar sets and ranks over distinct neighbours.

A link table (set, element) holds the sets.  Two facts keep its joins small, however many
sets one element belongs to:

* Equal sets are treated as one class, so copies never meet each other.
* Two sets that share two elements also meet in one that isn't the commonest element of
  either.  So no set is looked up by its commonest element, and a pair that meets is kept
  only if bit patterns of both sets' other elements agree somewhere.

Pairs that share a single element are never listed.  Where they matter, they are counted
through the element itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import work_root

WORDS = 4  # 64-bit words of a set's bit pattern


def equal_sets(links: DataFrame, item: str, element: str) -> tuple[DataFrame, DataFrame]:
    """``(item, class)`` of every item, and ``(class, element, n)`` with each class's set once.

    Items are in one class if their sets are equal: same size and same 128 bits of
    combined element hashes.  ``class`` is its smallest item and ``n`` the size of its set.
    Both tables are checkpointed.  Links with a null are left out.
    """
    work_root(links.sparkSession)
    links = (links.select(F.col(item).alias("item"), F.col(element).alias("element"))
             .dropna().distinct().checkpoint())
    digests = links.groupBy("item").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("element")).alias("h1"),
                                        F.bit_xor(F.xxhash64("element", F.lit(1))).alias("h2"))
    classes = digests.groupBy("n", "h1", "h2").agg(F.min("item").alias("class"))
    members = digests.join(classes, ["n", "h1", "h2"]).select("item", "class", "n").checkpoint()
    firsts = members.where(F.col("item") == F.col("class")).select("item", "n")
    return members.select("item", "class"), (links.join(firsts, "item")
                                             .select(F.col("item").alias("class"), "element", "n").checkpoint())


def _patterns(sets: DataFrame) -> DataFrame:
    """Bits that a set's elements take, and those that two or more of them take."""
    bits = sets.groupBy("class", _bit().alias("bit")).agg(F.count(F.lit(1)).alias("taken"))
    mask = F.expr("shiftleft(1L, bit % 64)")
    columns = []
    for word in range(WORDS):
        here = F.floor(F.col("bit") / 64) == word
        columns += [F.bit_or(F.when(here, mask).otherwise(F.lit(0).cast("long"))).alias(f"once{word}"),
                    F.bit_or(F.when(here & (F.col("taken") > 1), mask).otherwise(F.lit(0).cast("long")))
                    .alias(f"twice{word}")]
    return bits.groupBy("class").agg(*columns)


def _bit(element: str = "element") -> Column:
    return F.pmod(F.xxhash64(F.lit(2), element), F.lit(64 * WORDS)).cast("int")


def _taken(pattern: str, bit: str) -> Column:
    """Whether the words ``pattern0`` and so on hold the bit."""
    mask = F.expr(f"shiftleft(1L, {bit} % 64)")
    return reduce(Column.__or__, [(F.floor(F.col(bit) / 64) == word) & (F.col(f"{pattern}{word}").bitwiseAND(mask) != 0)
                                  for word in range(WORDS)])


def joint_pairs(sets: DataFrame, ratio: float = 0.0) -> DataFrame:
    """``(a, b, shared)``: every pair of classes with two or more common elements, once.

    ``sets`` comes from ``equal_sets``.  ``a`` is the class with the smaller set (the smaller id, if
    sizes are equal).  A pair meets in each common element that isn't the commonest of either set.
    Of the two commonest elements only the rarer one can be common to both sets, so each pair
    needs one look into the other set at most.  Pairs whose smaller set has less than ``ratio``
    times the elements of the larger one are left out.
    """
    several = sets.where("n > 1")
    common = several.groupBy("element").agg(F.count(F.lit(1)).alias("sets"))
    met = several.join(common.where("sets > 1"), "element")
    commonest = several.join(common, "element").groupBy("class").agg(F.max(F.struct("sets", "element")).alias("last"))
    met = (met.join(commonest, "class").where(F.struct("sets", "element") != F.col("last"))
           .join(_patterns(several), "class").withColumn("bit", _bit()))
    # What the other elements take: a bit stays if two elements took it.
    own = [F.when(F.floor(F.col("bit") / 64) == word, F.expr("shiftleft(1L, bit % 64)"))
           .otherwise(F.lit(0).cast("long")) for word in range(WORDS)]
    others = [F.col(f"once{w}").bitwiseAND(F.bitwise_not(own[w])).bitwiseOR(F.col(f"twice{w}").bitwiseAND(own[w]))
              .alias(f"others{w}") for w in range(WORDS)]
    met = met.select("element", F.struct("n", "class").alias("set"), "last", _bit("last.element").alias("last_bit"), *others)
    a, b = met.alias("a"), met.alias("b")
    agree = reduce(Column.__or__, [F.col(f"a.others{w}").bitwiseAND(F.col(f"b.others{w}")) != 0 for w in range(WORDS)])

    def asked(value_in_b: str, value_in_a: str) -> Column:
        return (F.when((F.col("a.last") < F.col("b.last")) & _taken("b.others", "a.last_bit"), F.col(value_in_b))
                .when((F.col("a.last") > F.col("b.last")) & _taken("a.others", "b.last_bit"), F.col(value_in_a)))

    pairs = (a.join(b, (F.col("a.element") == F.col("b.element")) & (F.col("a.set") < F.col("b.set"))
                    & (F.col("a.set.n") >= F.col("b.set.n") * (ratio * (1 - 1e-9))) & agree)
             .select(F.col("a.set.class").alias("a"), F.col("b.set.class").alias("b"),
                     (F.col("a.last") == F.col("b.last")).cast("int").alias("same_last"),
                     asked("b.set.class", "a.set.class").alias("holder"),
                     asked("a.last.element", "b.last.element").alias("element"))
             .groupBy("a", "b").agg((F.count(F.lit(1)) + F.max("same_last")).alias("known"),
                                    F.max("holder").alias("holder"), F.max("element").alias("element"))
             .where("known > 1 OR element IS NOT NULL")
             # Pairs with nothing to look up are spread by their first set.
             .withColumn("holder", F.coalesce("holder", "a")))
    held = sets.select(F.col("class").alias("holder"), "element", F.lit(1).alias("held"))
    return (pairs.join(held, ["holder", "element"], "left")
            .select("a", "b", (F.col("known") + F.coalesce("held", F.lit(0))).alias("shared")).where("shared > 1"))


def _both_ways(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Joint pairs in both directions, and every class with itself."""
    return (pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared"))
            .unionByName(sizes.select(F.col("class").alias("a"), F.col("class").alias("b"), F.col("n").alias("shared"))))


def _similarity(shared, n_a, n_b) -> Column:
    return shared / (n_a + n_b - shared)


def similar_sets(links: DataFrame, item: str, element: str, least: float = 0.6) -> DataFrame:
    """``(a, b, similarity)`` of all items ``a < b`` whose sets have a Jaccard similarity of ``least``.

    ``least`` is above 0.5: different sets that similar share two elements or more, and the
    smaller one has ``least`` times the elements of the larger one at least.
    """
    if not 0.5 < least <= 1:
        raise ValueError("the least similarity must be above 0.5 and at most 1")
    members, sets = equal_sets(links, item, element)
    sizes = sets.select("class", "n").distinct()
    pairs = (joint_pairs(sets, least).join(sizes.toDF("a", "n_a"), "a").join(sizes.toDF("b", "n_b"), "b")
             .select("a", "b", _similarity(F.col("shared"), F.col("n_a"), F.col("n_b")).alias("similarity"))
             .where(F.col("similarity") >= least))
    copies = (members.groupBy("class").count().where("count > 1")
              .select(F.col("class").alias("a"), F.col("class").alias("b"), F.lit(1.0).alias("similarity")))
    named = (pairs.unionByName(copies).join(members.toDF("item_a", "a"), "a").join(members.toDF("item_b", "b"), "b")
             .where((F.col("a") != F.col("b")) | (F.col("item_a") < F.col("item_b"))))
    return named.select(F.least("item_a", "item_b").alias("a"), F.greatest("item_a", "item_b").alias("b"), "similarity")


def most_similar_sets(links: DataFrame, item: str, element: str, count: int = 5) -> DataFrame:
    """``(item, other, similarity, rnk)``: the ``count`` items with the most similar sets, exactly.

    Similarity is Jaccard's, above 0; ties go to the smaller item.  Of the sets that share one
    element only, smaller ones are more similar.  So besides the joint pairs, only the
    ``count + 1`` smallest sets of each element can be among the results (one may be the item's own).
    """
    members, sets = equal_sets(links, item, element)
    sizes = sets.select("class", "n").distinct()

    def first(rows: DataFrame, by: str, *order) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(by).orderBy(*order))
        return rows.withColumn("place", place).where(F.col("place") <= count + 1).drop("place")

    few = first(members, "class", "item").join(sizes, "class")
    joint = (_both_ways(joint_pairs(sets), sizes).join(sizes.toDF("a", "n_a"), "a")
             .join(few.select(F.col("class").alias("b"), F.col("item").alias("other"), F.col("n").alias("n_b")), "b")
             .select(F.col("a").alias("class"), "other",
                     _similarity(F.col("shared"), F.col("n_a"), F.col("n_b")).alias("similarity")))
    smallest = first(sets.select("class", "element").join(few, "class"), "element", "n", "item")
    single = (sets.select("class", "element", F.col("n").alias("n_a"))
              .join(smallest.select("element", F.col("item").alias("other"), F.col("n").alias("n_b")), "element")
              .select("class", "other", _similarity(F.lit(1), F.col("n_a"), F.col("n_b")).alias("similarity")))
    best = first(joint.unionByName(single).groupBy("class", "other").agg(F.max("similarity").alias("similarity")),
                 "class", F.desc("similarity"), "other")
    order = Window.partitionBy("item").orderBy(F.desc("similarity"), "other")
    return (members.join(best, "class").where(F.col("item") != F.col("other"))
            .withColumn("rnk", F.row_number().over(order)).where(F.col("rnk") <= count)
            .select("item", "other", "similarity", "rnk"))


def neighbour_rank(links: DataFrame, node: str, hub: str, damping: float = 0.85,
                   tolerance: float = 1e-4) -> DataFrame:
    """``(node, score)``: PageRank over nodes that share a hub, each pair linked once.

    A node collects its neighbours' scores through its hubs, which counts a neighbour once
    for each shared hub.  The surplus is taken off by the joint pairs.  Links go both ways, so the
    scores solve a symmetric system, and conjugate gradients find them in few rounds, also where
    small groups of nodes settle slowly.  Rounds go on until no score can be further than
    ``tolerance`` (relative) from its final value.  Only four numbers a round reach the driver.
    A node alone in its hubs spreads its score over all nodes; scores add up to 1.
    """
    members, sets = equal_sets(links, node, hub)
    sizes = members.groupBy("class").agg(F.count(F.lit(1)).alias("nodes"))
    surplus = (_both_ways(joint_pairs(sets), sets.select("class", "n").distinct())
               .select(F.col("a").alias("class"), F.col("b").alias("other"), (F.col("shared") - 1).alias("times"))
               .where("times > 0").checkpoint())
    sets = sets.select("class", "element")

    def collected(values: DataFrame) -> DataFrame:
        """(class, total): the values of all different nodes that share a hub, the node's own too."""
        through = sets.join(values, "class").groupBy("element").agg(F.sum("value").alias("value"))
        again = surplus.join(values.withColumnRenamed("class", "other"), "other")
        return (sets.join(through, "element").select("class", "value")
                .unionByName(again.select("class", (-F.col("times") * F.col("value")).alias("value")))
                .groupBy("class").agg(F.sum("value").alias("total")))

    degrees = (collected(sizes.select("class", F.col("nodes").alias("value"))).join(sizes, "class")
               .select("class", "nodes", (F.col("total") - 1).alias("degree")).checkpoint())
    nodes, alone, ends = degrees.agg(
        F.sum("nodes"), F.sum(F.when(F.col("degree") == 0, F.col("nodes")).otherwise(0)),
        F.sum(F.col("nodes") * F.col("degree"))).first()
    # What every node gets at least; nodes without neighbours get no more.
    base = (1 - damping) / (nodes - damping * alone) if nodes else 0.0
    linked = degrees.where("degree > 0")
    # Each node's score for each of its links, and what it still lacks of ``base`` and its neighbours' gifts.
    share = F.lit((1 - alone * base) / ends if ends else 0.0)
    state = (linked.withColumn("share", share)
             .withColumn("lack", base - (1 - damping) * F.col("share") * F.col("degree"))
             .withColumn("step", F.col("lack") / F.col("degree")))

    def lacking() -> tuple[float, float, float]:
        per_link = F.col("lack") / F.col("degree")
        return state.agg(F.sum(F.col("nodes") * F.col("lack") * per_link), F.max(F.abs(per_link)), F.min("share")).first()

    size, most, least = lacking() if ends else (0.0, 0.0, 0.0)
    # A share is off by the largest lack per link over 1 - damping at most.
    while most > (1 - damping) * tolerance * least:
        total = collected(state.select("class", (F.col("nodes") * F.col("step")).alias("value")))
        kept = F.col("degree") * F.col("step") - damping * (F.col("total") - F.col("step"))
        state = (state.join(total, "class")
                 .select("class", "nodes", "degree", "share", "lack", "step", kept.alias("kept")).checkpoint())
        length = size / state.agg(F.sum(F.col("nodes") * F.col("step") * F.col("kept"))).first()[0]
        state = (state.withColumn("share", F.col("share") + length * F.col("step"))
                 .withColumn("lack", F.col("lack") - length * F.col("kept")).drop("kept"))
        before = size
        size, most, least = lacking()
        state = state.withColumn("step", F.col("lack") / F.col("degree") + size / before * F.col("step"))
    scores = (state.select("class", (F.col("share") * F.col("degree")).alias("score"))
              .unionByName(degrees.where("degree = 0").select("class", F.lit(base).alias("score"))))
    return members.join(scores, "class").select(F.col("item").alias(node), "score")
