"""Mix sources to target shares by entropy balancing.

Of all ways to repeat or drop documents so that every source supplies its target
number of words, entropy balancing picks the one closest to taking each document once.
Its dual is convex with one multiplier per source.  Newton steps solve it, and a
document's rate is the exponential of the multiplier times its size: a source that must
grow repeats its long documents first, one that must shrink drops them first.  Rates are
then rounded into whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from remitlake.llm.common import numbered, read_documents, row_key, saved, word_count

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
#: Newton steps, each halving the interval that holds the multiplier where it would leave it.
NEWTON_STEPS = 80


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """``source``, ``source_size``, ``target`` from rows of ``source`` and ``size``.

    Sources sorted by code point (null last) take the weights in turn and share
    all words by weight.  No target exceeds ``max_repeats`` times its source's
    size; the excess is shared again by weight.  The shares settle at one common
    level per unit of weight, found by ordering sources by where their limit binds.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    limit = F.lit(float(max_repeats)) * F.col("source_size")
    by_limit = Window.orderBy("binds_at", "turn")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (
        totals.withColumn("turn", turn)
        .withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("binds_at", F.col("limit") / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            / F.sum("weight").over(onward),
        )
        # The first source whose limit is not reached sets the level for itself and all after it.
        .withColumn("common", F.min_by("level", F.when(F.col("level") <= F.col("binds_at"), F.struct("binds_at", "turn"))).over(everything))
    )
    target = F.least(F.col("limit"), F.coalesce("common", F.lit(float("inf"))) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def multiplier(sizes: Column, longest: Column, target: Column, max_repeats: int) -> Column:
    """The dual solution of one source, per word, from its documents counted by size (structs of ``size`` and ``n``).

    Minimises the sum over documents of ``rate * log(rate) - rate + 1`` subject to
    ``sum(size * rate) = target`` and ``rate <= max_repeats``.  The dual's gradient and
    curvature are sums over documents, which reduce to sums over the distinct sizes.
    ``longest`` is the greatest size, as a column of its own: every step uses it for every size.
    """
    most = F.lit(float(max_repeats))

    def newton(state: Column, _: Column) -> Column:
        def add(total: Column, doc: Column) -> Column:
            tilt = F.exp(state["at"] * doc["size"] / longest)
            words = doc["n"] * doc["size"]
            return F.struct(
                (total["words"] + words * F.least(tilt, most)).alias("words"),
                (total["slope"] + F.when(tilt < most, words * tilt * doc["size"] / longest).otherwise(0.0)).alias("slope"),
            )

        nothing = F.struct(F.lit(0.0).alias("words"), F.lit(0.0).alias("slope"))

        def move(total: Column) -> Column:
            over = total["words"] > target
            low, high = F.when(over, state["low"]).otherwise(state["at"]), F.when(over, state["at"]).otherwise(state["high"])
            ahead = state["at"] - F.try_divide(total["words"] - target, total["slope"])
            inside = (ahead > low) & (ahead < high)
            met = F.abs(total["words"] - target) < 0.5
            at = F.when(met, state["at"]).when(inside, ahead).otherwise((low + high) / 2)
            return F.struct(at.alias("at"), low.alias("low"), high.alias("high"), met.alias("met"))

        # Once the target is met to the word, the steps that are left cost nothing.
        return F.when(state["met"], state).otherwise(F.aggregate(sizes, nothing, add, move))

    # At the ends even one word alone is repeated as often as allowed, or hardly taken.
    start = F.struct(F.lit(0.0).alias("at"), (longest * -50).alias("low"), (longest * max_repeats).alias("high"), F.lit(False).alias("met"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), start, newton, lambda state: state["at"] / longest)


def _settle(residual: Column, spare: Column) -> Column:
    """Ranks to take once more (+1) or once less (-1) so that a source's rounding error vanishes."""

    def step(state: Column, doc: Column) -> Column:
        more = (state["left"] > doc["size"] / 2) & doc["can_add"]
        less = (state["left"] < -doc["size"] / 2) & doc["can_drop"]
        change = F.when(more, 1).when(less, -1).otherwise(0)
        return F.struct(
            (state["left"] - change * doc["size"]).alias("left"),
            F.when(
                change != 0,
                F.concat(state["changes"], F.array(F.struct(doc["rank"].alias("rank"), change.alias("change")))),
            ).otherwise(state["changes"]).alias("changes"),
        )

    none = F.array().cast("array<struct<rank:bigint,change:int>>")
    start = F.struct(residual.alias("left"), none.alias("changes"))
    return F.aggregate(F.sort_array(spare, asc=False), start, step, lambda s: s["changes"])


def copies(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """``doc_id``, ``key``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` of every row.

    Each source's documents are ranked by falling size and copies are given out
    along the ranks as the sum of rates grows, which keeps a source within half its
    largest document of its target.  A few documents of each order of magnitude then absorb that
    rest.  Only ids and sizes are shuffled, and reruns agree.  A null text has
    size 0; null is a source like any other; repeated rows are rounded one by
    one; an empty table gives an empty result.
    """
    rows = saved(docs.select("doc_id", row_key().alias("key"), "source", word_count().alias("size")))
    histogram = rows.groupBy("source", "size").agg(F.count("*").alias("same_size"))
    # One row per distinct size: as many as the longest text has words, at most.
    worded = F.when(F.col("size") > 0, F.struct("size", F.col("same_size").alias("n")))
    counted = histogram.groupBy(F.col("source").alias("counted")).agg(
        F.sort_array(F.collect_list(worded)).alias("sizes"), F.max("size").cast("double").alias("longest")
    )
    targets = source_targets(rows.select("source", "size"), weights, max_repeats)
    rates = targets.join(counted, F.col("source").eqNullSafe(F.col("counted"))).select(
        F.col("source").alias("of"), "source_size", "target",
        F.when(F.size("sizes") > 0, multiplier(F.col("sizes"), F.col("longest"), F.col("target"), max_repeats)).otherwise(0.0).alias("multiplier"),
    )
    larger = Window.partitionBy("of").orderBy(F.desc("of_size")).rowsBetween(Window.unboundedPreceding, -1)
    rate = F.least(F.exp(F.col("multiplier") * F.col("size")), F.lit(float(max_repeats)))
    ranks = histogram.join(rates, F.col("source").eqNullSafe(F.col("of"))).select(
        "of", F.col("size").alias("of_size"), "same_size", "source_size", "target", rate.alias("rate")
    )
    ranks = saved(ranks.select(
        "of", "of_size", "source_size", "target", "rate",
        F.coalesce(F.sum("same_size").over(larger), F.lit(0)).alias("larger"),
        F.coalesce(F.sum(F.col("same_size") * F.col("rate")).over(larger), F.lit(0.0)).alias("before"),
    ))
    place = F.col("larger") + F.col("among_equals")
    due = F.col("before") + F.col("rate") * F.col("among_equals")
    given = F.floor(due + F.col("rate") + 0.5) - F.floor(due + 0.5)
    rounded = saved(
        numbered(rows, ["source", "size"], [F.col("doc_id")], "among_equals")
        .join(ranks, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")))
        .withColumn("rank", place)
        .withColumn("copies", F.least(given, F.lit(max_repeats)).cast("int"))
    )
    spare = F.struct(
        "size", "rank", (F.col("copies") < max_repeats).alias("can_add"), (F.col("copies") > 0).alias("can_drop")
    )
    changes = (
        rounded.where("size > 0")
        .groupBy("source", F.floor(F.log2("size") * 2).alias("magnitude"))
        .agg(
            F.array_distinct(F.array(
                F.min(F.when(F.col("copies") < max_repeats, spare)), F.max(F.when(F.col("copies") < max_repeats, spare)),
                F.min(F.when(F.col("copies") > 0, spare)), F.max(F.when(F.col("copies") > 0, spare)),
            )).alias("spare"),
            F.sum(F.col("copies") * F.col("size")).alias("taken"),
            F.max("target").alias("target"),
        )
        .groupBy("source")
        .agg(
            F.array_compact(F.flatten(F.collect_list("spare"))).alias("spare"),
            (F.max("target") - F.sum("taken")).alias("residual"),
        )
        .select(F.col("source").alias("changed"), F.explode(_settle(F.col("residual"), F.col("spare"))).alias("c"))
        .select("changed", F.col("c.rank").alias("changed_rank"), F.col("c.change").alias("change"))
    )
    return rounded.join(
        changes,
        F.col("source").eqNullSafe(F.col("changed")) & (F.col("rank") == F.col("changed_rank")),
        "left",
    ).select(
        "doc_id", "key", "source", "size", "source_size", "target",
        (F.col("copies") + F.coalesce("change", F.lit(0))).alias("copies"),
    )


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents as the mix takes them: left out, or repeated up to ``max_repeats`` times."""
    # Identical rows share a key, so their copies are summed and dealt to one of them.
    taken = copies(docs, weights, max_repeats).groupBy("key").agg(F.sum("copies").alias("copies")).where("copies > 0")
    keyed = docs.select(row_key().alias("key"), F.struct(*[F.col(c) for c in docs.columns]).alias("row"))
    repeated = keyed.dropDuplicates(["key"]).join(taken, "key")
    return repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    mixed = copies(read_documents(spark, folder))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
