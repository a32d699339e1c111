"""Mix sources by weights that change over the course of training.

Each source has a schedule: points of (time from 0 to 1, weight), joined by
straight lines.  The integral of a schedule is the source's weight in the whole
mix; its running integral says how many of the source's words training has used
by any time.  Documents of a source stand in a random but fixed order, and a
document is due when the words before it are used up: the running integral is
inverted at that word count.  Sorting all documents by that time gives the
training order.

Only built-in Spark expressions are used.  A hot source is cut into buckets of
its order, so no task handles a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Words a source may give at most, as a multiple of its size.
MOST_REPEATS = 3
#: Documents in one bucket of a source's order, at most about twice as many.
BUCKET_ROWS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, schedules: DataFrame, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target`` and its ``steps``.

    Sources share the size of all together by the integrals of their schedules.
    A target stops at ``most_repeats`` times its source's size, and the others
    share the excess by weight.  ``steps`` holds the schedule's pieces with the
    integral before each.
    """
    later = Window.partitionBy("source").orderBy("time")
    area = (F.col("next_time") - F.col("time")) * (F.col("weight") + F.col("next_weight")) / 2
    step = F.struct("time", "next_time", "weight", "next_weight", "before", F.col("area"))
    pieces = (
        schedules.withColumn("next_time", F.lead("time").over(later))
        .withColumn("next_weight", F.lead("weight").over(later))
        .where("next_time > time")
        .withColumn("area", area)
        .withColumn("before", F.sum("area").over(later) - F.col("area"))
        .groupBy("source")
        .agg(F.sum("area").alias("share"), F.array_sort(F.collect_list(step)).alias("steps"))
    )
    known = sizes.join(pieces, "source")
    # Sources reach their limit in the order of size per weight.  With those before a
    # source at their limits, the rest of the words per rest of the weight is its level.
    filled = Window.orderBy(F.col("source_size") / F.col("share"), "source")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    limit = F.lit(most_repeats) * F.col("source_size")
    rest = F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight = F.sum("share").over(whole) - F.coalesce(F.sum("share").over(before), F.lit(0))
    levels = known.where("share > 0").withColumn("level", rest / weight)
    open_ = F.col("level") * F.col("share") < limit
    final = F.min(F.when(open_, F.struct(F.col("source_size") / F.col("share"), "level"))).over(whole)["level"]
    target = F.least(F.coalesce(final * F.col("share"), limit), limit)
    return levels.select("source", "source_size", "share", "steps", target.cast("double").alias("target"))


def _time_of(used: Column) -> Column:
    """Time at which the running integral of ``steps`` reaches ``used``."""
    step = F.element_at(F.filter("steps", lambda s: s["before"] <= used), -1)
    slope = (step["next_weight"] - step["weight"]) / (step["next_time"] - step["time"])
    wanted = used - step["before"]
    # The root of slope/2 * t**2 + weight * t = wanted, in the form that also holds without slope.
    root = F.sqrt(F.greatest(step["weight"] ** 2 + 2 * slope * wanted, F.lit(0.0)))
    after = F.coalesce(F.try_divide(2 * wanted, step["weight"] + root), F.lit(0.0))
    return F.least(step["time"] + after, step["next_time"])


def plan_mix(docs: DataFrame, schedules: DataFrame, seed: int = 42, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """``docs`` (key, source, size, …) with ``source_size``, ``target``, ``taken`` and ``positions``.

    ``positions`` has the training time of each use of the document, and ``taken``
    is its size times their number.  A use counts when its middle word lies within
    the source's target.  ``source`` must not be null (see ``source_name``);
    sources without a schedule are left out.
    """
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), schedules, most_repeats)
    bits = max(1, (docs.count() // BUCKET_ROWS).bit_length())
    order = F.xxhash64("key", F.lit(seed)).bitwiseAND(F.lit((1 << 63) - 1))
    rows = docs.withColumn("order", order).withColumn("bucket", F.shiftright("order", 63 - bits))
    running = Window.partitionBy("source").orderBy("bucket")
    buckets = (
        rows.groupBy("source", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .withColumn("bucket_start", F.sum("bucket_size").over(running) - F.col("bucket_size"))
        .drop("bucket_size")
        .join(targets, "source")
    )
    inside = Window.partitionBy("source", "bucket").orderBy("order", "key", "size")
    before = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    joined = rows.withColumn("before", before).join(buckets, ["source", "bucket"])
    uses = F.filter(
        F.transform(
            F.sequence(F.lit(0), F.ceil(F.lit(most_repeats)).cast("int") - 1),
            lambda n: F.col("bucket_start") + F.col("before") + n * F.col("source_size"),
        ),
        lambda at: (F.col("size") > 0) & (at + F.col("size") / 2 <= F.col("target")),
    )
    positions = F.transform(uses, lambda at: _time_of(at * F.col("share") / F.col("target")))
    return (
        joined.withColumn("positions", positions)
        .withColumn("taken", F.size("positions") * F.col("size"))
        .select(*docs.columns, "source_size", "target", "taken", "positions")
    )


def in_training_order(rows: DataFrame, position: str = "position") -> DataFrame:
    """Rows sorted by position over all partitions; rows without one come last."""
    order = [F.col(position).asc_nulls_last(), F.col("key")]
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def source_name(source: str) -> Column:
    """Sources as text that is never null and sorts by code point, null last."""
    return F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("~"))


def alternating_schedules(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), swing: float = 0.5) -> DataFrame:
    """Schedules that give the sources, by name, ``weights`` in turn.

    Every other source's weight rises by ``swing`` of itself over the training, the rest fall.
    """
    named = sources.select("source").distinct()
    named = named.withColumn("number", F.row_number().over(Window.orderBy("source")) - 1)
    weight = F.get(F.array(*map(F.lit, weights)), F.col("number") % len(weights))
    turn = F.when(F.col("number") % 2 == 0, -swing).otherwise(swing)
    points = [
        F.struct(F.lit(time).alias("time"), (weight * (1 + turn * side)).alias("weight"))
        for time, side in ((0.0, -1), (1.0, 1))
    ]
    return named.select("source", F.explode(F.array(*points)).alias("p")).select("source", "p.*")


def sized_documents(docs: DataFrame, key: str, source: str, text: str, *more: Column) -> DataFrame:
    """``key``, ``source`` and ``size`` in words of every document."""
    return docs.select(F.col(key).alias("key"), source_name(source).alias("source"), word_count(text).alias("size"), *more)


def mixed_documents(
    docs: DataFrame, seed: int = 42, key: str = "doc_id", source: str = "source", text: str = "text"
) -> DataFrame:
    """The rows of ``docs`` in training order, each as often as the mix uses it, with the same columns."""
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("row")
    rows = sized_documents(docs, key, source, text, row)
    mix = plan_mix(rows, alternating_schedules(rows), seed)
    return in_training_order(mix.select("row", "key", F.explode("positions").alias("position"))).select("row.*")


def word_count(text: str) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
