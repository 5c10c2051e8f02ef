"""Mixing text sources to target weights that may change over the course of training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spatula.llm.joins import if_small
from spatula.session import new_run_dir, shared_dir, table

MAX_REPEATS = 3
ROWS_PER_STRETCH = 2_000
BYTES_PER_STRETCH = 32 << 20

Schedule = Sequence[tuple[float, float]]
"""A source's weight over the course of training: (time, weight) with times from 0 to 1, joined by straight lines, not 0 throughout."""

SCHEDULES: Sequence[Schedule] = (((0.0, 1.0), (1.0, 1.0)), ((0.0, 3.0), (1.0, 1.0)), ((0.0, 1.5), (1.0, 4.5)))
"""Weights of 1, 2 and 3 on average: steady, falling and rising."""

WORD = r"[^\x20\x09-\x0D]+"


def pieces(schedule: Schedule) -> list[tuple[float, float, float, float]]:
    """Start, weight there, end and weight there of each stretch of time in which the source is read."""
    found = [(*start, *end) for start, end in zip(schedule[:-1], schedule[1:], strict=True)]
    return [(t0, w0, t1, w1) for t0, w0, t1, w1 in found if t1 > t0 and w0 + w1 > 0]


def mean_weight(schedule: Schedule) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for t0, w0, t1, w1 in pieces(schedule))


def source_targets(sizes: DataFrame, max_repeats: float = MAX_REPEATS, schedules: Sequence[Schedule] = SCHEDULES) -> DataFrame:
    """Words each source should give to the mix: one row per source with `schedule`, `weight`, `source_size` and `target`.

    `sizes` has one row per source (`source`, `source_size`).  Sources in code-point
    order, null last, take the schedules in turn, again and again (`schedule` is its
    index), and weigh what theirs gives on average over the training.  Their targets add
    up to all words; a target stops at `max_repeats` times its source and the others
    share what is left by weight.  With sources in order of their limit per unit of
    weight, the level reached if all earlier ones are full rises to the true level and
    then falls, so the true level is its maximum and no iteration is needed.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.sum("limit").over(by_limit) - F.col("limit")
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(by_limit) + F.col("weight")
    return (
        sizes.withColumn("schedule", (F.row_number().over(ordered) - 1) % len(schedules))
        .withColumn("weight", F.get(F.array(*[F.lit(mean_weight(x)) for x in schedules]), "schedule"))
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("level", (F.sum("source_size").over(everything) - full) / open_weight)
        .withColumn("level", F.max("level").over(everything))
        .select("source", "schedule", "source_size", "weight", F.least("limit", F.col("weight") * F.col("level")).alias("target"))
    )


def demand_time(share: Column, schedule: Schedule) -> Column:
    """When, from 0 to 1, a source has given `share` of its target under a weight schedule.

    The demand up to a time is the integral of the weights, a quadratic on each piece,
    which is solved for the time.
    """
    total = mean_weight(schedule)
    before, time = 0.0, F.lit(0.0)
    for t0, w0, t1, w1 in pieces(schedule):
        rest = share * total - before
        root = F.sqrt(F.greatest(w0 * w0 + 2 * (w1 - w0) / (t1 - t0) * rest, F.lit(0.0)))
        time = F.when(rest > 0, F.least(t0 + 2 * rest / (w0 + root), F.lit(t1))).otherwise(time)
        before += (t1 - t0) * (w0 + w1) / 2
    return time


def demand_share(time: Column, schedule: Schedule) -> Column:
    """The share of its target that a source has given by `time`: the inverse of `demand_time`."""
    given = F.lit(0.0)
    for t0, w0, t1, w1 in pieces(schedule):
        spent = F.least(F.greatest(time - t0, F.lit(0.0)), F.lit(t1 - t0))
        given = given + spent * (w0 + spent * ((w1 - w0) / (t1 - t0) / 2))
    return given / mean_weight(schedule)


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def planned_rows(docs: DataFrame, max_repeats: float = MAX_REPEATS, schedules: Sequence[Schedule] = SCHEDULES) -> DataFrame:
    """The plan of `mix_sources` with each row of `docs` as `row` (null if never read), its `source` and its `middle`.

    `middle` is where the middle of the document lies in its source, in words; no two
    documents with words share it, equal rows included.  Windows see one short stretch of
    a source at a time, so that they hold few texts at once, and stretches beyond the
    source's target leave their texts behind.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), "doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count("text").alias("size")
    ).withColumn("place", F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", "source"), 2))
    total = docs.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    stretches = max(total["rows"] // ROWS_PER_STRETCH, total["bytes"] // BYTES_PER_STRETCH) + 1
    rows = rows.withColumn("stretch", F.floor(F.col("place") / F.lit(2**62 // stretches + 1)))
    sums = rows.groupBy("source", "stretch").agg(F.sum("size").alias("stretch_size"))
    sources = sums.groupBy("source").agg(F.sum("stretch_size").alias("source_size"))
    earlier = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("stretch_size").over(earlier), F.lit(0)))
    in_order = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    given = [F.sum(F.when(F.col("schedule") == k, F.col("target")).otherwise(0.0)).over(in_order) for k in range(len(schedules))]
    targets = source_targets(sources, max_repeats, schedules).withColumn("given", F.array(*given))
    key = lambda name: F.coalesce(F.concat(F.lit("="), F.col(name)), F.lit("null"))
    plan = sums.withColumn("key", key("source")).join(targets.withColumn("key", key("source")).drop("source"), "key")
    plan = if_small(plan.drop("source", "stretch_size").checkpoint())
    within = Window.partitionBy("key", "stretch").orderBy("place", "doc_id", "size")
    placed = (
        rows.withColumn("key", key("source"))
        .join(plan, ["key", "stretch"])
        .withColumn("row", F.when(F.col("before") < F.col("target"), F.col("row")))
        .withColumn("middle", F.col("before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2)
    )
    reads = F.when(F.col("size") > 0, F.greatest(F.ceil((F.col("target") - F.col("middle")) / F.col("source_size")), F.lit(0))).otherwise(0)
    share = lambda k: (F.col("middle") + k * F.col("source_size")) / F.col("target")
    time = lambda k: F.coalesce(*[F.when(F.col("schedule") == x, demand_time(share(k), schedule)) for x, schedule in enumerate(schedules)])
    read_by = lambda time: sum((F.get("given", F.lit(x)) * demand_share(time, schedule) for x, schedule in enumerate(schedules)), F.lit(0.0))
    position = lambda time: F.least(read_by(time) / F.aggregate("given", F.lit(0.0), lambda a, b: a + b), F.lit(1.0))
    return placed.withColumn("reads", reads.cast("int")).select(
        F.when(F.col("reads") > 0, F.col("row")).alias("row"),
        "source",
        "middle",
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("reads")).alias("taken"),
        F.when(F.col("reads") > 0, F.transform(F.transform(F.sequence(F.lit(0), F.col("reads") - 1), time), position)).otherwise(F.array().cast("array<double>")).alias("positions"),
        "text_hash",
    )


def mix_sources(docs: DataFrame, max_repeats: float = MAX_REPEATS, schedules: Sequence[Schedule] = SCHEDULES) -> DataFrame:
    """Plan how often, and when, training reads each document.

    Returns one row per row of `docs`: doc_id, size (words), source_size, target (of the
    source), taken (words read, repeats counted), positions (one per reading: the share of
    the whole mix that is read by then) and text_hash, which tells rows with the same
    doc_id apart.

    The documents of a source lie end to end in a fixed random order and are read round
    and round until the source's target is met; a document is read once more if its
    middle lies before the end.  Each reading's place in that sequence is the source's
    word demand, and the source's weight schedule turns demand into time.  At any time the
    sources are so read in proportion to their weights then, those at their limit less.
    As the weights need not add up to the same at all times, the words that all sources
    have given by then turn the time into a position.  `schedules` are dealt to the
    sources as in `source_targets`.

    Null text has size 0 and is never read; a null source is a source; equal rows are
    read as often as their places say; an empty table gives an empty plan.
    """
    return planned_rows(docs, max_repeats, schedules).drop("row", "source", "middle")


def reading_order(docs: DataFrame, max_repeats: float = MAX_REPEATS, schedules: Sequence[Schedule] = SCHEDULES) -> DataFrame:
    """The mixed corpus itself: each row once per reading that `mix_sources` plans, its columns unchanged, sorted by position."""
    plan = planned_rows(docs, max_repeats, schedules)
    return plan.select("row", "source", "middle", F.explode("positions").alias("position")).sort("position", "middle", "source").select("row.*")


def write_mix(docs: DataFrame, path: str, max_repeats: float = MAX_REPEATS, schedules: Sequence[Schedule] = SCHEDULES) -> None:
    """Write the mixed corpus under `path`/mixed=true, in reading order, and list the documents it leaves out under `path`/mixed=false.

    Each reading holds the document as `row` (null if left out), its `position`, and
    doc_id, size, source_size, target, `source` and `middle` as in `planned_rows`.
    """
    plan = planned_rows(docs, max_repeats, schedules)
    readings = plan.select("row", "doc_id", "size", "source_size", "target", "source", "middle", F.explode_outer("positions").alias("position"))
    readings.withColumn("mixed", F.col("position").isNotNull()).sort("mixed", "position", "middle", "source").write.partitionBy("mixed").parquet(path, compression="zstd")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the whole `documents` table and list what the written mix takes of each document."""
    docs = table(spark, folder, "documents")
    path = new_run_dir(spark, "mix")
    write_mix(docs, path)
    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, size long, source_size long, target double"
    stored = spark.read.schema(f"row struct<text: string>, {columns}, source string, middle double, position double, mixed boolean").parquet(path)
    document = ["doc_id", "size", "source_size", "target"]
    read = stored.where("mixed").withColumn("words", word_count("row.text")).groupBy(*document, "source", "middle")
    read = read.agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list("position")).alias("positions"))
    left_out = stored.where("not mixed").select(*document, F.lit(0).cast("long").alias("taken"), F.array().cast("array<double>").alias("positions"))
    return read.drop("source", "middle").union(left_out)
