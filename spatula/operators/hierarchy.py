"""Following parent references upwards through chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatula.session import new_run_dir


def import_waves(candidates: DataFrame, known: DataFrame, key: str = "asset_id", parent: str = "parent_id") -> DataFrame:
    """When each candidate can be imported, if all parents have to be there first.

    ``candidates`` have unique keys; ``known`` holds the keys that are there already.  Adds
    ``import_wave`` (1 for rows without a parent or with a known one, else one more than their
    parent's), or for rows that can't be imported ``held_back_reason`` (``parent_cycle`` or
    ``blocked_parent``) and ``blocked_by``, the first key upwards that is neither known nor a candidate.

    Every round doubles the length of the chains that are followed and stores only the rows
    that were still open.  Chains that end do so at every length up to the longest, so once a
    round ends none of them, all that is left runs into a loop.  The number of rounds grows
    with the logarithm of the longest chain, not of the table.
    """
    spark = candidates.sparkSession
    folder = new_run_dir(spark, "import_waves")
    there = known.select(F.col(key).alias("up")).where("up IS NOT NULL").distinct().withColumn("known", F.lit(True))
    own = candidates.select(F.col(key).alias("up")).withColumn("candidate", F.lit(True))
    start = candidates.select(F.col(key).alias("id"), F.col(parent).alias("up")).join(there, "up", "left").join(own, "up", "left")
    rooted = F.col("up").isNull() | F.col("known").isNotNull()
    blocked = ~rooted & F.col("candidate").isNull()
    start.select(
        "id",
        F.when(~rooted & ~blocked, F.col("up")).alias("up"),
        F.lit(1).alias("steps"),
        F.when(blocked, F.col("up")).alias("blocked_by"),
    ).write.parquet(f"{folder}/0")
    state = spark.read.parquet(f"{folder}/0")
    ended, waiting = state.where("up IS NULL"), state.where("up IS NOT NULL")
    rounds, left, before = 0, waiting.count(), None
    while left and left != before:
        above = ended.unionByName(waiting).select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("blocked_by").alias("by"))
        moved = waiting.drop("blocked_by").join(above, "up").select("id", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), F.col("by").alias("blocked_by"))
        rounds += 1
        moved.write.parquet(f"{folder}/{rounds}")
        moved = spark.read.parquet(f"{folder}/{rounds}")
        ended, waiting = ended.unionByName(moved.where("up IS NULL")), moved.where("up IS NOT NULL")
        left, before = waiting.count(), left
    state = ended.unionByName(waiting)
    reason = F.when(F.col("up").isNotNull(), "parent_cycle").when(F.col("blocked_by").isNotNull(), "blocked_parent")
    waves = state.select(F.col("id").alias(key), F.when(reason.isNull(), F.col("steps")).alias("import_wave"), reason.alias("held_back_reason"), "blocked_by")
    return candidates.join(waves, key)
