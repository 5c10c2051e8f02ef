"""Moving documents between shards so that all fill their new capacities with the fewest bytes moved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spatula.llm.joins import if_small
from spatula.session import new_run_dir, table

SHARDS = 40
OLD_SHARDS = 32
RECORD_BYTES = 16
ROWS_PER_BLOCK = 5_000


def transfers(sizes: dict[int, int], capacities: dict[int, int]) -> list[tuple[int, int, int]]:
    """The cheapest flow from old shards to new: rows (old shard, new shard, bytes), in the order they are cut.

    Capacities must add up to at least all sizes.  Every byte that changes its shard
    costs the same and a byte that stays costs nothing, so a flow is cheapest if every
    shard keeps as much as it can hold; how the rest is dealt out does not matter, and
    it fills the free shards one after another.
    """
    flow, free = [], []
    for shard, capacity in sorted(capacities.items()):
        kept = min(sizes.get(shard, 0), capacity)
        flow += [(shard, shard, kept)] if kept else []
        free += [[shard, capacity - kept]] if capacity > kept else []
    for shard, size in sorted(sizes.items()):
        left = size - min(size, capacities.get(shard, 0))
        while left:
            moved = min(left, free[0][1])
            flow.append((shard, free[0][0], moved))
            left -= moved
            free[0][1] -= moved
            if not free[0][1]:
                free.pop(0)
    return sorted(flow, key=lambda x: (x[0], x[0] != x[1], x[1]))


def equal_capacities(total: int, shards: int) -> dict[int, int]:
    return {k: total * (k + 1) // shards - total * k // shards for k in range(shards)}


def reshard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """`docs` with `shard` and `slot`, for new shards of equal size in bytes.

    `docs` has doc_id, text, old_shard and size (bytes).  A row goes where the middle of
    its bytes falls in its old shard's flow, so a new shard misses its capacity by about
    one row at each cut.  Slots number the rows of a shard from 0 without gaps.

    Rows are dealt to blocks by hash, and only sums per block and per shard are ordered,
    so no task holds a whole shard.  Equal rows are ordered among themselves arbitrarily
    and take neighbouring slots.
    """
    spark = docs.sparkSession
    blocks = docs.count() // (ROWS_PER_BLOCK * OLD_SHARDS) + 1
    place = F.xxhash64("doc_id", "size", "text_crc32")
    docs = docs.withColumn("place", place).withColumn("block", F.pmod("place", F.lit(blocks)))
    sums = docs.groupBy("old_shard", "block").agg(F.sum("size").alias("bytes"))
    sizes = {x.old_shard: x.bytes for x in sums.groupBy("old_shard").agg(F.sum("bytes").alias("bytes")).collect()}
    ends: dict[int, list[tuple[int, int]]] = {shard: [] for shard in sizes}
    for old, new, moved in transfers(sizes, equal_capacities(sum(sizes.values()), shards)):
        ends[old].append(((ends[old][-1][0] if ends[old] else 0) + moved, new))
    flow = spark.createDataFrame(list(ends.items()), "old_shard int, flow array<struct<end: long, shard: int>>")
    before = F.sum("bytes").over(Window.partitionBy("old_shard").orderBy("block")) - F.col("bytes")
    sums = sums.withColumn("before", before).drop("bytes").join(flow, "old_shard")
    order = Window.partitionBy("old_shard", "block").orderBy("place", "doc_id")
    middle = F.col("before") + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size") / 2
    placed = (
        docs.join(sums, ["old_shard", "block"])
        .withColumn("middle", middle)
        .withColumn("shard", F.filter("flow", lambda x: x["end"] > F.col("middle"))[0]["shard"])
        .drop("before", "flow", "middle")
    )
    counts = placed.groupBy("old_shard", "block", "shard").agg(F.count("*").alias("rows"))
    first = F.sum("rows").over(Window.partitionBy("shard").orderBy("old_shard", "block")) - F.col("rows")
    counts = counts.select("old_shard", "block", "shard", first.alias("first"))
    number = F.row_number().over(Window.partitionBy("old_shard", "block", "shard").orderBy("place", "doc_id"))
    numbered = placed.withColumn("number", number).join(if_small(counts), ["old_shard", "block", "shard"])
    return numbered.withColumn("slot", F.col("first") + F.col("number") - 1).drop("first", "number", "place", "block")


def write_shards(docs: DataFrame, path: str) -> None:
    """Write rows with `shard` to one folder per shard.

    To rewrite only affected shards of a stored layout, pass the rows of those shards.
    """
    docs.write.partitionBy("shard").parquet(path)


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, text, size (UTF-8 bytes and a record header; null text has none) and text_crc32."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "text", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))


def resharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Spread all of `documents` from 32 shards, dealt by id, over 40 of equal size, and list what the new files hold."""
    docs = sized(table(spark, folder, "documents")).withColumn("old_shard", F.pmod(F.xxhash64("doc_id"), F.lit(OLD_SHARDS)).cast("int"))
    path = new_run_dir(spark, "shards")
    write_shards(reshard(docs), path)
    stored = spark.read.schema("doc_id long, text string, size long, text_crc32 long, old_shard int, slot long, shard int").parquet(path)
    return stored.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "old_shard",
    )
