"""Choosing raw documents that read like a trusted target set, by importance resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatula.llm.text import byte_chunks, shingle_hashes, word_hashes
from spatula.session import share_with_workers, shared_dir, table

SLOTS = 1 << 14
SHARE = 0.5
TARGET_DOCUMENTS = 100_000
"""About how many labelled documents, at most, the target model is fitted on; their ids go to every executor."""


def term_slots(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: the hash slots of all words and word pairs, and the row of each."""
    for first, data, starts in byte_chunks(texts):
        words, at = word_hashes(data, starts)
        pairs, pairs_at = shingle_hashes(words, at, 2)
        rows = np.arange(first, first + len(at) - 1)
        owner = np.concatenate([np.repeat(rows, np.diff(at)), np.repeat(rows, np.diff(pairs_at))])
        yield (np.concatenate([words, pairs]) % np.uint64(SLOTS)).astype(np.int64), owner


def term_model(docs: DataFrame) -> np.ndarray:
    """Log frequencies of hashed words and word pairs over all of `docs`, each slot seen once more than it was."""
    share_with_workers()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for slots, _ in term_slots(batch["text"]):
                counts += np.bincount(slots, minlength=SLOTS)
        yield pa.RecordBatch.from_arrays([np.arange(SLOTS), counts], ["slot", "n"])

    counts = np.ones(SLOTS)
    for slot, n in docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n")).collect():
        counts[slot] += n
    return np.log(counts / counts.sum())


def nth_largest(values: DataFrame, n: int) -> float:
    """The n-th largest number of a one-column table, by counting in ever finer intervals."""
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    while low < high:
        width = (high - low) / 1000
        slot = F.least(F.floor((F.col(name) - low) / width), F.lit(999))
        counts = values.where(F.col(name).between(low, high)).groupBy(slot.alias("slot")).agg(F.count("*").alias("n"), F.min(name).alias("low"), F.max(name).alias("high"))
        for row in sorted(counts.collect(), key=lambda x: -x.slot):
            if n <= row.n:
                low, high = row.low, row.high
                break
            n -= row.n
    return low


def resample(docs: DataFrame, target: DataFrame, share: float = SHARE) -> DataFrame:
    """Draw a share of `docs` without replacement, likelier the more a text resembles `target`.

    Both texts and target are modelled by frequencies of hashed words and word pairs.  A
    document's log_ratio is the log of how much likelier the target model makes it, and
    the documents with the largest sums of log_ratio and Gumbel noise are drawn.  The
    noise is a function of doc_id and text, so that reruns agree.

    Returns one row per row of `docs`: doc_id, log_ratio, draw (that sum), selected.
    Null and wordless texts have log_ratio 0; rows that tie at the limit are all drawn.
    """
    ratio = term_model(target) - term_model(docs)
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ratios = np.zeros(len(batch))
            for slots, owner in term_slots(batch["text"]):
                ratios += np.bincount(owner, shared.value[slots], minlength=len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["chance"], ratios], ["doc_id", "chance", "log_ratio"])

    shared_dir(docs.sparkSession)
    chance = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text", chance.alias("chance")).mapInArrow(score, f"doc_id {doc_id}, chance double, log_ratio double")
    drawn = scored.select("doc_id", "log_ratio", (F.col("log_ratio") - F.log(-F.log("chance"))).alias("draw")).checkpoint()
    wanted = round(drawn.count() * share)
    least = nth_largest(drawn.select("draw"), wanted) if wanted else float("inf")
    return drawn.withColumn("selected", F.col("draw") >= F.lit(least))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw half of `documents` by likeness to those that `labels` calls good and not toxic."""
    docs = table(spark, folder, "documents")
    good = table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    if (total := good.count()) > TARGET_DOCUMENTS:
        good = good.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 62)) < (TARGET_DOCUMENTS << 62) // total)
    return resample(docs, docs.join(F.broadcast(good), "doc_id", "left_semi"))
