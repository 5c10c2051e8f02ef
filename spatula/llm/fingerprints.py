"""Document fingerprints (SimHash) that stay close when a text changes a little."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatula.llm.text import BASE, byte_chunks, mix, shingle_hashes, word_hashes
from spatula.operators.skew import hot_keys, split_hot_join
from spatula.session import share_with_workers, shared_dir, table

BITS = 128
TERM_WORDS = 2
TERMS_AT_ONCE = 1 << 15
PART_BYTES = 32 << 20
RADIUS = 3
HOT_ROWS = 100_000


def fingerprints(texts: pa.Array) -> np.ndarray:
    """A row of BITS / 64 numbers for each text.

    Terms are pairs of neighbouring words and weigh 1 plus the logarithm of their count.
    Each bit is the sign of the weighted vote of all terms' hashes.  A text without
    words has all bits 0.
    """
    out = np.zeros((len(texts), BITS // 64), np.uint64)
    for first, data, starts in byte_chunks(texts):
        terms, at = shingle_hashes(*word_hashes(data, starts), TERM_WORDS)
        for k, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True), first):
            if a == b:
                continue
            found, counts = np.unique(terms[a:b], return_counts=True)
            weights = (1 + np.log(counts)).astype(np.float32)
            votes = np.full(BITS, -weights.sum() / 2, np.float32)
            for c in range(0, len(found), TERMS_AT_ONCE):
                part = found[c : c + TERMS_AT_ONCE]
                hashes = np.stack([mix(part + BASE * np.uint64(j)) for j in range(BITS // 64)], axis=1)
                votes += weights[c : c + TERMS_AT_ONCE] @ np.unpackbits(hashes.view(np.uint8), axis=1).astype(np.float32)
            out[k] = np.packbits(votes > 0).view(np.uint64)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of the angle that the differing bits of two fingerprints stand for, from 0 to 1."""
    return np.clip(np.cos(np.pi * np.bitwise_count(a ^ b).sum(axis=1) / BITS), 0, 1)


def within_radius(prints: DataFrame, radius: int) -> DataFrame:
    """All pairs of different fingerprints that differ in at most `radius` bits: rows (a, b, distance), a < b.

    `prints` has a column `fingerprint` of hexadecimal text; equal ones count once.  The
    bits are cut into radius + 2 blocks.  Two fingerprints in the radius agree in at
    least two blocks, so a table for each two blocks, keyed by their bits, finds them all.
    A pair is taken from the table of the first two blocks in which it agrees.  Keys with
    more than HOT_ROWS fingerprints are split over several tasks.
    """
    cuts = [BITS // 4 * k // (radius + 2) for k in range(radius + 3)]
    block = lambda name, k: F.substring(name, cuts[k] + 1, cuts[k + 1] - cuts[k])
    choices = list(combinations(range(radius + 2), 2))
    keys = F.array(*[F.concat(block("fingerprint", i), block("fingerprint", j)) for i, j in choices])
    words = [F.conv(F.substring("fingerprint", 8 * k + 1, 8), 16, 10).cast("long") for k in range(BITS // 32)]
    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    tables = distinct.select("fingerprint", *[x.alias(f"w{k}") for k, x in enumerate(words)], F.posexplode(keys).alias("choice", "key"))
    key = ["choice", "key"]
    hot = hot_keys(tables.groupBy(key).agg(F.count("*").alias("rows")), key, "rows", HOT_ROWS)
    side = lambda name: tables.select(*key, F.col("fingerprint").alias(name), *[F.col(f"w{k}").alias(f"{name}{k}") for k in range(len(words))])
    distance = sum((F.bit_count(F.col(f"a{k}").bitwiseXOR(F.col(f"b{k}"))) for k in range(len(words))), F.lit(0))
    first = F.lit(False)
    for which, (i, j) in enumerate(choices):
        earlier = [block("a", k) == block("b", k) for k in range(j) if k != i]
        first = first | ((F.col("choice") == which) & ~reduce(lambda x, y: x | y, earlier, F.lit(False)))
    pairs = split_hot_join(side("a"), side("b"), key, "inner", hot).where("a < b")
    return pairs.select("a", "b", "choice", distance.alias("distance")).where(F.col("distance") <= radius).where(first).select("a", "b", "distance")


def count_near(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add `n_near`: how many other fingerprints of the table differ from a row's own in at most `radius` bits.

    Equal fingerprints count once.  Null has none.  `prints` is read several times, so
    it should be a written or checkpointed table.
    """
    pairs = within_radius(prints, radius)
    near = pairs.select(F.explode(F.array("a", "b")).alias("fingerprint")).groupBy("fingerprint").agg(F.count("*").alias("n_near"))
    hot = hot_keys(prints.groupBy("fingerprint").agg(F.count("*").alias("rows")), "fingerprint", "rows")
    return split_hot_join(prints, near, "fingerprint", "left", hot).fillna(0, ["n_near"])


def with_neighbours(docs: DataFrame) -> DataFrame:
    """Documents dealt to partitions in runs of falling doc_id, each run followed by the first document of the next.

    Adds `part` and `own` (false for the copied follower).  The last document is
    followed by the very first.  Runs are cut at real ids, chosen by hash, so that their
    number follows the size of the texts.
    """
    share_with_workers()
    rows, total, last = docs.select(F.count("*"), F.sum(F.octet_length("text")), F.max("doc_id")).first()
    parts = int(total or 0) // PART_BYTES + 1
    cut = docs.select("doc_id").where((F.pmod(F.xxhash64("doc_id"), F.lit(max(1, rows // (4 * parts)))) == 0) | (F.col("doc_id") == last))
    ends = np.array(sorted({x.doc_id for x in cut.collect()} - {None}), np.int64)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
            part = np.searchsorted(ends, ids)
            firsts = np.flatnonzero(np.isin(ids, ends))
            follows = (part[firsts] + 1) % max(len(ends), 1)
            rows = np.concatenate([np.arange(len(ids)), firsts])
            own = np.arange(len(rows)) < len(ids)
            found = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([found["doc_id"], found["text"], np.concatenate([part, follows]), own], ["doc_id", "text", "part", "own"])

    dealt = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(route, "doc_id long, text string, part long, own boolean")
    return dealt.repartition(max(len(ends), 1), "part").sortWithinPartitions("part", F.desc("own"), F.desc_nulls_last("doc_id"), "text")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its last third replaced from the next document.

    The next document has the next smaller doc_id; after the smallest comes the largest.
    The last floor(n_chars / 3) characters give way to as many from the next one's start,
    or to all it has.  Returns one row per row of `docs`: doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited and near_next (likeness of the
    fingerprint to that of the edited text and of the next document).

    Null text is empty; rows with equal doc_id follow each other by text; rows without
    one come last.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        for batch in (*batches, None):
            if batch is not None:
                waiting += zip(*(batch[x].to_pylist() for x in ("part", "own", "doc_id", "text")), strict=True)
            elif waiting:
                waiting.append(waiting[-1])
            if len(waiting) < 2:
                continue
            texts = [x[3] for x in waiting]
            edited = [a[: len(a) - len(a) // 3] + b[: len(a) // 3] for a, b in zip(texts, texts[1:], strict=False)]
            own, changed = fingerprints(pa.array(texts)), fingerprints(pa.array(edited))
            kept = np.flatnonzero([x[1] for x in waiting[:-1]])
            name = lambda prints: pa.array([prints[k].tobytes().hex() for k in kept], pa.string())
            columns = [
                pa.array([waiting[k][2] for k in kept], pa.int64()),
                pa.array([len(texts[k]) for k in kept], pa.int64()),
                pa.array([hashlib.sha256(edited[k].encode()).hexdigest() for k in kept], pa.string()),
                name(own),
                name(changed),
                pa.array(likeness(own[:-1], changed)[kept]),
                pa.array(likeness(own[:-1], own[1:])[kept]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
            waiting = waiting[-1:]

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_neighbours(docs).mapInArrow(run, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all of `documents` and of their edited texts, with the number of near fingerprints."""
    shared_dir(spark)
    return count_near(edited_fingerprints(table(spark, folder, "documents")).checkpoint())
