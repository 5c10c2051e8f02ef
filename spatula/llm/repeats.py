"""Removing long passages that a corpus holds more than once, byte for byte."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatula.llm.text import BASE, LETTER_VALUES, byte_chunks
from spatula.session import share_with_workers, table

LENGTH = 400
CHUNK = 1 << 18
BUCKET_BYTES = 16 << 20
POSITIONS_AT_ONCE = 1 << 20
DEALT = "bucket long, batch long, known boolean, names binary, places binary, texts binary, counts binary"


def pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A name for each pair of names."""
    names = first * BASE + second
    names ^= names >> np.uint64(29)
    names *= np.uint64(0xBF58476D1CE4E5B9)
    names ^= names >> np.uint64(32)
    return names


def double(data: np.ndarray, length: int) -> np.ndarray:
    """The name of the `length` bytes from each position, by pairing names at offsets 1, 2, 4 and so on."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    names, size = LETTER_VALUES[data], 1
    while size < length:
        offset = min(size, length - size)
        names = pair(names[:-offset], names[offset:])
        size += offset
    return names


def over_windows(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """The least or greatest of every `width` neighbouring values."""
    size = 1
    while size < width:
        offset = min(size, width - size)
        values = best(values[:-offset], values[offset:])
        size += offset
    return values


def deal(names: np.ndarray, places: np.ndarray, texts: np.ndarray, shift: np.uint64, batch: int, known: bool = False) -> Iterator[tuple]:
    """Rows of packed positions for each range of names; `texts` says which text each position is in."""
    if not len(names):
        return
    bucket = (names >> shift).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    used, starts = np.unique(bucket[order], return_index=True)
    for which, part in zip(used.tolist(), np.split(order, starts[1:]), strict=True):
        runs = np.flatnonzero(np.diff(texts[part], prepend=~texts[part[:1]]))
        counts = np.diff(runs, append=len(part))
        yield which, batch, known, names[part].tobytes(), pack(places[part]), texts[part][runs].tobytes(), counts.tobytes()


def pack(places: np.ndarray) -> bytes:
    """32-bit differences, all lowest bytes first: places of one text rise in small steps, so most of this is zeros."""
    return np.diff(places.astype("<i4"), prepend=np.int32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel(), dtype=np.int32)


def rows_to_batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], [x.split(" ")[0] for x in schema.split(", ")])


def batch_numbers() -> Iterator[int]:
    """Different numbers for the batches of all tasks of a stage."""
    return count(TaskContext.get().partitionId() << 32)


def read(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(rows[name].to_pylist()), kind)


def rerank(dealt: DataFrame, returned: str) -> DataFrame:
    """Sort positions by name and keep those whose name is not unique: rows (batch, texts, counts, values).

    The values are packed names or places.  Each batch gets back what it dealt out, so
    that answers take no more rows than questions.  Positions `known` to repeat are kept
    as they are; one place of one text, met in several copies, does not repeat by that.
    """

    def meet(group: pa.Table) -> pa.Table:
        names = read(group, "names", np.uint64)
        places = np.concatenate([*map(unpack, group["places"].to_pylist())])
        counts = read(group, "counts", np.int64)
        texts = np.repeat(read(group, "texts", np.int64), counts)
        sizes = np.array([len(x) // 8 for x in group["names"].to_pylist()])
        kept = np.repeat(group["known"].to_numpy(), sizes)
        order = np.flatnonzero(~kept)
        order = order[np.argsort(names[order], kind="stable")]
        run = np.cumsum(np.diff(names[order], prepend=~names[order[:1]]) != 0) - 1
        first = np.flatnonzero(np.diff(run, prepend=-1))[run]
        other = (texts[order] != texts[order[first]]) | (places[order] != places[order[first]])
        kept[order] = np.bincount(run, other, minlength=1)[run] > 0
        row = np.repeat(np.arange(len(sizes)), sizes)[kept]
        values, texts = (names if returned == "names" else places)[kept], texts[kept]
        ends = np.searchsorted(row, np.arange(1, len(sizes)))
        rows = []
        for which, part, own in zip(group["batch"].to_pylist(), np.split(values, ends), np.split(texts, ends), strict=True):
            starts = np.flatnonzero(np.diff(own, prepend=~own[:1]))
            rows.append((which, own[starts].tobytes(), np.diff(starts, append=len(own)).tobytes(), part.tobytes()))
        return pa.table([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), [pa.int64(), *[pa.binary()] * 3], strict=True)], names=["batch", "texts", "counts", "values"])

    return dealt.groupBy("bucket").applyInArrow(meet, "batch long, texts binary, counts binary, values binary")


def by_text(answers: DataFrame, column: str, join: Callable[[np.ndarray], np.ndarray], kind: type) -> DataFrame:
    """One row per text of each batch: text_hash and `column`, the packed result of `join` over all its values."""

    def collect(group: pa.Table) -> pa.Table:
        texts = np.repeat(read(group, "texts", np.int64), read(group, "counts", np.int64))
        values = read(group, "values", kind)
        order = np.lexsort((values, texts))
        found, starts = np.unique(texts[order], return_index=True)
        parts = np.split(values[order], starts[1:]) if len(found) else []
        return pa.table({"text_hash": found, column: pa.array([join(x).tobytes() for x in parts], pa.binary())})

    return answers.groupBy("batch").applyInArrow(collect, f"text_hash long, {column} binary")


def spans(starts: np.ndarray, length: int) -> np.ndarray:
    """Start and end of each unbroken run of bytes covered by strings of `length` bytes with these sorted starts."""
    breaks = np.flatnonzero(np.diff(starts) > length)
    return np.stack([starts[np.append(0, breaks + 1)], starts[np.append(breaks, -1)] + length], axis=1).astype(np.int32)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What strings of `length` bytes that also start elsewhere cover in each different text.

    `docs` has doc_id, text and text_hash.  Returns text_hash and spans (packed 32-bit
    starts and ends); a text that several rows have is treated as one row here.

    Prefix doubling over positions: names stand for strings, Spark sorts positions by
    name, and positions with a unique name drop out before the strings are doubled.
    At half the length not every position need be sorted: each window of `length` bytes
    holds one half-length string with the least name, equal windows hold the same one,
    and if that is unique in the corpus, so is the window.  That leaves about one
    position in a hundred, and then only windows that may repeat are sorted by the pair
    of their halves' names.  Names have 64 bits.
    """
    share_with_workers()
    half = length // 2
    width = length - half + 1
    total = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    shift = np.uint64(64 - max(1, (int(total) // BUCKET_BYTES).bit_length()))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in zip(batch_numbers(), batches, strict=False):
            found = []
            for first, data, starts in byte_chunks(batch["text"], CHUNK):
                halves = double(data, half)
                for k, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)):
                    if b - a >= length:
                        names = halves[a : b - half + 1]
                        least = over_windows(names, width, np.minimum)
                        edge = np.zeros(width - 1, np.uint64)
                        at = np.flatnonzero(over_windows(np.concatenate([edge, least, edge]), width, np.maximum) == names)
                        found.append((names[at], at, np.full(len(at), batch["text_hash"][first + k].as_py())))
            if found:
                yield rows_to_batch(list(deal(*(np.concatenate(x) for x in zip(*found, strict=True)), shift, number)), DEALT)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = batch_numbers()
        for batch in batches:
            found, size = [], 0
            for first, data, starts in byte_chunks(batch["text"], CHUNK):
                halves = double(data, half)
                for k, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)):
                    names = halves[a : b - half + 1]
                    least = over_windows(names, width, np.minimum)
                    runs = np.flatnonzero(np.diff(least, prepend=~least[:1]))
                    again = np.frombuffer(batch["names"][first + k].as_py(), np.uint64)
                    at = np.flatnonzero(np.repeat(np.isin(least[runs], again), np.diff(runs, append=len(least))))
                    found.append((pair(names[at], names[at + length - half]), at, np.full(len(at), batch["text_hash"][first + k].as_py())))
                    size += len(at)
                if size > POSITIONS_AT_ONCE:
                    yield rows_to_batch(compared(found, next(numbers)), DEALT)
                    found, size = [], 0
            if size:
                yield rows_to_batch(compared(found, next(numbers)), DEALT)

    def compared(found: list[tuple], number: int) -> list[tuple]:
        """Rows for all positions; of those with one name here, all but one are known to repeat and not compared again."""
        names, places, texts = (np.concatenate(x) for x in zip(*found, strict=True))
        _, one, which, counts = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
        sure = counts[which] > 1
        asked = ~sure
        asked[one] = True
        return [*deal(names[asked], places[asked], texts[asked], shift, number), *deal(names[sure], places[sure], texts[sure], shift, number, known=True)]

    again = by_text(rerank(docs.select("text", "text_hash").mapInArrow(sample, DEALT), "names"), "names", np.unique, np.uint64)
    again = again.groupBy("text_hash").agg(F.max("names").alias("names"))
    one_row = docs.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id"))
    candidates = docs.join(again.join(one_row, "text_hash"), ["doc_id", "text_hash"])
    return by_text(rerank(candidates.mapInArrow(windows, DEALT), "places"), "spans", lambda starts: spans(starts, length), np.int32)


def text_hash(text: str) -> Column:
    return F.xxhash64(text)


def second_hash(text: str) -> Column:
    return F.xxhash64(F.lit(1), F.col(text))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte that lies in a string of `length` bytes that also starts anywhere else in the corpus.

    Returns one row per row of `docs`: doc_id, n_bytes, n_removed, n_spans (longest
    removed runs), kept_sha256 and kept (the remaining bytes, which may begin or end
    inside a character).  Strings never cross documents, and all are judged on the
    texts as given.  Null text is empty; text shorter than `length` is kept; of equal
    texts at least that long nothing is kept.  Different texts that share a 64-bit hash,
    about ten pairs among twenty billion, are kept whole.

    The texts are joined to their findings twice, by the same key and with the same
    columns, so that Spark shuffles them once and reads that shuffle again.
    """
    share_with_workers()
    docs = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), F.col("doc_id").isNull().alias("no_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_hash", text_hash("text"))
    # A second hash tells copies from different texts that happen to share the first.
    copies = docs.groupBy("text_hash").agg(F.count("*").alias("copies"), F.min(second_hash("text")).alias("least"), F.max(second_hash("text")).alias("most"))
    same = F.col("least") == F.col("most")
    found = copies.join(repeated_spans(docs, length), "text_hash", "left").select("text_hash", F.when(same, F.col("copies")).otherwise(1).alias("copies"), F.when(same, F.col("spans")).alias("spans"))
    found = docs.select("doc_id", "text_hash").distinct().join(found, "text_hash").select("doc_id", "text_hash", "copies", F.when(F.col("copies") == 1, F.col("spans")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = (batch[x].to_pylist() for x in ("doc_id", "no_id", "copies", "spans"))
            for doc_id, no_id, copies, covered, text in zip(*columns, batch["text"], strict=True):
                data = text.as_buffer().to_pybytes() if len(text.as_buffer()) else b""
                cuts = np.frombuffer(covered or b"", np.int32).tolist()
                if copies > 1 and len(data) >= length:
                    cuts = [0, len(data)]
                edges = [0, *cuts, len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                rows.append((None if no_id else doc_id, len(data), len(data) - len(kept), len(cuts) // 2, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    rows = docs.join(found, ["doc_id", "text_hash"])
    return rows.mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of `documents` without the passages that repeat."""
    return remove_repeats(table(spark, folder, "documents")).drop("kept")
