"""Ranked lexical search: the best-scoring documents for each query text, by an inverted index.

Documents are cut into shards, and each shard lists for every term the documents that
hold it.  A list is stored in blocks with the largest impact in each.  A query goes
through a shard by Block-Max MaxScore:

* Its lists are read from the one that can add most to a score downwards.  Once the lists left
  can't lift an unseen document among the best, they are no longer essential: they only
  add to documents found already.
* In those, a document is dropped as soon as its score, the largest impact of its block and
  all that later lists can add fall short of the best.  Blocks without a document left
  are never decompressed.

The best of each shard are merged to the best of all.  All scores are whole numbers, so
the ranking is exact and the same in every run.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spatula.llm.text import byte_chunks, word_hashes
from spatula.session import new_run_dir, share_with_workers, table

BREAKS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
"""Bytes that end a term: all of ASCII but digits and letters."""
BEST = 50
SHARD_BYTES = 16 << 20
SHARD_ROWS = 1 << 16
BLOCK = 64
QUERY_BYTES = 4 << 20
"""Query texts that are searched for at once; more are taken in turns, so that what each task holds of them stays small."""
NO_KEY = 2**63 - 1
LISTS = "shard long, term long, size int, top int, firsts binary, tops binary, gaps binary, impacts binary, keys binary"


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, and all their terms with repeats."""

    documents: int
    terms: int

    def impacts(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds to a document's score for each unit of its weight, at most a million."""
        spread = 50 + 50 * lengths * self.documents // max(1, self.terms)
        return 1_000_000_000 * counts // (1000 * counts + 20 * spread)

    def weight(self, holders: int) -> int:
        """The weight of a term that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))


def slices(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary column whose rows are the bytes of `values` between `starts`."""
    offsets = np.append(starts, len(values)) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary())


def shard_lists(shard: int, terms: np.ndarray, lengths: np.ndarray, keys: np.ndarray, corpus: Corpus) -> pa.RecordBatch:
    """The term lists of one shard, and a row without a term that holds the documents' keys."""
    # Each word becomes one number for its term and document: plain numbers sort much faster than rows.
    found = pa.array(terms).dictionary_encode()
    different, places = np.unique(found.dictionary.to_numpy(), return_inverse=True)
    pairs = places[found.indices.to_numpy()] * SHARD_ROWS + np.repeat(np.arange(len(lengths)), lengths)
    pairs.sort()
    start = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
    counts = np.diff(start, append=len(pairs))
    terms, owners = different[pairs[start] // SHARD_ROWS], pairs[start] % SHARD_ROWS
    del found, pairs
    impacts = corpus.impacts(counts, lengths[owners]).astype(np.uint32)
    first = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])[: len(terms)])
    sizes = np.diff(first, append=len(terms))
    block = (np.arange(len(terms)) - np.repeat(first, sizes)) % BLOCK == 0
    gaps = np.diff(owners, prepend=0)
    gaps[block] = 0
    blocks = np.flatnonzero(block)
    tops = np.maximum.reduceat(impacts, blocks) if len(blocks) else impacts
    lists = np.searchsorted(blocks, first)
    rows = len(first)
    columns = [
        np.full(rows, shard), terms[first].view(np.int64), sizes.astype(np.int32), (np.maximum.reduceat(impacts, first) if rows else impacts).astype(np.int32),
        slices(owners[blocks].astype(np.uint16), lists), slices(tops, lists), slices(gaps.astype(np.uint16), first), slices(impacts, first),
        pa.nulls(rows, pa.binary()),
    ]
    names = [x.split()[0] for x in LISTS.split(", ")]
    own = {"shard": shard, "size": len(keys), "keys": keys.tobytes()}
    lists = pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)
    return pa.concat_batches([lists, pa.RecordBatch.from_pylist([{x: own.get(x) for x in names}], lists.schema)])


def count_terms(docs: DataFrame) -> Corpus:
    """Size up documents with a column `text`."""
    share_with_workers()
    letter = np.ones(256, bool)
    letter[list(BREAKS)] = False

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = terms = 0
        for batch in batches:
            for _, data, starts in byte_chunks(batch["text"]):
                inside = np.append(letter[data], False)
                begins = inside[:-1] & np.append(True, ~inside[:-2])
                edges = starts[:-1][np.diff(starts) > 0]
                begins[edges] = inside[edges]
                counts = np.add.reduceat(begins, edges, dtype=np.int64) if len(edges) else edges
                documents, terms = documents + int((counts > 0).sum()), terms + int(counts.sum())
        yield pa.RecordBatch.from_pylist([{"documents": documents, "terms": terms}])

    row = docs.select("text").mapInArrow(run, "documents long, terms long").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).first()
    return Corpus(row["documents"] or 0, row["terms"] or 0)


def build_index(docs: DataFrame, corpus: Corpus) -> DataFrame:
    """The term lists of all documents (doc_id, text), shard by shard."""
    share_with_workers()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard = TaskContext.get().partitionId() << 32
        terms, lengths, keys, size = [], [], [], 0
        for batch in batches:
            own = batch["doc_id"].fill_null(NO_KEY).to_numpy()
            for first, data, starts in byte_chunks(batch["text"]):
                for a in range(0, len(starts) - 1, SHARD_ROWS):
                    edges = starts[a : a + SHARD_ROWS + 1]
                    if terms and (size + edges[-1] - edges[0] > SHARD_BYTES or sum(map(len, keys)) + len(edges) > SHARD_ROWS):
                        yield shard_lists(shard, np.concatenate(terms), np.concatenate(lengths), np.concatenate(keys), corpus)
                        shard, terms, lengths, keys, size = shard + 1, [], [], [], 0
                    found, at = word_hashes(data[edges[0] : edges[-1]], edges - edges[0], BREAKS)
                    terms.append(found)
                    lengths.append(np.diff(at))
                    keys.append(own[first + a : first + a + len(edges) - 1])
                    size += edges[-1] - edges[0]
        if terms:
            yield shard_lists(shard, np.concatenate(terms), np.concatenate(lengths), np.concatenate(keys), corpus)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, LISTS)


@dataclass
class TermList:
    """One term's documents in a shard, decompressed as far as needed."""

    weight: int
    size: int
    top: int
    firsts: np.ndarray
    tops: np.ndarray
    gaps: np.ndarray
    impacts: np.ndarray
    whole: tuple[np.ndarray, np.ndarray] | None = field(default=None)

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents in some blocks and what the term adds to their scores."""
        places = blocks[:, None] * BLOCK + np.arange(BLOCK)
        there = places < self.size
        places = np.minimum(places, self.size - 1)
        found = self.firsts[blocks].astype(np.int64)[:, None] + np.cumsum(self.gaps[places], axis=1, dtype=np.int64)
        return found[there], self.impacts[places][there].astype(np.int64) * self.weight

    def read_all(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            self.whole = self.read(np.arange(len(self.firsts)))
        return self.whole


def best_in_shard(lists: list[TermList], documents: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all documents that can be among the best `count` of a shard."""
    lists = sorted(lists, key=lambda x: x.weight * x.top, reverse=True)
    left = [*np.cumsum([x.weight * x.top for x in reversed(lists)])[::-1].tolist(), 0]
    scores = np.zeros(documents, np.int64)
    least = lambda of: int(np.partition(of, -count)[-count]) if len(of) > count else 0
    threshold, essential = 0, 0
    while essential < len(lists) and left[essential] >= threshold:
        found, gains = lists[essential].read_all()
        scores[found] += gains
        essential += 1
        if left[0] - left[essential] > left[essential]:  # Else no score can exceed what the lists left can add.
            threshold = least(scores)
    found = np.flatnonzero((scores > 0) & (scores + left[essential] >= threshold))
    for k in range(essential, len(lists)):
        own = lists[k]
        block = np.searchsorted(own.firsts, found, "right") - 1
        bound = np.where(block >= 0, own.tops[block].astype(np.int64) * own.weight, 0)
        kept = scores[found] + bound + left[k + 1] >= threshold
        found, block = found[kept], block[kept]
        if (needed := np.unique(block[block >= 0])).size:
            places, gains = own.read(needed)
            scores[places] += gains
            threshold = max(threshold, least(scores[found]))
    return found, scores[found]


def search_shards(index: DataFrame, queries: list[tuple[int, np.ndarray]], weights: dict[int, int], count: int) -> DataFrame:
    """The best documents of every shard for each query (number, terms): rows (number, doc_id, score)."""
    share_with_workers()

    def search(group: pa.Table) -> pa.Table:
        lists, keys = {}, None
        for row in group.to_pylist():
            if row["term"] is None:
                keys = np.frombuffer(row["keys"], np.int64)
            else:
                read = lambda name, kind: np.frombuffer(row[name], kind)
                lists[row["term"]] = TermList(
                    weights[row["term"]], row["size"], row["top"], read("firsts", np.uint16), read("tops", np.uint32), read("gaps", np.uint16), read("impacts", np.uint32)
                )
        out = [(np.empty(0, np.int64),) * 3]
        for number, terms in queries:
            if own := [lists[x] for x in terms.tolist() if x in lists]:
                found, scores = best_in_shard(own, len(keys), count)
                order = np.lexsort((keys[found], -scores))[:count]
                out.append((np.full(len(order), number), keys[found[order]], scores[order]))
        return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], ["number", "doc_id", "score"])

    wanted = index.sparkSession.createDataFrame(list(weights), "long").toDF("term")
    rows = index.join(F.broadcast(wanted), "term", "left_semi").unionByName(index.where("term is null"))
    return rows.groupBy("shard").applyInArrow(search, "number long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, count: int = BEST) -> DataFrame:
    """The `count` documents (doc_id, text) that score highest for each query (item_id, text).

    Columns: item_id, rank (from 1), doc_id and score; equal scores rank by doc_id, null
    last.  A document scores, for each different term that it shares with the query,
    more the rarer the term, the more often it occurs and the shorter the document.  Only
    scores above 0 are listed.  Null and empty texts match nothing.  Repeated documents are
    ranked one by one, and so are repeated queries, each with ranks of its own.  Empty
    tables give an empty result, and further columns are ignored.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "lexical_search")
    corpus = count_terms(docs)
    build_index(docs, corpus).write.parquet(f"{path}/index")
    index = spark.read.parquet(f"{path}/index")
    queries.select("item_id", "text").withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{path}/queries")
    asked = spark.read.parquet(f"{path}/queries")
    turns = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    empty = spark.createDataFrame([], "number long, doc_id long, score long")
    empty.write.parquet(f"{path}/found")
    for turn in range(turns):
        texts = asked.where(F.pmod(F.xxhash64("number"), F.lit(turns)) == turn).select("number", "text").toArrow().combine_chunks()
        own = []
        for first, data, starts in byte_chunks(texts["text"]):
            terms, at = word_hashes(data, starts, BREAKS)
            own += [(texts["number"][first + k].as_py(), np.unique(terms[a:b]).view(np.int64)) for k, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True))]
        wanted = spark.createDataFrame(np.unique(np.concatenate([np.empty(0, np.int64), *(x for _, x in own)])).tolist(), "long").toDF("term")
        holders = index.join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("size").alias("holders")).collect()
        weights = {row["term"]: weight for row in holders if (weight := corpus.weight(row["holders"])) > 0}
        search_shards(index, own, weights, count).write.mode("append").parquet(f"{path}/found")
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("score"), "doc_id"))
    best = spark.read.parquet(f"{path}/found").withColumn("rank", rank).where(F.col("rank") <= count)
    return best.join(asked.select("number", "item_id"), "number").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_KEY)).alias("doc_id"), "score")


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that read most like each benchmark item, among all of them."""
    return search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
