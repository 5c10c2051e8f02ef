"""Near-duplicate documents: a Jaccard similarity join on word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatula.llm.components import connected_components
from spatula.llm.text import BASE, byte_chunks, mix, shingle_hashes, word_hashes
from spatula.session import share_with_workers, table

SHINGLE_WORDS = 4
PERCENT = 85
LIST_COST = 4
"""Subsets worth enumerating for each shingle of a set, instead of looking the set up in inverted lists."""
BUCKET_BYTES = 16 << 20
BLOCK_SETS = 4_000


def most_missing(size: int, percent: int) -> int:
    """How many shingles of a set of `size` can be missing from a set that is similar to it."""
    return size * (100 - percent) // 100


def light_limit(percent: int) -> int:
    """The largest set size up to which enumerating subsets costs less than scanning lists."""
    size = 1
    while sum(comb(size + 1, gone) for gone in range(most_missing(size + 1, percent) + 1)) <= LIST_COST * (size + 1):
        size += 1
    return size


def text_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts: first row, all sets' shingle hashes end to end, each set's size and its own hash."""
    for first, data, starts in byte_chunks(texts):
        hashes, at = shingle_hashes(*word_hashes(data, starts), words)
        sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
        sizes = np.array([len(x) for x in sets], np.int64)
        names = np.array([mix(x ^ BASE).sum(dtype=np.uint64) for x in sets], np.uint64)
        yield first, np.concatenate(sets), sizes, mix(names + sizes.astype(np.uint64))


def shingled(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, and `node`, a hash of its set of shingles."""
    share_with_workers()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, sizes, names in text_sets(batch["text"], words):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(sizes)), sizes, names.view(np.int64)], ["doc_id", "n_shingles", "node"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, node long")


def shared_shingles(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Shingles that different sets share: rows (node, size, shingle, sets), one for each set that has it.

    Every task deals its shingles out by hash range as packed arrays, so that a shingle
    costs eight bytes in the shuffle.
    """
    share_with_workers()
    total = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    shift = np.uint64(64 - max(1, (int(total) // BUCKET_BYTES).bit_length()))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, sizes, names in text_sets(batch["text"], words):
                owner = np.repeat(np.arange(len(sizes)), sizes)
                bucket = (hashes >> shift).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                used, starts = np.unique(bucket[order], return_index=True)
                rows = []
                for which, part in zip(used.tolist(), np.split(order, starts[1:]), strict=True):
                    owners, counts = np.unique(owner[part], return_counts=True)
                    rows.append((which, hashes[part].tobytes(), names[owners].tobytes(), sizes[owners].tobytes(), counts.tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["bucket", "hashes", "nodes", "sizes", "counts"])

    def meet(group: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(group[name].to_pylist()), kind)
        counts = read("counts", np.int64)
        hashes, nodes, sizes = read("hashes", np.uint64), np.repeat(read("nodes", np.int64), counts), np.repeat(read("sizes", np.int64), counts)
        order = np.argsort(hashes, kind="stable")
        same = np.zeros(len(order) + 1, bool)
        same[1:-1] = hashes[order[1:]] == hashes[order[:-1]]
        order = order[same[1:] | same[:-1]]
        order = order[np.lexsort((nodes[order], hashes[order]))]
        new = np.ones(len(order), bool)
        new[1:] = (hashes[order[1:]] != hashes[order[:-1]]) | (nodes[order[1:]] != nodes[order[:-1]])
        order = order[new]
        _, run, sets = np.unique(hashes[order], return_inverse=True, return_counts=True)
        order, sets = order[sets[run] > 1], sets[run][sets[run] > 1]
        return pa.table({"node": nodes[order], "size": sizes[order], "shingle": hashes[order].view(np.int64), "sets": sets})

    dealt = docs.select("text").mapInArrow(deal, "bucket long, hashes binary, nodes binary, sizes binary, counts binary")
    return dealt.groupBy("bucket").applyInArrow(meet, "node long, size long, shingle long, sets long")


def light_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between small sets, which are similar if they have a large enough subset in common.

    Each set is listed under all its subsets that a similar set can share.  Under one
    subset it is linked to the smallest set there only: if any two sets there are
    similar by what the subset proves, both are similar to the smallest.
    """
    share_with_workers()

    def subsets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for node, size, shingles in zip(frame["node"], frame["size"], frame["shingles"], strict=True):
                values = [int(x) for x in mix(np.asarray(shingles, np.int64).view(np.uint64))]
                for left in range(size - most_missing(size, percent), len(values) + 1):
                    for gone in combinations(values, len(values) - left):
                        rows.append((((sum(values) - sum(gone)) + left * 0x9E3779B97F4A7C15) % 2**64 - 2**63, left, size, node))
            yield pd.DataFrame(rows, columns=["subset", "common", "size", "node"])

    listed = sets.where(F.col("size") <= light_limit(percent)).mapInPandas(subsets, "subset long, common long, size long, node long")
    least = listed.groupBy("subset", "common").agg(F.min(F.struct("size", "node")).alias("least"))
    return (
        listed.join(least, ["subset", "common"])
        .where(100 * F.col("common") >= percent * (F.col("size") + F.col("least.size") - F.col("common")))
        .select("node", F.col("least.node").alias("root"))
        .where("node <> root")
        .distinct()
    )


def heavy_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links between larger sets, found in inverted lists of each set's rarest shingles.

    Sets that meet in a list, directly or through others, form a family; similar sets
    never lie in two families.  A family is compared as a whole in one task, or in one
    task for every two of its blocks if it is large, by counting common shingles.  Each
    task returns a link to one member of each set of similar ones, not every pair.
    """
    share_with_workers()
    sets = sets.where(F.col("size") >= F.floor(F.lit((light_limit(percent) + 1) * percent / 100)))
    listed = sets.select("node", F.explode("rarest").alias("shingle"))
    family = connected_components(listed.join(listed.groupBy("shingle").agg(F.min("node").alias("root")), "shingle").select("node", "root"))
    family = family.unionByName(family.select(F.col("root").alias("node"), "root").distinct())
    blocks = family.groupBy("root").agg((F.count("*") / BLOCK_SETS).cast("int").alias("last"))
    own, other = F.pmod(F.xxhash64("node"), F.col("last") + 1), F.col("other")
    dealt = (
        sets.select("node", "size", "shingles")
        .join(family.join(blocks, "root"), "node")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
        .select("root", F.least("own", other).alias("a"), F.greatest("own", other).alias("b"), "node", "size", "shingles")
    )

    def compare(group: pa.Table) -> pa.Table:
        nodes, sizes = group["node"].to_numpy(), group["size"].to_numpy()
        lists = group["shingles"].combine_chunks()
        lengths = lists.value_lengths().to_numpy()
        _, shingle = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        owner = np.repeat(np.arange(len(nodes)), lengths)
        members = owner[np.argsort(shingle, kind="stable")]
        ends = np.cumsum(np.bincount(shingle)) if len(shingle) else np.zeros(0, int)
        label = np.arange(len(nodes))
        for k, own_shingles in enumerate(np.split(shingle, np.cumsum(lengths)[:-1])):
            met = np.concatenate([members[(ends[x - 1] if x else 0) : ends[x]] for x in own_shingles])
            common = np.bincount(met, minlength=len(nodes))
            alike = 100 * common >= percent * (sizes[k] + sizes - common)
            found = np.unique(label[alike])
            if len(found) > 1:
                label[np.isin(label, found)] = found[0]
        return pa.table({"node": nodes, "root": nodes[label]})

    return dealt.groupBy("root", "a", "b").applyInArrow(compare, "node long, root long").where("node <> root")


def similar_documents(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """Group documents whose sets of word shingles are alike: 100 * common >= percent * all shingles of the two.

    Returns one row per row of `docs`: doc_id, n_shingles and component_id, the smallest
    doc_id reachable over links.  A text with fewer words than a shingle has one shingle;
    null and wordless texts have none and stay alone.  Equal sets are compared once.  A
    row without doc_id gets the component of the others, or null.

    Small sets are joined by enumerating subsets, large ones by scanning inverted lists;
    `light_limit` sets the boundary by cost.  Only shingles that two sets share are kept
    after the first shuffle: a set is dropped if too many of its shingles are its own.
    Shingles and sets are told apart by 64-bit hashes.
    """
    shared = shared_shingles(docs, words)
    ordered = F.sort_array(F.collect_list(F.struct("sets", "shingle")))
    needed = F.col("size") - F.floor(F.col("size") * (100 - percent) / 100)
    sets = (
        shared.groupBy("node", "size")
        .agg(ordered.alias("shared"))
        .where(F.size("shared") >= needed)
        .select("node", "size", F.col("shared.shingle").alias("shingles"), F.slice("shared.shingle", F.lit(1), (F.size("shared") - needed + 1).cast("int")).alias("rarest"))
        .checkpoint()
    )
    roots = connected_components(light_links(sets, percent).unionByName(heavy_links(sets, percent)))
    rows = shingled(docs, words).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "root").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all rows of `documents`."""
    return similar_documents(table(spark, folder, "documents"))
