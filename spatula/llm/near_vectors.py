"""Near-duplicate embeddings: groups of vectors that point almost the same way.

Candidates come from an inverted multi-index.  Vectors are cut in halves and each half
has its own small codebook, so that a pair of codes names a cell of a product grid that
is far finer than either codebook.  Every vector is filed in the cell of its nearest codes
and looks for others in the cells next nearest, visited in the order of their distance
(the multi-sequence order), as many as it takes to reach the target recall.  Each candidate
is then verified by its exact cosine.

A large group of near copies would fill one cell with vectors that all link to each
other.  Such groups show in the sample that the codebooks are fitted on.  All vectors
within half the search angle of a group's centre are linked by the triangle inequality and are
counted, not compared; only vectors just outside are compared with them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spatula.llm.components import connected_components
from spatula.llm.vectors import common_length, is_finite, matrix
from spatula.session import new_run_dir, share_with_workers, table

LEAST_COSINE = 0.95
RECALL = 0.999
SAMPLE_ROWS = 4096
"""Vectors that the codebooks, the number of visited cells and the centres of large groups are fitted on."""
CELL_ROWS = 64
MOST_CODES = 256
BALL_SHARE = 1 / 128
"""Share of the sample from which on near copies count as a large group."""
BLOCK_ROWS = 2048
"""Rows of a cell that are compared at once; larger cells are dealt out in blocks."""
MARGIN = 1e-6


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, the number of cells to visit, and the centres of large groups."""

    codes: tuple[np.ndarray, np.ndarray]
    visits: int
    centres: np.ndarray
    angle: float

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cells to visit for each vector, nearest first; the first is its own."""
        half = vectors.shape[1] // 2
        orders, costs = [], []
        for part, codes in zip((vectors[:, :half], vectors[:, half:]), self.codes, strict=True):
            distance = (codes**2).sum(axis=1) - 2 * part @ codes.T
            orders.append(np.argsort(distance, axis=1, kind="stable"))
            costs.append(np.take_along_axis(distance, orders[-1], axis=1))
        # The n-th nearest cell is at places (i, j) of both orders with (i + 1) * (j + 1) <= n.
        i, j = np.array([(i, j) for i in range(len(self.codes[0])) for j in range(len(self.codes[1])) if (i + 1) * (j + 1) <= self.visits]).T
        first = np.argsort(costs[0][:, i] + costs[1][:, j], axis=1, kind="stable")[:, : self.visits]
        return np.take_along_axis(orders[0][:, i] * len(self.codes[1]) + orders[1][:, j], first, axis=1)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Own cell, visited cells (padded with -1) and whether the own cell is a large group, for each vector.

        Large groups are cells too, numbered after those of the grid.  Vectors in one visit
        no cell of the grid; others visit a large group if it can hold near vectors of theirs.
        """
        visited = self.nearest_cells(vectors)
        own = visited[:, 0].copy()
        grouped = np.zeros(len(vectors), bool)
        if len(self.centres):
            apart = np.arccos(np.clip(vectors @ self.centres.T, -1, 1))
            best = apart.argmin(axis=1)
            grouped = apart.min(axis=1) <= self.angle / 2 - MARGIN
            names = len(self.codes[0]) * len(self.codes[1]) + np.arange(len(self.centres))
            near = np.where(apart <= self.angle * 1.5 + MARGIN, names, -1)
            own[grouped] = names[best[grouped]]
            visited[grouped] = -1
            near[grouped, best[grouped]] = -1
            visited = np.hstack([visited, near])
        return own, visited, grouped


def codebook(points: np.ndarray, count: int, seed: np.random.Generator) -> np.ndarray:
    """`count` codes for points, by k-means."""
    codes = points[seed.permutation(len(points))[:count]].copy()
    for _ in range(8):
        nearest = ((codes**2).sum(axis=1) - 2 * points @ codes.T).argmin(axis=1)
        for k in np.unique(nearest):
            codes[k] = points[nearest == k].mean(axis=0)
    return codes


def group_centres(sample: np.ndarray, angle: float) -> np.ndarray:
    """Centres of the large groups of near copies in a sample, the largest first."""
    near = sample @ sample.T >= np.cos(angle)
    left, centres = np.ones(len(sample), bool), []
    while True:
        counts = near @ left.astype(np.float32) * left
        if counts.max() < max(3, BALL_SHARE * len(sample)):
            return np.array(centres).reshape(-1, sample.shape[1])
        centre = sample[near[counts.argmax()] & left].mean(axis=0)
        centre /= np.linalg.norm(centre)
        inside = sample @ centre >= np.cos(angle / 2)
        if (inside & left).sum() >= max(3, BALL_SHARE * len(sample) / 2):
            centres.append(centre)
        left &= ~(near[counts.argmax()] | inside)


def fit_index(sample: np.ndarray, rows: int, cosine: float, recall: float) -> MultiIndex:
    """An index for `rows` unit vectors.

    The number of visited cells is the least that finds the target share of made-up partners
    at exactly the least cosine, which are harder to find than any closer ones.
    """
    seed = np.random.default_rng(11)
    half = sample.shape[1] // 2
    count = int(min(MOST_CODES, max(1, np.sqrt(rows / CELL_ROWS)), len(sample)))
    codes = codebook(sample[:, :half], count, seed), codebook(sample[:, half:], count, seed)
    angle = float(np.arccos(cosine))
    sideways = seed.normal(size=sample.shape)
    sideways -= (sideways * sample).sum(axis=1)[:, None] * sample
    partners = cosine * sample + np.sin(angle) * sideways / np.maximum(np.linalg.norm(sideways, axis=1), 1e-300)[:, None]
    visits = 1
    while True:
        index = MultiIndex(codes, min(visits, count * count), np.empty((0, sample.shape[1])), angle)
        a, b = index.nearest_cells(sample), index.nearest_cells(partners)
        found = (a == b[:, :1]).any(axis=1) | (b == a[:, :1]).any(axis=1)
        if found.mean() >= recall or visits >= count * count:
            return MultiIndex(codes, index.visits, group_centres(sample, angle), angle)
        visits += max(1, visits // 4)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    vectors /= np.maximum(np.abs(vectors).max(axis=1), 1e-300)[:, None]
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def filed(distinct: DataFrame, index: MultiIndex) -> DataFrame:
    """Each vector with its own cell, the cells it visits and whether it is in a large group."""
    share_with_workers()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own, visited, grouped = index.cells(unit(matrix(batch["vector"])))
                there = visited >= 0
                lists = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(there.sum(axis=1))]).astype(np.int32), visited[there])
                yield pa.RecordBatch.from_arrays([*batch.columns, own, lists, grouped], [*batch.schema.names, "cell", "visited", "grouped"])

    schema = ", ".join(f"{name} {kind}" for name, kind in distinct.dtypes)
    return distinct.mapInArrow(run, f"{schema}, cell long, visited array<long>, grouped boolean")


def blocks(rows: DataFrame, cell: str) -> dict[int, int]:
    """How many blocks each cell with more than one needs; there are at most as many cells as the grid has."""
    counts = rows.groupBy(cell).count().where(F.col("count") > BLOCK_ROWS).collect()
    return {row[cell]: -(-row["count"] // BLOCK_ROWS) for row in counts}


def compared(rows: DataFrame, cosine: float) -> DataFrame:
    """Links verified in each block of each cell: rows (number, links, node, root).

    `links` counts the linked rows there, copies included, and `root` is the smallest node
    that links lead to within the block.  A pair that meets in two cells counts in the smaller one.
    """
    share_with_workers()
    visits = rows.select("*", F.explode("visited").alias("at"))
    shelves, queues = blocks(rows, "cell"), blocks(visits, "at")

    def parts(cell: str, sizes: dict[int, int]) -> Column:
        known = F.create_map(*[F.lit(x) for item in sizes.items() for x in item]) if sizes else F.lit(None)
        return F.coalesce(F.try_element_at(known, F.col(cell)), F.lit(1)) if sizes else F.lit(1)

    every = lambda count: F.explode(F.sequence(F.lit(0), count - 1))
    one = lambda count: F.pmod(F.xxhash64("number"), count).cast("int")
    kept = ["number", "node", "copies", "vector", "cell", "visited"]
    members = rows.select(*kept, F.col("cell").alias("at"), one(parts("cell", shelves)).alias("shelf"), every(parts("cell", queues)).alias("queue"), F.lit(True).alias("member"))
    guests = visits.select(*kept, "at", every(parts("at", shelves)).alias("shelf"), one(parts("at", queues)).alias("queue"), F.lit(False).alias("member"))

    def meet(group: pa.Table) -> pa.Table:
        here = group["at"][0].as_py()
        member = group["member"].to_numpy()
        sides = [group.filter(pa.array(member)).combine_chunks(), group.filter(pa.array(~member)).combine_chunks()]
        out = []
        if all(len(side) for side in sides):
            shelf, queue = sides
            read = lambda side, name: side[name].to_numpy()
            pairs = []
            left = unit(matrix(shelf["vector"].combine_chunks()))
            for k in range(0, len(queue), BLOCK_ROWS):
                right = unit(matrix(queue["vector"].slice(k, BLOCK_ROWS).combine_chunks()))
                a, b = np.nonzero(left @ right.T >= cosine)
                pairs.append((a, b + k))
            a, b = np.concatenate([x for x, _ in pairs]), np.concatenate([x for _, x in pairs])
            number, other, home = read(shelf, "number")[a], read(queue, "number")[b], read(queue, "cell")[b]
            # Visitors from other cells meet the same partner again at home if that partner visits them.
            owners = np.repeat(np.arange(len(shelf)), shelf["visited"].combine_chunks().value_lengths().to_numpy())
            calls = shelf["visited"].combine_chunks().flatten().to_numpy()
            cells = max(int(calls.max(initial=0)), int(home.max(initial=0)), here) + 1
            again = np.isin(a * cells + home, owners * cells + calls)
            count = np.where(home == here, number < other, ~again | (here < home))
            a, b = a[count], b[count]
            if len(a):
                nodes = np.concatenate([read(shelf, "node"), read(queue, "node")])
                copies = np.concatenate([read(shelf, "copies"), read(queue, "copies")])
                numbers = np.concatenate([read(shelf, "number"), read(queue, "number")])
                b = b + len(shelf)
                links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
                linked = np.flatnonzero(links)
                out.append((numbers[linked], links[linked].astype(np.int64), nodes[linked], smallest_reached(nodes, a, b)[linked]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.empty(0, np.int64)] * 4
        return pa.table(columns, ["number", "links", "node", "root"])

    return members.unionByName(guests).groupBy("at", "shelf", "queue").applyInArrow(meet, "number long, links long, node long, root long")


def smallest_reached(nodes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each place reaches over links between places a and b."""
    reached = nodes.copy()
    while True:
        before = reached.copy()
        for x, y in ((a, b), (b, a)):
            order = np.argsort(x, kind="stable")
            places, starts = np.unique(x[order], return_index=True)
            reached[places] = np.minimum(reached[places], np.minimum.reduceat(reached[y[order]], starts))
        if (before == reached).all():
            return reached


def near_duplicates(vectors: DataFrame, cosine: float = LEAST_COSINE, recall: float = RECALL, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """One row for each vector: `key`, n_links, component_id and kept.

    Two vectors are linked if their cosine is at least `cosine`.  n_links counts the other
    vectors linked to it, equal ones included, component_id is the smallest key that links
    lead to, and kept marks the row that stands for its component.  Each link is found with
    a chance of at least `recall`, close ones almost surely; nothing below `cosine` is linked.

    Vectors that are null or zero, have null or non-finite entries or another length than
    most are linked with nothing, and so are rows without a key.  Rows that share a key belong to one component.
    Keys are whole numbers.  An empty table gives an empty result, and further columns are ignored.
    """
    spark = vectors.sparkSession
    path = new_run_dir(spark, "near_vectors")
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    usable = is_finite("vector") & F.exists("vector", lambda x: x != 0) & F.col("key").isNotNull() & (F.size("vector") == common_length(rows, "vector"))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = rows.where("vector is not null").groupBy("vector").agg(F.min("key").cast("long").alias("node"), F.count("*").alias("copies"))
    distinct.withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")
    count = distinct.count()
    if count:
        sample = distinct.select("vector").orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).toArrow()
        index = fit_index(unit(matrix(sample["vector"].combine_chunks())), count, cosine, recall)
        filed(distinct, index).write.parquet(f"{path}/filed")
        placed = spark.read.parquet(f"{path}/filed")
        groups = placed.where("grouped").groupBy("cell").agg(F.sum("copies").alias("links"), F.min("node").alias("root"))
        inside = placed.where("grouped").join(F.broadcast(groups), "cell").select("number", (F.col("links") - F.col("copies")).alias("links"), "node", "root")
        compared(placed, cosine).unionByName(inside).write.parquet(f"{path}/links")
        links = spark.read.parquet(f"{path}/links")
        roots = connected_components(links.select("node", "root"))
        degree = links.groupBy("number").agg(F.sum("links").alias("links"))
        found = distinct.join(degree, "number", "left").join(roots, "node", "left")
        found = found.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    else:
        found = distinct.select("vector", F.col("copies").alias("n_links"), F.col("node").alias("component_id"))
    component = F.coalesce("component_id", "key").cast(vectors.schema[key].dataType)
    return rows.join(found, "vector", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all rows of the `embeddings` table, whatever their labels."""
    return near_duplicates(table(spark, folder, "embeddings"))
