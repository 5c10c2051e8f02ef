"""Areas that two polygons of one table both claim.

Boxes meet on grids of doubling cell width: a polygon is listed on the grid whose
cells are just wider than its box, and asks there and on every coarser grid in use,
so that it touches at most four cells of each, however large or small it is.

The shared area needs no polygon clipping.  Every edge stands for the ground below it,
counted positive along the top of a polygon and negative along its bottom.  The shared
area is then a sum over pairs of edges, one of each polygon, which Spark joins and adds
up like any other rows: a polygon of a million vertices is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spatula.functions import geometry as G
from spatula.functions.validity import polygon_rings
from spatula.operators import skew


def _next(ring: Column, i: Column) -> Column:
    return F.get(ring, F.pmod(i + 1, F.size(ring)))


def _area_below(ring: Column) -> Column:
    """The area of a ring, positive if it runs clockwise."""
    base = F.get(ring, 0)["y"]
    steps = F.transform(ring, lambda v, i: (_next(ring, i)["x"] - v["x"]) * ((v["y"] - base) + (_next(ring, i)["y"] - base)) / 2)
    return F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)


def signed_edges(geom: Column | str) -> Column:
    """The edges of a geometry's polygons from left to right: ``array<struct<x1,y1,x2,y2,sign>>``.

    ``sign`` is 1 where the polygon lies below the edge and -1 where it lies above,
    whatever way its rings run.  Vertical edges have no ground below them and are left out.
    """
    turned = F.flatten(
        F.transform(
            polygon_rings(geom),
            lambda rings: F.transform(
                rings, lambda ring, i: F.struct(ring.alias("ring"), (F.when(i == 0, 1).otherwise(-1) * F.signum(_area_below(ring))).alias("turn"))
            ),
        )
    )

    def edge(v: Column, w: Column, turn: Column) -> Column:
        ends = lambda a, b, sign: F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2"), sign.alias("sign"))
        return F.when(v["x"] < w["x"], ends(v, w, turn)).otherwise(ends(w, v, -turn))

    edges = F.transform(turned, lambda t: F.transform(t["ring"], lambda v, i: edge(v, _next(t["ring"], i), t["turn"])))
    return F.filter(F.flatten(edges), lambda e: e["x1"] < e["x2"])


def area(edges: Column) -> Column:
    """The area of a polygon from its signed edges."""
    base = F.get(edges, 0)["y1"]
    below = lambda e: e["sign"] * (e["x2"] - e["x1"]) * ((e["y1"] - base) + (e["y2"] - base)) / 2
    return F.aggregate(edges, F.lit(0.0), lambda total, e: total + below(e))


def _level(box: Column) -> Column:
    """The grid of a box: cells of 2 to this power are at least as wide and high as the box."""
    return F.ceil(F.log2(F.greatest(box["maxx"] - box["minx"], box["maxy"] - box["miny"]))).cast("int")


def _cell(value: Column, level: Column) -> Column:
    return F.floor(value / F.pow(F.lit(2.0), level))


def box_pairs(shapes: DataFrame, target_rows: int = skew.TARGET_ROWS) -> DataFrame:
    """Pairs of rows (a, b) with equal ``srid`` whose boxes share an area; each pair once, in either order.

    ``shapes`` has row, srid and box.  A pair meets in the one cell that holds the lower
    left corner of what the boxes share.  The grids in use are collected: one number for
    each power of two between the smallest and the largest box.
    """
    listed = shapes.select("row", "srid", "box", _level(F.col("box")).alias("level"))
    levels = F.array(*[F.lit(x["level"]) for x in listed.select("level").distinct().orderBy("level").collect()]).cast("array<int>")

    def in_cells(rows: DataFrame) -> DataFrame:
        across = lambda low, high: F.explode(F.sequence(_cell(F.col("box")[low], F.col("level")), _cell(F.col("box")[high], F.col("level"))))
        return rows.withColumn("cx", across("minx", "maxx")).withColumn("cy", across("miny", "maxy"))

    key = ["srid", "level", "cx", "cy"]
    asking = in_cells(listed.withColumnRenamed("level", "own").withColumn("level", F.explode(F.filter(levels, lambda x: x >= F.col("own")))))
    asking = asking.select(*key, F.col("row").alias("a"), F.col("box").alias("box_a"), "own")
    owners = in_cells(listed).select(*key, F.col("row").alias("b"), F.col("box").alias("box_b"))
    hot = skew.hot_keys(asking.groupBy(key).agg(F.count(F.lit(1)).alias("rows")), key, "rows", target_rows)
    low = {c: F.greatest(F.col("box_a")[c], F.col("box_b")[c]) for c in ("minx", "miny")}
    high = {c: F.least(F.col("box_a")[c], F.col("box_b")[c]) for c in ("maxx", "maxy")}
    return (
        skew.split_hot_join(asking, owners, key, "inner", hot)
        .where((low["minx"] < high["maxx"]) & (low["miny"] < high["maxy"]))
        .where((F.col("cx") == _cell(low["minx"], F.col("level"))) & (F.col("cy") == _cell(low["miny"], F.col("level"))))
        .where((F.col("own") < F.col("level")) | (F.col("a") < F.col("b")))
        .select("a", "b", low["minx"].alias("left"), high["maxx"].alias("right"))
    )


def _gap() -> Column:
    """The area between two edges over the stretch that both cover."""
    left, right = F.greatest("a_edge.x1", "b_edge.x1"), F.least("a_edge.x2", "b_edge.x2")

    def height(edge: str, x: Column) -> Column:
        e = F.col(edge)
        return e["y1"] + (e["y2"] - e["y1"]) * ((x - e["x1"]) / (e["x2"] - e["x1"]))

    first, last = (height("a_edge", x) - height("b_edge", x) for x in (left, right))
    sides = F.abs(first) + F.abs(last)
    crossing = (first * first + last * last) / F.nullif(sides, F.lit(0.0))
    return (right - left) / 2 * F.coalesce(F.when(first * last < 0, crossing).otherwise(sides), F.lit(0.0))


def shared_areas(shapes: DataFrame, pairs: DataFrame, target_rows: int = skew.TARGET_ROWS) -> DataFrame:
    """The area that the polygons of each pair share: rows (a, b, shared), without pairs that share none.

    ``shapes`` has row and edges, ``pairs`` is the result of :func:`box_pairs`.  Only
    edges over the ground that both boxes cover are joined.  A polygon that meets very many
    others has its pairs spread over several tasks.
    """
    edges = shapes.select("row", F.explode("edges").alias("edge"))
    met = pairs
    for side in ("a", "b"):
        hot = skew.hot_keys(pairs.groupBy(side).agg(F.count(F.lit(1)).alias("rows")), side, "rows", target_rows)
        own = edges.select(F.col("row").alias(side), F.col("edge").alias(f"{side}_edge"))
        over = (F.col(f"{side}_edge.x1") < F.col("right")) & (F.col(f"{side}_edge.x2") > F.col("left"))
        met = skew.split_hot_join(met, own, side, "inner", hot).where(over)
    both = (F.col("a_edge.x1") < F.col("b_edge.x2")) & (F.col("b_edge.x1") < F.col("a_edge.x2"))
    part = -F.col("a_edge.sign") * F.col("b_edge.sign") * _gap() / 2
    return met.where(both).groupBy("a", "b").agg(F.sum(part).alias("shared")).where("shared > 0")
