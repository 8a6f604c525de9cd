"""Near-duplicate vectors: all pairs whose cosine reaches a threshold.

Vectors are rotated onto the principal components of the table, so that the leading
dimensions carry most of every product.  Tiles of vectors are compared on those dimensions
first; the rest of a product cannot exceed the product of the norms of what is left of the
two vectors, and a pair stops there if that cannot lift it to the threshold.  Pairs that
remain are multiplied out on the original dimensions in double precision.

The first component also cuts the table into cells as wide as two linked vectors can lie
apart, so each cell meets itself and the next one only.  A cell is dealt into tiles of at
most ``TILE`` vectors whatever its size.  Equal vectors are one row, with their number.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.sources.tables import cut_lineage, read_table

#: Links join vectors with at least this cosine.
THRESHOLD = 0.95
#: Vectors in a tile; a task holds two tiles.
TILE = 4096

_STRIP = 512  # rows multiplied at a time
_SLACK = 1e-9  # rounding of the bound


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels (the smallest member of each set) after joining the sets of ``a`` and ``b``."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (label != label[label]).any():
            label = label[label]


def linked_pairs(left: np.ndarray, right: np.ndarray, axes: np.ndarray, threshold: float):
    """Positions (i, j) of unit vectors of ``left`` and ``right`` with at least ``threshold``
    as their product, a strip of ``left`` at a time."""
    lead = max(1, left.shape[1] // 4)
    head_l, head_r = left @ axes[:, :lead], right @ axes[:, :lead]
    rest_l, rest_r = (np.sqrt(np.clip(1 - (h * h).sum(axis=1), 0, None)) for h in (head_l, head_r))
    for at in range(0, len(left), _STRIP):
        strip = slice(at, at + _STRIP)
        bound = head_l[strip] @ head_r.T
        bound += np.multiply.outer(rest_l[strip], rest_r)
        i, j = np.nonzero(bound >= threshold - _SLACK)
        if len(i) > bound.size // 16:
            i, j = np.nonzero(left[strip] @ right.T >= threshold)
        else:
            linked = np.einsum("ij,ij->i", left[at + i], right[j]) >= threshold
            i, j = i[linked], j[linked]
        yield at + i, j


def _compare_tiles(axes: np.ndarray, threshold: float):
    def compare(table: pa.Table) -> pa.Table:
        nodes, copies, second = (table[c].to_numpy() for c in ("node", "copies", "second"))
        vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1).astype(float)
        vectors /= np.linalg.norm(vectors, axis=1)[:, None]
        alone = not second.any()
        at_l = np.flatnonzero(~second)
        at_r = at_l if alone else np.flatnonzero(second)
        links, label = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for i, j in linked_pairs(vectors[at_l], vectors[at_r], axes, threshold):
            i, j = at_l[i], at_r[j]
            if alone:
                i, j = i[i != j], j[i != j]
            links += np.bincount(i, copies[j], len(nodes)).astype(np.int64)
            if not alone:
                links += np.bincount(j, copies[i], len(nodes)).astype(np.int64)
            label = merge_labels(label, i, j)
        found = links > 0
        return pa.table({"node": nodes[found], "links": links[found], "root": nodes[label[found]]})

    return compare


def _links(classes: DataFrame, length: int, threshold: float) -> DataFrame:
    """``node``, its ``links`` and a ``root`` it is linked with, from comparing all ``classes`` (node,
    copies, vector) of one length; a node may have several rows."""
    axes = np.eye(length)
    if classes.count() > 1:
        unit = Normalizer(inputCol="whole", outputCol="unit").transform(classes.select(array_to_vector("vector").alias("whole")))
        fitted = PCA(k=length, inputCol="unit", outputCol="turned").fit(unit)
        axes = fitted.pc.toArray()

    # Where a vector lies on the first axis, in cells as wide as linked vectors lie apart at most.
    width = math.sqrt(2 - 2 * threshold) + _SLACK
    first = [float(x) for x in axes[:, 0]]
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, y: s + y * y))
    along = F.aggregate(F.zip_with("vector", F.array(*map(F.lit, first)), lambda x, y: x * y), F.lit(0.0), lambda s, y: s + y) / norm
    dealt = classes.withColumn("cell", F.floor(along / width).cast("int"))
    counts = {r["cell"]: -(-r["count"] // TILE) for r in dealt.groupBy("cell").count().collect()}
    tiles = F.create_map(*[F.lit(x) for pair in counts.items() for x in pair])
    here, after, before = (F.coalesce(tiles[F.col("cell") + k], F.lit(0)) for k in (0, 1, -1))
    own = F.pmod(F.col("node"), here).cast("int")
    span = lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    task = lambda cell, a, next_cell, b, second: F.struct(
        cell.alias("cell"), a.cast("int").alias("a"), next_cell.alias("next"), b.cast("int").alias("b"), second.alias("second")
    )
    cell = F.col("cell")
    tasks = F.concat(
        F.transform(span(here), lambda q: task(cell, F.least(own, q), cell, F.greatest(own, q), own > q)),
        F.transform(span(after), lambda q: task(cell, own, cell + 1, q, F.lit(False))),
        F.transform(span(before), lambda q: task(cell - 1, q, cell, own, F.lit(True))),
    )
    return (
        dealt.select("node", "copies", "vector", F.explode(tasks).alias("task"))
        .select("node", "copies", "vector", "task.*")
        .groupBy("cell", "a", "next", "b")
        .applyInArrow(_compare_tiles(axes, threshold), "node long, links long, root long")
    )


def near_duplicate_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = THRESHOLD
) -> DataFrame:
    """Links and groups of the vectors of ``vectors``.

    Returns for each row the id, ``n_links`` (other rows linked directly), ``component_id``
    (the smallest id reachable by links) and ``kept``, true if that is its own.  Vectors that
    are null, zero, or hold a null or non-finite component link with nothing.  Vectors of different
    lengths are compared apart, a pass of jobs for each length.  Equal rows are linked like any
    equal vectors; a null id counts as larger than others.  Other columns are not read.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).alias("id"), vector.alias("vector"), F.coalesce(usable, F.lit(False)).alias("usable"))
    rows = rows.withColumn("node", F.when(F.col("usable"), F.xxhash64("vector")))
    classes = rows.where("node is not null").groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"))
    classes = cut_lineage(classes, "vectors")
    lengths = sorted(r[0] for r in classes.select(F.size("vector")).distinct().collect())
    links = [_links(classes.where(F.size("vector") == length), length, threshold) for length in lengths]
    links = reduce(DataFrame.union, links, rows.sparkSession.createDataFrame([], "node long, links long, root long"))
    links = cut_lineage(links, "links")
    groups = connected_components(links.selectExpr("node as a", "root as b"))
    near = links.groupBy("node").agg(F.sum("links").alias("links")).join(groups, "node", "left")
    rows = (
        rows.select("id", "node")
        .join(classes.select("node", "copies"), "node", "left")
        .join(near, "node", "left")
        .withColumn("group", F.coalesce("component", "node"))
    )
    smallest = rows.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id"))
    found = rows.join(smallest, "group", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return found.select(
        F.col("id").alias(id_column),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all stored embeddings."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
