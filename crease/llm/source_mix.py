"""Mixing sources to target weights.

Each source gets a share of the mix by its weight, but no more than ``MOST`` times its own
size.  All documents of a source are then taken equally often on average.  Whole copies are
certain; who gets the copy that is left over is drawn by the cube method: the inclusion
probabilities move along directions that change neither the number of documents nor the
number of words, until each is zero or one.  Groups of documents are drawn in parallel; the
two that each leaves open meet in the next round, and of a whole source two are left at most,
which are settled so that its words come nearest to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.temporal import with_global_position
from crease.sources.tables import cut_lineage, read_table

#: Weights of the sources in order of their names, over and over.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the input.
TOTAL = 1.5
#: A source, and each document, is taken at most this many times.
MOST = 2
#: Documents drawn together.
GROUP = 5_000


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """``source``, ``source_size``, number of ``documents`` and ``target`` of each source in
    ``sizes`` (source, size), in order of the source's code points, null last."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    sources = with_global_position(sources, ["source"])
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("weight", F.get(cycle, ((F.col("position") - 1) % len(weights)).cast("int")))
    level, most = 0.0, F.col("source_size") * float(MOST)
    while True:  # raise the level until what full sources leave over is shared out
        full = most <= F.lit(level) * F.col("weight")
        row = sources.agg(
            F.sum("source_size").alias("all"), F.sum(F.when(full, most)).alias("full"), F.sum(F.when(~full, F.col("weight"))).alias("weight")
        ).first()
        higher = (total * (row["all"] or 0) - (row["full"] or 0.0)) / row["weight"] if row["weight"] else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return sources.select("source", "source_size", "documents", F.least(most, F.lit(level) * F.col("weight")).alias("target"))


def draw(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """``chance`` moved to zero or one in all but two places at most, keeping its sum and its
    sum weighted by ``size``."""
    chance, size = chance.tolist(), size.tolist()
    moving: list[int] = []
    for unit in range(len(chance)):
        if not 0 < chance[unit] < 1:
            continue
        moving.append(unit)
        if len(moving) < 3:
            continue
        a, b, c = (size[i] for i in moving)
        direction = (c - b, a - c, b - a) if a != b or b != c else (1, -1, 0)
        up = min((1 - chance[i]) / d if d > 0 else chance[i] / -d for i, d in zip(moving, direction, strict=True) if d)
        down = min(chance[i] / d if d > 0 else (1 - chance[i]) / -d for i, d in zip(moving, direction, strict=True) if d)
        step = up if rng.random() * (up + down) < down else -down
        for i, d in zip(moving, direction, strict=True):
            chance[i] += step * d
            chance[i] = 0.0 if chance[i] < 1e-9 else 1.0 if chance[i] > 1 - 1e-9 else chance[i]
        moving = [i for i in moving if 0 < chance[i] < 1]
    return np.array(chance)


def _settle(chance: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Zero or one for the places left open, with the words nearest to what they stood for."""
    left = np.flatnonzero((chance > 0) & (chance < 1))
    choices = [np.array([(k >> i) & 1 for i in range(len(left))], float) for k in range(1 << len(left))]
    settled = chance.copy()
    settled[left] = min(choices, key=lambda x: (abs((x - chance[left]) @ size[left]), abs((x - chance[left]).sum())))
    return settled


def _draw_group(key: tuple, table: pa.Table) -> pa.Table:
    table = table.sort_by([("size", "descending"), ("order", "ascending")])
    source, group, last = (k.as_py() for k in key)
    rng = np.random.default_rng(xxhash.xxh3_64_intdigest(f"{source!r} {group} {table.num_rows}"))
    size = table["size"].to_numpy().astype(float)
    chance = draw(table["chance"].to_numpy(), size, rng)
    chance = _settle(chance, size) if last else chance
    return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chance))


def mix_sources(docs: DataFrame, sizes_of: str = "text", weights: Sequence[float] = WEIGHTS, total: float = TOTAL) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, source and a text).

    Returns ``doc_id``, ``row`` (a hash of the whole row), ``size`` in words, ``source_size``
    and ``target`` of its source in words, and ``copies``.  A null text has no words and
    is not taken; a null source is a source.  Repeated rows are drawn one by one.  The draw
    depends on the rows alone, so it repeats.
    """
    rows = docs.select(
        "doc_id",
        F.xxhash64(*docs.columns).alias("row"),
        "source",
        F.coalesce(F.regexp_count(sizes_of, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
    )
    rows = cut_lineage(rows, "sizes")
    targets = source_targets(rows, weights, total)
    share = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    joined = rows.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    joined = joined.withColumn("whole", F.floor(share + 1e-12)).withColumn("chance", F.greatest(share - F.col("whole"), F.lit(0.0)))
    joined = joined.withColumn("order", F.xxhash64("row", F.lit(1)))

    undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
    done, rest = [joined.where(~undecided)], joined.where(undecided)
    groups = F.ceil(F.col("documents") / GROUP)
    while True:
        grouped = rest.withColumn("group", F.pmod("order", groups).cast("long")).withColumn("last", groups == 1)
        drawn = cut_lineage(grouped.groupBy("source", "group", "last").applyInArrow(_draw_group, grouped.schema), "drawn")
        done.append(drawn.where(~undecided).drop("group", "last"))
        rest = drawn.where(undecided).drop("group", "last")
        if rest.isEmpty():
            break
        groups = F.ceil(groups * 2 / GROUP)
    result = done[0]
    for part in done[1:]:
        result = result.union(part)
    copies = (F.col("whole") + F.col("chance")).cast("int").alias("copies")
    return result.select("doc_id", "row", "size", "source_size", "target", copies)


def repeat_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken."""
    copies = mix_sources(docs).groupBy("row").agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0")
    rows = docs.select(F.xxhash64(*docs.columns).alias("row"), F.struct("*").alias("doc")).dropDuplicates(["row"])
    taken = rows.join(copies, "row").select("doc", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and its source's target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )
