"""Removing long passages that occur more than once in a corpus.

A byte goes if it lies in a string of ``WINDOW`` bytes that also starts anywhere else, in
the same document or another.  A suffix array of the whole corpus would answer this but
has a row for every byte.  Here only sampled suffixes are sorted:

1. Every window of the text is assigned an *anchor*, the position in its first half whose
   short gram hashes lowest.  Equal windows have equal anchors, so only suffixes that start
   at anchors need comparing, about one for each hundred bytes.
2. Anchors are grouped by the hash of the ``SHARED`` bytes that follow.  A group whose
   members agree on everything their windows cover is repeated as a whole.
3. Where members differ, as at the edges of a copied passage, the suffixes to both sides of
   the anchor are sorted: a merge sort whose comparisons find the common extension by binary
   search over polynomial prefix hashes and confirm it on the bytes.  Neighbours in that
   order give the longest extension to each side, and so the repeated windows.
4. A group that is too large to sort in one task is cut up by where its windows lie around the
   anchor.  Windows that lie alike share more bytes, which makes smaller groups of them.
5. If no single neighbour accounts for both sides, the windows left are compared by a 128-bit
   digest, grouped by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cmp_to_key, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.rolling import PrefixHash
from crease.sources.tables import cut_lineage, read_table

#: A repeated string has this many bytes.
WINDOW = 400
#: Bytes after an anchor that all windows of the anchor hold.
SHARED = 200
#: Bytes whose hash ranks the possible anchors of a window.
GRAM = 16
#: Distinct surroundings of an anchor that one task sorts; larger groups are cut into so many parts.
SORT_LIMIT, PARTS = 2_000, 8

_REACH = WINDOW - SHARED + 1
_BLOCK = 1 << 20  # windows hashed at a time, so that long texts need little memory
_POSITION = np.uint64((1 << 21) - 1)

_SEEDS = "row long, shared long, context long, anchor int, first int, last int"
_SEGMENTS = "shared long, crowded boolean, row long, anchor int, first int, segment binary"
_PARTS = "shared long, context long, low int, high int, row long, anchor int, first int, segment binary"
_FOUND = "row long, start int, stop int, digest binary"


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while 2 * done <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[: len(values) - rest], values[rest:])


def anchors(data: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """Arrays (anchor, first window, last window, hash of the shared bytes) that cover all
    windows of ``data`` in order."""
    windows = len(data) - WINDOW + 1
    for base in range(0, windows, _BLOCK):
        n = min(_BLOCK, windows - base)
        hashes = PrefixHash(data[base : base + n + WINDOW - 1])
        at = np.arange(n + _REACH - 1)
        rank = (hashes.spans(at, at + GRAM) & ~_POSITION) | at.astype(np.uint64)
        anchor = (_sliding_min(rank, _REACH) & _POSITION).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(anchor)) + 1])
        last = np.append(first[1:], n) - 1
        anchor = anchor[first]
        yield anchor + base, first + base, last + base, hashes.spans(anchor, anchor + SHARED).view(np.int64)


def _seed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts: list[tuple[np.ndarray, ...]] = []
        for row, text in zip(batch["row"].to_pylist(), batch["text"], strict=True):
            data = text.as_buffer().to_pybytes()
            for anchor, first, last, shared in anchors(data):
                context = np.fromiter(
                    (
                        xxhash.xxh3_64_intdigest(data[f : t + WINDOW], seed=a - f)
                        for a, f, t in zip(anchor.tolist(), first.tolist(), last.tolist(), strict=True)
                    ),
                    np.uint64,
                    len(anchor),
                ).view(np.int64)
                parts.append((np.full(len(anchor), row), shared, context, anchor, first, last))
        if parts:
            long, short = pa.int64(), pa.int32()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c)).cast(t) for c, t in zip(zip(*parts, strict=True), [long] * 3 + [short] * 3, strict=True)],
                names=["row", "shared", "context", "anchor", "first", "last"],
            )


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each anchor that its windows cover."""
    for batch in batches:
        rows, size = [], 0
        for row, text, seeds in zip(batch["row"].to_pylist(), batch["text"], batch["seeds"].to_pylist(), strict=True):
            data = text.as_buffer().to_pybytes()
            for s in seeds:
                rows.append({"row": row, "segment": data[s["first"] : s.pop("last") + WINDOW], **s})
                size += len(rows[-1]["segment"])
                if size > 16 << 20:
                    yield _record_batch(rows, _SEGMENTS)
                    rows, size = [], 0
        yield _record_batch(rows, _SEGMENTS)


_ARROW = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}


def _record_batch(rows: list[dict], columns: str) -> pa.RecordBatch:
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, columns.split(", "))])
    return pa.RecordBatch.from_pylist(rows, schema)


class Suffixes:
    """Strings compared by prefix hashes, and their order."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.hashes = [PrefixHash(s).sums.tolist() for s in strings]
        self.order = sorted(range(len(strings)), key=cmp_to_key(self.compare))

    def common(self, i: int, j: int) -> int:
        """Length of the common prefix of strings ``i`` and ``j``."""
        a, b = self.hashes[i], self.hashes[j]
        low, high = 0, min(len(a), len(b)) - 1
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if a[middle] == b[middle] else (low, middle - 1)
        if self.strings[i][:low] != self.strings[j][:low]:  # hashes collided
            low = next(k for k, (x, y) in enumerate(zip(self.strings[i], self.strings[j], strict=False)) if x != y)
        return low

    def compare(self, i: int, j: int) -> int:
        n = self.common(i, j)
        a, b = self.strings[i][n : n + 1], self.strings[j][n : n + 1]
        return (a > b) - (a < b)

    def neighbours(self) -> dict[int, list[tuple[int, int]]]:
        """For each string, (common prefix, neighbour) of those before and after it."""
        found: dict[int, list[tuple[int, int]]] = {i: [] for i in self.order}
        for i, j in zip(self.order, self.order[1:], strict=False):
            n = self.common(i, j)
            found[i].append((n, j))
            found[j].append((n, i))
        return found


def repeated_windows(members: list[dict]) -> list[dict]:
    """Repeated stretches among segments that share the bytes after their anchors."""
    split = [m["anchor"] - m["first"] for m in members]
    right = Suffixes([m["segment"][k:] for m, k in zip(members, split, strict=True)])
    left = Suffixes([m["segment"][:k][::-1] for m, k in zip(members, split, strict=True)])
    after, before = right.neighbours(), left.neighbours()
    spans, complete = [], True
    for i, m in enumerate(members):
        r, l = max(after[i])[0], max(before[i])[0]
        if r + l >= WINDOW:
            partners = [j for n, j in after[i] if n == r] + [j for n, j in before[i] if n == l]
            complete &= any(right.common(i, j) >= r and left.common(i, j) >= l for j in partners)
            spans.append((m, m["anchor"] - l, m["anchor"] + r))
    if complete:
        return [{"row": m["row"], "start": start, "stop": stop} for m, start, stop in spans]
    return [w for m, start, stop in spans for w in _windows(m, start, stop)]


def _windows(member: dict, start: int, stop: int) -> Iterator[dict]:
    """Every window between ``start`` and ``stop`` with the digest of its bytes."""
    data, first = member["segment"], member["first"]
    for at in range(start, stop - WINDOW + 1):
        digest = xxhash.xxh3_128_digest(data[at - first : at - first + WINDOW])
        yield {"row": member["row"], "start": at, "stop": at + WINDOW, "digest": digest}


def _sort_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for members in batch["members"]:
            yield _record_batch(repeated_windows(members.as_py()), _FOUND)


def _divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments cut by how many bytes their windows have before the anchor, ``low`` to ``high``.

    All windows of a part hold the bytes between, so equal ones are in groups that share those."""
    for batch in batches:
        rows, size = [], 0
        for m in batch.to_pylist():
            data, back = m["segment"], m["anchor"] - m["first"]
            least = back - (len(data) - WINDOW)
            step = -(-(m["high"] - m["low"] + 1) // PARTS)
            for low in range(m["low"], m["high"] + 1, step):
                high = min(low + step - 1, m["high"])
                a, b = max(low, least), min(high, back)
                if a <= b:
                    part = data[back - b : back - a + WINDOW]
                    shared = xxhash.xxh3_64_intdigest(data[back - low : back + WINDOW - high], seed=low)
                    context = xxhash.xxh3_64_intdigest(part, seed=a)
                    hashes = dict(zip(("shared", "context"), np.array([shared, context], np.uint64).view(np.int64).tolist(), strict=True))
                    rows.append({**m, **hashes, "low": low, "high": high, "first": m["anchor"] - b, "segment": part})
                    size += len(part)
            if size > 16 << 20:
                yield _record_batch(rows, _PARTS)
                rows, size = [], 0
        yield _record_batch(rows, _PARTS)


def _divided(crowded: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """The groups of ``crowded`` segments cut into groups that one task can sort, and the spans
    of parts that were found to repeat as a whole on the way.

    With every turn, members of a group agree in more bytes, until they are equal."""
    small, whole = [], []
    crowded = crowded.withColumns({"low": F.lit(0), "high": F.lit(WINDOW - SHARED)})
    while not crowded.isEmpty():
        parts = crowded.select("row", "anchor", "first", "segment", "low", "high").mapInArrow(_divide, _PARTS)
        parts = cut_lineage(parts.withColumn("place", F.xxhash64("row", "anchor", "first")), "parts")
        contexts = parts.groupBy("shared", "context").agg(F.count(F.lit(1)).alias("copies"), F.min("place").alias("place"))
        contexts = cut_lineage(contexts, "part_contexts")
        again = parts.join(contexts.where("copies > 1").select("shared", "context"), ["shared", "context"], "left_semi")
        whole.append(again.select("row", F.col("first").alias("start"), (F.col("first") + F.octet_length("segment")).alias("stop")))
        crowds = cut_lineage(contexts.groupBy("shared").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1"), "part_crowds")
        edges = cut_lineage(parts.join(contexts.drop("copies"), ["shared", "context", "place"]).join(crowds, "shared"), "part_edges")
        small.append(edges.where(F.col("contexts") <= SORT_LIMIT).select("shared", "row", "anchor", "first", "segment"))
        crowded = edges.where(F.col("contexts") > SORT_LIMIT)
    return small, whole


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Where the texts of ``texts`` (row long, text binary) repeat: one record for each row
    with repeats, ``spans`` being an array of (start, stop) that may overlap."""
    texts = texts.where(F.octet_length("text") >= WINDOW)
    seeds = cut_lineage(texts.mapInArrow(_seed_batches, _SEEDS), "all_seeds")
    # Counts are stored and joined back rather than taken over windows: a join of two stored
    # tables is split where a key is skewed, so a passage that very many documents hold is
    # spread over tasks.
    several = cut_lineage(seeds.groupBy("shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "several")
    seeds = seeds.join(several, "shared", "left_semi").withColumn("place", F.xxhash64("row", "anchor", "first"))
    seeds = cut_lineage(seeds, "seeds")

    contexts = seeds.groupBy("shared", "context").agg(F.count(F.lit(1)).alias("copies"), F.min("place").alias("place"))
    contexts = cut_lineage(contexts, "contexts")
    crowds = contexts.groupBy("shared").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1")
    differing = contexts.join(cut_lineage(crowds, "crowds"), "shared")
    whole = seeds.join(contexts.where("copies > 1"), ["shared", "context"], "left_semi")
    whole = whole.selectExpr("row", "first as start", f"last + {WINDOW} as stop")

    edges = seeds.join(differing, ["shared", "context", "place"]).groupBy("row").agg(
        F.collect_set(
            F.struct("shared", (F.col("contexts") > SORT_LIMIT).alias("crowded"), "anchor", "first", "last")
        ).alias("seeds")
    )
    segments = texts.join(edges, "row").mapInArrow(_cut_segments, _SEGMENTS).dropDuplicates(["shared", "row", "first"])
    segments = cut_lineage(segments, "segments")
    small, parts = _divided(segments.where("crowded"))
    lists = [segments.where("not crowded").select("shared", "row", "anchor", "first", "segment"), *small]
    groups = [x.groupBy("shared").agg(F.collect_list(F.struct("row", "anchor", "first", "segment")).alias("members")) for x in lists]
    found = cut_lineage(reduce(DataFrame.union, groups).select("members").mapInArrow(_sort_groups, _FOUND), "windows")
    digests = found.where("digest is not null")
    repeated = cut_lineage(digests.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated")
    spans = reduce(DataFrame.union, parts, whole).union(found.where("digest is null").select("row", "start", "stop")).union(
        digests.join(repeated, "digest", "left_semi").select("row", "start", "stop")
    )
    return spans.distinct().groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))


def merge_spans(spans: list[dict] | None) -> list[list[int]]:
    """Sorted spans with those that touch or overlap made one."""
    merged: list[list[int]] = []
    for start, stop in sorted((s["start"], s["stop"]) for s in spans or []):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the passages that repeat.

    Returns for each row of ``docs``: the id, ``n_bytes`` of the text in UTF-8,
    ``removed`` (array of (start, stop) in bytes) and ``kept``, the remaining bytes.  A null
    text counts as empty.  Texts below ``WINDOW`` bytes stay whole.  Rows that repeat, under
    one id or several, are copies of each other like any others.  Other columns are not read.
    """
    id_type = docs.schema[id_column].dataType
    texts = docs.select(
        F.col(id_column).alias("id"),
        F.xxhash64(F.col(id_column), F.col(text_column)).alias("row"),
        F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text"),
    )
    spans = repeated_spans(texts.select("row", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist(), strict=True):
                data = text.as_buffer()
                merged = merge_spans(spans)
                starts, stops = [0, *(b for _, b in merged)], [*(a for a, _ in merged), len(data)]
                removed.append([{"start": a, "stop": b} for a, b in merged])
                kept.append(b"".join(memoryview(data)[a:b] for a, b in zip(starts, stops, strict=True)))
            pairs = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
            lengths = pa.array([len(t.as_buffer()) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], lengths, pa.array(removed, pairs), pa.array(kept, pa.binary())],
                names=[id_column, "n_bytes", "removed", "kept"],
            )

    result = f"`{id_column}` {id_type.simpleString()}, n_bytes long, removed array<struct<start:int,stop:int>>, kept binary"
    return texts.join(spans, "row", "left").select("id", "text", "spans").mapInArrow(cut, result)


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and the digest of what is left."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
