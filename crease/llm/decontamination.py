"""Finding benchmark items in training documents, edited copies included.

All runs of three words of every item serve as seeds, however common they are: in an edited
copy that is itself repeated, the seeds left whole are the common ones.  Where a document
holds a seed, the passage around it is aligned with the item by Smith-Waterman over words, so
that inserted, dropped and replaced words cost a little and do not hide the copy.  Items of
one length that meet a document at the same place are compared together, so a wording that
thousands of items share costs little more than a rare one.

The benchmark is taken in blocks of bounded size.  Each is gathered once, then held by every
task while all documents pass by; results are stored between blocks, so neither the driver
nor a task holds two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.tables import cut_lineage, read_table

#: Words in a seed.
SEED = 3
#: Share of the best possible alignment score from which an item counts as found.
SCORE = 0.5
#: Characters of benchmark text held at a time.
BLOCK_CHARACTERS = 20_000_000
#: Places of seeds, or cells of an alignment row, worked on together.
LOT = 1_000_000

_MATCH, _OTHER, _GAP = 2, -1, -1
_MARKS = b".,;:!?\"'()[]"


def words(text: str | None) -> list[bytes]:
    """Words in lower case without punctuation."""
    return (text or "").lower().encode().translate(None, _MARKS).split()


def spread(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The ranges ``first[i]`` to ``first[i] + count[i]``, one after another."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def alignments(items: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The Smith-Waterman scores of lists of words (the rows of ``items``) with one passage, as
    shares of the score of an exact copy, and where in ``passage`` each alignment ends."""
    steps = np.arange(len(passage) + 1) * -_GAP
    row = np.zeros((len(items), len(passage) + 1), np.int64)
    best, end = np.zeros((2, len(items)), np.int64)
    for word in items.T:
        new = np.maximum(row + _GAP, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + np.where(passage == word[:, None], _MATCH, _OTHER))
        row = np.maximum.accumulate(new + steps, axis=1) - steps
        top = row.max(axis=1)
        end = np.where(top > best, row.argmax(axis=1), end)
        best = np.maximum(best, top)
    return best / (_MATCH * items.shape[1]), end


class Benchmark:
    """Items of a benchmark and the places of their seeds."""

    def __init__(self, items: list[tuple[int | None, str | None]]):
        split = [(i, w) for i, t in items if len(w := words(t)) >= SEED]
        self.number = {w: k for k, w in enumerate(sorted({w for _, ws in split for w in ws}), 1)}
        self.ids = [i for i, _ in split]
        items = [np.array([self.number[w] for w in ws]) for _, ws in split]
        # The words of item i are those from start[i] on, length[i] in number.
        self.words = np.concatenate([*items, np.empty(0, np.int64)])
        self.length = np.array([len(x) for x in items], np.int64)
        self.start = np.cumsum(self.length) - self.length
        codes = [self.codes(x)[0] for x in items]
        self.seeds, where = np.unique(np.concatenate([*codes, np.empty(0, np.int64)]), return_inverse=True)
        # The places of seed s are those from first[s] on, count[s] in number.
        order = np.argsort(where, kind="stable")
        self.count = np.bincount(where, minlength=len(self.seeds))
        self.first = np.cumsum(self.count) - self.count
        size = self.length - SEED + 1
        self.item = np.repeat(np.arange(len(codes)), size)[order]
        self.place = spread(np.zeros_like(size), size)[order]

    def codes(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the runs of known words and where they start."""
        known = numbers > 0
        at = np.flatnonzero(known[:-2] & known[1:-1] & known[2:])
        base = len(self.number) + 1
        return (numbers[at] * base + numbers[at + 1]) * base + numbers[at + 2], at

    def read(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words of a text as numbers, the seeds in it and where they start."""
        get = self.number.get
        numbers = np.array([get(w, 0) for w in words(text)], np.int64)
        codes, at = self.codes(numbers)
        if not len(codes) or not len(self.seeds):
            return numbers, codes[:0], at[:0]
        seed = np.searchsorted(self.seeds, codes).clip(max=len(self.seeds) - 1)
        found = self.seeds[seed] == codes
        return numbers, seed[found], at[found]

    def meetings(self, numbers: np.ndarray, seeds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items that share a seed and enough words with a text, and the stretch of the text,
        counted in half lengths of the item, at which each begins if the seed is part of a copy."""
        known = np.unique(seeds)
        items = np.unique(self.item[spread(self.first[known], self.count[known])])
        present = np.zeros(len(self.number) + 1, bool)
        present[numbers] = True
        length = self.length[items]
        shared = np.add.reduceat(present[self.words[spread(self.start[items], length)]], np.cumsum(length) - length, dtype=np.int64)
        wanted = np.zeros(len(self.length), bool)
        wanted[items[shared >= SCORE * length]] = True
        if not wanted.any():
            return items[:0], items[:0]
        stretches = len(numbers) + 4
        found = [items[:0]]
        lots = np.cumsum(self.count[seeds]) // LOT
        for lot in np.split(np.arange(len(seeds)), np.flatnonzero(np.diff(lots)) + 1):
            count = self.count[seeds[lot]]
            places = spread(self.first[seeds[lot]], count)
            begin = np.repeat(at[lot], count) - self.place[places]
            item = self.item[places]
            item, begin = item[wanted[item]], begin[wanted[item]]
            found.append(np.unique(item * stretches + begin // self.step(item) + 3))
        item, stretch = np.divmod(np.unique(np.concatenate(found)), stretches)
        return item, stretch - 3

    def step(self, item: np.ndarray) -> np.ndarray:
        return np.maximum(4, self.length[item] // 2)

    def search(self, text: str | None) -> dict[int | None, tuple[float, int]]:
        """For each item found in a text: its score and the word at which the copy ends."""
        numbers, seeds, at = self.read(text)
        found: dict[int | None, tuple[float, int]] = {}
        items, stretches = self.meetings(numbers, seeds, at) if len(seeds) else (seeds, seeds)
        if not len(items):
            return found
        order = np.lexsort((stretches, self.length[items]))
        items, stretches = items[order], stretches[order]
        new = (np.diff(self.length[items]) != 0) | (np.diff(stretches) != 0)
        for group in np.split(np.arange(len(items)), np.flatnonzero(new) + 1):
            length, step, stretch = int(self.length[items[group[0]]]), int(self.step(items[group[0]])), int(stretches[group[0]])
            first = max(0, (stretch - 1) * step)
            passage = numbers[first : (stretch + 2) * step + length]
            few = max(1, LOT // (len(passage) + length))
            for part in np.split(items[group], range(few, len(group), few)):
                own = self.words[self.start[part][:, None] + np.arange(length)]
                near = np.isin(own, passage).mean(axis=1) >= SCORE
                if not near.any():
                    continue
                for item, score, end in zip(part[near].tolist(), *(x.tolist() for x in alignments(own[near], passage)), strict=True):
                    if score >= SCORE and score > found.get(self.ids[item], (0.0, 0))[0]:
                        found[self.ids[item]] = (score, first + end)
        return found


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark (item_id, text) in blocks."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARACTERS
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        yield Benchmark(sorted(map(tuple, part.collect()), key=str))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items of ``benchmark`` (item_id, text) found in ``docs`` (doc_id, text).

    One row for each document and item: ``doc_id``, ``item_id``, ``score`` from ``SCORE`` to 1
    for an exact copy, and ``last_word``, the number of the word at which the copy ends.
    Repeated documents are all reported.  Items of fewer than three words say too little and
    are passed over, and so are null texts.  Other columns are not read.
    """

    def searcher(block: Benchmark):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    {"doc_id": d.as_py(), "item_id": i, "score": score, "last_word": end}
                    for d, t in zip(batch["doc_id"], batch["text"], strict=True)
                    for i, (score, end) in block.search(t.as_py()).items()
                ]
                schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64()), ("last_word", pa.int64())])
                yield pa.RecordBatch.from_pylist(rows, schema)

        return search

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = None
    for block in benchmark_blocks(benchmark):
        part = rows.mapInArrow(searcher(block), "doc_id long, item_id long, score double, last_word long")
        found = part if found is None else cut_lineage(found, "leaks").union(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` (any columns, among them text) without those that hold an item of ``benchmark``."""
    for k, block in enumerate(benchmark_blocks(benchmark)):

        def clean(batches: Iterator[pa.RecordBatch], block: Benchmark = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array([not block.search(t.as_py()) for t in batch["text"]], pa.bool_()))

        docs = (cut_lineage(docs, "clean") if k else docs).mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the stored documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
