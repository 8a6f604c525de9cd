"""Grouping words that differ by one letter from a far more common one.

Near words are found by scanning sorted lists.  For each word, the edit distances to the starts of
the next words in the list are rows of a matrix, of which three cells around the diagonal matter.
A row stays valid for as many letters as neighbours in the list share, so only new letters cost
work, and where a shared start is already more than one edit away, all words with it are skipped.

One list of the whole vocabulary would not fit a machine.  If two words are one edit apart, they
agree in all letters to one side of it, so they agree before or behind the middle of the shorter
one.  Words are dealt into lists by their halves.  Where more than ``LONGEST`` words agree in one
half, the other one is halved again, until the lists are short; each pair is reported by the one
list that its first difference points to.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.tables import cut_lineage

#: A list of more words is divided further.
LONGEST = 200

_NEAR = "word string, n_near long, near_n long, near string"


def words_in(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and ``word`` of every run of Latin letters in a text, with A-Z lower-cased.  A null
    text has none."""
    runs = F.regexp_extract_all(text_column, F.lit("[A-Za-z\\u00C0-\\u00FF]+"), F.lit(0))
    return docs.select(id_column, F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    )


def one_edit_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """The pairs of a sorted list without repeats that differ by one inserted, deleted or replaced letter."""
    shared = [0]
    for a, b in zip(words, words[1:], strict=False):
        k, n = 0, min(len(a), len(b))
        while k < n and a[k] == b[k]:
            k += 1
        shared.append(k)
    far = 9
    for i, word in enumerate(words):
        size = len(word)
        # rows[d]: edits between the first d letters of a later word and d - 1, d and d + 1 letters of this one.
        rows, lost = [(far, 0, 1)], far**9
        for j in range(i + 1, len(words)):
            if shared[j] >= lost:
                continue
            del rows[shared[j] + 1 :]
            lost, other = far**9, words[j]
            for d in range(len(rows), len(other) + 1):
                (a, b, c), letter = rows[-1], other[d - 1]
                low = min(b + 1, a + (letter != word[d - 2])) if 1 < d <= size + 1 else b + 1 if d == 1 else far
                same = min(low + 1, c + 1, b + (letter != word[d - 1])) if d <= size else far
                high = min(same + 1, c + (letter != word[d])) if d < size else far
                if low > 1 and same > 1 and high > 1:
                    lost = d
                    break
                rows.append((low, same, high))
            else:
                if abs(size - len(other)) <= 1 and rows[-1][size - len(other) + 1] == 1:
                    yield i, j


def _scan_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many near words each word has in its list, and the most frequent of them."""
    key, members, found = None, [], []

    def scan() -> None:
        size, low, high = members[0][:3]
        words, counts = [m[3] for m in members], [m[4] for m in members]
        near: dict[int, list[int]] = {}
        for i, j in one_edit_apart(words):
            a, b = words[i], words[j]
            first = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
            if min(len(a), len(b)) == size and first >= low and (first < high or high == size):
                near.setdefault(i, []).append(j)
                near.setdefault(j, []).append(i)
        for i, others in near.items():
            best = min(others, key=lambda j: (-counts[j], words[j]))
            found.append((words[i], len(others), counts[best], words[best]))

    def batch() -> pa.RecordBatch:
        types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        columns = zip(*found, strict=True) if found else [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["word", "n_near", "near_n", "near"])

    for rows in batches:
        for k, *member in zip(*(rows[c].to_pylist() for c in ("key", "size", "low", "high", "word", "n")), strict=True):
            if k != key:
                if len(members) > 1:
                    scan()
                key, members = k, []
            members.append(member)
        yield batch()
        found.clear()
    if len(members) > 1:
        scan()
    yield batch()


def _dealt(words: DataFrame, halves: str) -> DataFrame:
    """``words`` (word, n and others) once for each of ``halves``, an array of (size, low, high): the
    list of words that agree in all but letters ``low`` to ``high`` of the shorter one, of ``size`` letters."""
    rows = words.select("word", "n", F.explode(F.expr(halves)).alias("half")).select("word", "n", "half.*")
    before, behind = F.expr("substring(word, 1, low)"), F.expr("substring(word, length(word) - size + high + 1)")
    return rows.select(F.xxhash64("size", "low", "high", before, behind).alias("key"), "size", "low", "high", "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n; no repeats) with near words: ``n_near``, how many there are,
    and ``near`` and ``near_n``, the one with the largest ``n`` (of equals, the first in order)."""
    halves = "array({})".format(
        ", ".join(
            f"named_struct('size', {size}, 'low', {low}, 'high', {high})"
            for size in ("length(word)", "length(word) - 1")
            for low, high in ((f"int(({size}) / 2)", size), ("0", f"int(({size}) / 2)"))
        )
    )
    rows, lists = cut_lineage(_dealt(words, halves), "halves"), []
    while True:
        several = cut_lineage(rows.groupBy("key").agg(F.count(F.lit(1)).alias("words")).where("words > 1"), "several")
        rows = rows.join(several, "key")
        long = (F.col("words") > LONGEST) & (F.col("high") - F.col("low") > 1)
        lists.append(rows.where(~long).drop("words"))
        if several.where(F.col("words") > LONGEST).isEmpty():
            break
        middle = "int((low + high) / 2)"
        halves = f"array(named_struct('size', size, 'low', {middle}, 'high', high), named_struct('size', size, 'low', low, 'high', {middle}))"
        rows = cut_lineage(_dealt(rows.where(long), halves), "halves")
    every = lists[0]
    for more in lists[1:]:
        every = every.unionByName(more)
    found = every.repartition("key").sortWithinPartitions("key", "word").mapInArrow(_scan_lists, _NEAR)
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*")


def spelling_groups(words: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """The likely spelling of every word that is long and frequent enough.

    ``words`` has one row for each occurrence of a ``word``; null ones and other columns are not
    read.  Returns ``word``; its ``form``, the most frequent word that differs by one letter, if
    it is at least ``times`` as frequent, else null; ``root``, the last word reached by following
    forms; ``n``, the number of occurrences; ``n_near``, how many words differ by one letter; and
    ``form_n``.  Of equally frequent words, the first in code-point order counts.
    """
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts.where(F.col("n") >= min_count), "words")
    near = counts.join(near_words(counts), "word", "left")
    frequent = F.col("near_n") >= times * F.col("n")
    forms = near.select(
        "word",
        F.when(frequent, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("near_n")).alias("form_n"),
    )
    forms = cut_lineage(forms, "forms")
    # A form is ``times`` as frequent as its word, so chains are short; each turn doubles the steps.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        onward = cut_lineage(onward, "roots")
        if onward.where("next is not null").isEmpty():
            break
        roots = onward.select("word", F.coalesce("next", "root").alias("root"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
