"""Benchmark items planted in made-up documents, whole and edited."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from crease.llm import decontamination as d

R = random.Random(8)
WORD = [f"w{i}" for i in range(500)]
ITEMS = [(i, " ".join(R.choices(WORD, k=R.randrange(12, 60)))) for i in range(40)]


def edited(text, every):
    """A copy with a word replaced, dropped or put in at every so many words, made up for the test."""
    out = []
    for i, w in enumerate(text.split()):
        change = i // every % 3 if i % every == every - 1 else None
        out += [w] if change is None else ["other"] if change == 0 else [] if change == 1 else [w, "more"]
    return " ".join(out)


def test_alignment_matches_full_table():
    def table(a, b):
        h = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                h[i + 1, j + 1] = max(0, h[i, j] + (2 if a[i] == b[j] else -1), h[i, j + 1] - 1, h[i + 1, j] - 1)
        return h.max() / (2 * len(a))

    r = np.random.RandomState(1)
    for _ in range(50):
        a, b = r.randint(1, 5, (4, r.randint(3, 20))), r.randint(0, 5, r.randint(3, 30))
        assert d.alignments(a, b)[0].tolist() == [table(x, b) for x in a]


def test_finds_copies_and_leaves_the_rest(spark, monkeypatch):
    filler = lambda n: " ".join(R.choices(WORD, k=n))
    rows, expected = [], set()
    for i, (item, text) in enumerate(ITEMS * 3):
        copy = [text, text.upper().replace(" ", "\n"), edited(text, 6)][i // len(ITEMS)]
        rows.append((i, f"{filler(R.randrange(300))} {copy}, {filler(R.randrange(300))}"))
        expected.add((i, item))
    rows += [(1000 + i, filler(400)) for i in range(100)] + [(2000, None), (2001, ""), (None, ITEMS[0][1]), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("x"))
    items = spark.createDataFrame([*ITEMS, ITEMS[1], (90, "too short"), (91, None)], "item_id long, text string")
    for size in (d.BLOCK_CHARACTERS, 4000):
        monkeypatch.setattr(d, "BLOCK_CHARACTERS", size)
        found = d.find_leaks(docs, items).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected | {(None, 0)}
        assert all(d.SCORE <= r.score <= 1 for r in found) and len(found) == len(expected) + 2
        kept = d.without_leaks(docs, items)
        assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*range(1000, 1100), 2000, 2001}


def test_edited_copies_more_common_than_the_original(spark):
    item = [f"q{i}" for i in range(20)]
    for every in (4, 5, 6):
        copy = " ".join("other" if i % every == every - 1 else w for i, w in enumerate(item))  # made up for the test
        rows = [(i, f"{i} {' '.join(item) if i < 3 else copy} {i}") for i in range(40)]
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
        assert sorted(r.doc_id for r in d.find_leaks(docs, items).collect()) == list(range(40))
        assert d.without_leaks(docs, items).count() == 0


def test_search_matches_plain_comparison(monkeypatch):
    """Items made up to share openings and words, in texts that hold pieces of them."""
    r = random.Random(5)
    word = [f"v{i}" for i in range(60)]
    opening = r.choices(word, k=9)
    items = [(i, " ".join(opening[: r.randrange(10)] + r.choices(word, k=r.randrange(3, 25)))) for i in range(150)]

    def plain(bench, text):
        numbers, seeds, at = bench.read(text)
        found = {}
        for i, (item, words) in enumerate(items):
            own = np.array([bench.number[w] for w in words.encode().split()])
            step = max(4, len(own) // 2)
            places = {int(s): [] for s in seeds}
            for code, place in zip(*bench.codes(own), strict=True):
                places.setdefault(int(np.searchsorted(bench.seeds, code)), []).append(place)
            for s in {(a - p) // step for k, a in zip(seeds, at, strict=True) for p in places[int(k)]}:
                first = max(0, (s - 1) * step)
                score = d.alignments(own[None], numbers[first : (s + 2) * step + len(own)])[0][0]
                if score >= d.SCORE:
                    found[item] = max(score, found.get(item, 0))
        return found

    bench = d.Benchmark(items)
    for lot in (d.LOT, 50):
        monkeypatch.setattr(d, "LOT", lot)
        hits = 0
        for _ in range(8):
            text = " ".join(edited(r.choice(items)[1], 5) + " " + " ".join(r.choices(word, k=6)) for _ in range(5))
            expected = plain(bench, text)
            assert {i: score for i, (score, _) in bench.search(text).items()} == expected
            hits += len(expected)
        assert hits > 30


def test_many_items_with_one_opening():
    """Thousands of made-up items that begin alike cost far less than one step each."""
    opening = " ".join(f"o{i}" for i in range(15))
    items = [(i, f"{opening} " + " ".join(f"x{i}y{k}" for k in range(25))) for i in range(16_000)]
    bench = d.Benchmark(items)
    text = " ".join([*(f"f{i}" for i in range(400)), items[77][1], *(f"g{i}" for i in range(400))])
    start = time.process_time()
    assert bench.search(text) == {77: (1.0, 440)}
    assert time.process_time() - start < 0.5


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert d.find_leaks(docs.limit(0), items).count() == 0 == d.find_leaks(docs, items.limit(0)).count()
    assert d.without_leaks(docs, items.limit(0)).count() == 1
