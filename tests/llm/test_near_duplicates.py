"""Near-duplicate groups against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from crease.llm import near_duplicates
from crease.llm.components import connected_components


def words(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()


def brute_force(texts):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(i, len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))]


def made_up_texts():
    """Chains of edited copies, copies that share one long passage, and odd texts, made up for the test."""
    r = random.Random(3)
    text = lambda n: [r.choice(["al", "be", "ce", "Dé", "el"]) + str(r.randrange(900)) for _ in range(n)]
    texts = [text(r.randrange(1, 200)) for _ in range(60)]
    for start in range(6):
        t = text(300)
        for _ in range(8):
            texts.append(t)
            t = [*t]
            for _ in range(2 + start):
                t[r.randrange(len(t))] = "new" + str(r.randrange(99))
    original = text(400)
    for _ in range(120):  # each like the original, but hardly any two like each other
        t = [*original]
        for at in r.sample(range(400), 9):
            t[at] = "other" + str(r.randrange(9999))
        texts.append(t)
    texts.append(original)
    common = text(80)
    texts += [common + text(40) for _ in range(40)]
    joined = [r.choice(" \n\t").join(t) for t in texts]
    return [*joined, None, "", " \n", "one", "ONE", "one two", "a b c d e f", *joined[:3], "x " * 5000]


def test_groups_match_all_pairs(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("class", F.lit("x"))
    got = sorted(map(tuple, near_duplicates.near_duplicate_groups(docs.repartition(4)).collect()))
    assert got == brute_force(texts)


def test_pairs_inside_a_crowd_just_below_the_threshold(spark):
    r = random.Random(4)
    text = lambda n: [f"w{r.randrange(10**6)}" for _ in range(n)]
    common, texts = text(300), []  # made up: all are 0.74 alike through one passage, some pairs 0.753
    for i in range(300):
        start = text(3)
        texts += [" ".join(common + start + text(49)) for _ in range(2 if i % 3 == 0 else 1)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates.near_duplicate_groups(docs.repartition(4)).collect()))
    expected = brute_force(texts)
    assert sum(not kept for *_, kept in expected) == 100
    assert got == expected


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (None, None), (4, "a b"), (3, None)], "doc_id long, text string")
    got = near_duplicates.near_duplicate_groups(docs).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [(0, 0, 0), (0, 1, 4), (3, 0, 3), (4, 1, 4), (4, 1, 4)]
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_stays_of_each_group(spark):
    again, other = "one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(1, again, "x")] * 50 + [(1, again.upper(), "x"), (2, again, "x"), (3, other, "y"), (None, other, "y")]
    rows += [(None, "no id", "z")] * 3 + [(4, None, "n")] * 2 + [(5, "", "n"), (6, "alone", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    found = near_duplicates.without_near_duplicates(docs)
    assert found.columns == docs.columns
    assert sorted((r.doc_id or 0, r.source) for r in found.collect()) == [(0, "z"), (1, "x"), (3, "y"), (4, "n"), (5, "n"), (6, "a")]


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(100)] + [(200, x) for x in range(201, 300)] + [(500, 500), (400, 401), (401, 400)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(101)} | {i: 200 for i in range(200, 300)} | {400: 400, 401: 400}
