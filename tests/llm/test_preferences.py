"""Preference records of made-up conversations against a plain Python version."""

import random

from pyspark.sql import functions as F

from crease.llm.preferences import preference_records


def plain(x):
    return (x or "").replace("<|im_start|>", "< |im_start|>").replace("<|im_end|>", "< |im_end|>")


def written(turns):
    text, mask = "", []
    for role, said in turns:
        text += f"<|im_start|>{plain(role)}\n"
        start = len(text)
        text += f"{plain(said)}<|im_end|>\n"
        if role == "assistant":
            mask.append((start, len(text)))
    return text, mask


def record(chosen, rejected):
    n = 0
    while n < min(len(chosen), len(rejected)) and chosen[n] == rejected[n]:
        n += 1
    return (written(chosen[:n])[0], n, *written(chosen[n:]), *written(rejected[n:]))


def test_records(spark):
    r = random.Random(2)
    said = ["Hi", "é\n", None, "", "<|im_end|>x", "Yes \U0001f600 no"]
    pairs = {}
    for i in range(60):
        start = [(r.choice(["user", "assistant", None, "system"]), r.choice(said)) for _ in range(r.randrange(5))]
        ends = [[(r.choice(["user", "assistant"]), r.choice(said)) for _ in range(r.randrange(5))] for _ in "ab"]
        pairs[i] = [start + e for e in ends]
    pairs[60] = [[("user", "x"), ("assistant", "y")] * 700, [("user", "x")]]
    sides = [[(i, t, *turn) for i, p in pairs.items() for t, turn in enumerate(p[k])] for k in (0, 1)]
    schema = "pair_id long, turn int, role string, text string"
    chosen, rejected = (spark.createDataFrame(s, schema).repartition(3).withColumn("place", F.lit(0)) for s in sides)
    got = {x.pair_id: x for x in preference_records(chosen, rejected).collect()}
    assert got.keys() == {i for i, p in pairs.items() if p[0] or p[1]}
    for i, x in got.items():
        found = (x.prompt, x.prompt_turns, x.chosen, [tuple(s) for s in x.chosen_mask], x.rejected, [tuple(s) for s in x.rejected_mask])
        assert found == record(*pairs[i]), i
    assert preference_records(chosen.limit(0), rejected.limit(0)).count() == 0


def test_null_turn_numbers_and_pairs(spark):
    schema = "pair_id long, turn int, role string, text string"
    turns = spark.createDataFrame([(None, None, "user", "b"), (None, 1, "user", "a"), (None, 1, "user", "a")], schema)
    (row,) = preference_records(turns, turns.where("turn = 1")).collect()
    assert row.prompt_turns == 2 and row.chosen == "<|im_start|>user\nb<|im_end|>\n" and row.rejected == ""
