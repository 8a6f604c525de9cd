"""The corpus pipeline stage by stage over small made-up tables."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

SCHEMA = "doc_id long, source string, text string, score double, row string, copies int, class string, doc string"


def write_tables(spark, folder, rows):
    """Made-up documents: plain sentences are good text, runs of symbols are poor."""
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.select("doc_id", F.when(F.col("text").contains("$$"), 0).otherwise(1).alias("quality"))
    labels.write.parquet(f"{folder}/labels.parquet")
    items = [(1, ITEM), (2, None), (None, "")] if rows else []
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


ITEM = "which river crosses the old capital before it reaches the northern sea near the salt harbour"


def made_up_rows():
    r = random.Random(5)
    sentence = lambda: " ".join(r.choice("alder birch cedar maple olive poplar willow".split()) + str(r.randrange(99)) for _ in range(9)) + "."
    good = ["\n".join(sentence() for _ in range(12)) for _ in range(80)]
    poor = ["\n".join("$$ %% " + "#" * r.randrange(3, 30) + " BUY" for _ in range(12)) + str(i) for i in range(80)]
    texts = [*good, *poor, good[0], good[0].replace("alder", "alder", 1) + " end", good[1] + "\n" + ITEM + "\n" + good[2], None, ""]
    return [(i, r.choice(["a", "b", None]), t, -1.0, f"r{i}", i, "c", "d") for i, t in enumerate(texts)]


def test_stages_keep_columns_and_decide(spark, tmp_path):
    rows = made_up_rows()
    write_tables(spark, tmp_path, rows)
    stored = {r[0]: r for r in rows}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{len(seen)}")
        docs = spark.read.parquet(f"{tmp_path}/{len(seen)}")
        found = docs.collect()
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
        assert all(tuple(r) == stored[r.doc_id] for r in found), name
        seen.append({r.doc_id for r in found})
    good, distinct, clean, mixed = seen
    assert good >= {*range(80), 160, 161, 162} and not good & set(range(80, 160))
    assert distinct >= set(range(1, 80)) | {162} and len(distinct & {0, 160, 161}) == 1
    assert clean == distinct - {162}
    assert mixed <= clean
    tokens = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).collect()
    assert len(tokens) == docs.count() and sorted(r.start for r in tokens)[0] == 0


def test_no_documents(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
