"""Round trips of token ids through a store."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm import token_store

TEXTS = [
    "The ground, DRY; isn't it? Ünïcode é é  x\x1cy z 12 3.4",
    "a \x01 b\x01c <|endoftext|> <|endoftext|>d",
    None,
    "",
    " \n\t ",
    "word " * 30_000,
    "e ́ 你好 \U0001f600\U0001f600",
    "İstanbul İzmir, ªb Ǆ ĳ",
    "\u09b9\u09df \u0938\u095c\u0915 \ufb2a, then words that follow",  # letters that normalise to letter and mark
]


@pytest.fixture
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_round_trip_at_random_places():
    r = np.random.RandomState(0)
    ids = np.concatenate([r.randint(0, 2**k, 3000) for k in (3, 9, 17, 32)]).astype(np.uint32)
    r.shuffle(ids)
    levels = token_store.encode_ids(ids)
    for a, b in [(0, len(ids)), (0, 0), (len(ids), len(ids)), *r.randint(0, len(ids), (300, 2)).tolist()]:
        assert (token_store.read_ids(levels, a, max(a, b)) == ids[a : max(a, b)]).all()


@pytest.mark.parametrize("block", [token_store.BLOCK_IDS, 20])
def test_store_holds_what_the_tokenizer_gives(spark, tmp_path, monkeypatch, tokenizer_file, block):
    monkeypatch.setattr(token_store, "BLOCK_IDS", block)
    rows = [*enumerate(TEXTS), (3, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("part", F.lit("x"))
    token_store.write_tokens(docs.repartition(3), f"{tmp_path}/s", tokenizer_file, end_id=2)
    found = sorted(token_store.read_tokens(spark, f"{tmp_path}/s").collect(), key=lambda r: r.start)
    tokenizer, start, every = Tokenizer.from_file(tokenizer_file), 0, []
    hashed = {r.text: r.h for r in docs.select("text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("h")).collect()}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, hashed[r[1]]))
    assert [r.doc_id for r in found] == [i for i, _ in order]
    for row, (_, text) in zip(found, order):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert row.start == start and np.frombuffer(row.ids, "<u4").tolist() == ids
        assert zlib.crc32(row.ids) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
        every += ids
    for at in (0, 1, 37, start - 1):
        assert token_store.token_at(spark, f"{tmp_path}/s", at) == every[at]
    assert token_store.token_at(spark, f"{tmp_path}/s", start) is None


def test_words_that_end_more_than_once_are_encoded_alone(monkeypatch, tokenizer_file):
    monkeypatch.setattr(token_store.WordEncoder, "_is_plain", lambda self, word: word.isalpha())
    encoder, texts = token_store.WordEncoder(Path(tokenizer_file).read_text()), ["before \u09b9\u09df", "after it"]
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_no_documents(spark, tmp_path, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_store.write_tokens(docs, f"{tmp_path}/s", tokenizer_file, end_id=2)
    assert token_store.read_tokens(spark, f"{tmp_path}/s").count() == 0
