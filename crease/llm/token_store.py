"""Token ids on disk, with access to any one of them.

A store is a Parquet folder of blocks.  A block holds the ids of whole documents as directly
addressable codes: the lowest eight bits of every id lie on the first level, a bitmap tells
which ids go on, and those have their next eight bits on the second level, and so on.  The
place of an id on the next level is the number of set bits before it, which a directory of
running counts gives at once, so no id needs the ones before it decoded.
"""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.sources.tables import read_table, run_dir

#: A block is closed when it has this many ids; a longer document is a block of its own.
BLOCK_IDS = 1 << 20
#: Bytes of text encoded together, about.
TEXT_BYTES = 1 << 24

_RANKED = 512  # bits between two counts of the directory
_LEVEL = pa.struct([("codes", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())])
_BLOCK = "part int, start long, doc_ids array<long>, lengths array<long>, levels array<struct<codes:binary,more:binary,ranks:binary>>"


@dataclass
class Level:
    codes: np.ndarray
    more: np.ndarray
    ranks: np.ndarray

    def rank(self, i: int) -> int:
        """Set bits before bit ``i``."""
        whole = i // _RANKED
        rest = np.unpackbits(self.more[whole * _RANKED // 8 : -(-i // 8)], bitorder="little")[: i - whole * _RANKED]
        return int(self.ranks[whole]) + int(rest.sum())


def encode_ids(ids: np.ndarray) -> list[Level]:
    """The levels of unsigned 32-bit ``ids``."""
    levels = []
    while len(ids) or not levels:
        more = ids > 255
        counts = np.add.reduceat(more, np.arange(0, len(ids), _RANKED), dtype=np.int64) if len(ids) else np.empty(0, np.int64)
        ranks = np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32)
        levels.append(Level(ids.astype(np.uint8), np.packbits(more, bitorder="little"), ranks))
        ids = ids[more] >> 8
    return levels


def read_ids(levels: list[Level], start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (excluded) of a block."""
    level = levels[0]
    ids = level.codes[start:stop].astype(np.uint32)
    more = np.unpackbits(level.more[start // 8 : -(-stop // 8)], bitorder="little")[start % 8 :][: stop - start].astype(bool)
    if more.any():
        at = level.rank(start)
        ids[more] |= read_ids(levels[1:], at, at + int(more.sum())) << np.uint32(8)
    return ids


def _stretches(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths, dtype=np.int32)
    places = np.repeat(starts - ends + lengths, lengths)
    places += np.arange(len(places), dtype=np.int32)
    return ids[places]


class WordEncoder:
    """Encodes texts with a tokenizer, each distinct word once.

    This needs a tokenizer that marks the ends of words, drops white space and never looks
    across it; any other encodes whole texts.  Most words are letters and then punctuation,
    which the tokenizer separates, so letters and punctuation are looked up apart, and all
    letters are encoded in one text and cut at the ends of words.  Where the tokenizer takes
    capitals for small letters, A-Z is lowered first.
    """

    PUNCTUATION = ".,!?;:%#$&*"

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        normalizer = self.tokenizer.normalizer
        self.normalize = normalizer.normalize_str if normalizer else str
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool) if suffix else None
        if suffix:
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        small, capital = self._ids([" ".join(string.ascii_lowercase), " ".join(string.ascii_uppercase)])
        self.lowers = np.array_equal(small, capital)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        if self.ends is None:
            return [self._ids([t])[0] for t in texts.to_pylist()]
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        ids, lengths = self._encode_words(words.dictionary.to_pylist())
        starts, used = np.cumsum(lengths, dtype=np.int32) - lengths, words.indices.to_numpy()
        ids = _stretches(ids, starts[used], lengths[used])
        ends = np.concatenate([[0], np.cumsum(lengths[used])])
        return np.split(ids, ends[np.cumsum(split.value_lengths().to_numpy())[:-1]])

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and how many each has."""
        letters = [w.rstrip(self.PUNCTUATION) for w in words]
        plain = [self._is_plain(x) for x in letters]
        marks = [w[len(x) :] if p else "" for w, x, p in zip(words, letters, plain, strict=True)]
        if self.lowers:
            letters = [x.lower() if x.isascii() else x for x in letters]
        letters = [x if p else w for w, x, p in zip(words, letters, plain, strict=True)]
        together = list(dict.fromkeys(compress(letters, plain)))
        number = {x: i for i, x in enumerate(dict.fromkeys(chain(together, letters, marks)))}
        lots = [together[i : i + 200] for i in range(0, len(together), 200)]
        joined, cuts = self._ids([" ".join(lot) for lot in lots]), []
        for k, lot in enumerate(lots):
            cuts.append(np.diff(np.flatnonzero(self.ends[joined[k]]), prepend=-1))
            if len(cuts[k]) != len(lot):  # a word in it has a letter that the tokenizer does not know as one
                alone = self._ids(lot)
                joined[k], cuts[k] = np.concatenate(alone), np.array([len(x) for x in alone])
        others = self._ids(list(islice(number, len(together), None)))
        lengths = np.concatenate([*cuts, [len(x) for x in others]]).astype(np.int32)
        starts = np.cumsum(lengths, dtype=np.int32) - lengths
        part = np.fromiter(map(number.__getitem__, chain(letters, marks)), np.int32, 2 * len(words)).reshape(2, -1).T
        ids = np.concatenate([*joined, *others])
        return _stretches(ids, starts[part].ravel(), lengths[part].ravel()), lengths[part].sum(axis=1, dtype=np.int32)

    def _is_plain(self, word: str) -> bool:
        """Whether a word is all letters to the tokenizer, which turns some letters into letter and mark."""
        return word.isalpha() and (word.isascii() or self.normalize(word).isalpha())

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found: list[np.ndarray] = []
        for i in range(0, len(texts), 100):  # what the tokenizer returns is many times larger than the ids
            found += [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(texts[i : i + 100], add_special_tokens=False)]
        return found


def write_tokens(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write the ids of all documents to a new store at ``path``, in ascending order of id.

    Every document ends with ``end_id``; a null text is empty.  A null id comes first; rows
    that share an id follow each other in an order that depends on their texts alone.  Other columns are not read.
    """
    tokenizer_json = Path(tokenizer_file).read_text()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder(tokenizer_json), np.array([end_id], "<u4")
        part, start, size = TaskContext.get().partitionId(), 0, 0
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        parts: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            levels = encode_ids(np.concatenate(parts))
            stored = [{"codes": x.codes.tobytes(), "more": x.more.tobytes(), "ranks": x.ranks.tobytes()} for x in levels]
            columns = {
                "part": pa.array([part], pa.int32()),
                "start": pa.array([start], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "lengths": pa.array([lengths], pa.list_(pa.int64())),
                "levels": pa.array([stored], pa.list_(_LEVEL)),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            step = max(1, batch.num_rows * TEXT_BYTES // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, step):
                rows = batch.slice(at, step)
                for doc_id, ids in zip(rows["id"].to_pylist(), encoder.encode(rows["text"]), strict=True):
                    doc_ids.append(doc_id)
                    lengths.append(len(ids) + 1)
                    parts += [ids, end]
                    size += len(ids) + 1
                    if size >= BLOCK_IDS:
                        yield block()
                        start, size = start + size, 0
                        doc_ids, lengths, parts = [], [], []
        if parts:
            yield block()

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.withColumn("order", F.xxhash64("text"))  # splits an id that very many rows share
    ordered = rows.repartitionByRange("id", "order").sortWithinPartitions("id", "order", "text")
    ordered.mapInArrow(blocks, _BLOCK).write.option("compression", "zstd").parquet(path)


def _levels(stored: list[dict]) -> list[Level]:
    return [
        Level(np.frombuffer(x["codes"], np.uint8), np.frombuffer(x["more"], np.uint8), np.frombuffer(x["ranks"], np.uint32))
        for x in stored
    ]


def _stored_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a store, ``start`` counting from the first id of the whole store."""
    blocks = spark.read.schema(_BLOCK).parquet(path)
    ids = F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)
    parts = blocks.groupBy("part").agg(F.sum(ids).alias("ids"))  # one row for each task that wrote
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a store: ``doc_id``, ``start`` (ids before it) and ``ids``, little-endian
    unsigned 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in range(batch.num_rows):
                levels = _levels(batch["levels"][block].as_py())
                lengths = np.array(batch["lengths"][block].as_py(), np.int64)
                ends = np.cumsum(lengths)
                ids = [read_ids(levels, a, b).astype("<u4").tobytes() for a, b in zip((ends - lengths).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][block].values, pa.array(ends - lengths + batch["start"][block].as_py()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "ids"],
                )

    return _stored_blocks(spark, path).mapInArrow(documents, "doc_id long, start long, ids binary")


def token_at(spark: SparkSession, path: str, position: int) -> int | None:
    """The id at ``position`` of the whole store; null past its end."""
    ids = F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x)
    found = _stored_blocks(spark, path).where((F.col("start") <= position) & (position < F.col("start") + ids)).first()
    if found is None:
        return None
    at = position - found["start"]
    return int(read_ids(_levels(found["levels"]), at, at + 1)[0])


def stored_documents(
    spark: SparkSession, docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write ``docs`` to a store at ``path`` and tell from it where each document lies: ``doc_id``,
    ``start``, ``n_tokens`` and ``ids_crc32``.  The tokenizer is ``word_bpe_49k.json`` of the
    folder named by the environment variable TOKENIZER_DIR, unless another file is given."""
    write_tokens(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id)
    tokens = read_tokens(spark, path)
    return tokens.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all stored documents and tell where each lies."""
    return stored_documents(spark, read_table(spark, data_dir, "documents"), run_dir(spark, "tokens"))
