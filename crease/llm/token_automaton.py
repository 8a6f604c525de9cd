"""Byte-pair encoding with an automaton compiled from the merges, and decoding.

After which tokens may a token come?  Without merges, any symbol may follow any other.  A merge
of ``u`` and ``v`` changes the automaton by one gadget: ``v`` can no longer follow ``u``, the new
token enters wherever ``u`` entered, and what follows it is what followed ``v``.  After the last
merge, the automaton accepts exactly one sequence of tokens for each word, the one that merging
pair by pair would end with.  Its states are the last tokens read, its arcs are labelled with
tokens, and tokens that enter from the same states share a row of its table.

A word is encoded from left to right.  Every start of it has one accepted sequence, so only the
last token of each is kept, and each symbol is reached by the one arc whose label ends there and
whose state allows it.  Many words take their steps together, as lookups in arrays.  The time is
linear in the word, however long.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.sources.tables import read_table

#: Bytes of text encoded together, about.
TEXT_BYTES = 1 << 23
#: Symbols of words that take their steps through the automaton together, about.
SYMBOLS_AT_ONCE = 200_000

_BLOCK = 1 << 18  # symbols of one word looked at together


def _stretches(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` that begin at ``starts``, one after another."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(len(lengths) and ends[-1])]


@dataclass
class Automaton:
    """Transition tables.  State 0 is the start of a word; a token leads to ``state[token]`` (0 at
    the end of a word) and can leave the states whose bits are set in row ``entry[token]`` of
    ``table``.  The labels of the arcs form a tree: ``steps`` has the sorted keys of its branches
    (node and code point) and ``nodes`` where they lead; a node's token inside and at the end of
    a word is in ``inside`` and ``final`` (-1: none)."""

    state: np.ndarray
    entry: np.ndarray
    table: np.ndarray
    steps: np.ndarray
    nodes: np.ndarray
    inside: np.ndarray
    final: np.ndarray

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words, one word after another, and how many each has.  Words must not
        be empty and consist of known symbols."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
        ends = np.cumsum(size)
        begins, stops = ends - size, np.repeat(ends, size)
        place = np.arange(len(text)) - np.repeat(begins, size)
        # For the text up to each symbol: the last token, the state it leads to and where it starts.
        last, state, start = np.full(len(text), -1), np.zeros(len(text), np.int64), np.zeros(len(text), np.int64)
        for base in range(0, size.max(initial=0), _BLOCK):
            first, i, token = self._arcs(text, stops, np.flatnonzero((place >= base) & (place < base + _BLOCK)))
            order = np.argsort(place[first], kind="stable")
            first, i, token = first[order], i[order], token[order]
            cuts = np.flatnonzero(np.diff(place[first], prepend=-1, append=-1)).tolist()
            for a, b in zip(cuts, cuts[1:], strict=False):  # arcs from the same place of all words
                at, to, found = first[a:b], i[a:b], token[a:b]
                before = state[at - 1] if place[at[0]] else np.zeros(b - a, np.int64)
                fits = (self.table[self.entry[found], before >> 3] >> (before & 7) & 1).astype(bool)
                to, found = to[fits], found[fits]
                last[to], state[to], start[to] = found, self.state[found], at[fits]
        if len(last) and last.min() < 0:
            raise ValueError(f"no token for {chr(text[np.argmin(last)])!r}")
        used, i, low = np.zeros(len(text), bool), ends - 1, begins
        while len(i):
            used[i] = True
            i = start[i] - 1
            i, low = i[i >= low], low[i >= low]
        return last[used], np.add.reduceat(used, begins, dtype=np.int64) if len(words) else size

    def _arcs(self, text: np.ndarray, stops: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """All tokens whose labels lie in the text from ``first`` on: first and last symbol, token."""
        found, i, node = [], first, np.zeros(len(first), np.int64)
        while len(i):
            step = node << 21 | text[i]
            branch = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            alive = self.steps[branch] == step
            first, i, node = first[alive], i[alive], self.nodes[branch[alive]]
            token = np.where(i + 1 == stops[i], self.final[node], self.inside[node])
            found.append((first[token >= 0], i[token >= 0], token[token >= 0]))
            more = i + 1 < stops[i]
            first, i, node = first[more], i[more] + 1, node[more]
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def _label_tree(vocabulary: dict[str, int], suffix: str) -> tuple[np.ndarray, ...]:
    """``steps``, ``nodes``, ``inside`` and ``final`` of the labels."""
    branches: dict[int, int] = {}
    inside, final = [-1], [-1]
    for label, token in vocabulary.items():
        ended = bool(suffix) and label.endswith(suffix)
        node = 0
        for symbol in label.removesuffix(suffix) if ended else label:
            node = branches.setdefault(node << 21 | ord(symbol), len(inside))
            if node == len(inside):
                inside.append(-1)
                final.append(-1)
        if ended or not suffix:
            final[node] = token
        if not ended:
            inside[node] = token
    steps = np.array(sorted(branches), np.int64)
    return steps, np.array([branches[s] for s in steps.tolist()]), np.array(inside), np.array(final)


def compile_merges(vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = "") -> Automaton:
    """The automaton of ``merges``, in order of priority.  ``suffix`` marks symbols that end a word."""
    made = {a + b for a, b in merges}
    symbols = np.array([i for token, i in vocabulary.items() if token not in made], np.int64)
    n = max(vocabulary.values()) + 1
    inner = [i for token, i in vocabulary.items() if not suffix or not token.endswith(suffix)]
    state = np.zeros(n, np.int64)
    state[inner] = np.arange(1, len(inner) + 1)
    # Bit s % 8 of enters[s // 8, token] tells whether the token can leave state s.
    enters = np.zeros((len(inner) // 8 + 1, n), np.uint8)
    for s in (0, *(s for s in state[symbols].tolist() if s > 0)):
        enters[s // 8, symbols] |= np.uint8(1 << s % 8)
    for a, b in merges:
        u, v, w = vocabulary[a], vocabulary[b], vocabulary[a + b]
        s = int(state[u])
        bit = 1 << s % 8
        if not enters[s // 8, v] & bit:
            continue  # earlier merges never leave this pair
        enters[s // 8, v] &= np.uint8(255 - bit)
        enters[:, w] = enters[:, u]
        if (t := int(state[w])) > 0:
            after = (enters[int(state[v]) // 8] >> np.uint8(int(state[v]) % 8)) & np.uint8(1)
            if u == v:  # of three in a row, the first two merge
                after[[u, w]] = 1
            enters[t // 8] |= after << np.uint8(t % 8)
    rows: dict[bytes, int] = {}
    table, entry = [], []
    for at in range(0, n, 4096):
        for row in np.ascontiguousarray(enters[:, at : at + 4096].T):
            entry.append(rows.setdefault(xxhash.xxh3_128_digest(row), len(rows)))
            if entry[-1] == len(table):
                table.append(row.copy())
    return Automaton(state, np.array(entry), np.array(table), *_label_tree(vocabulary, suffix))


class AutomatonTokenizer:
    """A tokenizer file's own normalisation and splitting into words around an :class:`Automaton`."""

    def __init__(self, tokenizer_json: str, automaton: Automaton | None = None):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        settings = json.loads(tokenizer_json)
        model, added = settings["model"], settings.get("added_tokens") or []
        odd = [k for k in ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges") if model.get(k)]
        odd += [k for k in ("single_word", "lstrip", "rstrip", "normalized") if any(x.get(k) for x in added)]
        if model.get("type") != "BPE" or odd:
            raise ValueError(f"the automaton needs a plain BPE tokenizer; this one has {odd or model.get('type')}")
        if automaton is None:
            merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
            automaton = compile_merges(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        self.automaton = automaton
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = {x["content"]: x["id"] for x in added}
        size = max([*model["vocab"].values(), *self.added.values()]) + 1
        self.labels = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        # Whether white space parts words and leaves no trace, so that texts can be cut there.
        self.cuts = self.words("a b") == [*self.words("a"), *self.words("b")]
        letters = string.ascii_letters
        self.lowers = self.words(letters) == [letters.lower()]

    def words(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [w for w, _ in splitter.pre_tokenize_str(text)] if splitter else [text] * bool(text)

    def _parts(self, text: str) -> Iterator[str | int]:
        """The words and the ids of the special tokens of a text."""
        if not any(map(text.__contains__, self.added)):
            yield from self.words(text)
            return
        at = 0
        while at < len(text):
            # Special tokens are looked for in the text as it stands, the leftmost first.
            hits = [(i, -len(x), x) for x in self.added if (i := text.find(x, at)) >= 0]
            stop, _, special = min(hits, default=(len(text), 0, ""))
            if stop > at:
                yield from self.words(text[at:stop])
            if special:
                yield self.added[special]
            at = stop + len(special)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text.  What lies between white space is encoded once."""
        split = pc.ascii_split_whitespace(texts) if self.cuts else pa.array([[t] for t in texts.to_pylist()], pa.list_(pa.string()))
        chunks = split.flatten().dictionary_encode()
        number: dict[str | int, int] = {}
        parts, sizes = [], []
        for chunk in chunks.dictionary.to_pylist():
            if self.lowers and chunk.isascii() and chunk.isalpha():
                parts.append(number.setdefault(chunk.lower(), len(number)))
                sizes.append(1)
            else:
                found = [number.setdefault(x, len(number)) for x in self._parts(chunk)]
                parts += found
                sizes.append(len(found))
        # Words and special tokens, and the ids of each.
        special = np.fromiter((isinstance(x, int) for x in number), bool, len(number))
        ids, lengths = self._encode_words([x for x in number if isinstance(x, str)])
        every, starts = np.ones(len(number), np.int64), np.zeros(len(number), np.int64)
        every[~special] = lengths
        starts[~special] = np.cumsum(lengths) - lengths
        starts[special] = len(ids) + np.arange(special.sum())
        ids = np.concatenate([ids, [x for x in number if isinstance(x, int)]]).astype("<u4")
        # The same for chunks, and for texts.
        parts, sizes = np.array(parts, np.int64), np.array(sizes, np.int64)
        ids = _stretches(ids, starts[parts], every[parts])
        ends = np.concatenate([[0], np.cumsum(every[parts])])[np.cumsum(sizes)] if len(sizes) else sizes
        lengths = np.diff(ends, prepend=0)
        used = chunks.indices.to_numpy()
        ids = _stretches(ids, (ends - lengths)[used], lengths[used])
        ends = np.concatenate([[0], np.cumsum(lengths[used])])[np.cumsum(split.value_lengths().to_numpy())]
        return np.split(ids, ends[:-1]) if len(texts) else []

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) // SYMBOLS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(words)]
        lots = [self.automaton.encode(words[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        empty = np.empty(0, np.int64)
        return np.concatenate([empty, *(x for x, _ in lots)]), np.concatenate([empty, *(x for _, x in lots)])

    def decode(self, ids: np.ndarray) -> str:
        """The labels of ``ids`` put together as the tokenizer does."""
        labels = [self.labels[i] for i in ids.tolist()]
        decoder = self.tokenizer.decoder
        return decoder.decode(labels) if decoder else " ".join(labels)


def encode_documents(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded`` text of every row.

    A null text counts as empty and has no ids.  Special tokens in a text are special tokens.
    Rows that repeat are encoded alike; a null id is kept.  Other columns are not read.  The
    automaton is compiled once and sent to the executors; its size depends on the tokenizer alone.
    """
    tokenizer_json = Path(tokenizer_file).read_text()
    automaton = docs.sparkSession.sparkContext.broadcast(AutomatonTokenizer(tokenizer_json).automaton)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or AutomatonTokenizer(tokenizer_json, automaton.value)
            step = max(1, batch.num_rows * TEXT_BYTES // max(1, batch.nbytes))
            for at in range(0, batch.num_rows, step):
                rows = batch.slice(at, step)
                ids = tokenizer.encode(rows["text"])
                yield pa.RecordBatch.from_arrays(
                    [rows["id"], pa.array([x.tobytes() for x in ids], pa.binary()), pa.array(map(tokenizer.decode, ids), pa.string())],
                    names=[id_column, "ids", "decoded"],
                )

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(encode, f"`{id_column}` {id_type}, ids binary, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """How many ids each stored document has, and digests of them and of the text they decode to.
    The tokenizer is ``word_bpe_49k.json`` of the folder named by the environment variable
    TOKENIZER_DIR, unless another file is given."""
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = encode_documents(read_table(spark, data_dir, "documents"), file)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
