"""Groups of nearly equal documents by the Jaccard similarity of their word shingles.

Sketches follow fast similarity sketching: in each round every shingle is thrown into one
bin at random with a random value, earlier rounds win, and a second series of rounds fills
each bin in turn, so that every coordinate of the sketch is filled however few shingles
there are, and the estimate concentrates.  Bands of coordinates give candidate pairs, which
are confirmed on the full sets.

Documents with the same set are one class and compared once.  In a band's bucket of more than
``COVERED`` classes each one is paired with the bucket's centre only, so the pairs grow in
proportion to the corpus.  A pair at the threshold shares a bucket with probability
1 - (1 - 0.75 ** ROWS) ** BANDS = 0.999995.

That leaves pairs open in buckets of more than ``COVERED`` classes.  Classes of such buckets
are joined on their rarest shingles: two sets at the threshold must share one of them, so
this misses no pair, while a passage that a whole crowd holds brings no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.components import connected_components
from crease.llm.rolling import PrefixHash, mix
from crease.sources.tables import cut_lineage, read_table

#: Words in a shingle.
WORDS = 5
#: Two documents are near duplicates if 100 * |intersection| >= PERCENT * |union|.
PERCENT = 75
#: Bands of the sketch and coordinates in each.
BANDS, ROWS = 32, 4
#: All pairs of a bucket are compared if it has at most so many classes.
COVERED = 3

_BINS = BANDS * ROWS
_KEYS = mix(np.arange(1, 2 * _BINS + 1, dtype=np.uint64))
_SLICE = 100_000  # words hashed at a time


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``WORDS`` words in ``text``.

    Words are separated by ASCII white space and A-Z is lower-cased.  A text with fewer
    words is one shingle; without words, there is none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    found = []
    for at in range(0, max(1, len(words) - WORDS + 1), _SLICE):
        part = words[at : at + _SLICE + WORDS - 1]
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        span = min(WORDS, len(part))
        found.append(PrefixHash(b" ".join(part)).spans(starts[: len(part) - span + 1], ends[span - 1 :]))
    return np.unique(np.concatenate(found))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """``_BINS`` coordinates; two sets agree in each with a probability of their similarity."""
    bins = np.full(_BINS, np.iinfo(np.uint64).max, np.uint64)
    at, low = 0, np.uint64(0xFFFFFFFF)
    while at < 2 * _BINS and bins.max() == np.iinfo(np.uint64).max:
        rounds = np.arange(at, min(2 * _BINS, at + 1 + 2048 // len(hashes)))
        thrown = mix(hashes[None, :] ^ _KEYS[rounds, None])
        where = ((thrown >> np.uint64(32)) * np.uint64(_BINS) >> np.uint64(32)).astype(np.int64)
        where = np.where(rounds[:, None] < _BINS, where, rounds[:, None] - _BINS)
        np.minimum.at(bins, where.ravel(), ((thrown & low) | (rounds.astype(np.uint64) << np.uint64(32))[:, None]).ravel())
        at = rounds[-1] + 1
    return bins


_BAND_FACTORS = mix(np.arange(1000, 1000 + _BINS, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, classes, buckets = [], [], []
        for text in batch["text"]:
            hashes = shingles(text.as_py())
            counts.append(len(hashes))
            classes.append(xxhash.xxh3_64_intdigest(hashes) if len(hashes) else 0)
            buckets.append(mix((sketch(hashes).reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1)) if len(hashes) else np.zeros(BANDS, np.uint64))
        flat = np.concatenate(buckets).view(np.int64) if buckets else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch["id"],
                batch["row"],
                pa.array(counts, pa.int64()),
                pa.array(np.array(classes, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), flat),
            ],
            names=["id", "row", "n_shingles", "class", "buckets"],
        )


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets of shingles, sorted and without repeats, reach the threshold."""
    if 100 * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
        return False
    both = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last, known = None, np.empty(0, np.uint64)
    for batch in batches:
        keep = []
        for b, text_a, text_b in zip(batch["b"].to_pylist(), batch["text_a"], batch["text_b"], strict=True):
            if b != last:
                last, known = b, shingles(text_b.as_py())
            keep.append(similar(shingles(text_a.as_py()), known))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, texts: DataFrame, name: str) -> DataFrame:
    a, b = (texts.select(F.col("class").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return cut_lineage(pairs.join(a, "a").join(b, "b").mapInArrow(_confirm, "a long, b long"), name)


def candidate_pairs(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs (a > b) of classes worth comparing and in how many bands they met; and the classes
    that were not paired with all others of a bucket.

    The centre of a bucket is the class that meets most others over all bands: where many
    texts are edited copies of one, that is the one they are all closest to.
    """
    rows = sketches.where("n_shingles > 0").dropDuplicates(["class"]).select("class", F.explode("buckets").alias("bucket"))
    # Stored first, so that the joins are split where very many classes share a bucket.
    several = cut_lineage(rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "several")
    rows = cut_lineage(rows.join(several, "bucket"), "shared_buckets")
    company = rows.groupBy("class").agg(F.sum("n").alias("company"))
    centre = F.array(F.max_by("class", F.struct("company", "class")))
    chosen = rows.join(company, "class").groupBy("bucket").agg(
        F.when(F.max("n") > COVERED, centre).otherwise(F.array(F.min("class"), F.max("class"))).alias("chosen")
    )
    pairs = rows.join(cut_lineage(chosen, "chosen"), "bucket").select(F.col("class").alias("a"), F.explode("chosen").alias("b")).where("a != b")
    pairs = pairs.groupBy(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).agg(F.count(F.lit(1)).alias("met"))
    return pairs, rows.where(F.col("n") > COVERED).select("class").distinct()


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, text in enumerate(batch["text"]):
            hashes = shingles(text.as_py())
            same = np.zeros(len(hashes), np.int64)
            columns = [batch["class"].take(pa.array(same + at)), batch["group"].take(pa.array(same + at))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(same + len(hashes)), pa.array(hashes.view(np.int64))], names=["class", "group", "size", "shingle"])


def crowded_pairs(texts: DataFrame) -> DataFrame:
    """All pairs (a, b) of ``texts`` (class, group, text) that may reach the threshold and lie in
    different groups.

    The shingles of each class are put in one order: first those that no other group has, then
    rare before common ones.  Similar sets have so much in common that the first shingle they
    share comes early in both, with enough left behind it.
    """
    rows = cut_lineage(texts.mapInArrow(_shingle_rows, "class long, group long, size long, shingle long"), "shingles")
    shared = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    shared = cut_lineage(shared.where("low != high").select("shingle", "n"), "shared_shingles")
    ordered = rows.join(shared, "shingle").groupBy("class", "group", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("shared"))
    early = ordered.select("class", "group", "size", F.size("shared").alias("n_shared"), F.posexplode("shared").alias("place", "found"))
    # ``left`` counts a shingle and those behind it.
    early = early.select("class", "group", "size", (F.col("n_shared") - F.col("place")).alias("left"), F.col("found.shingle").alias("shingle"))
    early = cut_lineage(early.where(F.col("left") * 100 >= PERCENT * F.col("size")), "early_shingles")
    small, large = early.where(F.col("left") * (100 + PERCENT) >= 2 * PERCENT * F.col("size")).alias("a"), early.alias("b")
    both = F.col("a.size") + F.col("b.size")
    met = small.join(
        large,
        (F.col("a.shingle") == F.col("b.shingle"))
        & (F.col("a.group") != F.col("b.group"))
        & (F.struct("a.size", "a.class") < F.struct("b.size", "b.class"))
        & (F.least("a.left", "b.left") * (100 + PERCENT) >= PERCENT * both),
    )
    return met.select(F.col("a.class").alias("a"), F.col("b.class").alias("b")).distinct()


def _row_groups(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``row`` (a hash of id and text), ``n_shingles`` and ``group`` of each row of ``docs``;
    the group is null for texts without words."""
    ids = docs.select(
        F.col(id_column).alias("id"), F.xxhash64(F.col(id_column), F.col(text_column)).alias("row"), F.col(text_column).alias("text")
    )
    id_type = docs.schema[id_column].dataType.simpleString()
    sketches = ids.mapInArrow(_sketch_batches, f"id {id_type}, row long, n_shingles long, class long, buckets array<long>")
    sketches = cut_lineage(sketches, "sketches")
    pairs, crowded = candidate_pairs(sketches)
    pairs, crowded = cut_lineage(pairs, "pairs"), cut_lineage(crowded, "crowded")

    compared = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), "compared")
    leaders = sketches.join(compared, "class").groupBy("class").agg(F.min("row").alias("row"))
    texts = ids.join(leaders, "row").select("class", "text").dropDuplicates(["class"])  # a row may be repeated in full
    texts = cut_lineage(texts, "texts")

    # The likeliest partner of each class joins most groups; what is left lies between groups.
    likeliest = pairs.groupBy("a").agg(F.max_by("b", F.struct("met", "b")).alias("b"))
    links = _confirmed(likeliest, texts, "first_links")
    groups = connected_components(links)
    for x in "ab":
        pairs = pairs.join(groups.select(F.col("node").alias(x), F.col("component").alias(f"group_{x}")), x, "left")
    between = pairs.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    links = links.union(_confirmed(between, texts, "more_links"))
    groups = cut_lineage(connected_components(links), "groups")

    members = crowded.join(groups.withColumnRenamed("node", "class"), "class", "left")
    members = members.select("class", F.coalesce("component", "class").alias("group"))
    rest = _confirmed(crowded_pairs(texts.join(members, "class")), texts, "crowd_links")
    if not rest.isEmpty():
        groups = cut_lineage(connected_components(links.union(rest)), "all_groups")

    sketches = sketches.drop("buckets").join(groups.withColumnRenamed("node", "class"), "class", "left")
    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "class"))
    return sketches.select("id", "row", "n_shingles", group.alias("group"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of near duplicates that each row of ``docs`` belongs to.

    Returns the id, ``n_shingles``, ``component_id`` (the smallest id reachable over links
    between similar documents) and ``kept``, true for one id of each group.  Texts without
    words, null ones included, are similar to nothing; each is kept with its own id.  A null
    id counts as larger than others; rows that share the kept id are all marked.  Other
    columns are not read.
    """
    sketches = _row_groups(docs, id_column, text_column)
    smallest = sketches.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id"))
    result = sketches.join(cut_lineage(smallest, "smallest"), "group", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return result.select(
        F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text and any columns) with one row of each group of near duplicates.

    That is a row with the smallest id, a null id counting as larger than others.  Texts without
    words are similar to nothing.  Of rows alike in all of id and text, one stays.
    """
    rows = _row_groups(docs, "doc_id", "text").groupBy("row").agg(
        F.count(F.lit(1)).alias("copies"), F.first("id").alias("id"), F.first("group").alias("group")
    )
    rows = cut_lineage(rows, "rows")
    first = F.min_by(F.struct("row", "copies"), F.struct(F.col("id").isNull(), "id", "row")).alias("first")
    kept = rows.where("group is not null").groupBy("group").agg(first).select("first.*")
    kept = cut_lineage(kept.union(rows.where("group is null").select("row", "copies")), "kept")
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), F.struct("*").alias("doc"))
    single = docs.join(kept.where("copies = 1"), "row", "left_semi")
    repeated = docs.join(kept.where("copies > 1"), "row", "left_semi").dropDuplicates(["row"])  # each task drops its own first
    return single.union(repeated).select("doc.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
