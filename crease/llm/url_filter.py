"""Blocking pages by their address.

Short rules on hosts and paths come first.  All other pages are looked up in a list of
blocked addresses of any length: a blocked Bloom filter of the list, whose size is bounded
and which is broadcast, lets nearly all unlisted pages pass without a shuffle, and an exact
join removes the false positives among the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host, path, verdict): holds for the host and its subdomains, for paths that start so.
Rule = tuple[str, str, str]

RULES: tuple[Rule, ...] = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

#: The filter has at most this many blocks of 256 bits, 8 MB.
MAX_BLOCKS = 1 << 18
#: Addresses for each block while the list is short enough.
PER_BLOCK = 16

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The host with its port, A-Z lower-cased; empty without ``://``."""
    return F.translate(_after_scheme(url, r"^([^/?#]*)"), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """From after the host up to ``?`` or ``#``."""
    return _after_scheme(url, r"^[^/?#]*([^?#]*)")


def _after_scheme(url: Column, pattern: str) -> Column:
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return F.coalesce(F.regexp_extract(rest, pattern, 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page: no scheme, ``www.``, fragment, tracking
    parameters or slash at the end.  Null without ``://``."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^(utm_[a-z]+|ref|fbclid|gclid)(=|$)")))
    page = F.concat(F.regexp_replace(host_of(url), r"^www\.|:(80|443)$", ""), F.regexp_replace(path_of(url), "/+$", ""))
    return F.when(F.locate("://", url) > 0, F.concat_ws("?", page, F.when(F.size(kept) > 0, F.array_join(kept, "&"))))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _block_and_masks(address: Column, blocks: int) -> tuple[Column, list[Column]]:
    """The block of an address and the bit it sets in each of the block's four words."""
    bits = F.xxhash64(address, F.lit(1))
    places = [F.pmod(F.shiftright(bits, 6 * i), F.lit(64)).cast("int") for i in range(4)]
    masks = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    return F.pmod(F.xxhash64(address), F.lit(blocks)).cast("int"), masks


def bloom_filter(addresses: DataFrame) -> tuple[DataFrame, int]:
    """A blocked Bloom filter of ``addresses`` (address) as rows (block, w0 to w3), and the
    number of blocks it is made for."""
    wanted = max(1, addresses.count() // PER_BLOCK)
    blocks = min(MAX_BLOCKS, 1 << (wanted - 1).bit_length())
    block, masks = _block_and_masks(F.col("address"), blocks)
    words = [f"w{i}" for i in range(4)]
    bits = addresses.select(block.alias("block"), *[m.alias(w) for w, m in zip(words, masks, strict=True)])
    return bits.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in words]), blocks


def judge_urls(
    pages: DataFrame, listed: DataFrame, rules: Sequence[Rule] = RULES, id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """The verdict on every row of ``pages``.

    ``listed`` holds blocked addresses in a column ``url``, in any spelling; null ones are
    passed over.  Returns the id, ``host``, ``path``, ``rule`` (the longest rule that fits,
    else null) and ``verdict``, ``allow`` or ``block``.  A page without an address, or whose
    address has no ``://``, has empty host and path and is allowed.  Repeated rows are judged
    alike.  Other columns are not read.
    """
    url = F.col("url")
    addresses = listed.select(canonical_url(F.col("url")).alias("address")).where("address is not null").distinct()
    words, blocks = bloom_filter(addresses)

    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    rows = rows.select("id", host_of(url).alias("host"), path_of(url).alias("path"), canonical_url(url).alias("address"))
    rows = rows.withColumn("fits", rule_for(F.col("host"), F.col("path"), rules))
    block, masks = _block_and_masks(F.col("address"), blocks)
    rows = rows.withColumn("block", F.when(F.col("fits").isNull(), block)).join(F.broadcast(words), "block", "left")
    inside = F.lit(True)
    for i, mask in enumerate(masks):
        inside &= F.col(f"w{i}").bitwiseAND(mask) == mask
    rows = rows.withColumn("possible", F.coalesce(inside, F.lit(False)))

    columns = ["id", "host", "path", F.col("fits.rule").alias("rule")]
    passed = rows.where("not possible").select(*columns, F.coalesce("fits.verdict", F.lit("allow")).alias("verdict"))
    checked = (
        rows.where("possible")
        .join(addresses.withColumn("blocked", F.lit(True)), "address", "left")
        .select(*columns, F.when(F.col("blocked"), "block").otherwise("allow").alias("verdict"))
    )
    return passed.union(checked).withColumnRenamed("id", id_column)
