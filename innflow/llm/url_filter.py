"""URL filters: a blocked Bloom filter first, an exact join for what it passes.

Listed URLs and host/path rules become text keys.  Each key sets a few bits in
one 64-bit block of the filter, whose size is bounded, so every task can hold
it.  A page's possible keys are tried there; the few that may be listed then
join the list itself, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innflow.llm.text import stored

KEYS_PER_BLOCK = 4
MOST_BLOCKS = 1 << 20      # 16 bytes a block: the filter stays under 16 MB whatever the list
BITS = 5
TRACKING = r"^(?:utm_\w+|ref|fbclid|gclid|sessionid|sid)(?:=|$)"


def parts(url: Column) -> tuple[Column, Column]:
    """Host and path.  Both are empty for a null URL or one without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def canonical(url: Column) -> Column:
    """One spelling for URLs of the same page: no scheme, ``www.``, trailing slash,
    fragment or tracking parameters, and the other parameters in order."""
    host, path = parts(url)
    given = F.split(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.array_sort(F.filter(given, lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.concat(F.regexp_replace(host, r"^www\.", ""), F.regexp_replace(path, "/+$", ""),
                    F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _block_and_bits(key: str, blocks: int) -> tuple[Column, Column]:
    chance = F.xxhash64(key, F.lit(1))
    bits = F.lit(0).cast("long")
    for i in range(BITS):
        bit = F.shiftrightunsigned(chance, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    return F.pmod(F.xxhash64(key), F.lit(blocks)), bits


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """``block, bits``: the filter's blocks that hold a key."""
    block, bits = _block_and_bits("key", blocks)
    return listed.select(block.alias("block"), bits.alias("bits")).groupBy("block").agg(
        F.bit_or("bits").alias("bits"))


def possible(keys: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows of ``keys`` whose key may be in the list; none that is gets lost."""
    blocks = max(1, min(MOST_BLOCKS, listed.count() // KEYS_PER_BLOCK + 1))
    block, bits = _block_and_bits("key", blocks)
    built = F.broadcast(bloom_filter(listed, blocks))      # at most MOST_BLOCKS rows
    return (keys.withColumn("block", block).join(built, "block")
            .where(F.col("bits").bitwiseAND(bits) == bits).drop("block", "bits"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]], blocked: DataFrame,
          id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rules`` are ``(host, path start, verdict)``; a rule fits its host and all
    subdomains, and the longest that fits decides.  Where none fits, a page is
    blocked if ``blocked`` (column ``url``) lists its canonical URL, which stands
    for every spelling, or its URL as it is.  Pages with a null URL or none at all
    are allowed; equal URLs get equal verdicts.
    """
    spark = pages.sparkSession
    by_rule = spark.createDataFrame(
        [(f"rule {h}{p}", h + p, v) for h, p, v in rules], "key string, rule string, verdict string")
    by_url = blocked.select(F.concat(F.lit("url "), "url").alias("key"),
                            F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict"))
    listed = stored(by_rule.unionByName(by_url.distinct()), "url-list")

    host, path = parts(F.col("url"))
    urls = pages.select(F.col(url_col).alias("url")).where("url IS NOT NULL").distinct()
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = sorted({len(p) for _, p, _ in rules})
    starts = F.array_distinct(F.array(*[F.substring(path, 1, n) for n in lengths])
                              if lengths else F.array().cast("array<string>"))
    rule_keys = F.flatten(F.transform(hosts, lambda h: F.transform(
        starts, lambda p: F.concat(F.lit("rule "), h, p))))
    url_keys = F.array(F.concat(F.lit("url "), canonical(F.col("url"))), F.concat(F.lit("url "), "url"))
    keys = F.concat(rule_keys, url_keys)
    tried = urls.select("url", F.explode(keys).alias("key"))
    hits = (possible(tried, listed).join(listed, "key").groupBy("url")
            .agg(F.max(F.struct(F.coalesce(F.length("rule"), F.lit(0)).alias("long"), "rule", "verdict"))
                 .alias("hit")).select("url", "hit.rule", "hit.verdict"))

    host, path = parts(F.col("p.url"))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    return (rows.alias("p").join(hits.alias("h"), "url", "left")
            .select("page_id", host.alias("host"), path.alias("path"), "h.rule",
                    F.coalesce("h.verdict", F.lit("allow")).alias("verdict")))


def other_spellings(pages: DataFrame, rules: Sequence[tuple[str, str, str]],
                    url_col: str = "url") -> DataFrame:
    """URLs of pages that a crawl also reached under another spelling, which stays.

    Of the spellings of a page that the rules don't block, one stays: first those
    that a rule allows, then the shortest, then the first in order.
    """
    urls = pages.where(F.col(url_col).contains("://")).select(F.col(url_col).alias("url")).distinct()
    open_urls = (judge(urls, rules, urls.limit(0), "url").where("verdict = 'allow'")
                 .select(F.col("page_id").alias("url"), "rule", canonical(F.col("page_id")).alias("page")))
    order = F.struct(F.col("rule").isNull().alias("no_rule"), F.length("url").alias("length"), "url")
    first = open_urls.groupBy("page").agg(F.min(order).alias("first"))
    return (open_urls.where("rule IS NULL").join(first, "page")
            .where(F.col("url") != F.col("first.url")).select("url"))
