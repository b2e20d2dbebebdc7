"""URL filtering by curated rules and by rules mined from labelled pages.

A curated rule names a host (with its subdomains) and the beginning of a path;
the longest one that fits decides. Other URLs are judged by association rules:
FP-growth finds the combinations of URL tokens that enough bad pages share, and
those that point to bad pages with enough confidence, counted over all labelled
pages, block a URL that has all their tokens. The rules are an inverted index by
their rarest token, so a URL meets only rules that it may fit.

A URL is mined in small overlapping baskets of neighbouring tokens: one template
with many path words has few combinations, however often the labels repeat it.

A URL without ``://``, or null, has an empty host and path, fits no rule and is
allowed. Without labelled pages nothing is mined. Rows are judged one by one,
also when ids repeat.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgrid.llm.shared import stored
from staffgrid.llm.words import lower_ascii

#: (host, beginning of the path, verdict)
CURATED = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
#: Least number of bad pages with a combination, and least share of bad ones among all pages with it.
MIN_PAGES, MIN_CONFIDENCE = 20, 0.8
#: Neighbouring tokens of a host, and of the path and query, in a basket.
WINDOW = 3


def host(url: Column) -> Column:
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")))


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(host: Column, path: Column, rules=CURATED) -> Column:
    """(rule, verdict) of the longest rule that fits, else null."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for h, p, v in sorted(rules, key=lambda r: -len(r[0] + r[1]))]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def marked(mark: str, text: Column, pattern: str) -> Column:
    """The matches of ``pattern`` in order, each with the part of the URL it is from."""
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)), lambda w: F.concat(F.lit(mark), w))
    return F.coalesce(found, F.array().cast("array<string>"))


def host_tokens(url: Column) -> Column:
    return marked("host:", host(url), r"([^.\-:]+)")


def page_tokens(url: Column) -> Column:
    """Path words, then query keys."""
    return F.concat(marked("path:", lower_ascii(path(url)), r"([^/.\-_]+)"),
                    marked("key:", F.regexp_extract(url, r"\?([^#]*)", 1), r"(?:^|&)([^=&]+)"))


def url_tokens(url: Column) -> Column:
    return F.array_distinct(F.concat(host_tokens(url), page_tokens(url)))


def windows(tokens: Column) -> Column:
    """Each run of ``WINDOW`` neighbours; all tokens, if there are fewer."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(tokens) - WINDOW + 1, F.lit(1))), lambda i: F.slice(tokens, i, WINDOW))


def baskets(pages: DataFrame) -> DataFrame:
    """Small sets of ``items`` of each page: neighbours in its host, and the end of the host with neighbours in path and query."""
    domain = F.slice("host", F.greatest(F.size("host") - WINDOW + 1, F.lit(1)), WINDOW)
    both = F.transform(windows(F.col("page")), lambda w: F.concat(domain, w))
    return (pages.select(host_tokens(F.col("url")).alias("host"), page_tokens(F.col("url")).alias("page"))
            .select(F.explode(F.concat(windows(F.col("host")), both)).alias("items"))
            .select(F.array_distinct("items").alias("items")).where(F.size("items") > 0))


def fitting(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row of ``urls`` with each rule whose tokens it has."""
    own = urls.withColumn("own", url_tokens(F.col("url"))).withColumn("token", F.explode("own"))
    return own.join(rules, F.col("token") == F.col("rarest")).where(F.size(F.array_except("tokens", "own")) == 0)


def mine_rules(labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations (``tokens``, ``rarest``) that mark bad pages; ``labelled`` has url and bad."""
    mined = baskets(labelled.where("bad"))
    # Half a page less, so that rounding can't raise the limit. A page has one basket or more with a
    # combination, so none is missed here; the pages themselves are counted below.
    support = min(1.0, (min_pages - 0.5) / max(mined.count(), 1))
    shared = FPGrowth(itemsCol="items", minSupport=support).fit(mined).freqItemsets
    combinations = stored(shared.where(F.col("freq") >= min_pages).select(F.array_sort("items").alias("tokens")), "url_combinations")
    pages = labelled.groupBy("url").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"))
    common = pages.select("n", F.explode(url_tokens(F.col("url"))).alias("token")).groupBy("token").agg(F.sum("n").alias("freq"))
    indexed = (combinations.withColumn("token", F.explode("tokens")).join(common, "token")
               .groupBy("tokens").agg(F.min_by("token", F.struct("freq", "token")).alias("rarest")))
    return (fitting(pages, indexed).groupBy("tokens", "rarest").agg(F.sum("n").alias("n"), F.sum("n_bad").alias("n_bad"))
            .where((F.col("n_bad") >= min_pages) & (F.col("n_bad") >= min_confidence * F.col("n"))).select("tokens", "rarest"))


def blocked_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct values of ``url`` that have all tokens of a rule."""
    return fitting(urls.select("url").distinct(), rules).select(F.col("url").alias("blocked")).distinct()


def judge_urls(pages: DataFrame, labelled: DataFrame, curated=CURATED) -> DataFrame:
    """One row per page: page_id, host, path, rule (the curated one, if any) and verdict."""
    bad = blocked_urls(pages, mine_rules(labelled))
    own_host, own_path = host(F.col("url")), path(F.col("url"))
    judged = pages.select("page_id", "url").join(bad, F.col("url") == F.col("blocked"), "left").select(
        "page_id", own_host.alias("host"), own_path.alias("path"), curated_rule(own_host, own_path, curated).alias("fit"), "blocked")
    mined = F.when(F.col("blocked").isNotNull(), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "fit.rule", F.coalesce("fit.verdict", mined).alias("verdict"))
