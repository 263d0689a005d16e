"""URLs allowed or blocked by rules, and by a model where no rule applies.

A rule names a host with its subdomains and the start of a path. URLs that rules
decide are the labels for gradient-boosted trees on lexical features, which judge
the rest.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import UPPER, columns_but, named, settled

# The trees are fitted on at most about this many labelled URLs, drawn by hash.
TRAINING_URLS = 20_000
FEATURES = ("length", "host_length", "host_depth", "path_depth", "digit_ratio", "entropy", "parameters", "hyphens",
            "suffix_blocked", "suffix_seen", "section_blocked", "section_seen")
MADE = ("host", "path", "rule", "verdict")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    at = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    return F.translate(host, UPPER, UPPER.lower()), path


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` prefixes) that fits, or null.

    A rule fits its host and all subdomains if the URL's path starts with the rule's.
    """
    fits = None
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, start = rule.partition("/")
        test = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        fits = F.when(test, rule) if fits is None else fits.when(test, rule)
    return F.lit(None).cast("string") if fits is None else fits


def _entropy(text: Column) -> Column:
    """Bits per character of the text's character distribution."""
    letters = F.split(text, "")
    size = F.greatest(F.length(text), F.lit(1))
    counts = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c)) / size)
    return F.aggregate(counts, F.lit(0.0), lambda total, p: total - p * F.log2(p))


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (``url``, ``host``, ``path``) with numbers that describe how they are written."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    return urls.select(
        "*", F.length(url).cast("double").alias("length"), F.length("host").cast("double").alias("host_length"),
        F.regexp_count("host", F.lit(r"\.")).cast("double").alias("host_depth"),
        F.regexp_count("path", F.lit("/")).cast("double").alias("path_depth"),
        (F.regexp_count(url, F.lit("[0-9]")) / size).alias("digit_ratio"),
        _entropy(url).alias("entropy"),
        F.regexp_count(url, F.lit("[?&][^=&#]*=")).cast("double").alias("parameters"),
        F.regexp_count("host", F.lit("-")).cast("double").alias("hyphens"),
        F.regexp_extract("host", r"[^.]*$", 0).alias("suffix"),
        F.regexp_extract("path", r"^/?([^/]*)/", 1).alias("section"))


def _blocked_shares(labelled: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: the share of its labelled URLs that are blocked, drawn
    towards a half where there are few, and the logarithm of their number."""
    return labelled.groupBy(key).agg(
        ((F.sum("label") + 1) / (F.count("*") + 2)).alias(f"{key}_blocked"), F.log1p(F.count("*")).alias(f"{key}_seen"))


def with_shares(urls: DataFrame, suffixes: DataFrame, sections: DataFrame) -> DataFrame:
    joined = urls.join(suffixes, "suffix", "left").join(sections, "section", "left")
    return joined.fillna({"suffix_blocked": 0.5, "suffix_seen": 0.0, "section_blocked": 0.5, "section_seen": 0.0})


def train_url_model(labelled: DataFrame, training_urls: int = TRAINING_URLS, seed: int = 5) -> GBTClassificationModel | None:
    """Boosted trees that tell blocked (``label`` 1) from allowed (0) URLs; None if
    only one of the two occurs. Fitted on about ``training_urls`` rows, chosen by hash: half of them of
    each kind, or all where there are fewer, weighted by how many they stand for."""
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    share = F.when(F.col("label") == 1, min(1.0, training_urls / 2 / sizes[1.0])).otherwise(min(1.0, training_urls / 2 / sizes[0.0]))
    chosen = labelled.where(F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(1_000_000)) < share * 1_000_000)
    vectors = settled(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(chosen)
                      .select("features", "label", (1 / share).alias("weight")), "url-vectors")
    if vectors.select("label").distinct().count() < 2:
        return None
    return GBTClassifier(labelCol="label", weightCol="weight", maxIter=10, maxDepth=4, seed=seed, subsamplingRate=0.8,
                         cacheNodeIds=False).fit(vectors)


def judge_urls(pages: DataFrame, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that decides (null if none) and
    the ``verdict``, ``allow`` or ``block``.

    ``rules`` maps each prefix to its verdict. Without a deciding rule the trees
    judge; where rules give no labels of both kinds, such URLs are allowed. Null
    URLs have an empty host and path. Input columns named like new ones are replaced.
    """
    host, path = url_parts(named(url_col))
    parts = pages.select(F.struct(*map(named, columns_but(pages, *MADE))).alias("row"), named(url_col).alias("url"),
                         host.alias("host"), path.alias("path"))
    ruled = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    told = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    described = lexical_features(ruled.withColumn("told", told.cast("string")))
    labelled = (described.where(F.col("told").isNotNull()).drop("row")
                .withColumn("label", (F.col("told") == "block").cast("double")))
    suffixes = settled(_blocked_shares(labelled, "suffix"), "url-suffixes")
    sections = settled(_blocked_shares(labelled, "section"), "url-sections")
    model = train_url_model(with_shares(labelled, suffixes, sections))
    if model is None:
        judged = described.withColumn("guess", F.lit("allow"))
    else:
        scored = model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features")
                                 .transform(with_shares(described, suffixes, sections)))
        judged = scored.withColumn("guess", F.when(vector_to_array("probability")[1] > 0.5, "block").otherwise("allow"))
    return judged.select("row.*", "host", "path", "rule", F.coalesce("told", "guess").alias("verdict"))
