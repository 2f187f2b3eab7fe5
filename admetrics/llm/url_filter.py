"""URL filter: host and path rules, and gradient-boosted trees for the URLs that no rule fits."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admetrics.llm.tables import stored

FEATURES = ("url_length", "host_length", "path_length", "depth", "labels", "digit_ratio", "hyphens", "entropy",
            "parameters", "secure", "suffix_share", "suffix_length")


def url_parts(urls: DataFrame) -> DataFrame:
    """Add `host` (A-Z lower-cased) and `path`; both are empty for a null URL or one without `://`."""
    url = F.coalesce(F.col("url"), F.lit(""))
    rest = F.when(F.locate("://", url) > 0, F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return urls.withColumns({
        "host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        "path": F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1),
    })


def _fits(host: str, path: str) -> Column:
    own = (F.col("host") == host) | F.col("host").endswith(f".{host}")
    return own & F.col("path").startswith(path) if path else own


def matching_rule(allow: list[str], block: list[str]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits `host` and `path`; null if none does.

    A rule is a host and the beginning of a path, such as `example.org/en/`. It fits the host and
    all its subdomains. Of two equally long rules a blocking one wins.
    """
    rules = sorted([(len(r), "block", r) for r in block] + [(len(r), "allow", r) for r in allow],
                   key=lambda r: (-r[0], r[1] != "block", r[2]))
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for _, kind, rule in reversed(rules):
        host, _, path = rule.partition("/")
        fits = _fits(host.lower(), f"/{path}" if path else "")
        name, verdict = F.when(fits, rule).otherwise(name), F.when(fits, kind).otherwise(verdict)
    return name, verdict


def _entropy(text: Column) -> Column:
    """Bits per character of a string's character distribution."""
    size = F.length(text)
    counts = F.transform(F.array_distinct(F.split(text, "")), lambda c: size - F.length(F.replace(text, c, F.lit(""))))
    total = F.aggregate(counts, F.lit(0.0), lambda s, c: s + F.when(c > 0, c * F.log2(c.cast("double"))).otherwise(0.0))
    return F.when(size > 0, F.log2(size.cast("double")) - total / size).otherwise(0.0)


def suffix_statistics(parts: DataFrame) -> DataFrame:
    """Each host suffix's share of all URLs and mean URL length."""
    sums = parts.groupBy(_suffix().alias("suffix")).agg(
        F.count("*").alias("n"), F.sum(F.length(F.coalesce("url", F.lit("")))).alias("chars"))
    total = sums.agg(F.sum("n").alias("total"))
    return sums.crossJoin(F.broadcast(total)).select(  # one row
        "suffix", (F.col("n") / F.col("total")).alias("suffix_share"), (F.col("chars") / F.col("n")).alias("suffix_length"))


def _suffix() -> Column:
    return F.substring_index("host", ".", -1)


def lexical_features(parts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the columns of FEATURES to `parts` (url, host, path)."""
    url, path = F.coalesce(F.col("url"), F.lit("")), F.col("path")
    size = F.greatest(F.length(url), F.lit(1))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return parts.withColumn("suffix", _suffix()).join(suffixes, "suffix", "left").drop("suffix").withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length(path),
        "depth": F.regexp_count(path, F.lit(r"/[^/]")), "labels": F.regexp_count("host", F.lit(r"\.")),
        "digit_ratio": F.regexp_count(url, F.lit(r"[0-9]")) / size,
        "hyphens": F.regexp_count("host", F.lit("-")), "entropy": _entropy(url),
        "parameters": F.when(query == "", 0).otherwise(F.regexp_count(query, F.lit("&")) + 1),
        "secure": url.startswith("https").cast("int"),
        "suffix_share": F.coalesce("suffix_share", F.lit(0.0)),
        "suffix_length": F.coalesce("suffix_length", F.lit(0.0)),
    })


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def train_url_model(labelled: DataFrame, max_rows: int = 50_000, trees: int = 20, depth: int = 4) -> GBTClassificationModel | None:
    """Boosted trees on the lexical features of URLs with `label` 1 (block) or 0 (allow).

    A random choice of about `max_rows` rows by URL hash is used. None if only one label occurs.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    share = min(1.0, max_rows / sum(counts.values()))
    chosen = labelled.where(F.pmod(F.xxhash64("url", F.lit("train")), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = _vectors(chosen).select("features", F.col("label").cast("double").alias("label"))
    return GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, cacheNodeIds=False, maxMemoryInMB=128).fit(rows)


def filter_urls(urls: DataFrame, allow: list[str], block: list[str], threshold: float = 0.5) -> DataFrame:
    """Judge every row of `urls` (page_id, url): host, path, rule, verdict, block_score.

    The longest rule that fits decides; URLs that a rule fits are also the labelled examples from
    which the trees learn to judge the rest: `block` from a score of `threshold` on. A null or
    malformed URL has an empty host and path and is judged by the trees like any other; without
    examples of both verdicts everything that no rule fits is allowed. Other columns are ignored.
    """
    rule, verdict = matching_rule(allow, block)
    spark = urls.sparkSession
    parts = url_parts(urls.select("page_id", "url")).withColumns({"rule": rule, "_verdict": verdict})
    rows = stored(spark, lexical_features(parts, stored(spark, suffix_statistics(parts), "url_suffixes")), "url_features")
    model = train_url_model(rows.where("rule is not null").withColumn("label", (F.col("_verdict") == "block").cast("int")))
    if model is None:
        scored = rows.withColumn("block_score", F.lit(0.0))
    else:
        scored = model.transform(_vectors(rows)).withColumn("block_score", vector_to_array("probability")[1])
    judged = F.when(F.col("block_score") >= threshold, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("_verdict", judged).alias("verdict"), "block_score")
