"""Allowing or blocking pages by their URL.

Listed hosts and paths decide first. URLs that no rule fits are judged by
gradient-boosted trees on lexical features, trained on the URLs that the
rules have labelled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rateloom.llm.batches import materialise
from rateloom.operators.joins import lookup

TRAINING_URLS = 100_000  # labelled URLs the trees are fitted on, about, at most
TREES, DEPTH = 10, 4
FOLDS = 5  # groups of hosts whose labels are kept from each other
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """``verdict`` for a host, its subdomains and the paths below ``path``."""

    verdict: str
    host: str
    path: str


FEATURES = ("url_length", "host_depth", "path_depth", "digit_ratio", "entropy", "n_parameters",
            "has_fragment", "n_hyphens", "longest_part", "suffix_blocked", "directory_blocked")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?`` or ``#``; A-Z lowered."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), CAPITALS, CAPITALS.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _entropy(text: Column) -> Column:
    """Bits a character of ``text``, by how often each occurs."""
    n = F.greatest(F.length(text), F.lit(1))
    share = lambda c: (F.length(text) - F.length(F.replace(text, c, F.lit("")))) / n
    return F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                       lambda total, c: total - F.when(c == "", 0.0).otherwise(share(c) * F.log2(share(c))))


def _lexical(urls: DataFrame) -> DataFrame:
    url, host = F.coalesce(F.col("url"), F.lit("")), F.col("host")
    n = F.greatest(F.length(url), F.lit(1))
    return urls.withColumns({
        "url_length": F.length(url), "host_depth": F.size(F.split(host, r"\.")),
        "path_depth": F.size(F.split("path", "/")), "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / n,
        "entropy": _entropy(url), "n_parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "has_fragment": url.contains("#").cast("int"), "n_hyphens": F.regexp_count(host, F.lit("-")),
        "longest_part": F.array_max(F.transform(F.split(host, r"\."), F.length)),
        "suffix": F.substring_index(host, ".", -1), "directory": F.coalesce(F.get(F.split("path", "/"), 1), F.lit("")),
        "fold": F.pmod(F.xxhash64("host"), F.lit(FOLDS))})


def _with_statistics(urls: DataFrame, key: str, share: float) -> DataFrame:
    """``urls`` with how often their ``key`` is blocked; ``share`` is the rate of all.

    A labelled URL sees the labels of other hosts only: with its own it would
    carry the answer, and the trees would learn nothing for new hosts.
    """
    folds = urls.groupBy(key, "fold").agg(F.count("blocked").alias("labelled"), F.sum("blocked").alias("hits"))
    folds = materialise(urls.sparkSession, folds.fillna(0.0, "hits"), f"url-{key}")
    sums = folds.groupBy(key).agg(*[F.sum(c).alias(f"all_{c}") for c in ("labelled", "hits")])
    table = materialise(urls.sparkSession, folds.join(sums, key), f"url-{key}-statistics")
    own = F.col("blocked").isNotNull().cast("int")
    rate = (F.col("all_hits") - own * F.col("hits") + 10 * share) / (F.col("all_labelled") - own * F.col("labelled") + 10)
    return lookup(urls, table, [key, "fold"]).select(*urls.columns, rate.alias(f"{key}_blocked"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """A verdict for every row of ``pages`` (``page_id, url``).

    A null URL or one without ``://`` has an empty host and path, fits no
    rule and is judged by the trees like any other. Repeated rows are judged
    alike. If the rules label URLs of one kind only, that is the verdict for
    the rest; if they label none, all are allowed. Returns ``page_id, host,
    path, rule, verdict, block_score``; the score is null where a rule decided.
    """
    url = F.col("url")
    urls = pages.select("page_id", "url").withColumns({"host": host_of(url), "path": path_of(url)})
    urls = urls.withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules))
    found = _lexical(urls).withColumn("blocked", (F.col("matched.verdict") == "block").cast("double"))

    totals = found.agg(F.count("blocked"), F.sum("blocked")).first()
    n_labelled, n_blocked = (float(t or 0) for t in totals)
    columns = ["page_id", "host", "path", "matched.rule"]
    if n_blocked in (0.0, n_labelled):
        rest = "block" if n_blocked else "allow"
        return found.select(*columns, F.coalesce("matched.verdict", F.lit(rest)).alias("verdict"),
                            F.lit(None).cast("double").alias("block_score"))
    share = n_blocked / n_labelled
    for key in ("suffix", "directory"):
        found = _with_statistics(found, key, share)

    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found)
    part = min(1.0, TRAINING_URLS / n_labelled)
    training = assembled.where(F.col("blocked").isNotNull() & (F.pmod(F.xxhash64("url"), F.lit(1 << 20)) < int(part * (1 << 20))))
    trees = GBTClassifier(featuresCol="features", labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, maxBins=32,
                          seed=11, checkpointInterval=-1).fit(training.select("features", "blocked"))
    judged = trees.transform(assembled)
    verdict = F.coalesce("matched.verdict", F.when(F.col("prediction") > 0.5, "block").otherwise("allow"))
    score = F.when(F.col("matched").isNull(), vector_to_array("probability")[1])
    return judged.select(*columns, verdict.alias("verdict"), score.alias("block_score"))
