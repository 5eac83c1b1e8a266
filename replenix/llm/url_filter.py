"""URL filter: host and path rules first, gradient-boosted trees for the rest.

The trees see lexical features only: lengths, path depth, digit ratio, character
entropy, parameter counts, and how often URLs with the same host suffix are known to
be blocked. They are trained on labelled URLs and applied as one SQL expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, functions as F

Rule = tuple[str, str]  # host and path prefix such as "example.net/en/", and "block" or "allow"

FEATURES = ["url_length", "host_length", "path_length", "host_depth", "path_depth", "digit_ratio", "entropy",
            "parameters", "hyphens", "blocked_suffix", "allowed_suffix"]
SMOOTHING = 20  # URLs that a suffix needs before its own shares outweigh those of all URLs


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def match_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule fits its host and all subdomains if the path begins with the rule's path.
    """
    cases = None
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        answer = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        cases = F.when(fits, answer) if cases is None else cases.when(fits, answer)
    return cases if cases is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def lexical_features(urls: DataFrame, label: str) -> DataFrame:
    """Adds ``FEATURES`` to rows with url, host and path; ``label`` (block, allow or null) feeds the suffix shares.

    Shares are counted over all URLs of a suffix (the host's last two labels),
    unlabelled ones included, and drawn towards the overall share where a suffix is rare.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    characters = F.array_distinct(F.split(url, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.transform(F.filter(characters, lambda c: c != ""), share), F.lit(0.0), lambda total, p: total - p * F.log2(p))
    count = lambda text, pattern: F.size(F.split(text, pattern, -1)) - 1
    df = (urls.withColumn("suffix", F.substring_index("host", ".", -2))
          .withColumn("url_length", F.length(url)).withColumn("host_length", F.length("host")).withColumn("path_length", F.length("path"))
          .withColumn("host_depth", count(F.col("host"), r"\.")).withColumn("path_depth", count(F.col("path"), "/"))
          .withColumn("digit_ratio", count(url, "[0-9]") / size).withColumn("entropy", entropy)
          .withColumn("parameters", count(url, "[?&]")).withColumn("hyphens", count(F.col("host"), "-")))
    counts = df.groupBy("suffix").agg(F.count("*").alias("n"), F.count_if(F.col(label) == "block").alias("blocked"),
                                      F.count_if(F.col(label) == "allow").alias("allowed"))
    n, blocked, allowed = counts.agg(F.sum("n"), F.sum("blocked"), F.sum("allowed")).first()
    smooth = lambda c, total: (F.col(c) + SMOOTHING * (total or 0) / max(n or 0, 1)) / (F.col("n") + SMOOTHING)
    shares = counts.select("suffix", smooth("blocked", blocked).alias("blocked_suffix"), smooth("allowed", allowed).alias("allowed_suffix"))
    return df.join(shares, "suffix")


def train(labelled: DataFrame, trees: int = 10, depth: int = 4, rows: int = 20_000, seed: int = 11) -> GBTClassificationModel | None:
    """Fit the trees to at most about ``rows`` rows with ``FEATURES`` and a ``blocked`` label (0 or 1).

    None if only one label occurs, as there is nothing to tell apart then.
    """
    n, kinds = labelled.agg(F.count("*"), F.count_distinct("blocked")).first()
    if kinds < 2:
        return None
    sample = labelled.sample(min(1.0, rows / n), seed).select(*FEATURES, F.col("blocked").cast("double"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample)
    return GBTClassifier(labelCol="blocked", maxIter=trees, maxDepth=depth, seed=seed).fit(vectors)


def score(model: GBTClassificationModel) -> Column:
    """The trees as nested conditions over ``FEATURES``: the probability that a URL is to be blocked."""
    def expression(node) -> Column:
        if node.numDescendants() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(F.col(FEATURES[split.featureIndex()]) <= float(split.threshold()), expression(node.leftChild())).otherwise(
            expression(node.rightChild()))

    total = reduce(lambda a, b: a + b, (expression(tree._call_java("rootNode")) * weight for tree, weight in zip(model.trees, model.treeWeights)))
    return 1 / (1 + F.exp(-2 * total))


def filter_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, ``rule``, ``verdict`` and ``score`` of every url.

    A rule's verdict stands and is also the URL's label for the trees, which judge the others: blocked from
    a score of 0.5. URLs without a rule count as allowed in training, at the price of a few blocked ones among
    them; trained on ruled URLs alone, the trees would block every suffix that only blocking rules name.
    Without a blocked URL all others are allowed. Null URLs have an empty host and path. Other columns are ignored.
    """
    urls = (pages.select("page_id", "url").withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url")))
            .withColumn("known", match_rule(F.col("host"), F.col("path"), rules)).select("page_id", "url", "host", "path", "known.*"))
    rows = lexical_features(urls, "verdict")
    model = train(rows.withColumn("blocked", F.col("verdict").eqNullSafe("block").cast("int")))
    rows = rows.withColumn("score", score(model) if model else F.lit(0.0))
    guess = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return rows.select("page_id", "host", "path", "rule", F.coalesce("verdict", guess).alias("verdict"), "score")
