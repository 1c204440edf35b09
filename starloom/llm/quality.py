"""Quality classifier with hierarchical empirical Bayes over sites.

A logistic regression on the look of a text gives each document's own evidence.
Its host and the path below it add what their other documents are like: few
documents say little and are drawn towards the level above, many speak for
themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.storage import saved

_LEAST = 1e-6


def text_features(text: Column) -> dict[str, Column]:
    """Shares and lengths that tell prose from menus, shouting and debris."""
    n = F.greatest(F.length(text), F.lit(1))
    parts = F.split(text, r"\s+")
    words = F.size(F.array_remove(parts, ""))

    def number(characters: str) -> Column:
        # Whole runs are removed at once: one match a run, not one a character.
        return F.length(text) - F.length(F.regexp_replace(text, f"{characters}+", ""))

    def share(characters: str) -> Column:
        return number(characters) / n

    return {
        "length": F.log1p(F.length(text)),
        "short": F.exp(-words / 20.0),
        "letters": share(r"\p{L}"),
        "capitals": share(r"\p{Lu}"),
        "digits": share(r"[0-9]"),
        "symbols": share(r"[^\p{L}\p{N}\s.,;:!?'\"()-]"),
        "shouts": share(r"[!?]"),
        "stops": F.least(F.regexp_count(text, F.lit(r"[.!?](\s|$)")) / F.greatest(words, F.lit(1)), F.lit(1.0)),
        "lines": number(r"\n") / F.greatest(words, F.lit(1)),
        "word_length": F.log1p(n / F.greatest(words, F.lit(1))),
        "variety": F.size(F.array_distinct(parts)) / F.greatest(words, F.lit(1)),
    }


def _logit(p: Column) -> Column:
    q = F.greatest(F.lit(_LEAST), F.least(F.lit(1 - _LEAST), p))
    return F.log(q / (1 - q))


def _strength(groups: DataFrame, prior: Column) -> float:
    """Number of documents that a group's prior counts for, by the method of
    moments: the less groups differ beyond chance, the more. ``groups`` has for each
    group n and the sums of its documents' probabilities and of their squares."""
    rate = F.col("good") / F.col("n")
    m = groups.agg(
        F.sum(F.col("n") * (rate - prior) ** 2).alias("between"), F.sum("n").alias("n"), F.sum(F.col("n") ** 2).alias("n2"),
        F.count(F.lit(1)).alias("k"), F.sum(F.col("squares") - F.col("good") * rate).alias("within")).first()
    if not m["n"] or m["k"] < 2 or m["n"] <= m["k"]:
        return 1e6
    noise = max(m["within"] / m["n"], 1e-9)  # variance of a document's probability inside its group
    spread = (m["between"] - (m["k"] - 1) * noise) / max(m["n"] - m["n2"] / m["n"], 1.0)
    return min(1e6, max(1.0, noise / spread)) if spread > 0 else 1e6


@dataclass(frozen=True)
class QualityModel:
    """The classifier's weights, and the posterior quality of every site."""

    intercept: float
    weights: dict[str, float]
    overall: float
    sites: DataFrame
    informed: bool

    def own(self, text: Column) -> Column:
        """The classifier's probability that a text is good."""
        return _probability(text_features(text), self.intercept, self.weights)


def _probability(features: dict[str, Column], intercept: float, weights: dict[str, float]) -> Column:
    evidence = F.lit(intercept)
    for name, weight in weights.items():
        evidence = evidence + F.lit(weight) * features[name]
    return 1 / (1 + F.exp(-evidence))


def fit_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", host: str = "source",
                path: str = "lang", label: str = "quality") -> QualityModel:
    """Train the classifier on every labelled document, and estimate all sites from the
    probabilities of all documents. ``labels`` holds 1 for good and 0 for poor.

    If the labels hold one class only, or fit no document, the classifier has no
    evidence, and the model keeps everything.
    """
    features = text_features(F.col("t"))
    table = saved(
        docs.select(F.col(id).alias("id"), F.col(host).alias("host"), F.col(path).alias("path"),
                    F.coalesce(F.col(text), F.lit("")).alias("t"))
        .select("id", "host", "path", *[c.cast("double").alias(n) for n, c in features.items()]), "features")
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id).alias("id")).agg(F.max(label).cast("double").alias("label"))
    seen = saved(table.join(known, "id").select("label", *features), "labelled")
    rate = seen.agg(F.avg("label")).first()[0]
    informed = rate is not None and 0 < rate < 1
    intercept, weights = 0.0, {}
    if informed:
        rows = VectorAssembler(inputCols=list(features), outputCol="x").transform(seen).select("x", "label")
        fit = LogisticRegression(featuresCol="x", labelCol="label", regParam=1e-4, maxIter=100).fit(rows)
        intercept, weights = float(fit.intercept), dict(zip(features, fit.coefficients.toArray().tolist(), strict=True))
    scored = table.select("host", "path", _probability({n: F.col(n) for n in features}, intercept, weights).alias("own"))

    paths = saved(scored.groupBy("host", "path").agg(
        F.count(F.lit(1)).alias("n"), F.sum("own").alias("good"), F.sum(F.col("own") ** 2).alias("squares")), "paths")
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0]
    overall = 0.5 if total is None else total
    hosts = saved(paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "good", "squares")]), "hosts")
    weight = _strength(hosts, F.lit(overall))
    hosts = hosts.select(F.col("host").alias("h"), ((F.col("good") + weight * overall) / (F.col("n") + weight)).alias("host_quality"))
    paths = saved(paths.join(hosts, F.col("host").eqNullSafe(F.col("h"))).drop("h"), "paths")
    weight = _strength(paths, F.col("host_quality"))
    sites = saved(paths.select(
        F.col("host").alias("site_host"), F.col("path").alias("site_path"), "host_quality",
        ((F.col("good") + weight * F.col("host_quality")) / (F.col("n") + weight)).alias("path_quality")), "sites")
    return QualityModel(intercept, weights, overall, sites, informed)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", host: str = "source", path: str = "lang",
                  threshold: float = 0.5) -> DataFrame:
    """Each row of ``docs`` as ``row``, with the classifier's ``own_quality``, the
    posteriors ``host_quality`` and ``path_quality``, the combined ``quality`` and
    ``keep``, true at ``threshold`` or more.

    Null text counts as empty, null hosts and paths are sites of their own, and
    repeated rows are scored alike.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(host).alias("host"), F.col(path).alias("path"),
                       model.own(F.coalesce(F.col(text), F.lit(""))).alias("own_quality"))
    joined = rows.join(model.sites, F.col("host").eqNullSafe(F.col("site_host")) & F.col("path").eqNullSafe(F.col("site_path")), "left")
    site = F.coalesce("path_quality", F.lit(model.overall))
    both = _logit(F.col("own_quality")) + _logit(site) - _logit(F.lit(model.overall))
    quality = 1 / (1 + F.exp(-both)) if model.informed else F.lit(1.0)
    return joined.select("row", "own_quality", "host_quality", "path_quality", quality.alias("quality")).withColumn(
        "keep", F.col("quality") >= threshold)
