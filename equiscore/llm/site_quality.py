"""Quality classifier that weighs a document's own evidence with the record of its site.

A logistic model on simple text measures gives each document evidence of its own. Hosts and
their paths then get posterior rates of good documents by empirical Bayes: a host's rate is its
mean prediction shrunk toward the global rate, a path's rate is shrunk toward its host's. The
strength of shrinkage comes from how much the groups differ beyond chance, so sparse sites stay
near the prior above them. The document's odds are multiplied by the odds of its path relative
to the global odds.

Site totals are grouped aggregations with partial sums before the shuffle. Only the model's few
coefficients pass through the driver. The model is fitted on at most ``max_labelled`` labelled
rows; everything else covers all documents.

Defined results for odd input: a null or empty text has zero measures and is judged by them and
its site; null hosts or paths form a group of their own; repeated rows are judged alike; labels
that are null take no part; without both classes among the labels every document scores 0.5; an
empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscore.llm.sampling import sample_labels
from equiscore.session import cut_lineage

SYMBOLS = b"#*$%&|<>{}[]^~=_\\"
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
ENDS = b".!?"
WORDY = re.compile(rb"[A-Za-z\x80-\xff]")
N_MEASURES = 12


def text_measures(text: str | None) -> list[float]:
    """Measures of one whole text: length, shares of character classes, repetition of words and lines."""
    raw = (text or "").encode()
    size = len(raw)
    if not size:
        return [0.0] * N_MEASURES
    words = raw.split()
    n = max(1, len(words))
    lines = raw.split(b"\n")
    distinct = len(set(words))
    doubled = sum(a == b for a, b in zip(words, words[1:]))

    def share(characters: bytes) -> float:
        return (size - len(raw.translate(None, characters))) / size

    return [
        math.log1p(len(words)) / 5,
        share(SYMBOLS) * 10,
        share(UPPER) * 5,
        share(DIGITS) * 5,
        share(ENDS) * 10,
        raw.count(b"!") / n,
        raw.count(b"|") / n,
        distinct / n,
        math.log1p(n / max(1, distinct)),
        doubled / n,
        1 - len(set(lines)) / len(lines),
        min(size / n, 30) / 10,
    ]


def measure_documents(docs: DataFrame, text: str, columns: dict[str, Column]) -> DataFrame:
    """``columns`` of every document beside the measures of its text."""
    names = list(columns)
    rows = docs.select(*[c.alias(n) for n, c in columns.items()], F.col(text).cast("string").alias("_text"))

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = batch[names].copy()
            out["measures"] = [text_measures(t) for t in batch["_text"]]
            yield out

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "_text")
    return rows.mapInPandas(measured, f"{schema}, measures array<double>")


def fit_logistic(measures: np.ndarray, good: np.ndarray, ridge: float = 1e-2, steps: int = 30) -> np.ndarray:
    """Coefficients (intercept first) by Newton steps on the ridge-penalised likelihood."""
    x = np.hstack([np.ones((len(measures), 1)), measures])
    beta = np.zeros(x.shape[1])
    penalty = np.diag([1e-9] + [ridge] * (x.shape[1] - 1))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (good - p) - penalty @ beta
        curvature = (x * (p * (1 - p))[:, None]).T @ x + penalty + 1e-6 * np.eye(len(beta))
        step = np.linalg.solve(curvature, gradient)
        beta += step * min(1.0, 5 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return beta


def shrunk_rates(groups: DataFrame, parent_rate: Column, rate: str) -> DataFrame:
    """Add ``rate``: the group's mean of ``good`` over ``n`` rows, shrunk toward ``parent_rate``.

    The prior's weight in rows follows from the spread of group means beyond that of chance
    (method of moments over all groups).
    """
    mean = F.col("good") / F.col("n")
    spread = F.col("n") * F.pow(mean - parent_rate, 2)
    chance = parent_rate * (1 - parent_rate)
    moments = groups.agg(F.sum(spread).alias("s"), F.sum(chance).alias("c"), F.sum("n").alias("rows"))
    beyond = F.greatest(F.lit(1e-6), (F.col("s") - F.col("c")) / F.greatest(F.col("rows"), F.lit(1)))
    prior_rows = moments.select(F.least(F.lit(1e4), F.greatest(F.lit(2.0), F.lit(0.25) / beyond)).alias("prior_rows"))
    shrunk = (F.col("good") + F.col("prior_rows") * parent_rate) / (F.col("n") + F.col("prior_rows"))
    return groups.join(F.broadcast(prior_rows)).withColumn(rate, shrunk).drop("prior_rows")


def score_quality(docs: DataFrame, labels: DataFrame, host: Column | None = None, path: Column | None = None,
                  key: str = "doc_id", text: str = "text", label: str = "quality",
                  max_labelled: int = 20_000) -> DataFrame:
    """Per document: its key, own_score, host_rate, path_rate, score (0 to 1, higher is better) and kept."""
    host = F.col("source") if host is None else host
    path = F.col("lang") if path is None else path
    fixed = {"key": F.col(key), "host": F.coalesce(host.cast("string"), F.lit("")),
             "path": F.coalesce(path.cast("string"), F.lit(""))}
    measured = cut_lineage(measure_documents(docs, text, fixed))
    # The sample has ``max_labelled`` rows at most.
    sample = F.broadcast(sample_labels(labels, key, label, max_labelled))
    fitted = measured.join(sample, "key").orderBy("key").select("measures", F.col("label").alias("good")).toPandas()
    beta = [0.0] * (N_MEASURES + 1)
    if fitted["good"].nunique() > 1:
        beta = fit_logistic(np.array(fitted["measures"].tolist()), fitted["good"].to_numpy(float)).tolist()
    terms = F.zip_with("measures", F.array(*[F.lit(b) for b in beta[1:]]), lambda m, b: m * b)
    logit = F.aggregate(terms, F.lit(beta[0]), lambda a, b: a + b)
    scored = measured.select("key", "host", "path", (1 / (1 + F.exp(-logit))).alias("own_score"))

    paths = scored.groupBy("host", "path").agg(F.sum("own_score").alias("good"), F.count("*").alias("n"))
    overall = paths.agg((F.sum("good") / F.sum("n")).alias("global_rate"))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n")).join(F.broadcast(overall))
    hosts = shrunk_rates(hosts, F.col("global_rate"), "host_rate").select("host", "global_rate", "host_rate")
    paths = shrunk_rates(paths.join(hosts, "host"), F.col("host_rate"), "path_rate").drop("good", "n")

    def odds(p: Column) -> Column:
        p = F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
        return p / (1 - p)

    joint = odds(F.col("own_score")) * odds(F.col("path_rate")) / odds(F.col("global_rate"))
    return scored.join(paths, ["host", "path"]).select(
        F.col("key").alias(key), "own_score", "host_rate", "path_rate", (joint / (1 + joint)).alias("score"),
        (joint >= 1).alias("kept"),
    )
