"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target, negation, reported speech or other. Five small
transducers each read the symbols of a clause and add or scale weight; their composition is one
automaton that scores the clause in a single pass. "You are an idiot" weighs more than a lone
"idiot", and "he said ... idiot" or "not an idiot" weigh less.

Insult stems and their weights are learned from labelled documents: word beginnings, and whole words
of up to three letters, that toxic texts hold and clean ones don't. At most ``max_labelled`` labelled rows are read for that, and
the lexicon has at most ``max_stems`` entries, so it is small enough to send to every task. Each
document is scored whole, in the task that reads it; nothing is shuffled.

Defined results for odd input: a null or empty text scores the base rate of a text without any
match; repeated rows score alike; extra columns are ignored; without toxic labels only the fixed
threat words count; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from equiscore.llm.sampling import sample_labels
from equiscore.session import cut_lineage

# Word lists of the fixed transducers, in English, German, French and Spanish.
THREATS = {"kill", "hurt", "destroy", "murder", "strangle", "töten", "umbringen", "tuer", "frapper", "matar", "golpear"}
TARGETS = {"you", "your", "yourself", "du", "dich", "ihr", "euch", "toi", "vous", "tú", "usted", "vosotros"}
NEGATIONS = {"not", "never", "isn't", "aren't", "nicht", "kein", "niemals", "jamais", "nunca", "jamás"}
REPORTS = {"said", "says", "wrote", "claimed", "quoted", "sagte", "schrieb", "behauptete", "écrit", "affirme", "dijo", "escribió"}

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.,;:!?\n]")
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Words of up to so many letters are learned whole.
SHORT_WORD = 3
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = "oitynr"


@dataclass(frozen=True)
class Transducer:
    """Arcs (state, symbol) -> (next state, factor). A missing arc goes to ``rest`` with factor 1."""

    arcs: dict[tuple[int, str], tuple[int, float]]
    rest: dict[int, int]

    def step(self, state: int, symbol: str) -> tuple[int, float]:
        return self.arcs.get((state, symbol)) or (self.rest.get(state, state), 1.0)


# An insult or threat symbol weighs its stem's weight times the factors of all transducers.
GRAMMAR = (
    # insult: a second one in the clause weighs a little more
    Transducer({(0, INSULT): (1, 1.0), (1, INSULT): (1, 1.2)}, {}),
    # threat: without a target in sight it hardly counts
    Transducer({(0, THREAT): (0, 0.1), (1, THREAT): (1, 1.0), (0, TARGET): (1, 1.0)}, {}),
    # target: an address before the insult strengthens it
    Transducer({(0, TARGET): (1, 1.0), (1, INSULT): (1, 1.5)}, {}),
    # negation: reaches over the next two words
    Transducer({(0, NEGATION): (1, 1.0), (1, INSULT): (0, 0.4), (2, INSULT): (0, 0.4), (1, THREAT): (0, 0.2),
                (2, THREAT): (0, 0.2)}, {1: 2, 2: 0}),
    # reported speech: reaches to the end of the clause
    Transducer({(0, REPORT): (1, 1.0), (1, INSULT): (1, 0.6), (1, THREAT): (1, 0.3)}, {}),
)


def composed_step(states: tuple[int, ...], symbol: str) -> tuple[tuple[int, ...], float]:
    """One step of the composition of all transducers of the grammar."""
    moved = [t.step(s, symbol) for t, s in zip(GRAMMAR, states)]
    return tuple(s for s, _ in moved), math.prod(f for _, f in moved)


class ClauseScorer:
    """Scores whole texts with the composed grammar and a lexicon of weighted insult stems."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.arcs: dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]] = {}
        starts = sorted(map(re.escape, [*shortest_stems(s for s in stems if len(s) > SHORT_WORD), *THREATS]))
        whole = [rf"{re.escape(s)}(?![^\W\d_])" for s in sorted(stems) if len(s) <= SHORT_WORD]
        self.trigger = re.compile(rf"(?<![^\W\d_])(?:{'|'.join([*starts, *whole])})")

    def symbol(self, word: str) -> tuple[str, float]:
        weight = max((self.stems.get(s, 0.0) for s in stems_of(word)), default=0.0)
        if weight:
            return INSULT, weight
        for symbol, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)):
            if word in words:
                return symbol, 1.0
        return OTHER, 0.0

    def clause(self, text: str) -> float:
        states, total = (0,) * len(GRAMMAR), 0.0
        for word in WORD.findall(text):
            symbol, weight = self.symbol(word)
            if (states, symbol) not in self.arcs:
                self.arcs[states, symbol] = composed_step(states, symbol)
            states, factor = self.arcs[states, symbol]
            if symbol in (INSULT, THREAT):
                total += weight * factor
        return total

    def text(self, text: str | None) -> float:
        """The summed weight of all matched clauses; clauses without an insult or threat are skipped."""
        lowered, total, end = (text or "").lower(), 0.0, 0
        while hit := self.trigger.search(lowered, end):
            start = max(lowered.rfind(c, end, hit.start()) for c in ".,;:!?\n") + 1
            stop = CLAUSE_END.search(lowered, hit.end())
            begin, end = max(start, end), stop.end() if stop else len(lowered)
            total += self.clause(lowered[begin:end])
        return total


def stems_of(word: str) -> list[str]:
    """What can be learned of a word: its beginnings, or a short word as a whole."""
    return [word] if len(word) <= SHORT_WORD else [word[:n] for n in STEM_LENGTHS if n <= len(word)]


def shortest_stems(stems: Iterable[str]) -> list[str]:
    """The stems that don't begin with another stem."""
    kept: list[str] = []
    for stem in sorted(stems):
        if not kept or not stem.startswith(kept[-1]):
            kept.append(stem)
    return kept


def count_stems(texts: DataFrame) -> DataFrame:
    """stem, toxic and clean: in how many texts of either label each stem occurs; counted in the tasks that hold them."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch["body"], batch["label"]):
                counts[label].update({s for w in set(WORD.findall(text.lower())) for s in stems_of(w)})
            stems = list(counts[0] | counts[1])
            yield pd.DataFrame({"stem": stems, "toxic": [counts[1][s] for s in stems], "clean": [counts[0][s] for s in stems]})

    found = texts.mapInPandas(counted, "stem string, toxic bigint, clean bigint")
    return found.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_stems(labelled: DataFrame, max_stems: int, least_gain: float = 9.0) -> dict[str, float]:
    """Word beginnings and short words of toxic texts with their log odds, where chance is an unlikely reason.

    Equal texts count once. ``least_gain`` is the least log-likelihood gain over the base rate.
    A longer stem is kept only where no shorter stem covers it. Stems seen in few texts weigh less.
    """
    texts = labelled.where("body <> ''").groupBy("body").agg(F.max("label").alias("label"))
    sizes = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    positive, negative = sizes.get(1, 0), sizes.get(0, 0)
    if not positive or not negative:
        return {}
    counts = {r.stem: (r.toxic, r.clean) for r in count_stems(texts).where("toxic > 0.9 * (toxic + clean)").collect()}
    rate = positive / (positive + negative)
    found: dict[str, tuple[float, float]] = {}
    for stem, (t, c) in counts.items():
        p = t / (t + c)
        gain = t * math.log(p / rate) + (c * math.log((1 - p) / (1 - rate)) if c else 0.0)
        weight = math.log((t + 0.5) / (positive + 1)) - math.log((c + 0.5) / (negative + 1))
        if gain >= least_gain:
            found[stem] = (gain, weight)
    chosen = [s for s in found if not any(s[:n] in found for n in STEM_LENGTHS if n < len(s))]
    chosen = sorted(chosen, key=lambda s: (-found[s][0], s))[:max_stems]
    return {s: found[s][1] * counts[s][0] / (counts[s][0] + 4) for s in chosen}


def fit_curve(totals: np.ndarray, toxic: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Intercept and slope of the chance of label 1 by the logarithm of the clause weight."""
    x = np.column_stack([np.ones(len(totals)), np.log1p(totals)])
    beta = np.array([-2.0, 2.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2)
        step = np.linalg.solve(curvature, x.T @ (toxic - p) - 0.05 * beta)
        beta = beta + np.clip(step, -2, 2)
    return float(beta[0]), float(max(beta[1], 0.1))


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
                   max_labelled: int = 10_000, max_stems: int = 5_000) -> DataFrame:
    """Per document: its key, clause_weight, and score (0 to 1, higher: more likely toxic).

    ``labels`` has a 0/1 ``label`` for the keys of documents to learn from.
    """
    # The sample has ``max_labelled`` rows at most, so it can be broadcast; texts stay in the tasks that read them.
    chosen = F.broadcast(sample_labels(labels, key, label, max_labelled))
    labelled = cut_lineage(docs.select(F.col(key).alias("key"), F.col(text).alias("body")).join(chosen, "key").select("body", "label"))
    stems = learn_stems(labelled, max_stems)

    def weighed(rows: DataFrame, other: str) -> DataFrame:
        """The clause weight of every text beside the other column."""

        def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = ClauseScorer(stems)
            for batch in batches:
                yield pd.DataFrame({other: batch[other], "clause_weight": [own.text(t) for t in batch["body"]]})

        return rows.mapInPandas(scored, f"{other} {rows.schema[other].dataType.simpleString()}, clause_weight double")

    seen = weighed(labelled, "label").toPandas() if stems else None
    intercept, slope = fit_curve(seen["clause_weight"].to_numpy(), seen["label"].to_numpy(float)) if stems else (-3.0, 2.0)
    found = weighed(docs.select(F.col(key).alias("key"), F.col(text).alias("body")), "key")
    return found.select(F.col("key").alias(key), "clause_weight", _chance(F.col("clause_weight"), intercept, slope).alias("score"))


def _chance(weight: Column, intercept: float, slope: float) -> Column:
    return 1 / (1 + F.exp(-(F.lit(intercept) + F.lit(slope) * F.log1p(weight))))
