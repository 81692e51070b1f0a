"""Toxicity of texts by a weighted grammar of abusive clauses."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anemo.llm.labelled import MAX_LABELLED, held_out, sample
from anemo.session import stage

THRESHOLD = 0.3
#: Most word stems in the lexicon of insults.
MAX_STEMS = 4096
STEM_LENGTHS = (4, 5, 6, 7, 8)

# Function words and verbs of the grammar, in English, German, French and Spanish.
TARGETS = frozenset("you your yours he she him her they them these those du dich dir dein ihr euch sie er tu te toi ton vous votre il elle ils tú ti usted ustedes él ella ellos".split())
NEGATIONS = frozenset("not never no none without isn't aren't don't nicht kein keine nie ne pas jamais sans nunca sin".split())
REPORTS = frozenset("said says say called calls wrote quoted according claimed sagte sagt nannte schrieb dit disait appelé écrit dijo dice llamó escribió".split())
THREATS = frozenset("kill hurt destroy beat shoot stab burn hang töten schlagen vernichten tuer frapper détruire matar golpear destruir".split())

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE = re.compile(r"[.!?;:\n]+")


class Lexicon(dict):
    """Insult weight of a word, from its whole form or its heaviest known stem; looked up once for each word."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self.stems = stems

    def __missing__(self, word: str) -> float:
        if len(self) > 50_000:
            self.clear()
        known = [self.stems.get(word[:n] + "*", 0.0) for n in STEM_LENGTHS if len(word) >= n]
        self[word] = weight = max([self.stems.get(word, 0.0), *known])
        return weight

    def __reduce__(self):
        return Lexicon, (self.stems,)


def insults(tokens: list[str], lexicon: Lexicon) -> list[float]:
    """First transducer: words to insult weights; a threat counts where a target follows soon."""
    return [lexicon[t] or (3.0 if t in THREATS and not TARGETS.isdisjoint(tokens[i + 1 : i + 4]) else 0.0) for i, t in enumerate(tokens)]


def aimed(tokens: list[str], weights: list[float]) -> list[float]:
    """Second transducer: an insult near the person or group it is aimed at weighs more."""
    return [w and w * (1.25 if not TARGETS.isdisjoint(tokens[max(0, i - 3) : i + 4]) else 1.0) for i, w in enumerate(weights)]


def denied(tokens: list[str], weights: list[float]) -> list[float]:
    """Third transducer: an insult within three words after a negation weighs less."""
    return [w and w * (0.7 if not NEGATIONS.isdisjoint(tokens[max(0, i - 3) : i]) else 1.0) for i, w in enumerate(weights)]


def reported(tokens: list[str], weights: list[float]) -> list[float]:
    """Last transducer: what follows a verb of speech in its clause is someone else's word and weighs less."""
    at = next((i for i, t in enumerate(tokens) if t in REPORTS), len(tokens))
    return [w and w * (0.7 if i > at else 1.0) for i, w in enumerate(weights)]


def clause_scores(text: str, lexicon: Lexicon) -> list[float]:
    """Total weight of each clause that the composed transducers match."""
    text = text.lower()
    if not any(map(lexicon.__getitem__, words := set(WORD.findall(text)))) and THREATS.isdisjoint(words):
        return []
    found = []
    for clause in CLAUSE.split(text):
        tokens = WORD.findall(clause)
        weights = insults(tokens, lexicon)
        if any(weights):
            for step in (aimed, denied, reported):
                weights = step(tokens, weights)
            found.append(sum(weights))
    return found


def evidence(text: str | None, lexicon: Lexicon) -> list[float]:
    """A text's clause scores as three numbers: all together, the strongest, and for each hundred characters."""
    scores = clause_scores(text, lexicon) if text else []
    total = sum(scores)
    return [math.log1p(total), math.log1p(max(scores, default=0.0)), math.log1p(100 * total / (len(text) + 100)) if text else 0.0]


@dataclass
class Grammar:
    """The fitted lexicon, and the weights that turn a text's evidence into a probability."""

    lexicon: Lexicon
    weights: list[float]

    def score(self, text: str | None) -> float:
        z = self.weights[0] + sum(w * x for w, x in zip(self.weights[1:], evidence(text, self.lexicon)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def stems(rows: DataFrame) -> dict[str, float]:
    """Words and word stems (written ``stem*``) that mark toxic texts, with their weights.

    A word counts once for each pair of neighbours it has, so copies of a
    text add nothing.  A stem stays if its share of toxic contexts is high
    and too far from the overall share to be chance among all candidates.
    """
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1)
    each = rows.select("label", F.arrays_zip(tokens.alias("w"), F.concat(F.array(F.lit("")), tokens).alias("p"), F.slice(tokens, 2, 1 << 30).alias("n")).alias("t"))
    contexts = each.select("label", F.explode("t").alias("t")).select("label", "t.*").filter("w is not null").distinct()
    counted = stage(contexts.groupBy("w").agg(F.sum("label").alias("toxic"), F.count("*").alias("all")))
    toxic, total = counted.agg(F.sum("toxic"), F.sum("all")).first()
    if not toxic or toxic == total:
        return {}
    share = toxic / total
    starts = [F.when(F.length("w") >= n, F.concat(F.substring("w", 1, n), F.lit("*"))) for n in STEM_LENGTHS]
    forms = counted.filter(F.length("w") > 2).select(F.explode(F.array("w", *starts)).alias("stem"), "toxic", "all").filter("stem is not null")
    forms = forms.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("all").alias("all"))
    candidates = forms.filter("all >= 3").count()
    rate = F.col("toxic") / F.col("all")
    rest = F.when(rate < 1, (F.col("all") - F.col("toxic")) * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    gain = F.col("toxic") * F.log(rate / share) + rest
    odds = F.log((F.col("toxic") + 0.5) / (F.col("all") - F.col("toxic") + 0.5)) - math.log(share / (1 - share))
    kept = forms.filter((rate >= 0.7) & (gain >= math.log(max(candidates, 1)) + 1)).select("stem", odds.alias("weight"), gain.alias("gain"))
    return {r.stem: float(r.weight) for r in kept.orderBy(F.desc("gain"), "stem").limit(MAX_STEMS).collect()}


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> list[float]:
    """Weights of a ridge logistic regression, the constant first, by Newton steps."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.diag([1e-3] + [1.0] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return [float(v) for v in w]


def fit(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> Grammar:
    """Fit the grammar on up to ``limit`` labelled documents outside the held-out quarter.

    Only their three evidence figures reach the driver.  Without toxic or
    without clean documents to learn from, every text scores 0.
    """
    rows = stage(sample(docs, labels, "toxic", limit))
    lexicon = Lexicon(stems(rows))

    def run(batches):
        for batch in batches:
            found = [evidence(t.as_py(), lexicon) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column(1)], names=["x", "label"])

    known = rows.select("text", F.col("label").cast("int")).mapInArrow(run, "x array<double>, label int").collect()
    y = np.array([r.label for r in known], float)
    if not len(y) or y.min() == y.max():
        return Grammar(lexicon, [-30.0, 0.0, 0.0, 0.0])
    return Grammar(lexicon, logistic(np.array([r.x for r in known]), y))


def score(docs: DataFrame, grammar: Grammar, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row; null and empty texts count as texts without insults."""
    ids = docs.select("doc_id", "text")

    def run(batches):
        for batch in batches:
            found = [grammar.score(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=["doc_id", "score"])

    scored = ids.mapInArrow(run, f"doc_id {ids.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, grammar: Grammar, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text scores below ``threshold``."""
    at = docs.columns.index("text")

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array([grammar.score(t.as_py()) < threshold for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
