"""Toxic texts: many weak voters, a label model over them, a linear classifier.

Voters are words and word beginnings that labelled toxic texts use far more often
than clean ones, plus fixed word lists and writing patterns. A generative model
estimates by expectation maximisation how often each voter fires on toxic and on
clean texts, and discounts voters that fire together within a class. The given
labels are one more voter, so single wrong labels are outvoted. A logistic
regression is then trained on the posterior labels.

Odd input: a null or empty text fires no voter and gets the base score. Labels
that are null are ignored; of repeated labels the larger one counts. Without any
labels the word lists alone decide.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.session import run_folder
from cohortlab.sources.tables import read_table

#: Common insults, by language.
WORD_LISTS = {
    "en": "clown disgusting idiot loser moron pathetic scum stupid trash worthless",
    "de": "abschaum arschloch dreckig idiot nutte schlampe trottel vollidiot wertlos widerlich",
    "fr": "abruti connard connasse crétin débile idiot minable ordure pathétique salope",
    "es": "asqueroso basura cabrón escoria estúpido idiota imbécil inútil patético zorra",
}
#: Ways of writing that often come with insults.
PATTERNS = {
    "addressed": r"(?i)\byou(?:'re| are) (?:an? )?(?:such )?(?:an? )?[a-z]+",
    "starred out": r"\b\w[*#@$%]{2,}\w",
    "shouted": r"\b[A-Z]{4,}[ ,]+[A-Z]{4,}!",
}
WORD = re.compile(r"[^\W\d_]+")
STEMS = range(3, 9)

#: About so many labelled rows, chosen by a hash of their id, train the model.
TRAINING_ROWS = 20_000
MAX_VOTERS = 512
#: Least evidence in nats against a term being in toxic texts by chance, and least
#: log odds between toxic and clean texts.
MIN_EVIDENCE = 12.0
MIN_LOG_ODDS = 2.5
REJECT_AT = 0.7


def terms(text: str) -> set[str]:
    """Lower-case words, and beginnings of longer ones marked with a dash."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in STEMS))


@dataclass(frozen=True)
class ToxicityModel:
    """Voters by name, and the linear classifier over their votes."""
    voters: dict[str, int]
    weights: np.ndarray
    any_weight: float
    count_weight: float
    base: float

    def score(self, text: str) -> float:
        fired = votes(text, self.voters)
        z = self.base + self.weights[fired].sum()
        if fired:
            z += self.any_weight + self.count_weight * np.log(len(fired))
        return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


def votes(text: str, voters: dict[str, int]) -> list[int]:
    """Numbers of the voters that call the text toxic."""
    found = [voters[t] for t in terms(text) if t in voters]
    return sorted(found + [voters[name] for name, pattern in PATTERNS.items()
                           if name in voters and re.search(pattern, text)])


def mine_terms(labelled: DataFrame) -> list[str]:
    """The terms that tell labelled toxic texts (text, toxic) from clean ones."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[str, list[int]] = {}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                for term in terms(text or ""):
                    seen.setdefault(term, [0, 0])[toxic] += 1
            yield pd.DataFrame([(t, *n) for t, n in seen.items()], columns=["term", "clean", "toxic"])

    total = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("toxic")).first()
    toxic, clean = total[0], total[1] - total[0]
    odds = (F.log((F.col("toxic") + 0.5) / (toxic + 1.0))
            - F.log((F.col("clean") + 0.5) / (clean + 1.0)))
    # How far the share of toxic texts among a term's texts is from the overall one.
    n, share = F.col("clean") + F.col("toxic"), toxic / max(1, toxic + clean)
    evidence = (F.col("toxic") * F.log(F.col("toxic") / (n * max(share, 1e-9)) + 1e-12)
                + F.col("clean") * F.log(F.col("clean") / (n * max(1 - share, 1e-9)) + 1e-12))
    rows = (labelled.mapInPandas(count, "term string, clean long, toxic long")
            .groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where((odds >= MIN_LOG_ODDS) & (evidence >= MIN_EVIDENCE))
            .orderBy(F.desc(evidence), "term").limit(MAX_VOTERS).collect())
    return [r["term"] for r in rows]


def posterior_labels(fired: np.ndarray, labels: np.ndarray, rounds: int = 3,
                     steps: int = 8) -> np.ndarray:
    """Probability that each row is toxic, from its votes (rows x voters, 0 or 1)
    and its given label."""
    p = np.where(labels == 1, 0.95, 0.05)
    trust = np.ones(fired.shape[1])
    for _ in range(rounds):
        for _ in range(steps):
            on_toxic = (p @ fired + 0.3) / (p.sum() + 1)
            on_clean = ((1 - p) @ fired + 0.01) / ((1 - p).sum() + 1)
            right = (np.where(labels == 1, p, 1 - p).sum() + 9.5) / (len(p) + 10)
            share = (p.sum() + 0.5) / (len(p) + 1)
            present = np.log(on_toxic / on_clean)
            absent = np.log((1 - on_toxic) / (1 - on_clean))
            z = (np.log(share / (1 - share)) + (2 * labels - 1) * np.log(right / (1 - right))
                 + fired @ (trust * (present - absent)) + (trust * absent).sum())
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        apart = (fired - np.outer(p, on_toxic) - np.outer(1 - p, on_clean)).astype("f4")
        apart /= np.sqrt((apart ** 2).sum(axis=0)) + 1e-6
        together = apart.T @ apart
        np.fill_diagonal(together, 0)
        trust = 1 / (1 + np.where(together > 0.1, together, 0).sum(axis=1))
    return p


def fit_linear(fired: np.ndarray, target: np.ndarray, steps: int = 15) -> np.ndarray:
    """Ridge-penalised logistic regression on soft labels by Newton steps:
    weights of the votes, of any vote, of the log of their number, and the base."""
    n = fired.sum(axis=1, keepdims=True)
    x = np.hstack([fired, n > 0, np.log(np.maximum(n, 1)), np.ones_like(n)]).astype("f4")
    ridge = np.r_[np.ones(fired.shape[1]), 0.1, 0.1, 0.01]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (target - p) - ridge * w
        curve = (x * (p * (1 - p))[:, None].astype("f4")).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        w += step * min(1.0, 5.0 / (np.abs(step).max() + 1e-9))
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) covers.
    About ``TRAINING_ROWS`` labelled rows are used, whatever their number."""
    labels = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id")
              .agg(F.max(F.when(F.col("toxic") > 0, 1).otherwise(0)).alias("toxic")))
    share = min(1.0, TRAINING_ROWS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    path = os.path.join(run_folder(docs.sparkSession, "toxicity"), "sample")
    (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
     .write.parquet(path))
    sample = docs.sparkSession.read.parquet(path)

    listed = dict.fromkeys(" ".join(WORD_LISTS.values()).split())
    names = list(dict.fromkeys([*PATTERNS, *listed, *mine_terms(sample)]))
    voters = {name: i for i, name in enumerate(names)}

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"],
                                "fired": [votes(t or "", voters) for t in batch["text"]]})

    rows = sample.mapInPandas(vote, "toxic int, fired array<int>").toArrow().sort_by("toxic")
    # Without labels, each listed word alone makes a toxic text, no word a clean one.
    fixed = [[voters[word]] for word in listed] + [[]] * len(listed)
    fired = np.zeros((rows.num_rows + len(fixed), len(voters)), "f4")
    for i, numbers in enumerate(rows["fired"].to_pylist() + fixed):
        fired[i, numbers] = 1
    given = np.r_[rows["toxic"].to_numpy(), np.ones(len(listed), int), np.zeros(len(listed), int)]
    w = fit_linear(fired, posterior_labels(fired, given))
    return ToxicityModel(voters, w[:-3], float(w[-3]), float(w[-2]), float(w[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, from 0 to 1."""
    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(t or "") for t in texts], dtype="float64")

    return docs.withColumn(score_col, scored(text_col))


def held_out(doc_id: str = "doc_id"):
    """A third of all ids, by checksum, whose labels never train a model."""
    checksum = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(checksum % 3 == 1, F.lit(False))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score ``REJECT_AT`` or more; other columns stay."""
    model = fit_toxicity(docs, labels.where(~held_out()))
    rows = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return rows.where(F.col("score") < REJECT_AT).select("row.*")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, and whether its label was
    held out of the training."""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, base_dir, "labels", ["doc_id", "toxic"])
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))
