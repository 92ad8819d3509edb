"""Toxicity scores by weak supervision.

Many voters look at a document, each for one word or one beginning of words; which ones is found
from a bounded sample of labelled documents.  A label model with two classes estimates how often
each voter fires in either class and how far voters repeat each other, and gives every sample
document a probability.  A linear classifier learns these and scores all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.batches import slices_by_bytes
from vigil.llm.scratch import written

SAMPLE_DOCS = 10_000  # labelled documents that the model is fitted on, at most about
MOST_VOTERS = 400
BEGINNINGS = (4, 5, 6, 7)  # letters of the word beginnings that voters look for
LEAST_EVIDENCE = 30.0  # G statistic of a voter's term against the share of toxic text
WORDS = re.compile(r"[^\W_]+")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learned."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def voter_terms(sample: DataFrame, most: int = MOST_VOTERS) -> list[str]:
    """Terms that mark toxic documents: words, and word beginnings written with a final `*`.

    `sample` has `text` and `toxic` (0 or 1).  A term counts once for each word that it follows, so
    one passage copied a thousand times is no more evidence than one passage.
    """
    own = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    pairs = F.arrays_zip(own.alias("word"), F.concat(F.array(F.lit("")), own).alias("previous"))
    seen = (sample.select("toxic", F.explode(pairs).alias("pair")).select("toxic", "pair.*").where("word <> ''")
            .groupBy("word", "previous").agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("only"))
            .groupBy("word").agg(F.sum("only").alias("toxic"), F.count("*").alias("n")))
    seen = written(seen, "word-counts")
    terms = F.array(F.col("word"), *[F.when(F.length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in BEGINNINGS])
    terms = seen.select(F.explode(terms).alias("term"), "toxic", "n").dropna().groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
    total = seen.agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).first()
    if not total["toxic"] or total["toxic"] == total["n"]:
        return []
    share, base = F.col("toxic") / F.col("n"), total["toxic"] / total["n"]
    evidence = 2 * (F.col("toxic") * F.log(share / base) + F.when(share < 1, (F.col("n") - F.col("toxic")) * F.log((1 - share) / (1 - base))).otherwise(0.0))
    best = terms.where("2 * toxic > n").withColumn("evidence", evidence).where(F.col("evidence") > LEAST_EVIDENCE)
    found: dict[tuple, str] = {}
    for row in best.orderBy(F.desc("evidence"), F.length("term"), "term").limit(most).collect():
        found.setdefault((row.toxic, row.n, row.term[:BEGINNINGS[0]]), row.term)  # one term for the same words
    return list(found.values())


class Voters:
    """Tells which terms a text has."""

    def __init__(self, terms: list[str]):
        self.whole = {term: i for i, term in enumerate(terms) if term[-1] != "*"}
        self.beginnings = {term[:-1]: i for i, term in enumerate(terms) if term[-1] == "*"}
        self.sizes = sorted({len(term) for term in self.beginnings})
        self.known: dict[str, tuple[int, ...]] = {}

    def _of_word(self, word: str) -> tuple[int, ...]:
        found = [self.beginnings.get(word[:n]) for n in self.sizes if len(word) >= n]
        return tuple(i for i in [self.whole.get(word), *found] if i is not None)

    def votes(self, text: str | None) -> list[int]:
        own = set(WORDS.findall((text or "").lower()))
        new = own.difference(self.known)
        if len(self.known) > 500_000:
            self.known, new = {}, own
        self.known.update((word, self._of_word(word)) for word in new)
        return sorted({i for found in filter(None, map(self.known.__getitem__, own)) for i in found})


def _with_votes(docs: DataFrame, terms: list[str]) -> DataFrame:
    """`id` and `votes` (numbers of the terms found) for `docs` with `id` and `text`."""
    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(terms)
        for part in slices_by_bytes(batches, "text"):
            votes = [voters.votes(text) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(votes, pa.list_(pa.int32()))], ["id", "votes"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(vote, f"id {kind}, votes array<int>")


def label_model(votes: np.ndarray, labels: np.ndarray, trust: float = 0.95, turns: int = 25) -> np.ndarray:
    """Probability of the toxic class for each row of 0/1 `votes`.

    Expectation maximisation over the rates at which voters fire in each class; a silent voter
    abstains.  The given label is one more voter, right with the chance `trust`.  Voters that fire
    together within a class share their weight, so one sign seen by five voters counts about once.
    """
    label = np.where(labels > 0, 1, -1) * np.log(trust / (1 - trust))
    toxic = np.where(labels > 0, trust, 1 - trust)
    for _ in range(turns):
        fires = [(toxic @ votes + 0.1) / (toxic.sum() + 1), ((1 - toxic) @ votes + 0.1) / ((1 - toxic).sum() + 1)]
        spread = votes - np.outer(toxic, fires[0]) - np.outer(1 - toxic, fires[1])
        scale = np.sqrt((spread**2).mean(0)) + 1e-9
        alike = np.clip((spread.T @ spread) / len(votes) / np.outer(scale, scale), 0, 1)
        share = 1 / np.clip((alike**2).sum(0), 1, None)
        odds = label + votes @ (np.log(fires[0] / fires[1]) * share)
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_linear(votes: np.ndarray, target: np.ndarray, penalty: float = 0.002, turns: int = 50) -> np.ndarray:
    """Weights of a logistic regression on soft labels, the constant last, by Newton's method."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([penalty] * votes.shape[1] + [1e-6])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (target - p) - ridge @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge + 1e-9 * np.eye(len(ridge)), slope)
        weights += step * min(1, 4 / (np.abs(step).max() + 1e-9))
    return weights


@dataclass
class ToxicityModel:
    """Terms and their weights; a score is the logistic function of `constant` and the weights found."""

    terms: list[str]
    weights: list[float]
    constant: float


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit on at most about `sample_docs` labelled documents, chosen by a hash of their id.

    Held-out documents, and null or repeated labels that contradict each other, are not used.
    Without a toxic and a clean example every score is the share of toxic labels, or 0.
    """
    own = labels.where(~held_out(F.col(id_col))).groupBy(F.col(id_col).alias("id")).agg(
        F.min(label_col).alias("toxic"), F.max(label_col).alias("most")).where("toxic = most").drop("most")
    count = own.count()
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, sample_docs / max(count, 1)))
    sample = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(own.where(part), "id").select("id", "text", F.col("toxic").cast("int"))
    sample = written(sample, "labelled-sample")
    terms = voter_terms(sample)
    rows = _with_votes(sample, terms).join(sample.select("id", "toxic"), "id").select("votes", "toxic").collect()
    toxic = np.array([row.toxic for row in rows], float)
    share = float(toxic.mean()) if len(toxic) else 0.0
    if not terms:
        return ToxicityModel([], [], float(np.log((share + 1e-3) / (1 - share + 1e-3))))
    votes = np.zeros((len(rows), len(terms)))
    for i, row in enumerate(rows):
        votes[i, row.votes] = 1
    weights = fit_linear(votes, label_model(votes, toxic))
    return ToxicityModel(terms, weights[:-1].tolist(), float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of `docs`: id and `score` from 0 to 1, of the whole text and nothing else.

    Null and empty texts get the score of a text without any sign.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters, weights = Voters(model.terms), np.array(model.weights)
        for part in slices_by_bytes(batches, "text"):
            sums = np.array([weights[voters.votes(text)].sum() if model.terms else 0.0 for text in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(1 / (1 + np.exp(-np.clip(sums + model.constant, -30, 30))))], ["id", "score"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
