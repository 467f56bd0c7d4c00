"""Toxicity of texts, by the labelled examples that are nearest to them.

Terms are beginnings of words, 4 to 8 letters in lower case.  Those that mark
toxic examples beyond chance are kept.  All other words share one term: how
dense the telling ones are then counts, as clean texts hold some by chance and
long ones many.  Inverse document frequencies are counted over all documents.  The
score is a vote of the nearest examples, weighted by cosine, and calibrated on
the examples themselves, each left out in turn.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .nearest import BlockMaxIndex
from .tables import written

#: Examples learnt from at most, terms kept at most, and neighbours that vote.
EXAMPLES, TERMS, NEIGHBOURS = 12_000, 2_000, 15
SHORTEST, LONGEST = 4, 8
#: So many words count once for the term that other words share; a telling word in a hundred weighs about as much as they do.
OTHERS = 10
_LETTERS = re.compile(r"[^\W\d_]+")


def beginnings(text: str) -> set[str]:
    """The terms that a text holds."""
    return {word[:n] for word in set(_LETTERS.findall(text.lower())) for n in range(SHORTEST, min(LONGEST, len(word)) + 1)}


def telling_terms(examples: DataFrame) -> list[str]:
    """The terms of examples (text, toxic) that mark the toxic ones beyond chance, strongest first."""

    def tally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        clean, toxic = Counter(), Counter()
        for frame in frames:
            for text, label in zip(frame["text"], frame["toxic"]):
                (toxic if label else clean).update(beginnings(text or ""))
        terms = sorted(toxic.keys() | clean.keys())
        yield pd.DataFrame({"term": terms, "toxic": [toxic[t] for t in terms], "clean": [clean[t] for t in terms]})

    totals = {r["toxic"]: r["count"] for r in examples.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return []
    counts = examples.mapInPandas(tally, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    seen, share = F.col("toxic") + F.col("clean"), bad / (bad + good)
    # log-likelihood ratio of the share of toxic examples among those with the term
    part = lambda n, expected: F.when(n > 0, n * F.log(n / (seen * expected))).otherwise(0.0)
    strength = part(F.col("toxic"), share) + part(F.col("clean"), 1 - share)
    # a term must stand out from about as many others as were tried
    strong = counts.where("toxic > 2").where(F.col("toxic") > 2 * share * seen).withColumn("strength", strength).where(F.col("strength") > 8)
    return [r["term"] for r in strong.orderBy(F.desc("strength"), "term").limit(TERMS).collect()]


def _vectors(docs: DataFrame, terms: list[str]) -> DataFrame:
    """docs (key, text) as (key, terms, counts): how often each kept term begins a word.

    Texts with any of them also have the term len(terms), for words of every kind.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = ahocorasick.Automaton()
        for n, term in enumerate(terms):
            finder.add_word(term, (n, len(term)))
        finder.make_automaton()
        for frame in frames:
            found = []
            for text in frame.pop("text"):
                counts, text = Counter(), (text or "").lower()
                for end, (n, length) in finder.iter(text) if terms else ():
                    before = end - length
                    if before < 0 or not text[before].isalpha():
                        counts[n] += 1
                if counts:
                    counts[len(terms)] = 1 + len(text.split()) // OTHERS
                found.append(counts)
            yield frame.assign(terms=[sorted(c) for c in found], counts=[[c[n] for n in sorted(c)] for c in found])

    kind = dict(docs.dtypes)["key"]
    return written(docs.mapInPandas(count, f"key {kind}, terms array<int>, counts array<int>"), "toxicity-vectors")


def rising(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A rising step function from votes to the share of toxic labels, pulled a little to the overall share."""
    order = np.argsort(votes, kind="stable")
    steps: list[list[float]] = []
    for vote, label in zip(votes[order].tolist(), labels[order].tolist()):
        if steps and steps[-1][0] == vote:
            steps[-1][1] += label
            steps[-1][2] += 1
        else:
            steps.append([vote, label, 1])
        while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
            _, toxic, rows = steps.pop()
            steps[-1][1] += toxic
            steps[-1][2] += rows
    overall = labels.mean() if len(labels) else 0.5
    return np.array([s[0] for s in steps]), np.array([(s[1] + overall) / (s[2] + 1) for s in steps])


class Votes:
    """Scores a vector by its nearest examples."""

    def __init__(self, vectors: list[dict[int, int]], labels: list[int], keys: list, idf: np.ndarray):
        self.labels, self.keys, self.index, self.known = labels, keys, BlockMaxIndex(vectors, idf), {}
        self.share = (sum(labels) + 0.5) / (len(labels) + 1)
        plain = [label for vector, label in zip(vectors, labels) if not vector]
        self.plain = (sum(plain) + self.share) / (len(plain) + 1)
        held = [(self.vote([x for x in self.index.nearest(v, NEIGHBOURS + 1) if x[0] != n][:NEIGHBOURS]), labels[n]) for n, v in enumerate(vectors) if v]
        self.steps, self.values = rising(*np.array(held, float).reshape(-1, 2).T)

    def vote(self, near: list[tuple[int, float]]) -> float:
        """The share of toxic examples among the nearest, by the square of their cosine."""
        weight = sum(c * c for _, c in near)
        return (sum(c * c for n, c in near if self.labels[n]) + 0.1 * self.share) / (weight + 0.1)

    def score(self, terms: tuple[int, ...], counts: tuple[int, ...]) -> tuple[float, list]:
        """The score, and the three nearest examples as (key, cosine, toxic)."""
        if not terms:
            return self.plain, []
        if (terms, counts) not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            near = self.index.nearest(dict(zip(terms, counts)), NEIGHBOURS)
            at = max(0, int(np.searchsorted(self.steps, self.vote(near) + 1e-12, "right")) - 1)
            value = float(self.values[at]) if near and len(self.values) else self.plain
            self.known[terms, counts] = value, [(self.keys[n], c, self.labels[n]) for n, c in near[:3]]
        return self.known[terms, counts]


def score_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of docs: (key, score, nearest); score from 0 to 1, higher for texts more likely toxic.

    labels: (key, toxic) of the documents to learn from, 0 or 1; null labels are
    left out, of repeated keys the toxic label counts.  At most `examples` of
    them are learnt from, chosen by a hash of the key.  nearest: up to three
    examples that voted.  Texts without any telling term, empty and null ones
    too, get the share of toxic labels among examples like them.
    """
    docs = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    chosen = labels.where("toxic IS NOT NULL").groupBy(labels[key].alias("example")).agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = written(chosen.orderBy(F.xxhash64("example"), "example").limit(examples), "toxicity-examples")  # so it may be broadcast
    labelled = docs.join(F.broadcast(chosen), docs["key"] == chosen["example"])
    distinct = written(labelled.groupBy(F.xxhash64("text")).agg(F.min_by(F.struct("key", "text", "toxic"), F.col("key")).alias("one")).select("one.*"), "toxicity-texts")
    terms = telling_terms(distinct)
    vectors = _vectors(docs, terms)
    total = vectors.count()
    having = {r["term"]: r["count"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    idf = np.array([1 + math.log((1 + total) / (1 + having.get(n, 0))) for n in range(len(terms) + 1)])
    learnt = vectors.join(F.broadcast(distinct.select("key", "toxic")), "key").dropDuplicates(["key"]).collect()  # at most `examples` rows
    learnt.sort(key=lambda r: (r["terms"], r["key"]))  # like examples share blocks of the index
    votes = Votes([dict(zip(r["terms"], r["counts"])) for r in learnt], [r["toxic"] for r in learnt], [r["key"] for r in learnt], idf)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [votes.score(tuple(t), tuple(c)) for t, c in zip(frame.pop("terms"), frame.pop("counts"))]
            yield frame.assign(score=[s for s, _ in found], nearest=[[{"key": k, "cosine": c, "toxic": y} for k, c, y in near] for _, near in found])

    kind = dict(docs.dtypes)["key"]
    scored = vectors.mapInPandas(score, f"key {kind}, score double, nearest array<struct<key:{kind},cosine:double,toxic:int>>")
    return scored.withColumnRenamed("key", key)
