"""Mixing documents so that their domains reach target shares of the tokens.

Documents belong to domains only by degree. A naive Bayes classifier, trained on a labelled
table, gives each text its posterior over the domains; the expected tokens of a domain are
then a sum over all documents. Projected-gradient least squares finds a rate for every
document, from 0 to a maximum, for which these sums match the targets. A document's rate
depends on its posterior and on one small vector per step, so the steps only send sums over
the documents to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import utf8_texts, word_hashes
from tidemark.session import shared_root

FEATURES = 2**16


def word_features(text: bytes | None) -> np.ndarray:
    """One of ``FEATURES`` numbers for each word, A-Z in lower case."""
    return (word_hashes(text or b"", fold_case=True) % np.uint64(FEATURES)).astype(np.int64)


@dataclass(frozen=True)
class DomainModel:
    """Log probabilities of features per domain, and of the domains themselves.

    The words of a text are not independent, so it counts as ``evidence`` words at most.
    """

    domains: tuple[str, ...]
    features: np.ndarray
    priors: np.ndarray
    evidence: int = 50

    def posterior(self, text: bytes | None) -> np.ndarray:
        found = word_features(text)
        score = self.priors.copy()
        if len(found):
            score += self.features[found].mean(axis=0) * min(len(found), self.evidence)
        score = np.exp(score - score.max())
        return score / score.sum()


def learn_domains(docs: DataFrame, labels: DataFrame, most_texts: int = 20_000) -> DomainModel:
    """Learn from the texts of ``docs`` that ``labels(doc_id, domain)`` gives a domain.

    From about ``most_texts`` labels, chosen by a hash of the id; as few are sent to all
    tasks, so the texts aren't shuffled. Null domains and texts are left out. Without any
    labelled text there is one domain, named ``other``.
    """
    labels = labels.select("doc_id", "domain").dropna()
    share = most_texts / max(most_texts, labels.count())
    chosen = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) <= share * 2**40)
    chosen = docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), "doc_id").select(
        "domain", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for domain, text in zip(batch["domain"].to_pylist(), utf8_texts(batch["text"])):
                total = totals.setdefault(domain, np.zeros(FEATURES + 1, np.int64))
                np.add.at(total, word_features(text), 1)
                total[FEATURES] += 1
        for domain, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([domain] * len(at)), pa.array(at), pa.array(total[at])],
                names=["domain", "feature", "n"])

    counts = chosen.mapInArrow(count, "domain string, feature long, n long").groupBy(
        "domain", "feature").agg(F.sum("n").alias("n")).toPandas()
    domains = tuple(sorted(counts["domain"].unique())) or ("other",)
    table = np.zeros((FEATURES + 1, len(domains)))
    table[counts["feature"].astype(int), [domains.index(d) for d in counts["domain"]]] = counts["n"]
    words, texts = table[:FEATURES] + 0.5, table[FEATURES] + 1
    return DomainModel(domains, np.log(words / words.sum(axis=0)).astype(np.float32),
                       np.log(texts / texts.sum()))


def domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """``doc_id, n_words, posterior`` of every whole text, in the order of ``model.domains``."""
    shipped = docs.sparkSession.sparkContext.broadcast(
        (model.domains, model.features, model.priors, model.evidence))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = DomainModel(*shipped.value)
        for batch in batches:
            texts = list(utf8_texts(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len((t or b"").split()) for t in texts], pa.int64()),
                 pa.array([classifier.posterior(t).tolist() for t in texts], pa.list_(pa.float64()))],
                names=["doc_id", "n_words", "posterior"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, n_words long, posterior array<double>")


def fit_rates(members: DataFrame, targets: np.ndarray, max_rate: float = 1.0,
              steps: int = 25) -> Column:
    """The rate of each row of ``members(n_words, posterior)`` as an expression of its columns.

    ``targets`` are shares per domain. The total is the largest for which no domain needs
    more than ``max_rate`` of its tokens. All rates start equal; each step moves the domains'
    totals towards their targets, in the metric in which rates without bounds would reach
    them at once, and clips the rates to their range.
    """
    n = len(targets)
    share = [F.col("posterior")[d] for d in range(n)]
    weight = F.col("n_words").cast("double")
    sums = members.agg(
        *(F.sum(weight * s) for s in share),
        *(F.sum(weight * share[i] * share[j]) for i in range(n) for j in range(n))).first()
    if sums[0] is None:
        return F.lit(0.0)
    available, gram = np.array(sums[:n]), np.array(sums[n:]).reshape(n, n)
    wanted = targets > 0
    total = max_rate * (available[wanted] / targets[wanted]).min()
    if total <= 0:
        return F.lit(0.0)
    inverse = np.linalg.pinv(gram, rcond=1e-9, hermitian=True)
    start = total / available.sum()
    moves: list[np.ndarray] = []

    def rate() -> Column:
        # The moves one after another, each clipped: r = clip(r + posterior . move).
        steps = F.array(*(F.array(*(F.lit(float(x)) for x in move)) for move in moves))
        return F.aggregate(steps, F.lit(float(start)), lambda r, move: F.greatest(
            F.lit(0.0), F.least(F.lit(float(max_rate)), r + sum(
                (s * move[d] for d, s in enumerate(share)), F.lit(0.0))))) if moves else F.lit(float(start))

    for _ in range(steps):
        row = members.select(rate().alias("r"), "n_words", "posterior").agg(
            *(F.sum(F.col("r") * weight * s) for s in share)).first()
        missing = total * targets - np.array(row)
        if np.abs(missing).max() <= 1e-4 * total:
            break
        moves.append(inverse @ missing)
    return rate()


def mix(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float],
        max_rate: float = 1.0) -> DataFrame:
    """Choose documents so that the domains reach their target shares of the words.

    ``labels`` has ``doc_id`` and ``domain`` of some of them. Targets are scaled to a sum of 1; domains
    without one get 0, and targets of domains that no label names are left out. Returns
    ``doc_id, n_words, domains, posterior, rate, copies``: ``rate`` is the expected number of
    copies and ``copies`` the number drawn, by a hash of the id. One row per document; a null
    or blank text has the domains' overall shares and no words. Only ``doc_id`` and ``text``
    are read.
    """
    shared_root(docs.sparkSession)
    model = learn_domains(docs, labels)
    wanted = np.array([max(0.0, targets.get(d, 0.0)) for d in model.domains])
    wanted = wanted / wanted.sum() if wanted.sum() else np.full(len(wanted), 1 / len(wanted))
    members = domain_posteriors(docs, model).checkpoint()
    rated = members.withColumn("rate", fit_rates(members, wanted, max_rate))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(2**40)) / F.lit(2.0**40)
    return rated.select(
        "doc_id", "n_words", F.array(*map(F.lit, model.domains)).alias("domains"), "posterior",
        "rate", F.floor(F.col("rate") + draw).cast("int").alias("copies"))
