"""Toxicity by a classifier chain.

Categories are predicted one after the other. Each has a linear model over the
words of a text and the probabilities of the categories before it. Those
probabilities come from out-of-fold predictions in training, so that a later
model learns how reliable the earlier ones are on texts they have not seen.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlake.llm.tables import label_sample

# Labelled documents per combination of labels that the models are fitted on.
SAMPLE_PER_LABELS = 1_200

# Terms that a model uses, and in how many sample documents each must occur.
TERMS = 1_000
LEAST_DOCUMENTS = 3

FOLDS = 4

# Words are also represented by their first letters, which inflected forms share.
STEMS = (4, 5)

_TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]{2,3}|[|#]")


def terms_of(text: str | None) -> set[str]:
    """The distinct lower-case words, stems and runs of signs of a text."""
    words = set(_TOKEN.findall((text or "").lower()))
    return words.union(*({word[:n] + "*" for word in words if len(word) > n} for n in STEMS))


@dataclass
class LinearModel:
    """A logistic model over present terms and the earlier categories' probabilities."""

    weights: dict[str, float]
    earlier: list[float]
    bias: float

    def probability(self, terms: set[str], before: Sequence[float]) -> float:
        score = self.bias + sum(w * p for w, p in zip(self.earlier, before))
        score += sum(self.weights[term] for term in self.weights.keys() & terms)
        return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


def _fit(documents: list[set[str]], earlier: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Logistic regression on the terms whose presence differs most between the classes.

    Without any example the category is taken to be absent.
    """
    if not documents:
        return LinearModel({}, [0.0] * earlier.shape[1], -30.0)
    counts: dict[str, list[int]] = {}
    for terms, label in zip(documents, labels.tolist()):
        for term in terms:
            counts.setdefault(term, [0, 0])[label] += 1
    sizes = np.maximum(np.bincount(labels, minlength=2), 1)
    common = [(term, pair) for term, pair in sorted(counts.items()) if sum(pair) >= LEAST_DOCUMENTS]
    rates = np.array([pair for _, pair in common]).reshape(-1, 2) / sizes
    spread = np.sqrt(rates.mean(1) * (1 - rates.mean(1)) + 1e-6)
    order = np.argsort(-np.abs(rates[:, 1] - rates[:, 0]) / spread, kind="stable")[:TERMS]
    columns = {common[i][0]: column for column, i in enumerate(order.tolist())}

    data = np.zeros((len(documents), len(columns) + earlier.shape[1] + 1), np.float32)
    for row, terms in enumerate(documents):
        data[row, [columns[term] for term in columns.keys() & terms]] = 1
    data[:, len(columns) : -1] = earlier
    data[:, -1] = 1
    # Newton steps would need the square of the terms; accelerated gradient steps are enough here.
    largest = np.ones(data.shape[1], np.float32)
    for _ in range(20):  # power iteration: the data's largest singular value bounds the step
        largest = data.T @ (data @ (largest / np.linalg.norm(largest)))
    step = 3 * len(data) / float(np.linalg.norm(largest))
    weights = ahead = np.zeros(data.shape[1], np.float32)
    for turn in range(120):
        errors = 1 / (1 + np.exp(-np.clip(data @ ahead, -30, 30))) - labels
        moved = ahead - step * (data.T @ errors / len(data) + 1e-4 * ahead)
        ahead = moved + turn / (turn + 3) * (moved - weights)
        weights = moved
    terms = {term: float(weights[column]) for term, column in columns.items()}
    return LinearModel(terms, weights[len(columns) : -1].tolist(), float(weights[-1]))


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], text: str = "text", doc_id: str = "doc_id"
) -> list[LinearModel]:
    """One model per category, in chain order, from a bounded sample of labelled documents.

    ``labels`` has the document's id and a 0/1 column per category; rows with
    another value or a null in any of them are left out. The sample holds about
    SAMPLE_PER_LABELS ids of every combination of labels, chosen by a hash of
    the id; of repeated ids, one text and row of labels counts.
    """
    for category in categories:
        labels = labels.where(F.col(category).isin(0, 1))
    known = labels.select(F.col(doc_id).alias("_id"), *categories).dropna().groupBy("_id").agg(
        *(F.max(category).alias(category) for category in categories)
    )
    sample = label_sample(known, categories, SAMPLE_PER_LABELS, "_id")

    @F.arrow_udf(returnType=T.ArrayType(T.StringType()))
    def terms(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(terms_of(value.as_py())) for value in texts], pa.list_(pa.string()))

    # The sample has about SAMPLE_PER_LABELS rows per combination, so it can be broadcast.
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(sample), "_id")
    one_each = texts.groupBy("_id", *categories).agg(F.min("_text").alias("_text"))
    rows = one_each.select("_id", terms("_text").alias("_terms"), *categories).orderBy("_id").toArrow().to_pydict()
    documents = [set(found) for found in rows["_terms"]]
    folds = np.arange(len(documents)) % FOLDS
    earlier = np.zeros((len(documents), 0), np.float32)
    chain = []
    for category in categories:
        labels = np.array(rows[category], np.int64)
        chain.append(_fit(documents, earlier, labels))
        if category != categories[-1]:
            held_out = np.zeros((len(documents), 1), np.float32)
            for fold in range(FOLDS):
                inside, outside = np.flatnonzero(folds != fold), np.flatnonzero(folds == fold)
                model = _fit([documents[i] for i in inside], earlier[inside], labels[inside])
                for i in outside.tolist():
                    held_out[i] = model.probability(documents[i], earlier[i])
            earlier = np.hstack([earlier, held_out])
    return chain


def probabilities(chain: list[LinearModel], categories: Sequence[str]) -> Callable[[Column], Column]:
    """A column function from text to a struct with the probability of each category.

    A null text counts as empty.
    """
    kind = T.StructType([T.StructField(category, T.DoubleType()) for category in categories])

    def predict(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            terms, found = terms_of(text.as_py()), []
            for model in chain:
                found.append(model.probability(terms, found))
            rows.append(found)
        columns = zip(*rows) if rows else [()] * len(chain)
        return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns], names=list(categories))

    return F.arrow_udf(predict, returnType=kind)
