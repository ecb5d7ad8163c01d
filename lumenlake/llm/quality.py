"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few measures of its form, such as its shares of signs
and of capitals. Each measure has a lookup table with a score per range of
values, and some pairs of measures have one in two dimensions. The tables grow
by boosting: measure after measure, over and over, a shallow tree is fitted to
what the others leave unexplained and a small part of it is added. A text's
score is the sum of its table entries, so each table can be read and checked.
"""

from __future__ import annotations

import operator
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lumenlake.llm.tables import label_sample

# About how many labelled documents of each class the model is fitted on.
SAMPLE_PER_CLASS = 3_000

# Ranges per measure, pairs that get a table, rounds of boosting and the part of each tree that is added.
RANGES = 24
PAIRS = 6
ROUNDS = 120
RATE = 0.15

# Added to the weight of every range, so that rare values move the score little.
CAUTION = 2.0

LETTER, CAPITAL, DIGIT, SPACE, LINE_END, STOP, SIGN = range(7)
MEASURES = (
    "capitals among letters",
    "digits",
    "stops",
    "signs",
    "characters (logarithm)",
    "characters per word",
    "words like the one before",
    "different words",
    "different lines",
    "words per line (logarithm)",
)


@cache
def _kinds() -> np.ndarray:
    """The kind of each character up to U+FFFF; the last entry is for all others."""

    def kind(character: str) -> int:
        if character == "\n":
            return LINE_END
        if character.isspace():
            return SPACE
        if character in ".,;:!?'\"()-":
            return STOP
        category = unicodedata.category(character)
        return CAPITAL if category == "Lu" else LETTER if category[0] in "LM" else DIGIT if category == "Nd" else SIGN

    return np.array([kind(chr(code)) for code in range(0x10000)] + [SIGN], np.uint8)


def measures_of(text: str | None) -> list[float]:
    """The measures of a whole text, in the order of MEASURES; all are zero for a null or empty text."""
    if not text:
        return [0.0] * len(MEASURES)
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.bincount(_kinds()[np.minimum(codes, 0x10000)], minlength=7).tolist()
    words, lines = text.split(), text.splitlines()
    return [
        counts[CAPITAL] / max(counts[CAPITAL] + counts[LETTER], 1),
        counts[DIGIT] / len(text),
        counts[STOP] / len(text),
        counts[SIGN] / len(text),
        float(np.log1p(len(text))),
        len(text) / (len(words) + 1),
        sum(map(operator.eq, words, words[1:])) / max(len(words), 1),
        len(set(words)) / max(len(words), 1),
        len(set(lines)) / max(len(lines), 1),
        float(np.log1p(len(words) / max(len(lines), 1))),
    ]


@dataclass
class AdditiveModel:
    """Cut points and scores per measure, and scores for pairs of measures."""

    bias: float
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def ranges(self, measures: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(cuts, column, "right") for cuts, column in zip(self.cuts, measures.T)]

    def probabilities(self, measures: np.ndarray) -> np.ndarray:
        places = self.ranges(measures)
        score = np.full(len(measures), self.bias)
        for table, place in zip(self.tables, places):
            score += table[place]
        for (a, b), table in self.pairs.items():
            score += table[places[a], places[b]]
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def shallow_tree(errors: np.ndarray, weights: np.ndarray, depth: int = 2) -> np.ndarray:
    """The value of every range in a tree of that depth, from the ranges' sums of errors and weights."""
    total, weight = errors.sum(), weights.sum()
    if depth == 0 or len(errors) == 1:
        return np.full(len(errors), total / (weight + CAUTION))
    left, left_weight = errors.cumsum()[:-1], weights.cumsum()[:-1]
    gains = left**2 / (left_weight + CAUTION) + (total - left) ** 2 / (weight - left_weight + CAUTION)
    cut = int(gains.argmax()) + 1
    return np.append(shallow_tree(errors[:cut], weights[:cut], depth - 1), shallow_tree(errors[cut:], weights[cut:], depth - 1))


def pair_tree(errors: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts both measures once: how much it explains, and the value of every pair of ranges."""

    def quarters(sums: np.ndarray) -> np.ndarray:
        """The sums of the four parts, for every choice of the two cuts."""
        below = sums.cumsum(0).cumsum(1)
        first, rows, columns = below[:-1, :-1], below[:-1, -1:], below[-1:, :-1]
        return np.array([first, rows - first, columns - first, below[-1, -1] - rows - columns + first])

    if min(errors.shape) < 2:
        return 0.0, np.zeros(errors.shape)
    parts, part_weights = quarters(errors), quarters(weights) + CAUTION
    gains = (parts**2 / part_weights).sum(0)
    a, b = np.unravel_index(gains.argmax(), gains.shape)
    values = (parts / part_weights)[:, a, b].reshape(2, 2)
    return float(gains[a, b]), np.repeat(np.repeat(values, [a + 1, len(errors) - a - 1], 0), [b + 1, errors.shape[1] - b - 1], 1)


def boost(measures: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables to 0/1 labels; with one class or none, every text gets the same probability."""
    good = int(labels.sum())
    model = AdditiveModel(float(np.log((good + 1) / (len(labels) - good + 1))))
    if good in (0, len(labels)):
        return model
    model.cuts = [np.unique(np.quantile(column, np.arange(1, RANGES) / RANGES)) for column in measures.T]
    places = model.ranges(measures)
    model.tables = [np.zeros(len(cuts) + 1) for cuts in model.cuts]
    score = np.full(len(labels), model.bias)

    def sums(place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-score))
        return np.bincount(place, labels - chance, size), np.bincount(place, chance * (1 - chance), size)

    for _ in range(ROUNDS):
        for table, place in zip(model.tables, places):
            step = RATE * shallow_tree(*sums(place, len(table)))
            table += step
            score += step[place]

    shapes = {(a, b): (len(model.tables[a]), len(model.tables[b])) for a, b in combinations(range(len(places)), 2)}

    def tree_of(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        a, b = pair
        place = places[a] * shapes[pair][1] + places[b]
        return pair_tree(*(s.reshape(shapes[pair]) for s in sums(place, shapes[pair][0] * shapes[pair][1])))

    chosen = sorted(shapes, key=lambda pair: -tree_of(pair)[0])[:PAIRS]
    model.pairs = {pair: np.zeros(shapes[pair]) for pair in chosen}
    for _ in range(ROUNDS // 2):
        for (a, b), table in model.pairs.items():
            step = RATE * tree_of((a, b))[1]
            table += step
            score += step[places[a], places[b]]
    return model


def _measured(texts: pa.Array) -> np.ndarray:
    return np.array([measures_of(text.as_py()) for text in texts], np.float64).reshape(-1, len(MEASURES))


def fit_model(
    docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", doc_id: str = "doc_id"
) -> AdditiveModel:
    """Fit the model to documents labelled 1 (good) or 0.

    Of each class about SAMPLE_PER_CLASS ids are used, chosen by their hash;
    only the measures of their texts reach the driver. Other labels and null
    ids are left out. Of repeated ids, the highest label and one text count.
    """
    known = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).where("_label in (0, 1)")
    known = known.dropna().groupBy("_id").agg(F.max("_label").alias("_label"))
    sample = label_sample(known, ["_label"], SAMPLE_PER_CLASS, "_id")  # small enough to be broadcast

    measure = F.arrow_udf(lambda texts: pa.array(_measured(texts).tolist(), pa.list_(pa.float64())), T.ArrayType(T.DoubleType()))
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(sample), "_id")
    one_each = texts.groupBy("_id", "_label").agg(F.min("_text").alias("_text"))
    rows = one_each.select("_id", measure("_text").alias("_measures"), "_label").orderBy("_id").toArrow().to_pydict()
    return boost(np.array(rows["_measures"], np.float64).reshape(-1, len(MEASURES)), np.array(rows["_label"], np.int64))


def scorer(model: AdditiveModel) -> Callable[[Column], Column]:
    """A column function from text to the probability that it is good; a null text counts as empty."""
    return F.arrow_udf(lambda texts: pa.array(model.probabilities(_measured(texts)), pa.float64()), T.DoubleType())
