"""The additive quality model: its trees against brute force, and accuracy on texts it has not seen."""

import itertools
import random

import numpy as np

from lumenlake.llm import quality

DOCS = "doc_id bigint, text string, quality string"


def loss(values, errors, weights):
    """What a step with these values leaves unexplained (up to a constant), with the caution term per leaf."""
    return sum(v * v * w / 2 - v * e for v, e, w in zip(values.ravel(), errors.ravel(), weights.ravel()))


def test_shallow_tree_takes_the_best_cut():
    numbers = np.random.default_rng(0)
    errors, weights = numbers.normal(size=9), numbers.random(9) + 0.1

    def gain(cut):
        return sum(errors[part].sum() ** 2 / (weights[part].sum() + quality.CAUTION) for part in (slice(cut), slice(cut, None)))

    cut = max(range(1, 9), key=gain)
    tree = quality.shallow_tree(errors, weights, depth=1)
    assert np.allclose(tree[:cut], errors[:cut].sum() / (weights[:cut].sum() + quality.CAUTION))
    assert np.allclose(tree[cut:], errors[cut:].sum() / (weights[cut:].sum() + quality.CAUTION))
    assert loss(quality.shallow_tree(errors, weights), errors, weights) < loss(np.zeros(9), errors, weights)


def test_pair_tree_takes_the_best_two_cuts():
    numbers = np.random.default_rng(1)
    errors, weights = numbers.normal(size=(4, 5)), numbers.random((4, 5))

    def parts(a, b):
        return itertools.product((slice(a), slice(a, None)), (slice(b), slice(b, None)))

    def gain(cuts):
        return sum(errors[p].sum() ** 2 / (weights[p].sum() + quality.CAUTION) for p in parts(*cuts))

    best = max(itertools.product(range(1, 4), range(1, 5)), key=gain)
    found, tree = quality.pair_tree(errors, weights)
    assert np.isclose(found, gain(best))
    for part in parts(*best):
        assert np.allclose(tree[part], errors[part].sum() / (weights[part].sum() + quality.CAUTION))


def test_pairs_explain_what_single_measures_cannot():
    numbers = np.random.default_rng(2)
    measures = numbers.random((2000, 3))
    labels = ((measures[:, 0] > 0.5) ^ (measures[:, 1] > 0.5)).astype(int)  # neither measure says anything alone
    model = quality.boost(measures[:1000], labels[:1000])
    assert ((model.probabilities(measures[1000:]) > 0.5) == labels[1000:]).mean() > 0.95


def made_up_text(chance, good):
    """Invented sentences; bad ones are shouted, or full of signs."""
    words = ["".join(chance.choices("abcdefghij", k=chance.randint(2, 8))) for _ in range(chance.randint(5, 60))]
    if good:
        return " ".join(words).capitalize() + "."
    return " ".join(words).upper() if chance.random() < 0.5 else " | ".join(words) + " $$$"


def test_unseen_texts_are_told_apart(spark):
    chance = random.Random(4)
    rows = [(i, made_up_text(chance, i % 3 > 0), "kept as it is") for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 600, 2)] + [(None, 1), (1, None), (3, 7)], "doc_id bigint, quality int")
    model = quality.fit_model(docs, labels)
    scored = docs.select("doc_id", quality.scorer(model)("text").alias("score")).where("doc_id % 2 = 1").collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in scored) >= 0.97 * len(scored)


def test_missing_texts_and_labels_have_defined_scores(spark):
    odd = [(1, None, ""), (2, "", ""), (3, "😀" * 3, ""), (None, "word " * 100_000, "")]
    docs = spark.createDataFrame(odd, DOCS)
    none = quality.fit_model(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert [r[0] for r in docs.select(quality.scorer(none)("text")).collect()] == [0.5] * 4
    good = quality.fit_model(docs, spark.createDataFrame([(1, 1), (1, 1), (2, 1)], "doc_id bigint, quality int"))
    assert [round(r[0], 6) for r in docs.select(quality.scorer(good)("text")).collect()] == [0.75] * 4
    assert quality.measures_of(None) == quality.measures_of("") == [0.0] * len(quality.MEASURES)
