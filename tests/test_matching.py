"""Linked groups, near texts and probable store duplicates against brute force."""

import itertools
import random

import pytest

from lumenlake.operators.groups import linked_groups, similar_texts
from lumenlake.plans.matching import probable_duplicates


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def components(nodes, linked):
    groups = {node: {node} for node in nodes}
    for a, b in linked:
        if groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for node in groups[b]:
                groups[node] = groups[a]
    return groups


def test_groups_of_chains_hubs_and_repeated_links(spark):
    chain = [(i, i + 1) for i in range(200)]  # rising ids: the worst case for passing on the smallest
    hub = [(1000, i) for i in range(1001, 1300)]
    links = chain + hub + hub[:50] + [(b, a) for a, b in chain[:20]] + [(5000, 5000), (7, None)]
    found = linked_groups(spark.createDataFrame(links, "a int, b int")).collect()
    assert len(found) == 201 + 300
    assert len({r.label for r in found if r.node < 1000}) == len({r.label for r in found if r.node >= 1000}) == 1
    assert linked_groups(spark.createDataFrame([], "a string, b string")).collect() == []


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_near_texts_equal_brute_force(spark, edits):
    chance = random.Random(edits)
    texts = sorted({"".join(chance.choices("abé", k=chance.randint(0, 9))) for _ in range(150)})
    rows = [(text, chance.choice("xy")) for text in texts]
    found = {(r.a, r.b) for r in similar_texts(spark.createDataFrame(rows, "name string, place string"), "name", "place", edits).collect()}
    assert found == {(a, b) for (a, p), (b, q) in itertools.combinations(rows, 2) if p == q and distance(a, b) <= edits}


def test_probable_duplicates_equal_brute_force(spark):
    chance = random.Random(8)
    names = ["Nova Market", "Nova  market ", "Nowa Market", "Nowa Markets", "Volt Hub", "VOLT HUB", "Volt", "", None, "Ärger", "ärgern"]
    rows = [(f"ST-{i}", chance.choice(names), chance.choice(["Oslo", "oslo ", None]), chance.choice(["NO", None])) for i in range(60)]
    stores = spark.createDataFrame(rows, "store_id string, store_name string, city string, country string")

    def plain(text):
        return None if text is None else " ".join(text.lower().split())

    def linked(a, b):
        same_place = [plain(x) for x in a[2:]] == [plain(x) for x in b[2:]]
        return same_place and None not in (a[1], b[1]) and distance(plain(a[1]), plain(b[1])) <= 2

    groups = components([r[0] for r in rows], [(a[0], b[0]) for a, b in itertools.combinations(rows, 2) if linked(a, b)])
    expected = {(min(groups[r[0]]), *r) for r in rows if len(groups[r[0]]) > 1}
    for order in (stores, stores.orderBy("store_name")):
        assert {tuple(r) for r in probable_duplicates(order).collect()} == expected
