"""Hard negatives and near-duplicate vectors against brute force."""

import numpy as np
import pytest

from viewlens.llm import hard_negatives, vector_dedup

SCHEMA = "vec_id bigint, embedding array<float>, label int, size int"
NAN, INFINITY = float("nan"), float("inf")


def table(spark, vectors, labels, odd=()):
    rows = [(i, [float(x) for x in v], int(label), 0) for i, (v, label) in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(rows + [(*row, 0) for row in odd], SCHEMA)


def plain_negatives(vectors, labels, one_in):
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(int)
    found = []
    for anchor in range(0, len(whole), one_in):
        score = whole @ whole[anchor]
        order = np.lexsort((np.arange(len(whole)), -score))
        same = [i for i in order if i != anchor and labels[i] == labels[anchor]][:5]
        for p in same:
            fit = [i for i in order if labels[i] != labels[anchor] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            found += [(anchor, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:10], 1)]
    return found


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAST_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 16)
    draw = np.random.default_rng(1)
    vectors = draw.standard_normal((600, 12)) + 0.4
    vectors[100:110] = vectors[99]  # ties
    labels = draw.integers(0, 4, 600)
    labels[7] = 9  # an anchor whose label has no other row
    odd = [
        (None, [1.0] * 12, 1), (2000, None, 1), (2007, [1.0] * 12, None), (2014, [NAN] * 12, 1), (2021, [INFINITY] * 12, 1),
        (2028, [None] * 12, 1), (2035, [], 1), (2042, [1.0] * 5, 1), (0, [float(x) for x in vectors[0]], int(labels[0])),
    ]
    found = hard_negatives.mine_hard_negatives(spark, table(spark, vectors, labels, odd), one_anchor_in=7)
    assert sorted(map(tuple, found.collect())) == sorted(plain_negatives(vectors, labels, 7))


def test_no_vectors_give_no_negatives(spark):
    assert hard_negatives.mine_hard_negatives(spark, table(spark, [], [])).isEmpty()
    assert hard_negatives.mine_hard_negatives(spark, table(spark, [[1.0], [2.0]], [1, 1])).isEmpty()


def plain_groups(vectors, threshold):
    directions = vector_dedup.unit(vectors.astype(np.float32))
    linked = directions @ directions.T >= threshold
    np.fill_diagonal(linked, False)
    group = np.arange(len(vectors))
    while True:
        least = np.minimum(group, np.where(linked, group, len(group)).min(1))
        if (least == group).all():
            return linked.sum(1), group
        group = least


@pytest.mark.parametrize("gathered, homes, visitors", [(2048, 4096, 32768), (40, 16, 64)])
def test_near_duplicate_vectors_equal_brute_force(spark, monkeypatch, gathered, homes, visitors):
    for name, value in (("GATHERED", gathered), ("HOMES", homes), ("VISITORS", visitors)):
        monkeypatch.setattr(vector_dedup, name, value)
    draw = np.random.default_rng(2)
    base = draw.standard_normal((300, 16))
    copies = np.repeat(base[:1], 200, 0) + draw.standard_normal((200, 16)) * 0.08  # one large group
    near = np.repeat(base[1:20], 4, 0) + draw.standard_normal((76, 16)) * 0.1
    chain = base[30] + np.linspace(0, 3, 30)[:, None] * base[31]  # linked to neighbours, not to all
    vectors = np.concatenate([base, copies, near, near[:9], chain])
    odd = [(None, [1.0] * 16, 1), (5000, None, 1), (5001, [0.0] * 16, 1), (5002, [NAN] * 16, 1), (5003, [1.0] * 3, 1), (5000, None, 1)]
    found = vector_dedup.link_near_duplicates(spark, table(spark, vectors, np.zeros(len(vectors)), odd), recall=1.0)
    rows = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    links, group = plain_groups(vectors, 0.9)
    assert {i: rows.pop(i) for i in range(len(vectors))} == {i: (n, g) for i, (n, g) in enumerate(zip(links, group))}
    assert rows == {None: (0, None), 5000: (0, 5000), 5001: (0, 5001), 5002: (0, 5002), 5003: (0, 5003)}


def test_recall_holds_for_pairs_just_linked(spark):
    draw = np.random.default_rng(3)
    first = vector_dedup.unit(draw.standard_normal((1500, 32)))
    away = draw.standard_normal(first.shape)
    away = vector_dedup.unit(away - (away * first).sum(1, keepdims=True) * first)
    second = 0.905 * first + (1 - 0.905**2) ** 0.5 * away
    found = vector_dedup.link_near_duplicates(spark, table(spark, np.concatenate([first, second]), np.zeros(3000)))
    assert found.filter("n_links > 0").count() >= 0.95 * 3000


def test_few_vectors(spark):
    assert vector_dedup.link_near_duplicates(spark, table(spark, [], [])).isEmpty()
    two = vector_dedup.link_near_duplicates(spark, table(spark, [[1.0, 2.0], [2.0, 4.0]], [0, 0]))
    assert sorted(map(tuple, two.collect())) == [(0, 1, 0), (1, 1, 0)]
