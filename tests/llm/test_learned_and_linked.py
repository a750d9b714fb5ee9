"""Language chains, embedding links and components against brute force."""

from __future__ import annotations

from itertools import product

import numpy as np

from strata.llm import languages, vector_links
from strata.llm.components import components


def test_word_chances_equal_plain_forward_backward():
    rng = np.random.default_rng(1)
    evidence, change = rng.normal(size=(700, 3)), rng.normal(size=(3, 3))
    first = rng.random(700) < 0.02
    first[0] = True
    move, fit = np.exp(change), np.exp(evidence)
    ahead, back = np.zeros_like(fit), np.ones_like(fit)
    for i in range(700):
        ahead[i] = (np.ones(3) if first[i] else ahead[i - 1] @ move) * fit[i]
        ahead[i] /= ahead[i].sum()
    for i in range(698, -1, -1):
        back[i] = np.ones(3) if first[i + 1] else move @ (back[i + 1] * fit[i + 1])
        back[i] /= back[i].sum()
    wanted = ahead * back
    assert np.allclose(languages.word_chances(evidence, change, first), wanted / wanted.sum(1, keepdims=True))


def test_expected_moves_equal_those_of_all_labellings():
    rng = np.random.default_rng(3)
    evidence, change = rng.normal(size=(7, 3)), rng.normal(size=(3, 3))
    first = np.array([True, False, False, False, True, False, False])
    moves, total = np.zeros((3, 3)), 0.0
    for labels in product(range(3), repeat=7):
        follows = [(labels[i - 1], labels[i]) for i in range(1, 7) if not first[i]]
        weight = np.exp(sum(evidence[i, x] for i, x in enumerate(labels)) + sum(change[f] for f in follows))
        total += weight
        for f in follows:
            moves[f] += weight
    assert np.allclose(languages.word_chances(evidence, change, first, with_moves=True)[1], moves / total)


def test_languages_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = languages.language_query(spark, folder).join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id").filter("held_out")
    assert found.selectExpr("avg(cast(lang_pred = lang as double))").first()[0] > 0.97


def test_components(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 9), (7, 8), (8, 8), (None, 1)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(3, 3), (4, 3), (5, 3), (9, 3), (7, 7), (8, 7)}


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(120, 16))
    x[40:80] = x[:40] + 0.1 * rng.normal(size=(40, 16))
    x[80] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_links.link_vectors(vectors)
    counts = {r.vec_id: r.n_links for r in found.collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    wanted = dict(enumerate(((unit @ unit.T >= 0.9).sum(1) - 1).tolist())) | dict.fromkeys(range(200, 204), 0)
    assert counts == wanted
    assert vector_links.audit_recall(vectors, found) >= 0.9


def test_links_are_found_across_many_clusters(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "SHARD", 20)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 32))
    x = np.concatenate([x, x + 0.45 * rng.normal(size=x.shape)])
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert vector_links.audit_recall(vectors, vector_links.link_vectors(vectors), checked=3000) >= 0.97


def test_large_shards_are_cut_and_searched_whole(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK", 60)
    monkeypatch.setattr(vector_links, "ASKED", 50)
    rng = np.random.default_rng(5)
    x = np.repeat(rng.normal(size=(40, 8)), 8, axis=0) + 0.05 * rng.normal(size=(320, 8))
    found = vector_links.link_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)],
                                                            "vec_id long, embedding array<double>"))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert {r.vec_id: r.n_links for r in found.collect()} == dict(enumerate((near.sum(1) - 1).tolist()))
    reached = near
    while ((reached @ near) != reached).any():
        reached = reached @ near
    assert {r.vec_id: r.component_id for r in found.collect()} == dict(enumerate(reached.argmax(1).tolist()))


def test_vectors_of_other_lengths_and_empty_tables(spark):
    schema = "vec_id long, embedding array<double>, node string"
    rows = [(1, [1.0, 0.0], "a"), (2, [1.0, 0.0, 0.0], None), (3, [1.0, 0.0, 2.0], "a"), (4, [1.0, None], "b")]
    found = vector_links.link_vectors(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    assert vector_links.link_vectors(spark.createDataFrame([], schema)).count() == 0
