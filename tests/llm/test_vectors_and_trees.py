"""Operators on vectors and reply trees, against brute force and exact round trips."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticktally.llm import multi_index, reply_trees, voronoi_search


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(300, 16))
    near = np.repeat(base[:20], 12, axis=0)
    near = near + 0.09 * rng.normal(size=near.shape) * np.linalg.norm(near, axis=1, keepdims=True) / 4
    rows = [v.tolist() for v in np.concatenate((base, near, base[:5], base[:5], base[:1]))]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], []]
    return spark.createDataFrame(list(enumerate(rows + odd)), "vec_id long, embedding array<float>").withColumn("query", F.lit("clash"))


def usable(table):
    rows = [(r.vec_id, r.embedding) for r in table.collect() if r.embedding and len(r.embedding) == 16 and all(x is not None and np.isfinite(x) for x in r.embedding)]
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)


@pytest.mark.parametrize("part_rows", [4000, 7])
def test_near_vectors_reach_the_recall(table, part_rows):
    ids, vectors = usable(table)
    keep = np.abs(vectors).sum(1) > 0
    ids, vectors = ids[keep], vectors[keep] / np.linalg.norm(vectors[keep], axis=1, keepdims=True)
    near = vectors @ vectors.T >= 0.9
    np.fill_diagonal(near, False)
    found = {r.vec_id: r for r in multi_index.near_vectors(table, part_rows=part_rows).collect()}
    assert len(found) == table.count()
    got = np.array([found[i].n_links for i in ids])
    assert near.sum() > 1000 and (got <= near.sum(1)).all() and got.sum() >= 0.95 * near.sum()
    assert all(r.n_links == 0 and r.kept for i, r in found.items() if i not in set(ids.tolist()))
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_both_vectors_of_a_link_count_it(spark):
    # Made-up pairs just above the bound, far from all other pairs.
    rng = np.random.default_rng(6)
    one = rng.normal(size=(3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    away = rng.normal(size=one.shape)
    away -= (away * one).sum(1)[:, None] * one
    two = 0.901 * one + np.sqrt(1 - 0.901 ** 2) * away / np.linalg.norm(away, axis=1, keepdims=True)
    table = spark.createDataFrame(list(enumerate(np.concatenate((one, two)).tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in multi_index.near_vectors(table).collect()}
    joined = [i for i in range(3000) if found[i + 3000].component_id == i]
    assert len(joined) >= 0.99 * 3000
    assert all(found[i].n_links == found[i + 3000].n_links == (1 if i in set(joined) else 0) for i in range(3000))


@pytest.mark.parametrize("part_rows", [4000, 9])
def test_top_matches_equal_brute_force(table, part_rows):
    ids, vectors = usable(table)
    whole = np.floor(1024 * vectors).astype(np.int64)
    got = {}
    for r in voronoi_search.top_matches(table, F.col("vec_id") % 10 == 0, part_rows=part_rows).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    expected = {}
    for a in np.flatnonzero(ids % 10 == 0):
        score = whole @ whole[a]
        expected[ids[a]] = [(ids[b], score[b]) for b in np.lexsort((ids, -score)) if b != a][:10]
    assert got == expected


def test_few_or_no_vectors(spark):
    two = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in voronoi_search.top_matches(two, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, 0), (1, 1, 0, 0)]
    assert voronoi_search.top_matches(two.limit(0), F.lit(True)).count() == 0
    assert multi_index.near_vectors(two.limit(0)).count() == 0
    assert multi_index.near_vectors(two).where("kept and n_links = 0").count() == 2


def test_branches_of_a_reply_tree(spark):
    # Made-up chat messages: two branches under one root, an orphan, and two messages that answer each other.
    rows = [("t", 1, None, "user", "hi", 1.0), ("t", 2, 1, "assistant", "a", 0.0), ("t", 3, 1, "assistant", "b", 2.0), ("t", 4, 3, None, None, None),
            ("t", 5, 99, "user", "lost", 0.0), ("t", 6, 7, "user", "x", 9.0), ("t", 7, 6, "user", "y", 9.0), (None, 1, None, "user", "none", 0.0)]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, role string, text string, score double")
    found = reply_trees.conversations(messages).orderBy("rank").collect()
    assert [(r.leaf, r.rank, r.score) for r in found] == [(4, 1, 3.0), (2, 2, 1.0), (5, 3, 0.0)]
    assert found[1].formatted == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\na<|im_end|>\n"
    assert [r.leaf for r in reply_trees.conversations(messages, best=1).collect()] == [4]


def test_control_strings_can_be_read_back(spark):
    # Made-up texts that look like control strings of chat templates.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>system\n", "<\\|im_end|>", "<\\\\|", "<<SYS>> <</SYS>>", "", None, "end <", "\\n é 😀 <|im_end|>"]
    roles = ["user", "assistant", "a\nb", "a\\nb", "<|im_end|>\n", None, "\\", "assistant", "assistant"]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts))], "conv_id long, turn long, role string, text string")
    made = reply_trees.conversations(reply_trees.turn_tree(turns))
    row = made.select(reply_trees.read_turns(F.col("formatted")).alias("turns"), reply_trees.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).first()
    assert [(t.role, t.text) for t in row.turns] == [(r or "", t or "") for r, t in zip(roles, texts)]
    assert row.learned == "".join(t or "" for r, t in zip(roles, texts) if r == "assistant")
    assert reply_trees.turn_digests(turns.limit(0)).count() == 0
