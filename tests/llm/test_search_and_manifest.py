"""Word search, exact vector search and the manifest against brute force, with odd rows.

All texts, names and numbers here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthlog.llm import lexical, manifest, top_scores

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def ranked(docs, items, k=10):
    """item -> its k best documents as (score, doc_id)."""
    words = [(i, WORD.findall(lower(text or ""))) for i, text in docs]
    words = [(i, found) for i, found in words if found]
    n, total = len(words), sum(len(found) for _, found in words)
    holding = {}
    for _, found in words:
        for word in set(found):
            holding[word] = holding.get(word, 0) + 1
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(WORD.findall(lower(text or "")))
    out = {}
    for item, terms in asked.items():
        scores = []
        for i, found in words:
            m = 100 - 90 + 90 * len(found) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
                        for t in terms if (tf := found.count(t)))
            if score > 0 and i is not None:
                scores.append((-score, i))
        if scores:
            out[item] = [(-s, i) for s, i in sorted(scores)[:k]]
    return out


def test_word_search_equals_scoring_everything(spark):
    rng = random.Random(3)
    vocabulary = ["the", "of", "Ärger", "naïve", "x1", "42", *(f"w{i}" for i in range(300))]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-", "_"]) for _ in range(n))
    docs = [(i, text(rng.choice([3, 40, 40, 400]))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(25)] + [(7, docs[7][1]), (400, None), (401, ""), (402, " .,;"), (None, docs[7][1]), (403, text(60_000))]
    items = [(i, docs[i * 5][1][:200]) for i in range(12)] + [(20, "unheard-of"), (21, None), (22, "!"), (0, "w1 W2 the THE"), (None, "Ärger w3")]
    expected = ranked(docs, items)
    dealt = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    got = {}
    for r in lexical.best_documents(dealt, spark.createDataFrame(items, "item_id long, text string")).orderBy("item_id", "rank").collect():
        got.setdefault(r.item_id, []).append((r.score, r.doc_id))
        assert r["rank"] == len(got[r.item_id])
    assert got == expected


def test_most_documents_need_no_exact_score():
    rng = np.random.default_rng(1)
    sizes = np.full(1000, 100)
    words = lexical.mix(rng.zipf(1.3, sizes.sum()).astype(np.uint64))
    words[:20] = np.arange(20)
    postings = lexical.fold(words, sizes, 1000, len(words))
    best = lexical.Best(1, np.zeros(0, np.int64), np.zeros(0, np.int64))
    asked = lexical.Query(1, np.arange(20, dtype=np.uint64), np.full(20, 7000))
    assert lexical.rescore(best, asked, postings, np.arange(1000)) < 50 and best.ids.tolist() == [0]
    everything = postings.exact(np.arange(1000), asked)
    assert (asked.weights @ postings.sketches[lexical.slots(asked.words)] >= everything).all()


def test_word_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert lexical.best_documents(docs, items).count() == 0
    assert lexical.best_documents(docs.limit(0), items).count() == 0
    assert lexical.best_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_exact_search_equals_reference_sql(spark, request, folder):
    path = os.path.join(request.getfixturevalue(folder), "embeddings.parquet")
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{path}')")
        expected = sorted(db.execute(top_scores.TOP_SCORES_SQL).fetchall())
    found = top_scores.top_scores(spark.read.parquet(path), F.col("vec_id") % 100 == 0)
    assert expected and sorted(map(tuple, found.collect())) == expected


def test_exact_search_with_ties_odd_rows_and_large_numbers(spark):
    # A third of the rows are one vector; components are large enough to need exact integers.
    rng = np.random.default_rng(5)
    plain = [(i, [float(x) for x in rng.integers(-(2**24), 2**24, 3)]) for i in range(200)]
    plain += [(1000 - i, [2.0**24, 1.0, -5.0]) for i in range(100)]
    odd = [(None, [1.0, 1.0, 1.0]), (2000, None), (2001, []), (2002, [1.0, None, 1.0]), (2003, [float("nan"), 1.0, 1.0]), (2004, [float("inf"), 1.0, 1.0]), (2005, [1.0])]
    vectors = spark.createDataFrame(plain + odd, "vec_id long, embedding array<float>").repartition(4)
    got = sorted(map(tuple, top_scores.top_scores(vectors, F.col("vec_id") % 40 == 0, 7, scale=8).collect()))
    expected = []
    for q, v in plain:
        if q % 40 == 0:
            best = sorted((-sum(int(8 * a) * int(8 * b) for a, b in zip(v, w)), i) for i, w in plain if i != q)[:7]
            expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == sorted(expected)
    few = top_scores.top_scores(vectors.where("vec_id < 4"), F.col("vec_id") == 0)
    assert [r["rank"] for r in few.orderBy("rank").collect()] == [1, 2, 3]
    assert top_scores.top_scores(vectors.limit(0), F.col("vec_id") == 0).count() == 0
    assert top_scores.top_scores(vectors, F.col("vec_id") == 5000).count() == 0


def test_many_queries_are_answered_run_by_run(spark, monkeypatch):
    rng = np.random.default_rng(6)
    vectors = spark.createDataFrame([(i, [float(x) for x in rng.normal(size=4)]) for i in range(120)], "vec_id long, embedding array<float>")
    whole = sorted(map(tuple, top_scores.top_scores(vectors, F.col("vec_id") % 3 == 0).collect()))
    monkeypatch.setattr(top_scores, "RUN_QUERIES", 7)
    assert sorted(map(tuple, top_scores.top_scores(vectors, F.col("vec_id") % 3 == 0).collect())) == whole
    assert len(whole) == 400


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    """Root of a list of hashes, and for each its siblings by level as (left, right)."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for n in run:
                step = "".join(nodes[i] for i in run if i < n), "".join(nodes[i] for i in run if i > n)
                for leaf in groups[n]:
                    proofs[leaf].append(step)
        groups = [[leaf for n in run for leaf in groups[n]] for run in runs]
        nodes = [sha("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def test_manifest_equals_a_tree_built_by_hand(spark):
    sizes = {None: 3, "": 1, "a": 600, "B": 17, "é": 16, **{f"s{i}": 1 for i in range(20)}}
    rows = [(n * 1000 + i, source, None if i % 7 == 3 else f"Text {i} ü", i) for n, (source, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [(None, "B", "", None), (None, "B", "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root int").repartition(6)
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for doc_id, source, text, _ in rows:
        trees.setdefault(source, []).append((doc_id is not None, doc_id or 0, sha(part(doc_id) + part(source) + part(text)), text))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    climbed = {source: climb([leaf for _, _, leaf, _ in sorted(trees[source], key=lambda r: r[:3])]) for source in order}
    root, tops = climb([climbed[source][0] for source in order])
    expected = []
    for source, top in zip(order, tops):
        for (known, doc_id, leaf, text), proof in zip(sorted(trees[source], key=lambda r: r[:3]), climbed[source][1]):
            changed = known and doc_id % 2 == 0 and text is not None
            expected.append((doc_id if known else None, leaf, climbed[source][0], root, proof + top, not changed))
    now = docs.withColumn("now", F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text")))
    got = manifest.audit(now, ["doc_id", "source", "text"], ["doc_id", "source", "now"], "source", "doc_id").collect()
    plain = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof], r.verified) for r in got]
    assert sorted(plain, key=repr) == sorted(expected, key=repr)
    assert all((r.folded_root == root) == r.verified for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(5, "a", "leaf")], "id long, source string, leaf string")
    assert [(r.subroot, r.root, r.proof) for r in manifest.inclusion_proofs(one, "source", "id").collect()] == [("leaf", "leaf", [])]
    assert manifest.inclusion_proofs(one.limit(0), "source", "id").count() == 0
