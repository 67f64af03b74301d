"""Near duplicates, components and vector searches against brute force."""

import math
import random
import re

import numpy as np

from pulsecube.llm import exact_topk, ngram_join, projection_search
from pulsecube.llm.components import components
from pulsecube.llm.vectors import usable_vectors


def brute_force(rows):
    """Set size and smallest linked id of every (id, text)."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=60)
    texts = [None, "", " ", "a b", "A B", "a b c", "a  b\nc d e f", "É b", "é b"]
    for _ in range(8):
        base = rng.choices(words, k=rng.randint(20, 120))
        texts += [" ".join(base)] * 2
        for _ in range(12):  # near copies with one to three changed words
            copy = list(base)
            for at in rng.sample(range(len(base)), rng.randint(1, 3)):
                copy[at] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(passage + rng.choices(words, k=rng.randint(0, 40))) for _ in range(40)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "key", 1) for i, t in rows], "doc_id long, text string, `set_key` string, n int")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(docs).collect()}
    wanted = brute_force(rows)
    assert found == wanted

    repeated = docs.union(docs.where("doc_id < 50"))
    kept = ngram_join.without_near_duplicates(repeated)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect() if wanted[r["doc_id"]][0]]
    assert sorted(ids) == sorted({group for size, group in wanted.values() if size})


def test_near_duplicates_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.near_duplicates(empty).count() == 0
    nulls = spark.createDataFrame([(None, "a b"), (3, "a b"), (None, None)], "doc_id long, text string")
    assert sorted(r["component_id"] or -1 for r in ngram_join.near_duplicates(nulls).collect()) == [-1, 3, 3]


def test_ngram_counts_are_added_in_groups_that_do_not_grow_with_the_tasks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "ADDED_AT_ONCE", 3)
    docs = spark.createDataFrame([(i, f"a b c d e{i % 7}") for i in range(40)], "doc_id long, text string").repartition(11)
    described = ngram_join._described(docs)
    parts = described.where("slice is not null").select("slice", "task", "counts")
    wanted = {}
    for row in parts.collect():
        wanted[row["slice"]] = wanted.get(row["slice"], 0) + np.frombuffer(row["counts"], np.uint32).astype(np.uint64)
    added = ngram_join._added(parts)
    assert added._jdf.queryExecution().logical().toString().count("FlatMapGroupsInPandas") == 3  # 11, 4, 2, 1 parts
    rows = added.collect()
    assert len(rows) == len(wanted)
    assert all((np.frombuffer(row["counts"], np.uint64) == wanted[row["slice"]]).all() for row in rows)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (129, 101)]
    roots = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 130)}}


def vectors(spark, scale):
    rng = np.random.default_rng(2)
    found = rng.normal(size=(600, 12)) * rng.lognormal(sigma=scale, size=(600, 1))
    found[100:300] = found[100]  # a common vector
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(found)]
    odd = [(1000, None), (1050, []), (1100, [math.nan] * 12), (1150, [1.0, None] * 6), (1200, [math.inf] * 12), (None, [1.0] * 12)]
    return usable_vectors(spark.createDataFrame(rows + rows[:5] + odd, "vec_id long, embedding array<double>")), found


def test_exact_search_equals_brute_force(spark):
    for scale in (0.0, 1.0):
        usable, found = vectors(spark, scale)
        whole = np.floor(256 * found).astype(np.int64)
        rows = exact_topk.top_inner_products(usable, usable.where("vec_id % 50 = 0"), 5).collect()
        wanted = []
        for query in range(0, 600, 50):
            scores = whole @ whole[query]
            order = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:5]
            wanted += [(query, rank + 1, i, scores[i]) for rank, i in enumerate(order)]
        assert sorted(map(tuple, rows)) == wanted


def test_exact_search_in_a_task_that_reads_short_vectors_before_long_ones(spark):
    rng = np.random.default_rng(5)
    # Long vectors of few distinct values make the smaller files, which a task reads last.
    found = np.concatenate([rng.normal(size=(2400, 12)) / 50, rng.integers(-3, 4, size=(2400, 12)) * 4.0])
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.minPartitionNum": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        usable = usable_vectors(spark.createDataFrame(
            [(i, [float(x) for x in v]) for i, v in enumerate(found)], "vec_id long, embedding array<double>"))
        rows = exact_topk.top_inner_products(usable, usable.where("vec_id % 400 = 0"), 5).collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    whole = np.floor(256 * found).astype(np.int64)
    wanted = []
    for query in range(0, len(found), 400):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(len(found)), -scores)) if i != query][:5]
        wanted += [(query, rank + 1, i, scores[i]) for rank, i in enumerate(order)]
    assert sorted(map(tuple, rows)) == wanted


def test_projection_search_recall_and_scores(spark):
    usable, found = vectors(spark, 0.3)
    rows = projection_search.nearest(usable, usable.where("vec_id % 20 = 0"), 20).collect()
    hits, wanted = 0, {}
    for query in range(0, 600, 20):
        scores = found @ found[query]
        wanted[query] = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:20]
    for row in rows:
        assert math.isclose(row["score"], found[row["query_id"]] @ found[row["vec_id"]], abs_tol=1e-9)
        hits += row["vec_id"] in wanted[row["query_id"]]
    assert len(rows) == 30 * 20 and hits >= 0.9 * len(rows)


def test_searches_of_nothing(spark):
    empty = usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert exact_topk.top_inner_products(empty, empty, 5).count() == 0
    assert projection_search.nearest(empty, empty, 5).count() == 0
