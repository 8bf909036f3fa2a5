"""Vector search against a comparison of every query with every row."""

import os

import numpy as np
import pytest

from tradewind.llm import vector_search

NAN, INF = float("nan"), float("inf")


def every_pair(rows, queries, k=5):
    """{query: [(row, cosine)]} by plain loops over distinct ids."""
    rows, out = {i: np.array(v, float) for i, v in rows}, {}
    for q in queries:
        scored = [(-round(float(rows[q] @ v / np.linalg.norm(rows[q]) / np.linalg.norm(v)), 12), i)
                  for i, v in rows.items() if i != q]
        out[q] = [(i, -s) for s, i in sorted(scored)[:k]]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_recall_over_landed_embeddings(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{root}/embeddings.parquet").collect()]
    want = every_pair(rows, [i for i, _ in rows if i % 50 == 0])
    got = found(vector_search.embedding_neighbours(spark, root))
    met = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert met >= 0.95 * sum(map(len, want.values()))
    assert all(len(got[q]) == 5 for q in want)


def test_copies_ties_and_unusable_vectors(spark):
    # Invented vectors of six components: a third are one vector, and some can't be compared.
    rng = np.random.default_rng(1)
    rows = [(i, [1.0, 2.0, 0.0, 0.0, 0.0, -1.0] if i % 3 == 0 else rng.normal(size=6).tolist()) for i in range(600)]
    odd = [(None, [1.0] * 6), (700, None), (750, [0.0] * 6), (800, [NAN] * 6), (850, [INF] + [1.0] * 5), (900, [None] + [1.0] * 5),
           (950, [1.0]), (1000, [])]
    table = spark.createDataFrame([(i, v, "clash", 1) for i, v in rows + odd + rows[:40]],
                                  "vec_id long, embedding array<double>, part string, rank int")
    queries = [0, 3, 50, 100, 597]
    got = found(vector_search.nearest(table.filter(table.vec_id.isin(queries + [750, 800, 950])), table))
    want = every_pair(rows, queries)
    assert set(got) == set(queries)
    # The copies of a query tie at one, and the smallest ids of them win.
    assert [i for i, _ in got[0]] == [3, 6, 9, 12, 15] and [i for i, _ in got[597]] == [0, 3, 6, 9, 12]
    scores = [(dict(want[q]).get(i), score) for q in queries for i, score in got[q]]
    met = [a == pytest.approx(b, abs=1e-11) for a, b in scores if a is not None]
    assert len(met) >= 23 and all(met)


def test_few_or_no_rows(spark):
    rows = [(i, [float(i - 2), 1.0, 0.5]) for i in range(4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert found(vector_search.nearest(table, table)) == every_pair(rows, range(4))
    assert vector_search.nearest(table, table.filter("false")).count() == 0
    assert vector_search.nearest(table.filter("false"), table).count() == 0
    assert vector_search.nearest(table.limit(1), table.limit(1)).count() == 0
