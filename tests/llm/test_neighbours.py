import numpy as np

from reelhouse.llm.neighbours import chi_square_quantile, nearest_vectors
from tests.llm.test_vectors import made_up_vectors


def brute_force(points, queries, count):
    """The nearest usable points of every query, one query at a time."""
    out = {}
    for query in queries:
        far = np.sqrt(((np.array(list(points.values())) - points[query]) ** 2).sum(axis=1))
        out[query] = sorted((d, i) for d, i in zip(far.tolist(), points) if i != query)[:count]
    return out


def found(spark, rows, **settings):
    df = spark.createDataFrame([(i, v, 7, 1.5) for i, v in enumerate(rows)],
                               "vec_id long, embedding array<float>, cell int, reach double").repartition(3)
    out = {}
    for r in sorted(nearest_vectors(df, df.where("vec_id % 5 = 0"), **settings).collect()):
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_neighbours_match_brute_force(spark):
    rows = made_up_vectors()
    points = {i: np.array(v, dtype=np.float32).astype(float) for i, v in enumerate(rows[:300])}
    right = brute_force(points, range(0, 300, 5), 10)
    # Small cells and a small sample: hot vectors fill several blocks, and most cells are left out.
    got = found(spark, rows, cell_rows=30, sample_rows=200)
    assert set(got) == set(right)
    hits = sum(len(set(got[q]) & set(right[q])) for q in right)
    assert hits >= 0.95 * sum(map(len, right.values()))
    assert found(spark, rows, confidence=1 - 1e-12) == right


def test_equal_vectors_come_by_smaller_id(spark):
    got = found(spark, [[1.0, 2.0]] * 40 + [[5.0, 5.0]], count=3)
    assert got[0] == [(0.0, 1), (0.0, 2), (0.0, 3)] and got[5] == [(0.0, 0), (0.0, 1), (0.0, 2)]
    assert [i for _, i in got[40]] == [0, 1, 2]


def test_few_and_no_candidates(spark):
    assert found(spark, [[1.0, 0.0], None, [0.0, 1.0], [float("nan"), 1.0]]) == {0: [(2 ** 0.5, 2)]}
    assert found(spark, [[1.0, 0.0]]) == {} and found(spark, [None]) == {}


def test_quantiles_of_the_chi_square_law():
    draws = np.random.Generator(np.random.PCG64(1)).normal(size=(200_000, 16))
    assert abs(np.mean((draws ** 2).sum(axis=1) <= chi_square_quantile(0.9, 16)) - 0.9) < 0.01
