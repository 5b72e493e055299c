import numpy as np

from reelhouse.llm.vectors import near_vectors


def made_up_vectors():
    """Random vectors with chains of near copies, exact copies and unusable ones."""
    draw = np.random.Generator(np.random.PCG64(4))
    points = draw.normal(size=(300, 16))
    for i in range(60, 200):
        points[i] = points[i - 60] + draw.normal(size=16) * 0.08 * np.linalg.norm(points[i - 60]) / 4
    points[200:210] = points[5]
    points[210] = 3 * points[5]
    rows = [[float(x) for x in p] for p in points]
    return rows + [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0], []]


def test_links_match_brute_force(spark):
    rows = made_up_vectors()
    df = spark.createDataFrame([(i, v, 7) for i, v in enumerate(rows)],
                               "vec_id long, embedding array<float>, copies int")
    got = {r.vec_id: r for r in near_vectors(df, block=40).collect()}
    assert set(got) == set(range(len(rows)))
    points = np.array(rows[:300], dtype=np.float32).astype(float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    linked = points @ points.T >= 0.9
    np.fill_diagonal(linked, False)
    component = np.arange(300)
    while True:
        smallest = np.minimum(component, np.where(linked, component, 999).min(axis=1))
        if (smallest == component).all():
            break
        component = smallest
    links = linked.sum(axis=1)
    found = np.array([got[i].n_links for i in range(300)])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum()
    assert np.mean([got[i].component_id == component[i] for i in range(300)]) > 0.97
    for i in range(300, len(rows)):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []
