"""Address rules and the vector join, compared with plain readings of the same rules."""

import numpy as np

from carelake.llm import urls, vectors


def test_rules(spark):
    pages = [
        (1, "http://a.Example.org/es/x?q"), (2, "https://example.org/en/12#t"), (3, "https://notexample.org/es/"), (4, "http://x.com/fr/1"),
        (5, "http://x.com/de/1"), (6, "http://x.org"), (7, None), (8, "no address"), (8, "no address"), (9, "http://x.net/fr/"),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string").withColumnRenamed("page_id", "host")
    found = sorted((r["host"], r["rule"], r["verdict"]) for r in urls.judge(frame, urls.rules_table(spark, urls.EXAMPLE_RULES)).collect())
    assert found == [
        (1, "example.org/es/", "block"), (2, "example.org/en/1", "block"), (3, "org/", "allow"), (4, "com/fr/", "allow"), (5, "com/de/", "block"),
        (6, None, "allow"), (7, None, "allow"), (8, None, "allow"), (8, None, "allow"), (9, None, "allow"),
    ]


def test_linked_vectors(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(60, 8))
    rows = [v.tolist() for v in np.vstack([base, base[:20] + draw.normal(scale=0.1, size=(20, 8)), base[:5] * 3])]
    rows += [None, [0.0] * 8, [float("nan")] * 8, [1.0, None] * 4]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.linked_vectors(frame).collect()}
    units = np.array(rows[:85], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.9
    label = np.arange(85)
    for _ in range(85):
        label = np.array([label[near[i]].min() for i in range(85)])
    assert found == {i: (int(near[i].sum()) - 1, int(label[i])) for i in range(85)} | {i: (0, i) for i in range(85, 89)}
    assert vectors.linked_vectors(frame.limit(0)).count() == 0


def test_vectors_of_other_sizes_change_nothing(spark):
    same, short = [3.0, -1.0, 2.0, 5.0], [1.0, 2.0]
    rows = [same] * 16 + [[1.0] * 9, short, [*short, 0.0, 0.0]]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>").repartition(4, "vec_id")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.linked_vectors(frame).collect()}
    assert found == {i: (15, 0) for i in range(16)} | {i: (0, i) for i in range(16, 19)}
