"""Jobs that SQL cannot state: estimates within their error bounds, samples, layouts and embeddings."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from corvina.operators import embeddings
from corvina.plans import lines, rentals
from corvina.sources.tables import read_table


def test_quantiles_keep_their_rank(spark, sf001):
    counts: dict[int, list[int]] = {}
    for r in rentals.rentals(spark, sf001).select("hr", "cnt").collect():
        counts.setdefault(r.hr, []).append(r.cnt)
    got = rentals.approx_rental_quantiles(spark, sf001).collect()
    assert len(got) == 3 * len(counts)
    for r in got:
        values = np.array(counts[r.hr])
        assert (values < r.value).mean() - 0.01 <= r.q <= (values <= r.value).mean() + 0.01


def test_sample_draws_whole_files(spark, sf001):
    files = dict(lines.training_posts(read_table(spark, sf001, "newsposts")).select("path", "content").collect())
    drawn = lines.sample_posts(spark, sf001).collect()
    assert all(files[r.path] == r.content for r in drawn)
    assert abs(len(drawn) - 0.1 * len(files)) <= 5 * math.sqrt(0.1 * len(files)) + 2
    assert sorted(drawn) == sorted(lines.sample_posts(spark, sf001).collect())


def test_embeddings_cover_frequent_words(spark):
    # Made-up sentences: x and y stand in the same places, rare words are left out.
    sentences = [f"the {'xy'[i % 2]} runs over green hills".split() for i in range(60)] + [["rare"] * 4]
    df = spark.createDataFrame([(s,) for s in sentences], "tokens array<string>")
    got = {r.word: r.vector for r in embeddings.fit_word2vec(df, size=8, partition_tokens=200).collect()}
    counts = Counter(w for s in sentences for w in s)
    assert got.keys() == {w for w, n in counts.items() if n >= 5}
    assert all(len(v) == 8 and np.isfinite(v).all() and any(v) for v in got.values())


def test_nearest_words_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = {f"w{i}": rng.normal(size=6).astype(np.float32) for i in range(40)}
    vectors["w9"] = vectors["w8"]
    df = spark.createDataFrame([(w, v.tolist()) for w, v in vectors.items()], "word string, vector array<float>")

    def cosine(a, b):
        a, b = vectors[a].astype(float), vectors[b].astype(float)
        return a @ b / np.sqrt((a @ a) * (b @ b))

    want = sorted((-cosine("w3", w), w) for w in vectors if w != "w3")[:10]
    got = embeddings.nearest_words(df, "w3").orderBy("rnk").collect()
    assert [r.rnk for r in got] == list(range(1, 11))
    assert [r.similarity for r in got] == pytest.approx([-s for s, _ in want])
    assert {r.word for r in got[:9]} <= {w for _, w in want}
    with pytest.raises(ValueError):
        embeddings.nearest_words(df, "unknown")


def test_fitted_rentals(spark, sf001):
    exact = rentals.rental_least_squares_fit(spark, sf001).toPandas()
    steps = rentals.rental_actual_vs_predicted(spark, sf001).toPandas()
    rows = rentals.model_rows(rentals.rentals(spark, sf001)).toPandas()
    x = np.hstack([*(rows[c].to_numpy()[:, None] == np.unique(rows[c]) for c in rentals.CATEGORICAL),
                   rows[rentals.NUMERIC].to_numpy()]).astype(float)
    fitted = x @ np.linalg.lstsq(x, rows["cnt"].to_numpy(dtype=float))[0]
    assert len(exact) == len(steps) == len(rows)
    assert np.sort(exact["prediction"]) == pytest.approx(np.sort(fitted), rel=1e-6, abs=1e-6)
    assert sorted(steps["label"]) == sorted(rows["cnt"])
    assert ((exact["label"] - exact["prediction"]) ** 2).sum() <= ((steps["label"] - steps["prediction"]) ** 2).sum()
