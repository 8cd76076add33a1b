"""Test Hilbert curve nearest neighbour search against brute-force search."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from marketmood.llm import neighbours, queries
from marketmood.llm.block_search import ProbeWindows, search_windows
from marketmood.llm.hilbert import AXES, BITS, HilbertCurves, hilbert_keys
from marketmood.llm.neighbours import SearchSettings, nearest_neighbours
from tests.helpers import assert_same_rows, assert_scalable_plan

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(result, matrix, query_ids, k):
    matches = result.toPandas().sort_values(["query_id", "rank"])
    scores = matrix @ matrix.T
    assert matches["rank"].tolist() == list(range(1, k + 1)) * len(query_ids)
    assert matches.score.to_numpy() == pytest.approx(
        scores[matches.query_id, matches.vec_id], abs=1e-12
    )
    assert (matches.groupby("query_id").score.diff().dropna() <= 0).all()
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-scores[query_id])[:k]
    }
    return len(ground_truth & set(zip(matches.query_id, matches.vec_id))) / len(
        ground_truth
    )


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("shape", ["clustered", "scattered with unequal lengths"])
def test_recall_holds_for_out_of_sample_queries(table, monkeypatch, shape):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((4000, 16))
    if shape == "clustered":
        matrix = (
            0.05 * matrix + rng.standard_normal((100, 16))[rng.integers(100, size=4000)]
        )
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    captured_windows = []
    measure_windows = neighbours._measure_windows
    monkeypatch.setattr(
        neighbours,
        "_measure_windows",
        lambda *args: captured_windows.append(measure_windows(*args))
        or captured_windows[0],
    )
    vectors = table(enumerate(matrix.tolist()), VECTORS_SCHEMA)
    settings = SearchSettings(
        page_size=128, block_size=300, lane_size=20, sample_queries=100, fit_vectors=500
    )
    result = nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0"), 10, settings)
    assert_scalable_plan(result)
    assert recall(result, matrix, range(0, 4000, 10), 10) >= 0.9
    assert (
        shape != "clustered"
        or captured_windows[0].probes * captured_windows[0].reach < 50
    )


def test_probes_start_at_query_key_and_cover_distinct_orthants():
    matrix = np.random.default_rng(2).standard_normal((50, 20))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    curves = HilbertCurves.fit(matrix, 1.0, 3, seed=0)
    keys = curves.probe_keys(matrix, 16)
    assert (keys[:, :, 0] == curves.keys(matrix)).all()
    assert (np.diff(np.sort(keys >> AXES * (BITS - 1))) > 0).all()


@pytest.mark.parametrize(("reach", "page_size"), [(1, 1), (9, 8), (500, 16)])
def test_search_windows_returns_top_k_from_probed_pages_only(reach, page_size):
    rng = np.random.default_rng(reach)
    matrix = rng.integers(-3, 4, (203, 5)).astype(float)
    vectors = pa.table(
        {
            "vec_id": range(203),
            "embedding": matrix.tolist(),
            "norm": np.linalg.norm(matrix, axis=1),
        }
    )
    probe_positions = [
        rng.integers(-reach, 203 + reach, rng.integers(1, 5)).tolist()
        for _ in range(40)
    ]
    block = vectors.append_column("place", vectors["vec_id"]).take(rng.permutation(203))
    result = search_windows(
        4,
        5,
        ProbeWindows(4, reach, page_size),
        vectors[:40].append_column("places", [probe_positions]),
        block,
    )

    def get_top_k(query_id):
        pages = {
            i // page_size
            for i in range(203)
            if any(abs(i - position) <= reach for position in probe_positions[query_id])
        }
        candidates = [
            i for i in range(203) if i // page_size in pages and i != query_id
        ]
        return sorted(candidates, key=lambda i: -matrix[query_id] @ matrix[i])[:4]

    assert {row["query_id"]: row["ids"] for row in result.to_pylist()} == {
        n: get_top_k(n) for n in range(40) if get_top_k(n)
    }


def test_random_vectors_need_fewer_dot_products_than_full_scan(spark, monkeypatch):
    n_vectors = 40_000
    dot_product_count = spark.sparkContext.accumulator(0)
    matrix = np.random.default_rng(3).standard_normal((n_vectors, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)

    def search_and_count(k, dimensions, windows, query_batch, block):
        dot_product_count.add(
            int(windows.pages(query_batch["places"].combine_chunks(), len(block)).sum())
            * windows.page_size
        )
        return search_windows(k, dimensions, windows, query_batch, block)

    monkeypatch.setattr(neighbours, "search_windows", search_and_count)
    vectors = spark.createDataFrame(
        pa.table({"vec_id": range(n_vectors), "embedding": list(matrix)})
    )
    matches = nearest_neighbours(
        vectors, vectors.where("vec_id % 40 = 0"), 20
    ).toPandas()
    # Use the 21st largest dot product because each query's top match is itself.
    thresholds = np.array(
        [np.partition(matrix @ query, -21)[-21] for query in matrix[::40]]
    )
    assert len(matches) == 20 * len(thresholds)
    assert (matches.score >= thresholds[matches.query_id // 40] - 1e-12).mean() >= 0.94
    assert 0 < dot_product_count.value < 0.9 * n_vectors * len(thresholds)


def test_handles_invalid_vectors_ties_and_column_collisions(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (4, [2.0, 5.0]),
        (3, [2.0]),
        (3, [2.0]),
        (2, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = table(
        [*rows, *enumerate(invalid_vectors, 10)], VECTORS_SCHEMA
    ).withColumns({"norm": lit("x"), "score": lit(1)})
    result = nearest_neighbours(
        vectors, vectors.where("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert_same_rows(result, [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, -1.0)])
    assert dict(result.dtypes) == {
        "query_id": "bigint",
        "rank": "int",
        "vec_id": "bigint",
        "score": "double",
    }


def test_identical_vectors_break_ties_by_smallest_id(table):
    vectors = table([(n, [0.1, 0.7, 0.3]) for n in range(300)], VECTORS_SCHEMA)
    result = nearest_neighbours(
        vectors, vectors.where("vec_id IN (1, 250)"), 2, SearchSettings(block_size=32)
    )
    assert_same_rows(
        result.drop("score"), [(1, 1, 0), (1, 2, 2), (250, 1, 0), (250, 2, 1)]
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]], ids=["no vectors", "one vector"])
def test_returns_empty_result_without_candidates(table, rows):
    assert (
        nearest_neighbours(
            table(rows, VECTORS_SCHEMA), table(rows, VECTORS_SCHEMA), 3
        ).collect()
        == []
    )


def test_similar_embeddings_query_meets_recall_target(spark, data_dir):
    vectors = queries.read_corpus_table(spark, data_dir, "embeddings").orderBy("vec_id")
    matrix = np.array([row.embedding for row in vectors.collect()])
    assert (
        recall(
            queries.similar_embeddings(spark, data_dir),
            matrix,
            range(0, len(matrix), 20),
            20,
        )
        >= 0.9
    )
