"""Tests for exact and approximate vector search, validated against brute-force results."""

import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.brute_force import cosine, reference_audio_embedding, unit_vectors
from tests.builders import (
    make_df,
    get_physical_plan,
    collect_dicts,
    make_audio_corpus,
    make_sine_wave,
    values,
    wave_file,
)
from tests.comparison import assert_same_rows, run_duckdb
from wiretone import schemas
from wiretone.functions import matrices, vectors
from wiretone.jobs import searches, vector_index
from wiretone.models import word_hasher
from wiretone.operators import clusters, search
from wiretone.plans import neighbours, tiles
from wiretone.plans.workspace import materialize
from wiretone.queries import search as queries
from wiretone.sources.datasets import load_table
from wiretone.sources.tables import FileTable

NAN, INF = float("nan"), float("inf")


def pad_vector(*prefix: float, dim: int = 384) -> list[float]:
    return [*prefix, *[0.0] * (dim - len(prefix))]


def collect_rankings(df, query_column: str, hit_column: str, score_column: str) -> dict:
    rankings = defaultdict(list)
    for row in collect_dicts(df, query_column, "rank"):
        rankings[row[query_column]].append((row[hit_column], row[score_column]))
        assert row["rank"] == len(rankings[row[query_column]])
    assert all(
        hits == sorted(set(hits), key=lambda hit: (-hit[1], hit[0]))
        for hits in rankings.values()
    )
    return rankings


def test_vector_expressions_handle_edge_cases(spark):
    cases = [
        [1.0, 3.0],
        [2.0, 2.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [1.0, -INF],
        [],
        None,
        [1.0],
    ]
    schema = schemas.struct(n=schemas.INT, v=schemas.VECTOR)
    df = make_df(spark, schema, [{"n": n, "v": v} for n, v in enumerate(cases)])
    vector = col("v")
    expressions = (
        vectors.is_finite_nonzero(vector, 2),
        vectors.standardize(vector),
        vectors.cosine(vector, lit([1.0, 0.0])),
    )
    _, is_valid, standardized, cosines = zip(
        *sorted(df.select("n", *expressions).collect())
    )
    assert is_valid == (True, True, *[False] * 7)
    assert standardized == (
        pytest.approx([-1, 1]),
        [0, 0],
        [0, 0],
        None,
        None,
        None,
        None,
        None,
        [0],
    )
    assert cosines[:3] == (pytest.approx(0.1**0.5), pytest.approx(0.5**0.5), None)


@pytest.mark.usefixtures("as_if_huge")
def test_hybrid_search_handles_edge_case_requests_and_documents(spark, tmp_path):
    audio_vector = pad_vector(1, dim=128)
    documents = {
        "b": (pad_vector(1), audio_vector),
        "a": (pad_vector(1e30), None),
        "c": (pad_vector(-1), pad_vector(0, 2, dim=128)),
    }
    documents |= {"zero": (pad_vector(), audio_vector), "nan": (pad_vector(NAN), None)}
    documents |= {"short": ([1.0], None), "gap": (pad_vector(None), None)}
    rows = [
        {"doc_id": key, "text_embedding": text, "audio_embedding": audio}
        for key, (text, audio) in documents.items()
    ]
    request_rows = [
        {"text_embedding": pad_vector(1e-30), "text_weight": NAN, "top_k": 2**31 - 1},
        {
            "text_embedding": pad_vector(1),
            "audio_embedding": audio_vector,
            "text_weight": -3.0,
            "audio_weight": INF,
        },
        {"audio_embedding": audio_vector, "audio_weight": 0.0, "top_k": 1},
        {"text_embedding": pad_vector(1), "top_k": 0},
        {},
        {"text_embedding": pad_vector(1), "audio_embedding": pad_vector(dim=128)},
    ]
    requests = make_df(
        spark,
        schemas.SEARCH_REQUESTS,
        [{"request_id": n, **row} for n, row in enumerate(request_rows)],
    )
    errors = FileTable(spark, tmp_path, searches.REQUEST_ERRORS_SCHEMA)
    hits = searches.search_by_vectors(
        requests, make_df(spark, schemas.AUDIO_CORPUS, rows), errors
    )
    assert collect_rankings(hits, "request_id", "doc_id", "score") == {
        0: [("a", 1.5), ("b", 1.5), ("c", 0.5)],
        1: [("c", 4.0), ("b", -1.5)],
        2: [("b", 1.0)],
    }
    assert dict(values(hits, "request_id", "total")) == {0: 3, 1: 2, 2: 3}
    assert values(errors.read(), "request_id") == [(4,), (5,)]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("broadcast_limit", [3, 1_000])
def test_search_is_exact_with_tiled_and_broadcast_plans(
    spark, data_dir, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(search, "MAX_BROADCAST_QUERIES", broadcast_limit)
    monkeypatch.setattr(tiles, "PROBES_PER_TILE", 4)
    monkeypatch.setattr(tiles, "TARGETS_PER_TILE", 2)
    assert_same_rows(
        queries.hybrid_search_job(spark, data_dir),
        run_duckdb(queries.HYBRID_HITS_SQL, data_dir),
    )


def test_audio_sample_search_matches_brute_force(spark, data_dir):
    documents = unit_vectors(
        load_table(spark, data_dir, "audio_corpus"), "doc_id", "audio_embedding", 128
    )
    expected = {}
    for request in collect_dicts(load_table(spark, data_dir, "search_requests")):
        query_vector = reference_audio_embedding(request["sample_bytes"] or b"")
        if query_vector is not None and query_vector.any():
            weight = request["audio_weight"] or 0.7
            scores = [
                (key, round(weight * cosine(query_vector, doc_vector) + 1, 6))
                for key, doc_vector in documents.items()
            ]
            expected[request["request_id"]] = sorted(scores, key=lambda hit: -hit[1])[
                : request["top_k"] or 10
            ]
    hits = queries.audio_sample_search_job(spark, data_dir)
    assert (
        expected and collect_rankings(hits, "request_id", "doc_id", "score") == expected
    )


def test_text_search_uses_same_model_as_corpus(spark, tmp_path):
    texts = {"rain": "heavy rain tonight", "train": "the train is late"}
    rows = [
        {"doc_id": key, "text_embedding": list(word_hasher()([text])[0])}
        for key, text in texts.items()
    ]
    request_rows = [
        {"request_id": 1, "query_text": "Late train?", "top_k": 1},
        {"request_id": 2},
    ]
    errors = FileTable(spark, tmp_path, searches.REQUEST_ERRORS_SCHEMA)
    requests = make_df(spark, schemas.SEARCH_REQUESTS, request_rows)
    corpus = make_df(spark, schemas.AUDIO_CORPUS, rows)
    assert values(
        searches.search_by_words(requests, corpus, errors, word_hasher), "doc_id"
    ) == [("train",)]
    assert values(errors.read(), "request_id", "error") == [(2, "ValueError: no text")]


def test_hybrid_search_combines_text_and_audio_scores(spark, tmp_path):
    low_tone = wave_file(make_sine_wave(440))
    high_tone = wave_file(make_sine_wave(3_000))
    rows = [
        {
            "doc_id": f"{text} {pitch}",
            "text_embedding": list(word_hasher()([text])[0]),
            "audio_embedding": list(reference_audio_embedding(clip)),
        }
        for text in ("rain", "train")
        for pitch, clip in (("low", low_tone), ("high", high_tone))
    ]
    cases = [
        ("train", low_tone),
        ("train", None),
        (None, low_tone),
        ("train", b"not audio"),
        (None, None),
        ("", low_tone),
    ]
    requests = [
        {"request_id": n, "query_text": text, "sample_bytes": sample, "top_k": 1}
        for n, (text, sample) in enumerate(cases)
    ]
    errors = FileTable(spark, tmp_path, searches.REQUEST_ERRORS_SCHEMA)
    hits = searches.search_by_text_and_samples(
        make_df(spark, schemas.SEARCH_REQUESTS, requests),
        make_df(spark, schemas.AUDIO_CORPUS, rows),
        errors,
        word_hasher,
    )
    expected = [
        (0, "train low", 2.0),
        (1, "train high", 1.5),
        (2, "rain low", 1.5),
        (5, "rain low", 1.5),
    ]
    assert values(hits, "request_id", "doc_id", "score") == expected
    assert values(errors.read(), "request_id") == [(3,), (4,)]


def test_hybrid_top_hits_match_single_modality_search_for_stored_requests(
    spark, data_dir
):
    def get_top_hits(hits):
        return hits.filter("rank = 1").select("request_id", "doc_id")

    single_modality_hits = queries.text_search_job(spark, data_dir).union(
        queries.audio_sample_search_job(spark, data_dir)
    )
    assert_same_rows(
        get_top_hits(queries.words_and_sample_search_job(spark, data_dir)),
        get_top_hits(single_modality_hits),
    )


def test_text_search_ranks_most_similar_transcript_first(spark, data_dir):
    requests = load_table(spark, data_dir, "search_requests").filter("query_text <> ''")
    texts = dict(values(requests, "request_id", "query_text"))
    transcripts = [
        text
        for (text,) in values(
            load_table(spark, data_dir, "audio_corpus"), "transcription"
        )
        if text
    ]
    model = word_hasher()
    top_hits = collect_dicts(
        queries.text_search_job(spark, data_dir).filter("rank = 1")
    )
    embeddings = np.array(model(transcripts))
    assert {hit["request_id"] for hit in top_hits} == {
        key for key, text in texts.items() if model([text])[0].any()
    }
    for hit in top_hits:
        query_vector, hit_vector = model(
            [texts[hit["request_id"]], hit["transcription"]]
        )
        assert query_vector @ hit_vector == pytest.approx(
            (embeddings @ query_vector).max(), abs=1e-5
        )


def recall(
    rankings: dict, query_vectors: dict, doc_vectors: dict, weight: float, offset: float
) -> float:
    assert set(rankings) == set(query_vectors)
    index_by_id = {key: n for n, key in enumerate(doc_vectors)}
    matrix = np.array(list(doc_vectors.values()))
    in_top_k = []
    for query_id, hits in rankings.items():
        scores = weight * matrix @ query_vectors[query_id] + offset
        candidate_scores = (
            np.delete(scores, index_by_id[query_id])
            if query_id in index_by_id
            else scores
        )
        assert len(hits) == min(10, len(candidate_scores)) and query_id not in dict(
            hits
        )
        assert all(
            abs(score - scores[index_by_id[doc_id]]) <= 5.01e-7
            for doc_id, score in hits
        )
        in_top_k += [
            score >= np.sort(candidate_scores)[-len(hits)] - 1e-5 for _, score in hits
        ]
    return np.mean(in_top_k)


def test_index_search_meets_recall_threshold(spark, data_dir, large_data_dir):
    for folder in (data_dir, large_data_dir):
        query_vectors = unit_vectors(
            load_table(spark, folder, "search_requests"),
            "request_id",
            "text_embedding",
            384,
        )
        documents = unit_vectors(
            load_table(spark, folder, "audio_corpus"), "doc_id", "text_embedding", 384
        )
        rankings = collect_rankings(
            queries.approx_text_search(spark, folder), "request_id", "doc_id", "score"
        )
        assert recall(rankings, query_vectors, documents, 0.7, 1) >= 0.9


def cell_scan_ratio(request, index_path) -> float:
    plan = get_physical_plan(vector_index.search_index(request, index_path))
    (partition_filters,) = (
        line for line in plan.splitlines() if "PartitionFilters" in line
    )
    return (partition_filters.count(",") + 1) / len(
        list(index_path.glob("vectors/cell=*"))
    )


def test_index_search_prunes_partitions(spark, large_data_dir, tmp_path):
    vector_index.build_index(
        load_table(spark, large_data_dir, "audio_corpus"), tmp_path
    )
    request = load_table(spark, large_data_dir, "search_requests").filter(
        "request_id = 1"
    )
    assert cell_scan_ratio(request, tmp_path) < 1 / 3


def test_extended_index_meets_recall_threshold(spark, large_data_dir):
    requests, corpus = (
        load_table(spark, large_data_dir, name)
        for name in ("search_requests", "audio_corpus")
    )
    query_vectors = unit_vectors(requests, "request_id", "text_embedding", 384)
    rankings = collect_rankings(
        queries.incremental_text_search(spark, large_data_dir),
        "request_id",
        "doc_id",
        "score",
    )
    assert (
        recall(
            rankings,
            query_vectors,
            unit_vectors(corpus, "doc_id", "text_embedding", 384),
            0.7,
            1,
        )
        >= 0.9
    )


def test_extend_index_is_idempotent_and_caps_centroid_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(vector_index, "MAX_CENTRE_BYTES", 2 * 384 * 8)
    embeddings = [
        *(pad_vector(1, n) for n in range(20)),
        None,
        pad_vector(),
        pad_vector(NAN),
    ]
    rows = [
        {"doc_id": f"{n:02}", "text_embedding": vector}
        for n, vector in enumerate(embeddings)
    ]
    corpus = make_df(spark, schemas.AUDIO_CORPUS, rows)
    vector_index.build_index(corpus.limit(0), tmp_path)
    for batch_df in (corpus.filter("doc_id < '15'"), corpus, corpus):
        vector_index.extend_index(batch_df, tmp_path)
    assert len(list(tmp_path.glob("added-*"))) == 2
    assert len({cell.name for cell in tmp_path.glob("added-*/vectors/cell=*")}) == 2
    request = make_df(
        spark,
        schemas.SEARCH_REQUESTS,
        [{"request_id": 1, "text_embedding": pad_vector(1)}],
    )
    hits = collect_dicts(vector_index.search_index(request, tmp_path, hits=50), "rank")
    assert [hit["doc_id"] for hit in hits] == [f"{n:02}" for n in range(20)]


def test_index_build_extend_and_search_use_small_batches(
    spark, tmp_path, largest_batch
):
    points = (
        np.random.default_rng(0)
        .normal(size=(4, 384))
        .astype(np.float32)[np.arange(10_000) % 4]
    )
    columns = {
        "doc_id": [f"{n:05}" for n in range(10_000)],
        "text_embedding": matrices.to_vectors(points),
    }
    corpus = materialize(spark.createDataFrame(pa.table(columns)).coalesce(1), "corpus")
    vector_index.build_index(corpus.filter("doc_id >= '05000'"), tmp_path)
    vector_index.extend_index(corpus, tmp_path)
    request = make_df(
        spark,
        schemas.SEARCH_REQUESTS,
        [{"request_id": 1, "text_embedding": points[0].tolist()}],
    )
    hits = collect_dicts(vector_index.search_index(request, tmp_path), "rank")
    assert [hit["doc_id"] for hit in hits] == [f"{n:05}" for n in range(0, 40, 4)]
    assert 0 < largest_batch.value < 5 * 1024**2


def test_squared_distances_does_not_copy_distance_matrix():
    points, centroids = np.split(np.random.default_rng(0).normal(size=(2_000, 3)), 2)
    tracemalloc.start()
    distances = matrices.squared_distances(points, centroids)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.allclose(distances, ((points[:, None] - centroids) ** 2).sum(axis=2))
    assert peak < 1.5 * distances.nbytes


def neighbour_recall(corpus) -> float:
    embeddings = unit_vectors(corpus, "doc_id", "audio_embedding", 128)
    rankings = collect_rankings(
        clusters.similar_clips(corpus), "doc_id", "neighbour_id", "similarity"
    )
    return recall(rankings, embeddings, embeddings, 1, 0)


def test_similar_clips_meets_recall_threshold(spark, data_dir, large_data_dir):
    for folder in (data_dir, large_data_dir):
        assert neighbour_recall(load_table(spark, folder, "audio_corpus")) >= 0.9


def make_clustered_vectors(count: int, dim: int) -> dict[str, np.ndarray]:
    """Generate synthetic unit vectors in 24 clusters, each varying mainly within its own low-dimensional subspace."""
    rng = np.random.default_rng(dim)
    centroids = rng.normal(size=(24, dim))
    bases = rng.normal(size=(24, 10, dim))
    cluster_points = [
        centroid + 0.25 * rng.normal(size=(count // 24, 10)) @ basis
        for centroid, basis in zip(centroids, bases)
    ]
    matrix = rng.permutation(np.concatenate(cluster_points)) + 0.2 * rng.normal(
        size=(count, dim)
    )
    rounded = (
        (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(float)
    )
    return {
        f"d{n}": vector / np.linalg.norm(vector) for n, vector in enumerate(rounded)
    }


def make_vector_df(spark, vectors_by_id: dict, id_column: str, vector_column: str):
    matrix = np.array(list(vectors_by_id.values()), np.float32)
    return spark.createDataFrame(
        pa.table(
            {id_column: list(vectors_by_id), vector_column: matrices.to_vectors(matrix)}
        )
    )


def test_similar_clips_maintains_recall_on_30k_vectors(spark):
    embeddings = make_clustered_vectors(30_000, 128)
    neighbours_df = clusters.similar_clips(
        make_vector_df(spark, embeddings, "doc_id", "audio_embedding")
    )
    rankings = collect_rankings(
        neighbours_df.filter("doc_id LIKE '%00'"),
        "doc_id",
        "neighbour_id",
        "similarity",
    )
    assert (
        recall(
            rankings,
            {key: embeddings[key] for key in embeddings if key.endswith("00")},
            embeddings,
            1,
            0,
        )
        >= 0.9
    )


def test_larger_index_has_lower_scan_ratio_and_maintains_recall(spark, tmp_path):
    embeddings = list(make_clustered_vectors(30_048, 384).items())
    scan_ratios = []
    query_vectors = {n: vector for n, (_, vector) in enumerate(embeddings[30_000:])}
    requests = make_vector_df(spark, query_vectors, "request_id", "text_embedding")
    for size in (3_000, 30_000):
        documents = dict(embeddings[:size])
        index_path = tmp_path / str(size)
        corpus = materialize(
            make_vector_df(spark, documents, "doc_id", "text_embedding"), "made-up"
        )
        vector_index.build_index(corpus, index_path)
        rankings = collect_rankings(
            vector_index.search_index(requests, index_path),
            "request_id",
            "doc_id",
            "score",
        )
        assert recall(rankings, query_vectors, documents, 0.7, 1) >= 0.9
        scan_ratios.append(
            cell_scan_ratio(requests.filter("request_id = 0"), index_path)
        )
    assert scan_ratios[1] < 0.7 * scan_ratios[0]


def test_similar_clips_maintains_recall_with_multilevel_cells_and_duplicates(
    spark, monkeypatch
):
    for name, value in (("CELL_SIZE", 20), ("CROWDED_SIZE", 60), ("MAX_CHILDREN", 12)):
        monkeypatch.setattr(neighbours, name, value)
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(2_400, 5)) @ rng.normal(size=(5, 128))
    matrix[::3] = matrix[0]
    matrix[::6] *= rng.uniform(1, 9, size=(400, 1))
    assert neighbour_recall(make_audio_corpus(spark, matrix)) >= 0.9


def test_similar_clips_without_probe_limit_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TARGETS_PER_TILE", 400)
    matrix = (
        np.random.default_rng(2)
        .normal(size=(1_000, 128))
        .astype(np.float32)
        .astype(float)
    )
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    nearest = np.argsort(-(normalized @ normalized.T).round(6), axis=1, kind="stable")[
        :, 1:11
    ]
    actual = collect_dicts(
        clusters.similar_clips(make_audio_corpus(spark, matrix), probes=None),
        "doc_id",
        "rank",
    )
    assert [row["neighbour_id"] for row in actual] == [
        f"d{n:05}" for n in nearest.ravel()
    ]


def test_tiny_and_empty_corpora(spark, tmp_path):
    assert neighbour_recall(make_audio_corpus(spark, np.eye(3, 128))) == 1
    assert clusters.similar_clips(make_audio_corpus(spark, np.eye(1, 128))).isEmpty()
    zero_vectors_df = make_audio_corpus(spark, np.zeros((2, 128)))
    assert (
        clusters.similar_clips(zero_vectors_df).isEmpty()
        and clusters.cluster_clips(zero_vectors_df).isEmpty()
    )
    request = make_df(
        spark,
        schemas.SEARCH_REQUESTS,
        [{"request_id": 1, "text_embedding": pad_vector(1)}],
    )
    vector_index.build_index(zero_vectors_df, tmp_path)
    assert (
        vector_index.search_index(request, tmp_path).isEmpty()
        and search.search_by_text(request, zero_vectors_df).isEmpty()
    )
