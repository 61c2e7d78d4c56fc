"""Test approximations against exact results, graph algorithms against BFS, and models on held-out data."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.brute_force import unit_vectors
from tests.builders import (
    timestamp_at,
    make_df,
    make_packet,
    packets,
    collect_dicts,
    registry,
    make_audio_corpus,
    make_subscriber_stat,
    stats,
    values,
)
from tests.comparison import assert_same_rows, run_duckdb
from wiretone import schemas
from wiretone.operators import clusters, estimates, network, protocols
from wiretone.operators.forecasts import forecast_bytes
from wiretone.plans import graphs
from wiretone.queries import insights, maintenance, search
from wiretone.queries.anomalies import STORED_SAMPLES_SQL, baseline_sql
from wiretone.queries.settings import FORECAST_TRAINING_END
from wiretone.sources.datasets import load_table


def test_approx_reach_is_within_tolerance(spark, large_data_dir):
    sql = "SELECT second_party, sum(bytes)::BIGINT, count(DISTINCT subscriber) FROM subscriber_stats GROUP BY 1"
    exact = run_duckdb(sql, large_data_dir)
    estimated = {
        row[0]: row[1:]
        for row in maintenance.approx_destination_reach(spark, large_data_dir).collect()
    }
    assert len(estimated) == exact.num_rows
    for name, total, reach in zip(*exact.to_pydict().values()):
        assert estimated[name] == (total, pytest.approx(reach, rel=0.05, abs=1))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, large_data_dir
):
    grouped_bytes = (
        load_table(spark, large_data_dir, "subscriber_stats")
        .toArrow()
        .to_pandas()
        .groupby("subscriber")
        .bytes
    )
    rows = insights.approx_bytes_quantiles(spark, large_data_dir).collect()
    assert len(rows) == grouped_bytes.ngroups
    for subscriber, row_count, *quantiles in rows:
        samples = grouped_bytes.get_group(subscriber).to_numpy()
        assert row_count == len(samples)
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert value in samples
            assert (samples < value).mean() <= probability + 0.005 and (
                samples <= value
            ).mean() >= probability - 0.005


def test_heavy_hitters_include_source_at_exactly_one_percent(spark):
    row_id = col("id")
    source_ip = (
        when(row_id < 500, "early")
        .when(row_id % 100 == 50, "steady")
        .otherwise(row_id.cast("string"))
    )
    packets_df = spark.range(50_000, numPartitions=7).select(
        source_ip.alias("source_ip")
    )
    assert estimates.find_heavy_hitters(packets_df).collect() == [
        ("early", 500, 50_000)
    ]
    assert estimates.find_heavy_hitters(
        packets(spark, [make_packet(0, source_ip=""), make_packet(0, source_ip=None)])
    ).isEmpty()


def reference_routes(adjacency: dict[str, list[str]], origins: list[str]) -> dict:
    routes = {origin: (0, origin) for origin in sorted(origins)}
    queue = list(routes)
    for node in queue:
        for neighbor in adjacency[node]:
            if neighbor not in routes:
                routes[neighbor] = routes[node][0] + 1, routes[node][1]
                queue.append(neighbor)
    return routes


def check_graph(spark, chain_length: int):
    rng = random.Random(chain_length)
    names = [
        f"{rng.choice('aZé🛰Ａ')}{n}"
        for n in rng.sample(range(10**6), chain_length + 150)
    ]
    chain = names[:chain_length]
    star = names[-150:-90]
    rest = names[-90:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star[1:])]
    edges += [rng.sample(rest, 2) for _ in range(60)]
    origins = [chain[0], star[5], star[6], *rest[:9], "alone"]
    edges_df = make_df(
        spark,
        schemas.struct(a=schemas.TEXT, b=schemas.TEXT),
        [{"a": a, "b": b} for a, b in edges],
    )

    adjacency, roots = defaultdict(list), {}
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    for name in sorted(names):
        if name not in roots:
            roots |= dict.fromkeys(reference_routes(adjacency, [name]), name)
    expected = [(node, root) for node, root in sorted(roots.items()) if node != root]
    assert values(graphs.connected_components(edges_df), "node", "root") == expected

    origins_df = make_df(
        spark, schemas.struct(node=schemas.TEXT), [{"node": name} for name in origins]
    )
    actual = {
        node: (hops, origin)
        for node, hops, origin in graphs.nearest_origins(edges_df, origins_df).collect()
    }
    assert actual == reference_routes(adjacency, origins)


def test_graph_algorithms_match_bfs_on_long_chain(spark):
    check_graph(spark, chain_length=120_000)


@pytest.mark.usefixtures("as_if_huge")
def test_graph_algorithms_match_bfs_when_split_across_tasks(spark):
    check_graph(spark, chain_length=7)


def test_hosts_and_unknown_do_not_connect_subscriber_groups(spark):
    pairs = (
        ("ada", "host"),
        ("bo", "host"),
        ("ada", "unknown"),
        ("unknown", "bo"),
        ("bo", "bo"),
    )
    rows = [make_subscriber_stat(0, 1, *pair) for pair in pairs]
    groups_df = network.subscriber_groups(
        stats(spark, rows), registry(spark).fillna("unknown")
    )
    assert values(groups_df, *groups_df.columns) == [
        ("ada", "ada", 1, 0),
        ("bo", "bo", 1, 0),
    ]


def check_clusters(
    rows: list[dict], points: np.ndarray, num_clusters: int, max_inertia_ratio: float
):
    labels = np.array([row["cluster_id"] for row in rows])
    assert set(labels) <= set(range(num_clusters))
    centroid_sq_dists = {
        label: ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
        for label in set(labels)
    }
    assigned_sq_dists = np.array(
        [centroid_sq_dists[label][n] for n, label in enumerate(labels)]
    )
    assert np.allclose([row["distance"] for row in rows], assigned_sq_dists, atol=1e-12)
    assert (
        assigned_sq_dists <= np.min(list(centroid_sq_dists.values()), axis=0)
    ).mean() >= 0.95
    assert (
        assigned_sq_dists.sum()
        <= max_inertia_ratio * ((points - points.mean(axis=0)) ** 2).sum() + 1e-12
    )


def test_audio_clusters_are_compact_and_independent_of_partitioning(
    spark, large_data_dir
):
    corpus_df = load_table(spark, large_data_dir, "audio_corpus")
    embeddings = unit_vectors(corpus_df, "doc_id", "audio_embedding", 128)
    clusters_df = search.cluster_audio_corpus(spark, large_data_dir)
    assert [doc_id for (doc_id,) in values(clusters_df, "doc_id")] == list(embeddings)
    check_clusters(
        collect_dicts(clusters_df, "doc_id"),
        np.array(list(embeddings.values())),
        16,
        0.4,
    )
    assert_same_rows(clusters.cluster_clips(corpus_df.repartition(5)), clusters_df)


def test_clustering_handles_fewer_distinct_embeddings_than_clusters(spark):
    points = np.tile(np.eye(3, 128), (4, 1))
    check_clusters(
        collect_dicts(
            clusters.cluster_clips(make_audio_corpus(spark, points)), "doc_id"
        ),
        points,
        3,
        0,
    )


def test_usage_pattern_clusters_are_compact(spark, large_data_dir):
    rows = collect_dicts(insights.cluster_subscriber_habits(spark, large_data_dir))
    check_clusters(rows, np.array([row["shares"] for row in rows]), 5, 0.35)


def test_usage_patterns_are_byte_shares_by_utc_hour(spark):
    rows = [
        make_subscriber_stat(6 * 3_600 - 1, 1),
        make_subscriber_stat(6 * 3_600, 2),
        make_subscriber_stat(-1, 5),
        make_subscriber_stat(0, 0, subscriber="idle"),
    ]
    patterns_df = clusters.cluster_usage_patterns(stats(spark, rows))
    assert values(patterns_df, "subscriber", "shares") == [
        ("ada", [0.125, 0.25, 0, 0.625])
    ]


def test_forecast_outperforms_mean_baseline_on_held_out_samples(spark, data_dir):
    forecast_df = insights.forecast_connection_bytes(spark, data_dir)
    expected_sql = f"""
        SELECT record_timestamp, subscriber, second_party, bytes AS actual_bytes, avg_bytes AS baseline_bytes
        FROM ({baseline_sql(STORED_SAMPLES_SQL)})
        WHERE sample_count >= 3 AND record_timestamp >= '{FORECAST_TRAINING_END}'
    """
    assert_same_rows(
        forecast_df.drop("predicted_bytes"), run_duckdb(expected_sql, data_dir)
    )
    actual, baseline, predicted = np.log1p(
        values(forecast_df, "actual_bytes", "baseline_bytes", "predicted_bytes")
    ).T
    assert abs(predicted - actual).mean() <= 0.98 * abs(baseline - actual).mean()


@pytest.mark.parametrize("training_minutes", [0, 5, 40])
def test_forecast_has_no_target_leakage(spark, training_minutes):
    def predict_last_sample(last_bytes):
        rows = [make_subscriber_stat(60 * minute, 100) for minute in range(50)] + [
            make_subscriber_stat(3_000, last_bytes)
        ]
        return collect_dicts(
            forecast_bytes(stats(spark, rows), timestamp_at(60 * training_minutes)),
            "record_timestamp",
        )[-1]

    assert (
        predict_last_sample(0)["predicted_bytes"]
        == predict_last_sample(10**15)["predicted_bytes"]
        == pytest.approx(100)
    )


def test_protocols_are_predicted_on_held_out_packets(spark, data_dir):
    rows = insights.classify_protocols(spark, data_dir).collect()
    assert all(row.predicted_protocol for row in rows)
    assert (
        np.mean(
            [row.protocol == row.predicted_protocol for row in rows if row.protocol]
        )
        >= 0.9
    )


def test_unseen_packets_fall_back_to_broader_contexts(spark):
    training = [make_packet(0, protocol="tls")] * 3 + [
        make_packet(0, protocol="dns", ip_proto="17", dest_port="53")
    ] * 2
    unseen = [
        {"ip_proto": "17", "dest_port": "9"},
        {"ip_proto": None, "source_port": "53", "frame_len": -1},
    ]
    unseen.append(
        {"ip_proto": "", "source_port": None, "dest_port": "x", "frame_len": None}
    )
    unseen_df = packets(spark, [make_packet(0, **fields) for fields in unseen])
    for rows, expected in (
        (training, ["dns", "dns", "tls"]),
        (training[-1:], ["dns"] * 3),
        ([], [None] * 3),
    ):
        predictions_df = protocols.predict_protocols(
            unseen_df, protocols.train_protocol_model(packets(spark, rows))
        )
        assert [
            protocol
            for _, protocol in values(predictions_df, "seq", "predicted_protocol")
        ] == expected
