"""Approximate queries against exact brute force, PageRank against a dense solve, models' laws."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from faresight.plans import approx_reports as ar
from faresight.plans import graph_reports as gg
from faresight.plans import trip_models as tm


def _trips(data_dir, columns):
    return pq.read_table(f"{data_dir}/green_trips.parquet", columns=columns).to_pandas()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    df = _trips(data_dir, ["PULocationID", "trip_distance"]).dropna(subset=["trip_distance"])
    groups = {k: np.sort(g.trip_distance.to_numpy()) for k, g in df.groupby("PULocationID", dropna=False)}
    got = ar.approx_distance_quantiles_by_zone(spark, data_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        key = r.PULocationID if r.PULocationID is not None else next(k for k in groups if k != k)
        values = groups[key]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert (values <= v).sum() >= (q - 0.01) * n
            assert (values >= v).sum() >= (1 - q - 0.01) * n


def test_distinct_pairs_within_five_percent(spark, sf001):
    df = _trips(sf001, ["lpep_pickup_datetime", "PULocationID", "DOLocationID"])
    df["d"] = df.lpep_pickup_datetime.dt.date
    exact = df.dropna(subset=["PULocationID", "DOLocationID"]).drop_duplicates(["d", "PULocationID", "DOLocationID"])
    exact = exact.groupby("d").size()
    trips = df.groupby("d").size()
    for r in ar.approx_distinct_zone_pairs_by_day(spark, sf001).collect():
        assert r.trips == trips[r.pickup_date]
        assert abs(r.pairs - exact.get(r.pickup_date, 0)) <= 0.05 * exact.get(r.pickup_date, 0) + 0.5


def test_heavy_zones_and_sample(spark, sf001):
    df = _trips(sf001, ["PULocationID"])
    counts = df.PULocationID.value_counts(dropna=False)
    n = len(df)
    got = {r.PULocationID: r.est_trips for r in ar.approx_heavy_pickup_zones(spark, sf001).collect()}
    assert set(got) == {k for k, c in counts.items() if c >= 0.01 * n}
    sample = ar.sample_green_trips(spark, sf001).count()
    assert abs(sample - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_pagerank_matches_dense_solution(spark, sf001):
    df = _trips(sf001, ["PULocationID", "DOLocationID"]).dropna()
    nodes = sorted(set(df.PULocationID) | set(df.DOLocationID))
    idx = {v: i for i, v in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (u, v), c in df.groupby(["PULocationID", "DOLocationID"]).size().items():
        w[idx[u], idx[v]] += c
    out = w.sum(1)
    n = len(nodes)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * ((r[out > 0] / out[out > 0]) @ w[out > 0] + r[out == 0].sum() / n)
    got = {row.LocationID: row.rank for row in gg.zone_flow_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[idx[v]]) / r[idx[v]] for v in nodes) < 1e-6


def test_models_beat_their_baselines(spark, sf001):
    tip = tm.tip_amount_model(spark, sf001).first()
    assert tip.mae <= 0.9 * tip.baseline_mae
    duration = tm.trip_duration_model(spark, sf001).first()
    assert duration.mae <= 0.5 * duration.baseline_mae


def test_anomalies_and_clusters(spark, sf001):
    scores = tm.fare_anomaly_scores(spark, sf001)
    assert scores.count() == _trips(sf001, ["VendorID"]).shape[0]
    worst = scores.orderBy(scores.score.desc_nulls_last()).first()
    assert worst.flagged and worst.trip_distance > 1000
    clusters = tm.zone_demand_clusters(spark, sf001).collect()
    assert {r.cluster for r in clusters} <= set(range(5))
    assert all(abs(sum(r.hourly_share) - 1) < 1e-9 for r in clusters)


def test_training_rows_are_dealt_into_even_parts(spark):
    rows = spark.range(1000).repartition(1)
    assert tm.in_even_parts(rows, 1000, most=1000).rdd.getNumPartitions() == 1
    sizes = tm.in_even_parts(rows, 1000, most=50).rdd.glom().map(len).collect()
    assert sum(sizes) == 1000 and max(sizes) <= 60
