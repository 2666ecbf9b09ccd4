"""Test nearest-neighbour search and geographic clustering against brute-force results."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from podiumlake.functions.geo import EARTH_RADIUS_KM
from podiumlake.learning.places import (
    ZONES,
    assign_zones,
    birthplace_clusters,
    fit_zones,
    filter_geolocated_places,
)
from podiumlake.operators.nearest import find_nearest_donors
from podiumlake.warehouse.tables import get_warehouse_table
from tests.support import assert_same_rows, make_dataframe

LOCATION_SCHEMA = "wikidata_id_lugar int, lat double, lon double"


def to_unit_vectors(positions):
    lat, lon = np.radians(np.array(positions, dtype=float)).T
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
    )


def generate_nearby_positions(rng, lat, lon, spread_deg, count):
    """Return random positions near a point, wrapping longitude at the antimeridian and capping latitude at 90."""
    offsets = [
        (rng.uniform(-spread_deg, spread_deg), rng.uniform(-spread_deg, spread_deg))
        for _ in range(count)
    ]
    return [
        (min(lat + delta_lat, 90.0), (lon + delta_lon + 180) % 360 - 180)
        for delta_lat, delta_lon in offsets
    ]


@pytest.mark.parametrize("sparse", [2, 48])
def test_nearest_donor_search_handles_dense_areas_pole_and_antimeridian(spark, sparse):
    rng = Random(7)
    areas = [
        (48.0, 2.0, 0.002),
        (48.0, 2.0, 1.5),
        (-10.0, 180.0, 0.4),
        (89.9, 0.0, 0.3),
    ]
    query_points = [
        position
        for area in areas
        for position in generate_nearby_positions(rng, *area, 40)
    ] + [(0.0, 0.0), (-60.0, 5.0)]
    donors = [(0.0, 0.1), (0.0, -0.1), (0.0, 0.1), query_points[0]]
    donors += [
        position
        for area in areas
        for position in generate_nearby_positions(rng, *area, 60)
    ]

    chord_lengths = np.linalg.norm(
        to_unit_vectors(query_points)[:, None] - to_unit_vectors(donors), axis=2
    )
    distances = 2 * EARTH_RADIUS_KM * np.arcsin(chord_lengths / 2)
    expected = [
        (
            *query_point,
            int(np.flatnonzero(row <= row.min() + 1e-10)[0]),
            float(row.min()),
        )
        for query_point, row in zip(query_points, distances, strict=True)
        if row.min() <= 25
    ]
    donors_df = make_dataframe(
        spark,
        [(*position, i) for i, position in enumerate(donors)],
        "lat double, lon double, donor int",
    )
    nearest_df = find_nearest_donors(
        make_dataframe(spark, query_points * 2, "lat double, lon double"),
        donors_df,
        25.0,
        sparse,
    )
    assert 100 < len(expected) < len(query_points)
    assert_same_rows(nearest_df, expected)


def get_zone_assignments(spark, positions):
    geolocated_df = make_dataframe(
        spark, [(i, *position) for i, position in enumerate(positions)], LOCATION_SCHEMA
    )
    return [
        row.cluster_no
        for row in sorted(
            assign_zones(geolocated_df, fit_zones(geolocated_df)).collect()
        )
    ]


def test_outliers_get_separate_zones_despite_dense_cluster(spark):
    rng = Random(3)
    dense_points = generate_nearby_positions(rng, 0.0, 180.0, 0.01, 20_000)
    outliers = [(-60.0 + 7 * i, -170.0 + 17 * i) for i in range(ZONES - 1)]
    zones = get_zone_assignments(spark, dense_points + outliers)
    assert len(set(zones[: len(dense_points)])) == 1
    assert set(zones) == set(range(ZONES))


def test_zone_count_does_not_exceed_distinct_point_count(spark):
    zones = get_zone_assignments(
        spark,
        [
            (90.0, 0.0),
            (90.0, 50.0),
            (1.0, 180.0),
            (1.0, -180.0),
            (0.0, 0.0),
            (-0.0, 0.0),
        ],
    )
    assert zones[::2] == zones[1::2] and sorted(zones[::2]) == [0, 1, 2]


def test_clustering_converges_and_stores_centroids(spark, sample_dir, sample_store):
    geolocated_df = filter_geolocated_places(
        get_warehouse_table(sample_store, "silver_lugar").read()
    )
    places_pdf = (
        birthplace_clusters(spark, sample_dir, sample_store)
        .join(geolocated_df, "wikidata_id_lugar")
        .toPandas()
    )
    points = to_unit_vectors(places_pdf[["lat", "lon"]])
    zones = places_pdf.cluster_no.to_numpy()
    centroids = to_unit_vectors(
        places_pdf.groupby("cluster_no")[["centre_lat", "centre_lon"]].first()
    )
    assert len(places_pdf) == geolocated_df.count() and set(zones) == set(range(ZONES))

    cost = ((points - centroids[zones]) ** 2).sum()
    vector_sums = np.array([points[zones == zone].sum(axis=0) for zone in range(ZONES)])
    updated_centroids = vector_sums / np.linalg.norm(vector_sums, axis=1, keepdims=True)
    assert ((points[:, None] - centroids) ** 2).sum(axis=2).min(
        axis=1
    ).sum() == pytest.approx(cost)
    assert ((points - updated_centroids[zones]) ** 2).sum() >= 0.99 * cost
    assert sample_store.table("models", "birthplace_zones").read().count() == ZONES
