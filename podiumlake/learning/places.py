"""Nearest-neighbour region imputation and k-means zones, for mapping birthplaces that have no region."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from podiumlake.functions.geo import (
    AXES,
    to_lat_lon,
    is_valid_coordinate,
    to_unit_vector,
)
from podiumlake.operators.frames import literal_dataframe
from podiumlake.operators.joins import lookup
from podiumlake.operators.kmeans import fit_centres, with_nearest_centre
from podiumlake.operators.nearest import find_nearest_donors
from podiumlake.sources.scratch import materialize
from podiumlake.sources.store import Store, store_or_scratch
from podiumlake.warehouse.tables import Tables

DONOR_RADIUS_KM = 25.0
ZONES = 20


def filter_geolocated_places(places: DataFrame) -> DataFrame:
    """Return the id, ``lat``, ``lon`` and region of places with valid coordinates."""
    geolocated = places.where(is_valid_coordinate("latitud", "longitud"))
    return geolocated.selectExpr(
        "wikidata_id_lugar", "latitud as lat", "longitud as lon", "id_nuts3"
    )


def impute_regions(places: DataFrame, radius_km: float = DONOR_RADIUS_KM) -> DataFrame:
    """Match each geolocated place without a region to the nearest place within ``radius_km`` that has one, if any."""
    geolocated = materialize(filter_geolocated_places(places))
    recipients = geolocated.where("id_nuts3 is null").drop("id_nuts3")
    donors = geolocated.where("id_nuts3 is not null").selectExpr(
        "lat", "lon", "struct(wikidata_id_lugar as donor_id, id_nuts3) as donor"
    )
    nearest = lookup(
        recipients, find_nearest_donors(recipients, donors, radius_km), ["lat", "lon"]
    )
    return nearest.select("wikidata_id_lugar", "donor.*", "distance_km")


def fit_zones(geolocated: DataFrame, num_zones: int = ZONES) -> DataFrame:
    """Fit k-means and return each zone's centre as a unit vector and as latitude and longitude in degrees."""
    centres = fit_centres(
        geolocated.withColumns(to_unit_vector("lat", "lon")), num_zones
    ).tolist()
    rows = [
        (cluster_no, *centre, *to_lat_lon(*centre))
        for cluster_no, centre in enumerate(centres)
    ]
    schema = "cluster_no int, x double, y double, z double, centre_lat double, centre_lon double"
    return literal_dataframe(geolocated.sparkSession, rows, schema)


def assign_zones(geolocated: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign each place to its nearest zone. Can also be used to assign new places to stored centres."""
    vectors = np.array(
        [vector for _, *vector in sorted(centres.select("cluster_no", *AXES).collect())]
    )
    assigned = with_nearest_centre(
        geolocated.withColumns(to_unit_vector("lat", "lon")), vectors
    )
    return lookup(
        assigned.select("wikidata_id_lugar", "cluster_no"),
        centres.drop(*AXES),
        "cluster_no",
    )


def region_from_nearest_place(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Impute a birthplace's missing region from the nearest place within 25 km that has one.

    ``donor_id`` identifies that place and ``distance_km`` is its great-circle distance; ties are broken by
    smallest id. If no donor is within the radius, both columns and ``id_nuts3`` are null.
    """
    return impute_regions(Tables.open(spark, data_dir, store)["silver_lugar"])


def birthplace_clusters(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Cluster birthplaces into 20 geographic zones, providing map areas even where there are no region codes.

    Returns each geolocated birthplace with its zone's ``cluster_no`` and centre. The centres are stored in
    ``models/birthplace_zones`` for use with :func:`assign_zones`.
    """
    geolocated = materialize(
        filter_geolocated_places(Tables.open(spark, data_dir, store)["silver_lugar"])
    )
    centres = (
        store_or_scratch(spark, store)
        .table("models", "birthplace_zones")
        .replace(fit_zones(geolocated))
    )
    return assign_zones(geolocated, centres)
