"""Exact nearest-neighbour search on the sphere at any point density.

Donors are binned into a grid of cubic cells. Each query point first probes the eight cells its search radius
can overlap. Any donor in a cell gives an upper bound on the nearest distance, and the bounding box of the
cell's donors gives a lower bound, so most cells are pruned without a scan. Of those that remain, sparse cells
are searched by brute force and dense cells are subdivided and searched the same way.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, least, lit, rint, struct

from podiumlake.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    chord_length,
    great_circle_km,
    to_unit_vector,
)
from podiumlake.operators.frames import union_all
from podiumlake.operators.joins import lookup, matching
from podiumlake.sources.scratch import materialize, materialize_with_metrics

# Distances that agree to a micrometre are treated as equal, so floating-point noise does not break ties.
_TIE_TOLERANCE_KM = 1e-9
_CHORD_TOLERANCE = 2 * _TIE_TOLERANCE_KM / EARTH_RADIUS_KM

_SPLITS_PER_AXIS = 4
_DONOR_AXES = tuple(f"donor_{axis}" for axis in AXES)


def _grid_cell_id(cell_width: float, position: Iterable[str]) -> str:
    """Return SQL for a position's grid cell id. Hash collisions are safe: they only widen the bounding box."""
    return f"xxhash64({', '.join(f'floor(({value}) / {cell_width!r}d)' for value in position)})"


def _vector_norm(template: str) -> Column:
    """Return the Euclidean norm of the vector whose component on each ``{axis}`` is given by the SQL template."""
    return expr(
        f"sqrt({' + '.join(f'pow({template.format(axis=axis)}, 2)' for axis in AXES)})"
    )


def _deduplicate_donors(donors: DataFrame) -> DataFrame:
    """Keep the smallest ``donor`` at each position, since subdividing cannot separate co-located donors."""
    return (
        donors.withColumns(to_unit_vector("lat", "lon"))
        .groupBy(*AXES)
        .agg(F.min(struct("donor", "lat", "lon")).alias("smallest"))
        .select(*AXES, "smallest.*")
        .withColumnsRenamed({name: f"donor_{name}" for name in ("lat", "lon", *AXES)})
    )


def _build_initial_probes(
    query_points: DataFrame, chord_radius: float, cell_width: float
) -> DataFrame:
    """Return one row per distinct position and grid cell (``region``) within ``chord_radius`` of it."""
    bounds = (
        [f"{axis} - {chord_radius!r}d", f"{axis} + {chord_radius!r}d"] for axis in AXES
    )
    corner_cell_ids = ", ".join(
        _grid_cell_id(cell_width, corner) for corner in product(*bounds)
    )
    return (
        query_points.select("lat", "lon")
        .distinct()
        .withColumns({**to_unit_vector("lat", "lon"), "reach": lit(chord_radius)})
        .withColumn(
            "region", expr(f"explode(array_distinct(array({corner_cell_ids})))")
        )
    )


def _find_candidate_cells(probes: DataFrame, donors: DataFrame) -> DataFrame:
    """Return the cells in each probe's ``region`` that may contain its nearest donor, with their ``size``."""
    cells = donors.groupBy("region", "cube").agg(
        count("*").alias("size"),
        *(
            expr(f"{agg}(donor_{axis}) as {agg}_{axis}")
            for agg in ("min", "max", "first")
            for axis in AXES
        ),
    )
    lower_bound = _vector_norm("greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)")
    upper_bound = F.min(_vector_norm("first_{axis} - {axis}")).over(
        Window.partitionBy("lat", "lon")
    )
    return (
        lookup(probes, cells, "region", "inner")
        .withColumn("to_box", lower_bound)
        .where("to_box <= reach")
        .withColumn("reach", least("reach", upper_bound + _CHORD_TOLERANCE))
        .where("to_box <= reach")
        .select("lat", "lon", *AXES, "reach", "cube", "size")
    )


def find_nearest_donors(
    query_points: DataFrame, donors: DataFrame, radius_km: float, leaf_size: int = 48
) -> DataFrame:
    """Return ``(lat, lon, donor, distance_km)`` for each query position's nearest donor within the radius, if any.

    Both DataFrames have ``lat`` and ``lon``. ``donors`` also has a ``donor`` column of any sortable type,
    whose smallest value breaks distance ties. Cells with more than ``leaf_size`` donors are subdivided.
    """
    chord_radius = chord_length(radius_km) + _CHORD_TOLERANCE
    cell_width = 2 * (chord_radius + _CHORD_TOLERANCE)
    probes = _build_initial_probes(query_points, chord_radius, cell_width)
    donors = materialize(_deduplicate_donors(donors)).withColumn(
        "region", expr(_grid_cell_id(cell_width, _DONOR_AXES))
    )

    candidates = []
    while True:
        donors = donors.withColumn("cube", expr(_grid_cell_id(cell_width, _DONOR_AXES)))
        # In a cell smaller than the tie tolerance all donors are equidistant, so subdividing cannot help.
        is_dense = (col("size") > leaf_size) & lit(cell_width > _CHORD_TOLERANCE)
        probes, metrics = materialize_with_metrics(
            _find_candidate_cells(probes, donors), crowded=count_if(is_dense)
        )
        candidates.append(lookup(probes.where(~is_dense), donors, "cube", "inner"))
        if not metrics["crowded"]:
            break
        probes = probes.where(is_dense).drop("size").withColumnRenamed("cube", "region")
        donors = donors.drop("region").withColumnRenamed("cube", "region")
        donors = materialize(
            matching(donors, probes.select("region").distinct(), "region")
        )
        cell_width /= _SPLITS_PER_AXIS

    return (
        union_all(candidates)
        .where(_vector_norm("donor_{axis} - {axis}") <= col("reach"))
        .withColumn(
            "distance_km", great_circle_km("lat", "lon", "donor_lat", "donor_lon")
        )
        .where(col("distance_km") <= radius_km)
        .groupBy("lat", "lon")
        .agg(
            F.min(
                struct(
                    rint(col("distance_km") / _TIE_TOLERANCE_KM), "donor", "distance_km"
                )
            ).alias("best")
        )
        .select("lat", "lon", "best.donor", "best.distance_km")
    )
