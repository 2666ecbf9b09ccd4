"""Find duplicate athletes and squads of teammates using connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, length, lit

from podiumlake.operators.components import connected_components
from podiumlake.operators.joins import lookup
from podiumlake.operators.similarity import link_similar_names
from podiumlake.sources.scratch import materialize
from podiumlake.sources.store import Store
from podiumlake.warehouse.tables import Tables


def find_duplicate_groups(athletes: DataFrame) -> DataFrame:
    """Cluster athletes with the same birth date and birthplace whose uppercased names are within edit distance 2."""
    candidates = athletes.dropna(
        subset=["wikidata_id_atleta", "fecha_nacimiento", "wikidata_id_lugar"]
    )
    names = candidates.where("nombre != ''").selectExpr(
        "concat_ws(' ', unix_date(fecha_nacimiento), wikidata_id_lugar) as block",
        "wikidata_id_atleta as id",
        "upper(nombre) as name",
    )
    members = connected_components(link_similar_names(names))
    groups = members.groupBy("component").agg(
        F.min("node").alias("canonical_id"), count("*").alias("group_size")
    )
    return lookup(members, groups, "component").selectExpr(
        "node as wikidata_id_atleta", "canonical_id", "group_size"
    )


def find_squads(medals: DataFrame) -> DataFrame:
    """Assign each athlete to a squad: the connected component of athletes linked by shared medals.

    To avoid generating all teammate pairs, the graph uses teams as nodes. An athlete on several teams adds
    an edge from each of them to the one with the smallest key.
    """
    athlete = "wikidata_id_atleta"
    event = "wikidata_id_evento"
    delegation = "wikidata_id_delegacion"
    # The length prefix prevents key collisions. An athlete with no delegation forms a single-member team.
    team_key = coalesce(
        concat("tipo", length(delegation).cast("string"), lit(" "), delegation, event),
        concat(lit("alone "), athlete),
    )
    memberships = medals.where(col(athlete) != "").select(
        athlete, event, team_key.alias("team")
    )
    team_bounds = memberships.groupBy(athlete).agg(
        F.min("team").alias("first_team"), F.max("team").alias("last_team")
    )
    edges = lookup(
        memberships, team_bounds.where("first_team != last_team"), athlete, "inner"
    ).select("team", "first_team")
    components = connected_components(edges.distinct()).withColumnRenamed(
        "node", "team"
    )

    with_component = lookup(memberships, components, "team").withColumn(
        "component", coalesce("component", "team")
    )
    # Unpivot to one row per distinct athlete and one per distinct event in each squad.
    unpivot_expr = f"stack(2, {athlete}, null, null, {event}) as ({athlete}, {event})"
    unpivoted = materialize(
        with_component.selectExpr("component", unpivot_expr).distinct()
    )
    squad_stats = unpivoted.groupBy("component").agg(
        F.min(athlete).alias("squad_id"),
        count(athlete).alias("squad_size"),
        count(event).alias("squad_events"),
    )
    members = unpivoted.where(col(athlete).isNotNull())
    return lookup(members, squad_stats, "component").select(
        athlete, "squad_id", "squad_size", "squad_events"
    )


def duplicate_athlete_groups(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Group athlete ids that likely refer to the same person, which deduplication by id cannot detect.

    Matching is transitive. Each matched athlete is returned with the group's smallest id as
    ``canonical_id`` and the ``group_size``.
    """
    return find_duplicate_groups(Tables.open(spark, data_dir, store)["silver_atleta"])


def teammate_groups(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Find the squads: the sets of athletes connected through any chain of shared medals.

    Athletes share a medal if the medal type, event and delegation all match. Each athlete is returned with
    the squad's smallest id as ``squad_id``, its size, and the number of events in which it won a medal.
    """
    return find_squads(Tables.open(spark, data_dir, store)["silver_medalla"])
