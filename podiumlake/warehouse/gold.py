"""Gold layer: a star schema with a medal fact table and four dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, isnull, when

from podiumlake.functions.cleaning import surrogate_key
from podiumlake.functions.columns import named
from podiumlake.operators.dimensions import deduplicate_dimension, with_fact_counts
from podiumlake.operators.hierarchy import flatten_ancestors
from podiumlake.operators.joins import lookup
from podiumlake.warehouse.medals import standings_counts

FACT_COLUMNS = (
    "id_medalla",
    "tipo_medalla",
    "id_atleta",
    "nombre_atleta",
    "fecha_nacimiento",
    "id_pais",
    "id_delegacion",
    "id_evento",
    "nombre_evento",
    "nombre_disciplina",
    "nombre_deporte",
    "id_nuts3",
    "id_nuts2",
    "id_nuts1",
    "id_nuts0",
)

# Dimension attributes added to the wide fact table.
ATHLETE_ATTRIBUTES = (
    "sexo",
    "lugar_nacimiento",
    "region_nacimiento",
    "lat_nacimiento",
    "lon_nacimiento",
)
_COUNTRY_ATTRIBUTES = {
    "nombre_pais": "nombre",
    "codigo_iso2_pais": "codigo_iso2",
    "codigo_iso3_pais": "codigo_iso3",
    "codigo_coi_pais": "codigo_coi",
}
_REGION_ATTRIBUTES = {
    "nombre_nuts3": "nombre_nuts3",
    "nombre_nuts2": "nombre_nuts2",
    "nombre_nuts1": "nombre_nuts1",
    "nombre_pais_nuts": "nombre_nuts0",
}

_BIRTHPLACE_ATTRIBUTES = {
    "lugar_nacimiento": "nombre",
    "region_nacimiento": "nombre_ubicado_en",
    "lat_nacimiento": "latitud",
    "lon_nacimiento": "longitud",
    "id_nuts3_nacimiento": "id_nuts3",
}


def _with_gold_names(df: DataFrame, **renames: str) -> DataFrame:
    """Rename silver columns using ``renames`` and strip the ``wikidata_`` prefix from the rest."""
    return df.toDF(
        *(renames.get(name, name.removeprefix("wikidata_")) for name in df.columns)
    )


def country_dimension(countries: DataFrame, medals: DataFrame) -> DataFrame:
    """Return every country row with the total, gold, silver and bronze medal counts for its id."""
    return _with_gold_names(
        with_fact_counts(
            countries, medals, "wikidata_id_pais", standings_counts("tipo")
        )
    )


def athlete_dimension(athletes: DataFrame, places: DataFrame) -> DataFrame:
    """Enrich each athlete with the name, coordinates and region of their birthplace."""
    birthplaces = places.select("wikidata_id_lugar", *named(_BIRTHPLACE_ATTRIBUTES))
    joined = lookup(
        athletes,
        birthplaces,
        "wikidata_id_lugar",
        scatter_nulls_by="wikidata_id_atleta",
    )
    return _with_gold_names(joined.drop("wikidata_id_lugar"))


def event_dimension(
    events: DataFrame, disciplines: DataFrame, sports: DataFrame
) -> DataFrame:
    """Enrich each event with its discipline and that discipline's sport; unmatched ids become null."""
    # Join the two small tables first so the events only need one join.
    sport_lookup = sports.selectExpr(
        "wikidata_id_deporte",
        "wikidata_id_deporte as id_deporte",
        "nombre as nombre_deporte",
    )
    discipline_lookup = lookup(
        disciplines, sport_lookup, "wikidata_id_deporte"
    ).selectExpr(
        "wikidata_id_disciplina",
        "wikidata_id_disciplina as id_disciplina",
        "nombre as nombre_disciplina",
        "id_deporte",
        "nombre_deporte",
    )
    joined = lookup(events, discipline_lookup, "wikidata_id_disciplina").drop(
        "wikidata_id_disciplina"
    )
    return _with_gold_names(joined, nombre="nombre_evento", enlace="enlace_evento")


def region_dimension(regions: DataFrame) -> DataFrame:
    """Flatten the region hierarchy so each NUTS 3 row includes its three ancestors."""
    nodes = regions.withColumnsRenamed({"id_nuts": "id", "id_nuts_padre": "parent"})
    labels = ("id", "nombre")
    measures = ("poblacion", "pib")
    columns_by_level = {
        3: labels + measures,
        2: labels + measures,
        1: labels,
        0: labels,
    }
    aliases = [
        {f"{column}_nuts{level}": column for column in columns}
        for level, columns in columns_by_level.items()
    ]
    return flatten_ancestors(nodes.where(col("nivel") == 3), nodes, aliases)


def drop_derived_ids(medals: DataFrame) -> DataFrame:
    """Drop medal ids that can be recomputed from athlete and event; :func:`medal_id` restores them.

    These hashes do not compress and would make up half of each shuffled row. Other ids are kept in an array.
    """
    is_derived = col("id_medalla").eqNullSafe(surrogate_key("id_atleta", "id_evento"))
    return medals.withColumn("own_id", when(~is_derived, array("id_medalla"))).drop(
        "id_medalla"
    )


def medal_id() -> Column:
    """Return an expression that restores the original ``id_medalla`` after :func:`drop_derived_ids`."""
    return when(isnull("own_id"), surrogate_key("id_atleta", "id_evento")).otherwise(
        col("own_id")[0]
    )


def star(
    medals: DataFrame,
    athletes: DataFrame,
    countries: DataFrame,
    events: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Join medals to the athlete, event, country and region dimensions.

    Duplicate dimension keys cause join fan-out, which the uniqueness and row-count checks report.
    The two dimensions that grow with the data are joined first, while the rows are narrow and the
    small dimensions are still being sized for a broadcast join.
    """
    athletes = athletes.withColumnsRenamed(
        {"nombre": "nombre_atleta", "enlace": "enlace_atleta"}
    )
    joined = lookup(
        drop_derived_ids(_with_gold_names(medals, tipo="tipo_medalla")),
        athletes,
        "id_atleta",
        "inner",
    )
    joined = lookup(joined, events, "id_evento", "inner")
    joined = lookup(
        joined,
        countries.select("id_pais", *named(_COUNTRY_ATTRIBUTES)),
        "id_pais",
        "inner",
    )
    birth_regions = regions.withColumn("id_nuts3_nacimiento", col("id_nuts3"))
    joined = lookup(
        joined, birth_regions, "id_nuts3_nacimiento", scatter_nulls_by="id_atleta"
    )
    return joined.select(medal_id().alias("id_medalla"), "*").drop("own_id")


def medal_fact(
    medals: DataFrame,
    athletes: DataFrame,
    countries: DataFrame,
    events: DataFrame,
    regions: DataFrame,
) -> DataFrame:
    """Build the fact table by selecting the keys and most commonly used labels from :func:`star`."""
    return star(medals, athletes, countries, events, regions).selectExpr(*FACT_COLUMNS)


def wide_fact(star_df: DataFrame, delegations: DataFrame) -> DataFrame:
    """Build a denormalized fact table with all reporting attributes, so queries need no joins."""
    delegation_names = deduplicate_dimension(
        _with_gold_names(delegations), "id_delegacion", nombre_delegacion="nombre"
    )
    return lookup(star_df, delegation_names, "id_delegacion").select(
        *FACT_COLUMNS,
        *ATHLETE_ATTRIBUTES,
        *_COUNTRY_ATTRIBUTES,
        "nombre_delegacion",
        *named(_REGION_ATTRIBUTES),
    )
