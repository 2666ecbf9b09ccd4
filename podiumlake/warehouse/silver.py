"""Silver layer: accepted rows cleaned, typed and normalized into one table per entity.

Countries, delegations, sports, events and regions keep every spelling variant of an id in the source, so
the uniqueness checks can report them. Athletes, places and disciplines are deduplicated by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from podiumlake.functions.cleaning import (
    MISSING_MARKER,
    UNKNOWN_KEY,
    is_present,
    key_or_unknown,
    safe_date,
    safe_double,
    surrogate_key,
    with_overrides,
)
from podiumlake.operators.dedupe import deduplicate_by_key
from podiumlake.operators.dimensions import (
    select_and_clean,
    mentions,
    with_unknown_member,
)
from podiumlake.operators.hierarchy import Level, build_parent_child_table
from podiumlake.operators.joins import matching
from podiumlake.sources.schemas import SOURCE_COLUMNS, SOURCE_KEY

# Display names of the unknown dimension members.
UNKNOWN_COUNTRY = "País Desconocido"
UNKNOWN_SPORT = "Deporte Desconocido"
UNKNOWN_DISCIPLINE = "Disciplina Desconocida"

# Manual discipline overrides, mapping event id to discipline id.
DISCIPLINE_CORRECTIONS = {"Q128645552": "Q109317225"}

# Maps each country table column to its source column.
COUNTRY_COLUMNS = {
    "wikidata_id_pais": "country_medal_wikidata_id",
    "nombre": "country_medal",
    "codigo_iso2": "country_medal_code2",
    "codigo_iso3": "country_medal_code3",
    "codigo_coi": "country_medal_ioc_country_code",
}

# NUTS levels from country (0) to local area (3); only levels 2 and 3 have population and GDP.
REGION_LEVELS = (0, 1, 2, 3)
_LEVELS_WITH_STATISTICS = (2, 3)
REGION_COLUMNS = tuple(name for name in SOURCE_COLUMNS if name.startswith("nuts"))

# Source columns for the athlete and place tables, with the key column first.
ATHLETE_SOURCE_COLUMNS = (
    "medalist_wikidata_id",
    "medalist_name",
    "medalist_link",
    "date_of_birth",
    "sex_or_gender",
    "place_of_birth_wikidata_id",
)
PLACE_SOURCE_COLUMNS = (
    "place_of_birth_wikidata_id",
    "place_of_birth",
    "place_of_birth_located_in_wikidata_id",
    "place_of_birth_located_in",
    "lat",
    "lon",
    "nuts3_id",
)

# Source columns unused by the silver layer; MODELLED_COLUMNS holds the rest.
_UNMODELLED_COLUMNS = (
    "country_medal_nuts_code",
    "place_of_birth_coordinates",
    "sex_or_gender_wikidata_id",
    "event_sport_wikidata_id",
    "event_sport",
    "event_part_of_sport_wikidata_id",
    "event_part_of_sport",
)
MODELLED_COLUMNS = tuple(
    name for name in SOURCE_COLUMNS if name not in _UNMODELLED_COLUMNS
)


def countries(accepted: DataFrame) -> DataFrame:
    """Return the countries credited with medals, plus an unknown member for medals without a country."""
    return with_unknown_member(
        mentions(accepted, **COUNTRY_COLUMNS)
        .distinct()
        .withColumn("es_pais_conocido", lit(True)),
        wikidata_id_pais=UNKNOWN_KEY,
        nombre=UNKNOWN_COUNTRY,
        es_pais_conocido=False,
    )


def delegations(accepted: DataFrame) -> DataFrame:
    """Return the distinct delegations with their credited country, which may be null."""
    return mentions(
        accepted,
        wikidata_id_delegacion="delegation_wikidata_id",
        nombre="delegation_name",
        enlace="delegation_link",
        wikidata_id_pais="country_medal_wikidata_id",
    ).distinct()


def sports(accepted: DataFrame) -> DataFrame:
    """Return the distinct sports, plus an unknown member."""
    known_sports = mentions(
        accepted, wikidata_id_deporte="sport_wikidata_id", nombre="sport"
    ).distinct()
    return with_unknown_member(
        known_sports, wikidata_id_deporte=UNKNOWN_KEY, nombre=UNKNOWN_SPORT
    )


def disciplines(accepted: DataFrame) -> DataFrame:
    """Return one row per discipline, keeping the name that sorts first, plus an unknown member."""
    candidates = mentions(
        accepted,
        wikidata_id_disciplina="event_part_of_wikidata_id",
        nombre="event_part_of",
        wikidata_id_deporte="sport_wikidata_id",
    )
    # Deduplication sorts its input, so pre-aggregate identical rows with a count; the optimizer would drop distinct().
    distinct_candidates = candidates.groupBy(*candidates.columns).count()
    return with_unknown_member(
        deduplicate_by_key(
            distinct_candidates, "wikidata_id_disciplina", ["nombre"]
        ).drop("count"),
        wikidata_id_disciplina=UNKNOWN_KEY,
        nombre=UNKNOWN_DISCIPLINE,
        wikidata_id_deporte=UNKNOWN_KEY,
    )


def events(accepted: DataFrame) -> DataFrame:
    """Return the distinct events with their discipline, mapping missing or empty ones to the unknown member."""
    source_discipline = key_or_unknown(
        "event_part_of_wikidata_id", markers=(MISSING_MARKER, "")
    )
    return mentions(
        accepted,
        wikidata_id_evento="event_wikidata_id",
        nombre="event_name",
        enlace="event_link",
        wikidata_id_disciplina=with_overrides(
            source_discipline, "event_wikidata_id", DISCIPLINE_CORRECTIONS
        ),
    ).distinct()


def regions(accepted: DataFrame) -> DataFrame:
    """Return the four NUTS levels as one parent-child table with the maximum reported population and GDP."""
    # Deduplicate the region attributes first to avoid parsing and unpivoting every accepted row.
    distinct_regions = select_and_clean(
        accepted, **{name: name for name in REGION_COLUMNS}
    ).distinct()
    hierarchy = build_parent_child_table(
        distinct_regions, [_region_level(level) for level in REGION_LEVELS]
    )
    return hierarchy.toDF(
        "id_nuts", "nivel", "nombre", "id_nuts_padre", "poblacion", "pib"
    )


def _region_level(level: int) -> Level:
    measures = {}
    if level in _LEVELS_WITH_STATISTICS:
        measures = {
            "poblacion": safe_double(f"nuts{level}_population"),
            "pib": safe_double(f"nuts{level}_gdp"),
        }
    return Level(f"nuts{level}_id", f"nuts{level}_name", measures)


def places(accepted: DataFrame) -> DataFrame:
    """Return one row per birthplace, keeping the row with the minimum latitude."""
    candidates = mentions(
        accepted,
        wikidata_id_lugar="place_of_birth_wikidata_id",
        nombre="place_of_birth",
        wikidata_id_ubicado_en="place_of_birth_located_in_wikidata_id",
        nombre_ubicado_en="place_of_birth_located_in",
        latitud=safe_double("lat"),
        longitud=safe_double("lon"),
        id_nuts3="nuts3_id",
    )
    return deduplicate_by_key(candidates, "wikidata_id_lugar", ["latitud"])


def athlete_candidates(accepted: DataFrame) -> DataFrame:
    """Select, clean and cast the athlete attributes of each accepted row."""
    return select_and_clean(
        accepted,
        wikidata_id_atleta="medalist_wikidata_id",
        nombre="medalist_name",
        enlace="medalist_link",
        fecha_nacimiento=safe_date("date_of_birth"),
        sexo="sex_or_gender",
        wikidata_id_lugar="place_of_birth_wikidata_id",
    )


def deduplicate_athletes(candidates: DataFrame) -> DataFrame:
    """Keep the row with the earliest birth date for each athlete id."""
    return deduplicate_by_key(candidates, "wikidata_id_atleta", ["fecha_nacimiento"])


def athletes(accepted: DataFrame) -> DataFrame:
    """Return one row per athlete; all rows without an id collapse into a single row with a null id."""
    return deduplicate_athletes(athlete_candidates(accepted))


def has_medal_key() -> Column:
    """Return a predicate matching source rows that have both an athlete id and an event id."""
    athlete_column, event_column = SOURCE_KEY
    return is_present(athlete_column) & is_present(event_column)


def medal_rows(accepted: DataFrame, *carried: str) -> DataFrame:
    """Return one medal per accepted row with a key, keeping duplicates; ``carried`` passthrough columns come first."""
    return select_and_clean(
        accepted.where(has_medal_key()),
        **{name: col(name) for name in carried},
        id_medalla=surrogate_key(*SOURCE_KEY),
        wikidata_id_atleta=col("medalist_wikidata_id"),
        wikidata_id_evento=col("event_wikidata_id"),
        wikidata_id_delegacion="delegation_wikidata_id",
        wikidata_id_pais=key_or_unknown("country_medal_wikidata_id"),
        tipo=col("medal"),
    )


def medals(accepted: DataFrame, known_countries: DataFrame) -> DataFrame:
    """Return the medals whose country exists in the country table."""
    return matching(medal_rows(accepted), known_countries, "wikidata_id_pais")
