"""Data quality check definitions for the source and the warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable

from podiumlake.functions.cleaning import UNKNOWN_KEY
from podiumlake.quality.checks import (
    ERROR,
    WARN,
    AcceptedValues,
    Check,
    Relationship,
    RowCheck,
    SameRowCount,
    Unique,
)
from podiumlake.warehouse.medals import MEDAL_TYPES
from podiumlake.warehouse.silver import REGION_LEVELS
from podiumlake.warehouse.tables import MODELS, SOURCE

# Inclusive range of plausible birth dates for a medalist.
EARLIEST_BIRTH = "1900-01-01"
LATEST_BIRTH = "2008-12-31"

# An entity id is this prefix followed by digits. The checks validate only the prefix.
ID_PREFIX = "Q"
WELL_FORMED_ID = rf"\A{ID_PREFIX}\d+\z"

_KEYS = {name: model.key for name, model in MODELS.items() if model.key}


def _not_null(table: str, *columns: str, severity: str = ERROR) -> list[Check]:
    return [
        RowCheck(
            kind="not_null",
            table=table,
            columns=(column,),
            severity=severity,
            fails_when=f"{column} is null",
        )
        for column in columns
    ]


def _foreign_key(table: str, column: str, parent: str, severity: str = ERROR) -> Check:
    return Relationship(
        table=table,
        columns=(column,),
        parent=parent,
        parent_key=_KEYS[parent],
        severity=severity,
    )


def _id_format(table: str, has_unknown_member: bool) -> Check:
    key = _KEYS[table]
    exemption = f" and {key} != '{UNKNOWN_KEY}'" if has_unknown_member else ""
    return RowCheck(
        kind="id_format",
        table=table,
        fails_when=f"not startswith({key}, '{ID_PREFIX}'){exemption}",
    )


BIRTH_DATE_RANGE = RowCheck(
    kind="birth_date_range",
    table="silver_atleta",
    severity=WARN,
    fails_when=f"fecha_nacimiento not between date '{EARLIEST_BIRTH}' and date '{LATEST_BIRTH}'",
)
COORDINATE_RANGE = RowCheck(
    kind="coordinate_range",
    table="silver_lugar",
    fails_when="abs(latitud) > 90 or abs(longitud) > 180",
)
SUM_OF_TYPES = "medallas_oro + medallas_plata + medallas_bronce"
COUNTRY_TOTALS = RowCheck(
    kind="country_totals",
    table="dim_pais",
    fails_when=f"{SUM_OF_TYPES} != total_medallas",
)

CHECKS: tuple[Check, ...] = (
    # Every silver and gold table has a non-null, unique primary key.
    *(check for table, key in _KEYS.items() for check in _not_null(table, key)),
    *(Unique(table=table, columns=(key,)) for table, key in _KEYS.items()),
    Unique(
        table="silver_medalla", columns=("wikidata_id_atleta", "wikidata_id_evento")
    ),
    # Other required columns.
    *_not_null(SOURCE, "medalist_name", "medal", severity=WARN),
    *_not_null("bronze_rejected", "rejection_reason", "_loaded_at"),
    *_not_null("silver_pais", "nombre", "es_pais_conocido"),
    *_not_null("silver_delegacion", "wikidata_id_pais", severity=WARN),
    *_not_null("silver_deporte", "nombre"),
    *_not_null("silver_disciplina", "wikidata_id_deporte"),
    *_not_null("silver_evento", "nombre", "wikidata_id_disciplina"),
    *_not_null("silver_region_nuts", "nivel"),
    *_not_null("silver_lugar", "nombre", severity=WARN),
    *_not_null("silver_atleta", "nombre"),
    *_not_null(
        "silver_medalla",
        "wikidata_id_atleta",
        "wikidata_id_evento",
        "wikidata_id_delegacion",
    ),
    *_not_null("silver_medalla", "wikidata_id_pais", "tipo"),
    *_not_null("dim_pais", "nombre", "es_pais_conocido"),
    *_not_null("dim_atleta", "nombre"),
    *_not_null("dim_evento", "nombre_evento"),
    *_not_null("fact_medalla", "tipo_medalla", "id_atleta", "id_pais", "id_evento"),
    # Accepted values.
    AcceptedValues(
        table=SOURCE, columns=("medal",), allowed=MEDAL_TYPES, severity=WARN
    ),
    AcceptedValues(
        table="silver_region_nuts", columns=("nivel",), allowed=REGION_LEVELS
    ),
    AcceptedValues(table="silver_medalla", columns=("tipo",), allowed=MEDAL_TYPES),
    AcceptedValues(
        table="fact_medalla", columns=("tipo_medalla",), allowed=MEDAL_TYPES
    ),
    # Foreign keys.
    _foreign_key("silver_delegacion", "wikidata_id_pais", "silver_pais"),
    _foreign_key("silver_disciplina", "wikidata_id_deporte", "silver_deporte"),
    _foreign_key("silver_evento", "wikidata_id_disciplina", "silver_disciplina"),
    _foreign_key("silver_region_nuts", "id_nuts_padre", "silver_region_nuts", WARN),
    _foreign_key("silver_atleta", "wikidata_id_lugar", "silver_lugar"),
    _foreign_key("silver_medalla", "wikidata_id_atleta", "silver_atleta"),
    _foreign_key("silver_medalla", "wikidata_id_evento", "silver_evento"),
    _foreign_key("silver_medalla", "wikidata_id_delegacion", "silver_delegacion"),
    _foreign_key("silver_medalla", "wikidata_id_pais", "silver_pais"),
    _foreign_key("fact_medalla", "id_atleta", "dim_atleta"),
    _foreign_key("fact_medalla", "id_pais", "dim_pais"),
    _foreign_key("fact_medalla", "id_evento", "dim_evento"),
    _foreign_key("fact_medalla", "id_nuts3", "dim_nuts", WARN),
    # Formats, ranges and totals.
    _id_format("silver_pais", has_unknown_member=True),
    _id_format("silver_deporte", has_unknown_member=True),
    _id_format("silver_disciplina", has_unknown_member=True),
    _id_format("silver_evento", has_unknown_member=False),
    _id_format("silver_atleta", has_unknown_member=False),
    BIRTH_DATE_RANGE,
    COORDINATE_RANGE,
    COUNTRY_TOTALS,
    # Row count reconciliation: no medals are dropped or duplicated between layers.
    SameRowCount(table="silver_medalla", parent="bronze_accepted"),
    SameRowCount(table="fact_medalla", parent="silver_medalla"),
)


def checks_of_kind(kind: str) -> list[Check]:
    """Return the declared checks of the given kind."""
    return [check for check in CHECKS if check.kind == kind]


def checks_on(tables: Iterable[str]) -> list[Check]:
    """Return the checks declared on any of the given tables."""
    table_names = set(tables)
    return [check for check in CHECKS if check.table in table_names]
