"""Determine which rows of each large gold table a batch of changes can affect.

The rows for a key depend only on the parent rows that reference that key. Diffing the rows that a refresh
removed from a table against those it added therefore gives the *scope* of the downstream tables: the keys to
rebuild. This also finds indirectly affected medals, for example when a birthplace moves to another region
or a country gains a second spelling.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from podiumlake.operators.diff import diff_by_key
from podiumlake.operators.joins import match_by_columns
from podiumlake.sources.table import Table


@dataclass(frozen=True)
class RefreshedTable:
    """A refreshed table with its removed rows, added rows and refreshed keys (``None`` after a full rebuild)."""

    table: Table
    removed: DataFrame
    added: DataFrame
    scope: DataFrame | None = None

    def changed(
        self, key: str, compare_columns: tuple[str, ...] | None = None
    ) -> DataFrame:
        """Return the keys whose row count or values in ``compare_columns`` (all columns by default) changed."""
        columns = (
            self.added.columns if compare_columns is None else [key, *compare_columns]
        )
        return diff_by_key(
            self.removed.select(*columns), self.added.select(*columns), key
        ).select(key)

    def named(self, column: str) -> DataFrame:
        """Return the values of ``column`` in the removed and added rows."""
        return self.removed.select(column).union(self.added.select(column))

    def referring(self, column: str, keys: DataFrame) -> DataFrame:
        """Return the rows of the full table whose ``column`` matches one of ``keys``."""
        return self.table.read_keys(keys.toDF(column))


Upstream = Mapping[str, RefreshedTable]


def _affected_athletes(upstream: Upstream) -> DataFrame:
    athletes = upstream["silver_atleta"]
    with_changed_place = athletes.referring(
        "wikidata_id_lugar", upstream["silver_lugar"].changed("wikidata_id_lugar")
    )
    return athletes.scope.union(with_changed_place.select("wikidata_id_atleta"))


def _affected_events(upstream: Upstream) -> DataFrame:
    events = upstream["silver_evento"]
    disciplines = upstream["silver_disciplina"]
    sports = upstream["silver_deporte"]
    discipline_key = "wikidata_id_disciplina"
    with_changed_sport = disciplines.referring(
        "wikidata_id_deporte", sports.changed("wikidata_id_deporte")
    )
    changed_disciplines = disciplines.changed(discipline_key).union(
        with_changed_sport.select(discipline_key)
    )
    return events.scope.union(
        events.referring(discipline_key, changed_disciplines).select(
            "wikidata_id_evento"
        )
    )


def _events_of_affected_medals(upstream: Upstream) -> DataFrame:
    # Compare only the dimension columns that the fact table uses.
    regions = upstream["dim_nuts"].changed(
        "id_nuts3", ("id_nuts2", "id_nuts1", "id_nuts0")
    )
    events = upstream["dim_evento"].changed(
        "id_evento", ("nombre_evento", "nombre_disciplina", "nombre_deporte")
    )
    countries = upstream["dim_pais"].changed("id_pais", ())
    athletes = upstream["dim_atleta"].changed(
        "id_atleta", ("nombre", "fecha_nacimiento", "id_nuts3_nacimiento")
    )
    born_in_regions = (
        upstream["dim_atleta"]
        .referring("id_nuts3_nacimiento", regions)
        .select("id_atleta")
    )

    medals = upstream["silver_medalla"]
    event_key = "wikidata_id_evento"
    keys_by_column = {
        "wikidata_id_atleta": athletes.union(born_in_regions),
        "wikidata_id_pais": countries,
    }
    matched_medals = match_by_columns(
        medals.table.read(), keys_by_column, dict.fromkeys(keys_by_column, [event_key])
    )
    return medals.scope.union(events).union(matched_medals.select(event_key))


# Maps each large gold table to a function returning the keys to rebuild, using its first parent's column name.
GOLD_SCOPES = {
    "dim_atleta": _affected_athletes,
    "dim_evento": _affected_events,
    "fact_medalla": _events_of_affected_medals,
}
