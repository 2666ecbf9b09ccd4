"""Persistent corrections, applied on every build and stored separately so the source stays unmodified.

They are applied after source changes are merged, so they also cover new rows and never restore stale ones.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, translate, trim, when

from podiumlake.operators.dedupe import latest_per_key
from podiumlake.operators.frames import literal_dataframe
from podiumlake.operators.joins import lookup
from podiumlake.sources.store import Store
from podiumlake.sources.table import Table
from podiumlake.warehouse.medals import MEDAL_TYPES

MEDAL_REPAIRS, EVENT_DISCIPLINES, ATHLETE_LINKS = KINDS = (
    "medal_repairs",
    "event_disciplines",
    "athlete_links",
)

# Join key that matches an athlete link to its source rows.
LINK_KEY_COLUMNS = (
    "medalist_wikidata_id",
    "medalist_name",
    "date_of_birth",
    "event_wikidata_id",
    "medal",
)


def _table(store: Store, kind: str) -> Table:
    return store.table("corrections", kind)


def normalized_medal() -> Column:
    """Return the ``medal`` column trimmed and lowercased."""
    # Lowercase ASCII only: full Unicode lowercasing would turn values with homoglyphs into valid medals.
    return translate(trim("medal"), string.ascii_uppercase, string.ascii_lowercase)


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest ``fixed_discipline`` per event. A fix with a null discipline revokes all earlier fixes."""
    latest = latest_per_key(fixes, "event_wikidata_id", ["fixed_at", "fix_id"])
    renamed = latest.selectExpr(
        "event_wikidata_id as wikidata_id_evento",
        "discipline_wikidata_id as fixed_discipline",
    )
    return renamed.where("fixed_discipline is not null")


def persist_medal_repairs(store: Store) -> None:
    """Persist a mapping so future builds repair and accept medals with incorrect case or surrounding spaces."""
    table = _table(store, MEDAL_REPAIRS)
    if not table.exists():
        table.replace(
            literal_dataframe(
                store.spark,
                zip(MEDAL_TYPES, MEDAL_TYPES),
                "tidied string, repaired string",
            )
        )


def persist_event_fixes(fixes: DataFrame, store: Store) -> None:
    """Persist the latest manual discipline override per event for future builds."""
    _table(store, EVENT_DISCIPLINES).replace(get_latest_fixes(fixes))


def persist_athlete_links(links: DataFrame, store: Store) -> None:
    """Persist accepted, non-conflicting links so future builds credit their medals to ``linked_id``."""
    id_bounds = F.min("linked_id").alias("linked_id"), F.max("linked_id").alias(
        "last_id"
    )
    accepted_links = (
        links.where("decision = 'accept'").groupBy(*LINK_KEY_COLUMNS).agg(*id_bounds)
    )
    _table(store, ATHLETE_LINKS).replace(
        accepted_links.where("linked_id = last_id").drop("last_id")
    )


class Corrections:
    """A snapshot of a store's persistent corrections; empty if no store is given."""

    def __init__(self, store: Store | None = None) -> None:
        self._tables = (
            {kind: _table(store, kind).pinned() for kind in KINDS} if store else {}
        )
        self.versions = {
            kind: table.version().number
            for kind, table in self._tables.items()
            if table.exists()
        }

    def build(
        self,
        name: str,
        model: Callable[..., DataFrame],
        df: DataFrame,
        *other_dfs: DataFrame,
    ) -> DataFrame:
        """Build a warehouse table from its model and upstream tables, applying any relevant corrections."""
        if name.startswith("bronze") and MEDAL_REPAIRS in self.versions:
            df = self._with_repaired_medals(df)
        if name == "silver_medalla" and ATHLETE_LINKS in self.versions:
            df = self._with_linked_athletes(df)
        result = model(df, *other_dfs)
        if name == "silver_evento" and EVENT_DISCIPLINES in self.versions:
            result = self._with_fixed_disciplines(result)
        return result

    def _with_repaired_medals(self, source: DataFrame) -> DataFrame:
        joined = lookup(
            source.withColumn("tidied", normalized_medal()),
            self._tables[MEDAL_REPAIRS].read(),
            "tidied",
        )
        # Rows that remain quarantined for a missing name keep their original medal value.
        medal = coalesce(
            when(col("medalist_name").isNotNull(), col("repaired")), "medal"
        )
        return joined.withColumn("medal", medal).drop("tidied", "repaired")

    def _with_linked_athletes(self, accepted: DataFrame) -> DataFrame:
        joined = lookup(
            accepted,
            self._tables[ATHLETE_LINKS].read(),
            LINK_KEY_COLUMNS,
            nulls_match=True,
        )
        return joined.withColumn(
            "medalist_wikidata_id", coalesce("linked_id", "medalist_wikidata_id")
        )

    def _with_fixed_disciplines(self, events: DataFrame) -> DataFrame:
        joined = lookup(
            events, self._tables[EVENT_DISCIPLINES].read(), "wikidata_id_evento"
        )
        discipline = coalesce("fixed_discipline", "wikidata_id_disciplina")
        return (
            joined.withColumn("wikidata_id_disciplina", discipline)
            .drop("fixed_discipline")
            .distinct()
        )
