"""Definitions, dependencies and lookup by name for the sixteen warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from podiumlake.changes.merge import MergedSource
from podiumlake.operators.concurrency import map_concurrently
from podiumlake.operators.joins import lookup
from podiumlake.sources.readers import read_source
from podiumlake.sources.store import Store
from podiumlake.sources.table import MissingTableError, Table
from podiumlake.warehouse import bronze, gold, silver
from podiumlake.warehouse.standing import Corrections

SOURCE = "medal_source"

TableInput = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class Model:
    """A table definition. ``build`` takes the DataFrames of the table's ``parents`` in order.

    ``key`` is the intended primary key. The data quality checks validate it; nothing assumes it is unique. Tables that
    grow with the data are bucketed by ``bucket_by``. Medals are bucketed by event, since changes arrive per event.
    """

    layer: str
    key: str | None
    build: Callable[..., DataFrame]
    parents: tuple[str, ...]
    bucket_by: str | None = None


def _silver(
    key: str,
    build: Callable[..., DataFrame],
    *other_parents: str,
    bucket_by: str | None = None,
) -> Model:
    return Model("silver", key, build, ("bronze_accepted", *other_parents), bucket_by)


def _gold(
    key: str,
    build: Callable[..., DataFrame],
    *parents: str,
    bucket_by: str | None = None,
) -> Model:
    return Model("gold", key, build, parents, bucket_by)


_STAR = ("silver_medalla", "dim_atleta", "dim_pais", "dim_evento", "dim_nuts")

# Listed in topological order: every table comes after its parents.
MODELS = {
    "bronze_accepted": Model(
        "bronze", None, bronze.accepted, (SOURCE,), bucket_by="event_wikidata_id"
    ),
    "bronze_rejected": Model(
        "bronze", None, bronze.rejected, (SOURCE,), bucket_by="event_wikidata_id"
    ),
    "silver_pais": _silver("wikidata_id_pais", silver.countries),
    "silver_delegacion": _silver("wikidata_id_delegacion", silver.delegations),
    "silver_deporte": _silver("wikidata_id_deporte", silver.sports),
    "silver_disciplina": _silver("wikidata_id_disciplina", silver.disciplines),
    "silver_evento": _silver(
        "wikidata_id_evento", silver.events, bucket_by="wikidata_id_evento"
    ),
    "silver_region_nuts": _silver("id_nuts", silver.regions),
    "silver_lugar": _silver(
        "wikidata_id_lugar", silver.places, bucket_by="wikidata_id_lugar"
    ),
    "silver_atleta": _silver(
        "wikidata_id_atleta", silver.athletes, bucket_by="wikidata_id_atleta"
    ),
    "silver_medalla": _silver(
        "id_medalla", silver.medals, "silver_pais", bucket_by="wikidata_id_evento"
    ),
    "dim_pais": _gold(
        "id_pais", gold.country_dimension, "silver_pais", "silver_medalla"
    ),
    "dim_atleta": _gold(
        "id_atleta",
        gold.athlete_dimension,
        "silver_atleta",
        "silver_lugar",
        bucket_by="id_atleta",
    ),
    "dim_evento": _gold(
        "id_evento",
        gold.event_dimension,
        "silver_evento",
        "silver_disciplina",
        "silver_deporte",
        bucket_by="id_evento",
    ),
    "dim_nuts": _gold("id_nuts3", gold.region_dimension, "silver_region_nuts"),
    "fact_medalla": _gold("id_medalla", gold.medal_fact, *_STAR, bucket_by="id_evento"),
}


def tables_in(*layers: str) -> list[str]:
    """Return the table names in the given layers, in build order. Unknown layers match no tables."""
    return [name for name, model in MODELS.items() if model.layer in layers]


def ancestors(name: str) -> set[str]:
    """Return all warehouse tables upstream of a table, directly or transitively."""
    parents = MODELS.keys() & MODELS[name].parents
    return parents.union(*map(ancestors, parents))


def with_descendants(names: Iterable[str]) -> list[str]:
    """Return the given tables and all their direct or transitive downstream tables, in build order."""
    selected = set(names)
    return [name for name in MODELS if name in selected or selected & ancestors(name)]


def get_warehouse_table(store: Store, name: str) -> Table:
    """Return the handle for a warehouse table in a store."""
    model = MODELS[name]
    return store.table(
        model.layer, name, model.bucket_by, bulky=model.bucket_by is not None
    )


def get_parent_run_ids(store: Store, name: str) -> list[str | None]:
    """Return the IDs of the runs that last wrote a table's parents. Tables record these as ``built_from`` metadata."""
    return [
        get_warehouse_table(store, parent).note("run_id")
        for parent in MODELS[name].parents
        if parent in MODELS
    ]


def find_stale_tables(store: Store) -> list[str]:
    """Return the tables that are missing or older than a parent, plus their downstream tables, in build order."""
    stale = (
        name
        for name in MODELS
        if get_warehouse_table(store, name).note("built_from")
        != get_parent_run_ids(store, name)
    )
    return with_descendants(stale)


def promotion_record(store: Store) -> Table:
    """Return the control table with a target's latest promotion decision. ``held`` pins versions during the copy."""
    return store.table("control", "promotion")


def visible_versions(store: Store) -> dict[str, int]:
    """Return the version of each stored table visible to readers: the latest, unless a promotion is in progress."""
    promotion_table = promotion_record(store)
    while True:
        version_before = promotion_table.version()
        latest = {
            name: version
            for name in MODELS
            if (version := get_warehouse_table(store, name).version().number)
        }
        if promotion_table.version() == version_before:
            return version_before.notes.get("held", latest)


class Tables:
    """Resolve warehouse tables by name. Input tables are returned as is; all others are derived lazily from them.

    Checks and reports take a ``Tables``, so the same code runs on a materialised warehouse or directly on the
    raw source. An input may be a callable, which is invoked on first access. ``corrections`` are applied to derived
    tables. ``source_state`` records the merge progress of a merged source, and is None for a raw source.
    """

    def __init__(
        self,
        inputs: Mapping[str, TableInput],
        corrections: Corrections | None = None,
        source_state: dict[str, int] | None = None,
    ) -> None:
        self._given = dict(inputs)
        self._corrections = corrections or Corrections()
        self._source_state = source_state
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def from_source(cls, source: DataFrame, store: Store | None = None) -> Tables:
        """Derive all tables lazily from a raw source, with the corrections saved in ``store``. Nothing is written."""
        return cls({SOURCE: source}, Corrections(store))

    @classmethod
    def from_merged_source(cls, store: Store) -> Tables:
        """Derive all tables lazily from the current snapshot of a store's merged source."""
        merged = MergedSource(store)
        state = merged.state()
        return cls({SOURCE: merged.snapshot()}, Corrections(store), state)

    @classmethod
    def at_versions(cls, store: Store, versions: Mapping[str, int]) -> Tables:
        """Open stored tables, each pinned to its specified version."""
        inputs = {
            name: partial(get_warehouse_table(store, name).read, version)
            for name, version in versions.items()
        }
        return cls(inputs, Corrections(store))

    @classmethod
    def from_store(cls, store: Store, raw_source: TableInput | None = None) -> Tables:
        """Open a store's tables, each pinned to its currently visible version, along with their source.

        The source is the store's merged source if the warehouse was built from it, otherwise ``raw_source``.
        """
        stored = cls.at_versions(store, visible_versions(store))
        if get_warehouse_table(store, "bronze_accepted").note("source"):
            return cls.from_merged_source(store).replacing(stored._given)
        return stored if raw_source is None else stored.replacing({SOURCE: raw_source})

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, store: Store | None = None
    ) -> Tables:
        """Open a job's input tables: read those in ``store`` and derive the rest from them or from the source."""
        raw_source = partial(read_source, spark, data_dir)
        return cls.from_store(store, raw_source) if store else cls({SOURCE: raw_source})

    def replacing(
        self, overrides: Mapping[str, TableInput], without: Iterable[str] = ()
    ) -> Tables:
        """Return a copy with ``overrides`` applied. Tables listed in ``without`` are derived from their parents."""
        loaded = {name: df for name, df in self._frames.items() if name in self._given}
        derived = set(without)
        inputs = {
            name: table_input
            for name, table_input in (self._given | loaded).items()
            if name not in derived
        }
        return Tables(inputs | dict(overrides), self._corrections, self._source_state)

    def is_given(self, name: str) -> bool:
        """Return whether a table was supplied as an input rather than derived."""
        return name in self._given

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            table_input = self._given.get(name, partial(self._derive, name))
            self._frames[name] = (
                table_input if isinstance(table_input, DataFrame) else table_input()
            )
        return self._frames[name]

    def write(self, name: str, store: Store, run_id: str) -> DataFrame:
        """Overwrite a table in its layer, record its lineage metadata, and return the stored DataFrame."""
        lineage = {
            "source": self._source_state,
            "corrections": self._corrections.versions,
        }
        return get_warehouse_table(store, name).replace(
            self[name],
            run_id=run_id,
            built_from=get_parent_run_ids(store, name),
            **lineage,
        )

    def star(self) -> DataFrame:
        """Return the fact rows joined to the exact dimension rows they are built from."""
        return gold.star(*self._parents("fact_medalla"))

    def fact_with_athletes(self) -> DataFrame:
        """Return the fact table with each athlete's sex and birthplace. A derived fact table needs no extra join."""
        if not self.is_given("fact_medalla"):
            return self.star().selectExpr(*gold.FACT_COLUMNS, *gold.ATHLETE_ATTRIBUTES)
        attributes = self["dim_atleta"].select("id_atleta", *gold.ATHLETE_ATTRIBUTES)
        return lookup(self["fact_medalla"], attributes, "id_atleta")

    def _derive(self, name: str) -> DataFrame:
        if name not in MODELS:
            raise MissingTableError(f"{name} was not given and cannot be derived")
        if name == "silver_medalla" and not self.is_given("silver_pais"):
            # A country table derived from the same rows contains every key, so the lookup join can be skipped.
            return self._corrections.build(
                name, silver.medal_rows, self["bronze_accepted"]
            )
        return self._corrections.build(name, MODELS[name].build, *self._parents(name))

    def _parents(self, name: str) -> list[DataFrame]:
        first, *others = MODELS[name].parents
        # Resolving the first parent opens the shared inputs. The remaining plans are analysed concurrently.
        map_concurrently(
            self[first].sparkSession,
            [parent for parent in others if not self.is_given(parent)],
            self.__getitem__,
        )
        return [self[first], *map(self._looked_up, others)]

    def _looked_up(self, name: str) -> DataFrame:
        """Return a table for a lookup join, hinting sort-merge for stored dimensions that grow with the data.

        This prevents a broadcast: Spark would estimate the size from the compressed files, then send many times
        that much data through the driver.
        """
        is_large_dimension = MODELS[name].bucket_by == MODELS[name].key
        return (
            self[name].hint("merge")
            if is_large_dimension and self.is_given(name)
            else self[name]
        )
