"""Test that an incremental refresh matches a full rebuild and rewrites only the affected data."""

from __future__ import annotations

from dataclasses import replace

import pytest

from podiumlake.jobs import JOBS
from podiumlake.operators.concurrency import map_concurrently
from podiumlake.plans.build import warehouse_full_refresh
from podiumlake.plans.incremental import applied_changes_table, fact_incremental_refresh
from podiumlake.plans.nightly import daily_load_and_build
from podiumlake.sources.schemas import SOURCE_KEY
from podiumlake.warehouse.tables import (
    MODELS,
    get_warehouse_table,
    tables_in,
    visible_versions,
)
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    make_change,
    make_dataframe,
    notice,
    source_row,
    stopped_before,
    write_inputs,
)


def medal(athlete, group, **overrides):
    """Build a medal row whose event, discipline, sport, country, birthplace and region are unique to its group."""
    group_defaults = {
        "event_part_of_wikidata_id": f"Q5{group}",
        "sport_wikidata_id": f"Q6{group}",
        "place_of_birth_wikidata_id": f"Q7{group}",
        "lat": "50",
        "nuts3_id": f"AA1{group}1",
        "nuts2_id": f"AA1{group}",
    }
    return source_row(athlete, event=group, country=group, **group_defaults | overrides)


# Each new medal changes one group's fact rows indirectly, without referencing that group's source key.
INDIRECT_CHANGES = [
    medal(1, 9, date_of_birth="1980-01-01"),
    medal(22, 9, place_of_birth_wikidata_id="Q72", lat="10"),
    medal(23, 9, nuts3_id="AA131"),
    medal(24, 9, country_medal_wikidata_id="Q34"),
    medal(25, 9, event_wikidata_id="Q45"),
    medal(26, 10, event_part_of_wikidata_id="Q56", event_part_of="a smaller name"),
    medal(27, 11, sport_wikidata_id="Q67", sport="respelled"),
]


class IncrementalScenario:
    """Write changes to an input directory and track the expected merged source rows."""

    def __init__(self, folder, rows):
        self.folder, self.changes = folder, 0
        self.rows = {self.key(row): row for row in rows}
        self.data_dir = write_inputs(folder / "inputs", medal_source=rows)

    @staticmethod
    def key(row):
        return tuple(row[column] for column in SOURCE_KEY)

    def deliver(self, rows, change_type="upsert"):
        indexed_rows = enumerate(rows, self.changes)
        write_inputs(
            self.folder / "inputs",
            medal_feed=[
                make_change(*pair, change_type=change_type) for pair in indexed_rows
            ],
        )
        self.changes += len(rows)
        self.rows |= {
            self.key(row): row if change_type == "upsert" else None for row in rows
        }

    def assert_rebuilt_in(self, store):
        merged_dir = write_inputs(
            self.folder / f"merged-{self.changes}",
            medal_source=filter(None, self.rows.values()),
        )
        table_names = tables_in("silver", "gold")
        map_concurrently(
            store.spark,
            table_names,
            lambda name: assert_matches_reference_sql(
                get_warehouse_table(store, name).read(), name, merged_dir
            ),
        )


@pytest.fixture
def season(spark, tmp_path):
    return IncrementalScenario(tmp_path, [medal(group, group) for group in range(1, 9)])


def test_refresh_applies_and_reverts_indirect_changes_without_rewriting_unaffected_buckets(
    spark, season, store
):
    store = replace(store, buckets=64)
    warehouse_full_refresh(spark, season.data_dir, store)
    fact_table = get_warehouse_table(store, "fact_medalla")
    unaffected_keys_df = make_dataframe(spark, [("Q48",)], "id_evento string")
    original_files = fact_table.read_keys(unaffected_keys_df).inputFiles()

    season.deliver(INDIRECT_CHANGES)
    fact_incremental_refresh(spark, season.data_dir, store)
    season.assert_rebuilt_in(store)

    season.deliver(INDIRECT_CHANGES[:4], "delete")
    season.deliver([row | {"medal": "void"} for row in INDIRECT_CHANGES[4:]])
    fact_incremental_refresh(spark, season.data_dir, store)
    season.assert_rebuilt_in(store)
    assert get_warehouse_table(store, "bronze_rejected").read().count() == 3
    assert (
        original_files
        and fact_table.read_keys(unaffected_keys_df).inputFiles() == original_files
    )

    refreshed_version = fact_table.version()
    fact_incremental_refresh(spark, season.data_dir, store)
    assert fact_table.version() == refreshed_version
    assert applied_changes_table(store).read().count() == season.changes


def test_jobs_do_not_revert_to_initial_load_after_daily_load(spark, season, store):
    season.deliver(INDIRECT_CHANGES[:3])
    write_inputs(season.folder / "inputs", stage_files=[notice(0)])
    daily_load_and_build(spark, season.data_dir, store)
    fact_table = get_warehouse_table(store, "fact_medalla")

    for name in MODELS:
        previous_versions = visible_versions(store)
        JOBS[name](spark, season.data_dir, store)
        assert visible_versions(store) == previous_versions | {
            name: previous_versions[name] + 1
        }
    assert (
        JOBS["fact_medalla_wide"](spark, season.data_dir, store).count()
        == fact_table.read(1).count()
    )
    assert_same_rows(
        fact_incremental_refresh(spark, season.data_dir, store), fact_table.read(1)
    )
    assert fact_table.version().number == 2

    season.deliver(INDIRECT_CHANGES[3:])
    with stopped_before(get_warehouse_table(store, "dim_atleta")):
        fact_incremental_refresh(spark, season.data_dir, store)
    fact_incremental_refresh(spark, season.data_dir, store)
    season.assert_rebuilt_in(store)
    assert fact_table.version().number == 3
