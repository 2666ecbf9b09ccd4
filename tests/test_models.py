"""Test bronze, silver and gold transformations on datasets small enough to verify by hand."""

from __future__ import annotations

from datetime import date

from podiumlake.quality import repairs
from podiumlake.warehouse.grain import find_fanout_causes, build_deduplicated_fact
from podiumlake.warehouse.tables import Tables
from tests.support import assert_same_rows, make_dataframe, source_row

REGION = {"nuts0_id": "AA", "nuts1_id": "AA1", "nuts2_id": "AA11", "nuts3_id": "AA111"}


def build_tables(spark, *rows):
    return Tables.from_source(make_dataframe(spark, rows, "medal_source"))


def test_bronze_splits_accepted_and_rejected_rows_with_rejection_reasons(spark):
    tables = build_tables(
        spark,
        source_row(medalist_name="NA"),
        source_row(medalist_name=""),
        source_row(medalist_name=None),
        source_row(medal="Gold"),
        source_row(medalist_name=None, medal=None),
    )
    reasons = [
        "medalist_name es NULL",
        "medal inválido: Gold",
        "medalist_name es NULL | medal inválido: NULL",
    ]
    assert_same_rows(
        tables["bronze_accepted"].select("medalist_name"), [("NA",), ("",)]
    )
    assert_same_rows(tables["bronze_rejected"].select("rejection_reason"), zip(reasons))
    for name in ("bronze_accepted", "bronze_rejected"):
        (load_time,) = {row["_loaded_at"] for row in tables[name].collect()}
        assert load_time is not None


def test_athlete_deduplication_keeps_row_with_earliest_parseable_birth_date(spark):
    dates = {
        "partial": "1980",
        "later": "2000-01-01",
        "earliest": "1995-05-05T00:00:00Z",
    }
    tables = build_tables(
        spark,
        *(
            source_row(medalist_name=name, date_of_birth=dob)
            for name, dob in dates.items()
        ),
    )
    assert_same_rows(
        tables["silver_atleta"].select("nombre", "fecha_nacimiento"),
        [("earliest", date(1995, 5, 5))],
    )


def test_birthplace_deduplication_prefers_geolocated_row_across_athletes(spark):
    tables = build_tables(
        spark,
        source_row(1, place_of_birth_wikidata_id="Q7", place_of_birth="unlocated"),
        source_row(
            2, place_of_birth_wikidata_id="Q7", place_of_birth="located", lat="48.5"
        ),
        source_row(3),
    )
    athletes_df = tables["dim_atleta"].select(
        "id_atleta", "lugar_nacimiento", "lat_nacimiento"
    )
    assert_same_rows(
        athletes_df,
        [("Q11", "located", 48.5), ("Q12", "located", 48.5), ("Q13", None, None)],
    )


def test_missing_foreign_keys_map_to_unknown_members(spark):
    tables = build_tables(
        spark,
        source_row(country_medal_wikidata_id="NA", event_part_of_wikidata_id=""),
        source_row(event_wikidata_id="Q128645552", event_part_of_wikidata_id=""),
    )
    fact_df = tables["fact_medalla"].select(
        "id_pais", "nombre_disciplina", "nombre_deporte"
    )
    assert_same_rows(
        fact_df,
        [("N/A", "Disciplina Desconocida", "Deporte Desconocido"), ("Q31", None, None)],
    )
    assert_same_rows(
        tables["silver_evento"].select("wikidata_id_disciplina"),
        [("N/A",), ("Q109317225",)],
    )
    assert_same_rows(
        tables["silver_delegacion"].select("wikidata_id_pais"), [(None,), ("Q31",)]
    )


def test_region_dimension_uses_max_population_and_gdp_and_keeps_orphans(spark):
    tables = build_tables(
        spark,
        source_row(**REGION, nuts3_population="9", nuts3_gdp="7"),
        source_row(**REGION, nuts3_population="10", nuts3_gdp="1,234"),
        source_row(nuts3_id="AA112"),
    )
    regions_df = tables["dim_nuts"].select(
        "id_nuts3", "poblacion_nuts3", "pib_nuts3", "id_nuts0"
    )
    assert_same_rows(
        regions_df, [("AA111", 10.0, 7.0, "AA"), ("AA112", None, None, None)]
    )
    assert_same_rows(
        repairs.suggest_parent_region_repairs(tables["silver_region_nuts"]),
        [("AA112", 3, None, "AA11", True)],
    )


def test_country_name_variant_fans_out_fact_but_not_deduplicated_fact(spark):
    tables = build_tables(
        spark,
        source_row(1, medal="bronze"),
        source_row(1),
        source_row(2, country_medal="Renamed"),
    )
    assert tables["fact_medalla"].count() == 6
    assert_same_rows(find_fanout_causes(tables), [("dim_pais", "Q31", 2, 3, 3)])
    deduplicated_df = build_deduplicated_fact(tables).select(
        "id_atleta", "tipo_medalla"
    )
    assert_same_rows(deduplicated_df, [("Q11", "gold"), ("Q12", "gold")])


def test_repairs_are_inferred_from_other_source_values(spark):
    # These data quality issues are synthetic.
    invalid_location = {
        "place_of_birth_wikidata_id": "Q7",
        "lat": "999",
        "place_of_birth_coordinates": "Point(2.5 48.5)",
    }
    tables = build_tables(
        spark,
        source_row(1, **invalid_location),
        source_row(medalist_wikidata_id="https://ids.example/Q11"),
        source_row(medalist_wikidata_id=" 12"),
        source_row(
            event=2, medalist_wikidata_id="unknown", event_part_of_wikidata_id="NA"
        ),
    )
    ids_df = repairs.suggest_id_repairs(tables["bronze_accepted"]).select(
        "raw_id", "repaired_id", "already_in_use"
    )
    assert_same_rows(
        ids_df,
        [
            ("https://ids.example/Q11", "Q11", True),
            (" 12", "Q12", False),
            ("unknown", None, False),
        ],
    )
    assert_same_rows(
        repairs.suggest_coordinate_repairs(tables), [("Q7", 999.0, None, 48.5, 2.5, 1)]
    )
    assert_same_rows(repairs.suggest_sport_repairs(tables), [("Q42", "Q61", 1)])
