"""Test ad hoc measure queries."""

from __future__ import annotations

import pytest

from podiumlake.plans.build import full_refresh
from podiumlake.reports.measures import FIELDS, measure_query
from podiumlake.sources.store import Store
from tests.support import assert_same_rows, make_dataframe, source_row


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows = [
        source_row(1, 1, "gold", date_of_birth="2000-04-01"),
        source_row(1, 2, "silver", date_of_birth="2000-04-01"),
        source_row(2, 1, "bronze", date_of_birth="1994-01-01", sex_or_gender="male"),
        source_row(3, 1, "gold", country=2, date_of_birth="NA", sex_or_gender="NA"),
    ]
    return full_refresh(
        make_dataframe(spark, rows, "medal_source"),
        Store(spark, str(tmp_path_factory.mktemp("star"))),
    )


def test_measures_are_grouped_and_sorted(tables):
    measures = [
        "total_medals",
        "medals_per_athlete",
        "female_share",
        "mean_age",
        "mean_age_blank_as_zero",
    ]
    result_df = measure_query(
        tables, measures, by=["country_name"], order_by=["-total_medals"]
    )
    assert result_df.collect() == [
        ("Country 1", 3, 1.5, 2 / 3, 26.0, 26.0),
        ("Country 2", 1, 1.0, 0.0, None, 2024.0),
    ]


def test_filters_accept_values_or_predicates(tables):
    def count_medals(**filters):
        return measure_query(tables, ["total_medals"], where=filters).first()[0]

    assert count_medals(sexo=["male", None]) == 2
    assert count_medals(tipo_medalla="gold", edad=lambda age: age < 30) == 1
    assert count_medals(nombre_deporte=[]) == 0


def test_months_sort_in_calendar_order(tables):
    months_df = measure_query(tables, [], by=["month_name"], order_by=["month_name"])
    assert months_df.collect() == [("enero",), ("abril",), (None,)]


def test_country_count_is_filtered_only_by_country_fields(tables):
    assert measure_query(
        tables, ["countries"], where={"tipo_medalla": ["bronze"]}
    ).collect() == [(3,)]
    assert measure_query(
        tables, ["countries"], where={"es_pais_conocido": [True]}
    ).collect() == [(2,)]
    assert_same_rows(
        measure_query(tables, ["countries"], by=["id_pais"]), [("Q31", 1), ("Q32", 1)]
    )


def test_grouping_by_all_fields_preserves_medal_total(tables):
    assert (
        sum(
            row.total_medals
            for row in measure_query(tables, ["total_medals"], by=FIELDS).collect()
        )
        == 4
    )


def test_query_reads_only_required_tables(tables):
    files = measure_query(
        tables, ["total_medals"], by=["country_name", "nombre_deporte"]
    ).inputFiles()
    assert {path.partition("/write=")[0].rpartition("/")[2] for path in files} == {
        "fact_medalla",
        "dim_pais",
    }


@pytest.mark.parametrize(
    "arguments",
    [
        {"select": []},
        {"select": ["fame"]},
        {"select": ["total_medals"], "by": ["planet"]},
        {"select": ["total_medals"], "order_by": ["sexo"]},
    ],
)
def test_invalid_query_raises_value_error(tables, arguments):
    with pytest.raises(ValueError):
        measure_query(tables, **arguments)
