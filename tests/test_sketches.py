"""Tests that sketch estimates stay within their error bounds, even when the sketches reach capacity."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

from podiumlake.functions.dates import OPENING_DAY
from podiumlake.reports import sketches
from podiumlake.warehouse.gold import ATHLETE_ATTRIBUTES
from podiumlake.warehouse.tables import Tables
from tests.support import assert_same_rows, make_dataframe, settings, run_reference_sql


def test_sketches_from_separate_loads_merge_into_all_subtotals(spark):
    rng = Random(1)
    medalist_ids = rng.choices(range(40_000), k=60_000)
    facts = [
        (rng.choice("AAB"), rng.choice(["judo", None]), str(athlete))
        for athlete in medalist_ids
    ]
    facts.append(("N/A", "", ""))
    athletes_by_group = defaultdict(list)
    for country, sport, athlete in facts:
        groups = [
            ("country_sport", country, sport),
            ("country", country, None),
            ("sport", None, sport),
        ]
        for group in [*groups, ("all", None, None)]:
            athletes_by_group[group].append(athlete)

    schema = "id_pais string, nombre_deporte string, id_atleta string"
    first_df, second_df = (
        sketches.athlete_sketches(make_dataframe(spark, load, schema))
        for load in (facts[::2], facts[1::2])
    )
    estimates = {
        row[:3]: row[3:]
        for row in sketches.combine_athlete_sketches(
            first_df.union(second_df)
        ).collect()
    }
    assert estimates.keys() == athletes_by_group.keys()
    for group, (medal_count, estimate) in estimates.items():
        exact_count = len(set(athletes_by_group[group]))
        assert (
            medal_count == len(athletes_by_group[group])
            and abs(estimate - exact_count) <= 0.05 * exact_count
        )


def test_age_quantiles_are_observed_values_within_rank_error(spark):
    rng = Random(2)
    ages = {
        ("judo", "female"): sorted(
            int(rng.expovariate(1 / 9_000)) - 400 for _ in range(30_000)
        )
    }
    ages |= {("judo", None): [5, 5, 9], (None, "male"): [-3]}
    athletes = [
        (*group, OPENING_DAY - timedelta(days))
        for group, values in ages.items()
        for days in values
    ]
    athletes.append(("undated", "male", None))
    df = make_dataframe(
        spark,
        [(athlete_id, *athlete) for athlete_id, athlete in enumerate(athletes)],
        "id_atleta int, nombre_deporte string, sexo string, fecha_nacimiento date",
    )
    athletes_df = df.selectExpr(
        "id_atleta", "sexo", *(f"null as {name}" for name in ATHLETE_ATTRIBUTES[1:])
    )
    actual = sketches.age_quantiles(
        Tables({"fact_medalla": df.drop("sexo"), "dim_atleta": athletes_df})
    ).collect()

    assert {row[:2]: row.medals for row in actual} == {
        group: len(values) for group, values in ages.items()
    }
    for row in actual:
        for name, quantile in sketches.AGE_QUANTILES.items():
            ranks = range(
                bisect_left(ages[row[:2]], row[name]) + 1,
                bisect_right(ages[row[:2]], row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * row.medals) <= 0.01 * row.medals + 1
                for rank in ranks
            )


def test_finds_frequent_birthplaces_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter({"capital": 60_000, "": 2_000, "just enough": 400, "too few": 199})
    counts.update(str(place) for place in range(200_000 - counts.total()))
    places = [*counts.elements(), *["NA", None] * 5_000]
    Random(3).shuffle(places)
    tables = Tables(
        {
            "bronze_accepted": make_dataframe(
                spark, zip(places), "place_of_birth_wikidata_id string"
            )
        }
    )
    # These settings leave some of the merge tasks without an input sketch.
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        actual = sketches.frequent_birthplaces(tables).collect()
    assert {row.wikidata_id_lugar for row in actual} == {"capital", "", "just enough"}
    assert all(
        abs(estimate - counts[place]) <= 200 and total_rows == 200_000
        for place, estimate, total_rows in actual
    )


def test_approximate_jobs_are_exact_on_small_edge_case_data(spark, awkward_dir):
    def get_reference_rows(name):
        columns, rows = run_reference_sql(name, awkward_dir)
        return [dict(zip(columns, row, strict=True)) for row in rows]

    facts = get_reference_rows("fact_medalla_wide")
    grand_total_df = sketches.approx_distinct_athletes(spark, awkward_dir).where(
        "grain = 'all'"
    )
    assert_same_rows(
        grand_total_df,
        [("all", None, None, len(facts), len({fact["id_atleta"] for fact in facts}))],
    )

    known_age_counts = Counter(
        (fact["nombre_deporte"], fact["sexo"])
        for fact in facts
        if fact["fecha_nacimiento"]
    )
    assert {
        row[:2]: row.medals
        for row in sketches.approx_age_quantiles(spark, awkward_dir).collect()
    } == known_age_counts

    place_counts = Counter(
        row["place_of_birth_wikidata_id"] for row in get_reference_rows("typed_rows")
    )
    del place_counts[None]
    frequent_df = sketches.approx_frequent_birthplaces(spark, awkward_dir)
    assert_same_rows(
        frequent_df,
        [(place, count, place_counts.total()) for place, count in place_counts.items()],
    )
