"""Test the ML models on holdout data. All people and events are synthetic."""

from __future__ import annotations

from hashlib import md5
from random import Random

import numpy as np
import pandas as pd
import pytest

from podiumlake.learning.ages import impute_ages
from podiumlake.learning.disciplines import get_labelled_events, suggest_disciplines
from podiumlake.learning.linkage import adopt_accepted_links, link_athletes
from podiumlake.learning.regions import fit_log_linear, region_medal_regression
from podiumlake.warehouse.tables import Tables, get_warehouse_table
from tests.support import (
    assert_same_rows,
    make_dataframe,
    source_row,
    run_reference_sql,
)

EVENTS_SCHEMA = (
    "wikidata_id_evento string, nombre string, wikidata_id_disciplina string"
)


def is_held_out(key):
    return md5(key.encode()).hexdigest()[0] in "012"


def make_athlete_row(athlete, sport, birth_date):
    discipline = {
        "event_part_of_wikidata_id": f"Q5{sport}",
        "sport_wikidata_id": f"Q6{sport}",
        "sport": str(sport),
    }
    return source_row(athlete, event=sport, date_of_birth=birth_date, **discipline)


def test_age_imputation_meets_sport_mean_baseline_without_holdout_leakage(spark, store):
    rng = Random(1)
    athletes_pdf = pd.DataFrame({"sport": [athlete % 4 for athlete in range(3_000)]})
    athletes_pdf["age"] = [
        18 + 6 * sport + int(rng.expovariate(0.3)) for sport in athletes_pdf.sport
    ]
    athletes_pdf["held_out"] = [
        is_held_out(f"Q1{athlete}") for athlete in athletes_pdf.index
    ]

    def run_imputation(ages):
        rows = [
            make_athlete_row(athlete, athlete % 4, f"{2024 - age}-06-01")
            for athlete, age in enumerate(ages)
        ]
        rows += [
            make_athlete_row(9_000, 3, "NA"),
            make_athlete_row(9_001, 9, "2020-01-01"),
        ]
        return impute_ages(
            Tables.from_source(make_dataframe(spark, rows, "medal_source")), store
        )

    predictions_df = run_imputation(athletes_pdf.age)
    sport_means = athletes_pdf[~athletes_pdf.held_out].groupby("sport").age.mean()
    holdout_pdf = athletes_pdf[athletes_pdf.held_out]
    baseline_mae = (holdout_pdf.age - holdout_pdf.sport.map(sport_means)).abs().mean()
    metrics = store.table("models", "age_model_quality").read().first()
    assert (
        metrics.held_out == len(holdout_pdf)
        and metrics.mean_absolute_error <= baseline_mae
    )

    imputed_ages = dict(
        predictions_df.where("split = 'missing'")
        .select("id_atleta", "predicted_age")
        .collect()
    )
    assert imputed_ages == {
        "Q19000": pytest.approx(38, abs=1),
        "Q19001": pytest.approx(30, abs=2),
    }
    assert_same_rows(
        run_imputation(athletes_pdf.age.mask(athletes_pdf.held_out, 90)).drop(
            "known_age"
        ),
        predictions_df.drop("known_age"),
    )


def test_predictions_are_null_without_training_data(spark, store):
    tables = Tables.from_source(
        make_dataframe(spark, [source_row(date_of_birth="NA")], "medal_source")
    )
    assert impute_ages(tables, store).collect() == [("Q11", "missing", None, None)]
    events_df = make_dataframe(
        spark, [("Q1", "relay", "N/A"), ("Q2", None, "Q5")], EVENTS_SCHEMA
    )
    assert suggest_disciplines(events_df, store).collect() == [
        ("Q1", "missing", None, None)
    ]


def test_discipline_model_matches_tokens_at_any_position_and_falls_back_to_majority_class(
    spark, store
):
    words = ["slalom", "slalom", "vault"] * 30
    events = [
        (f"Q{i}", f"meet{i} open {word} final", word) for i, word in enumerate(words)
    ]
    events += [
        ("new", "vault at home", "N/A"),
        ("strange", "𠮷", "N/A"),
        ("blank", "", "N/A"),
    ]
    predictions_df = suggest_disciplines(
        make_dataframe(spark, events, EVENTS_SCHEMA), store
    )
    expected = [
        (key, "holdout", word, word) for key, _, word in events[:-3] if is_held_out(key)
    ]
    expected += [(key, "missing", None, "slalom") for key in ("strange", "blank")] + [
        ("new", "missing", None, "vault")
    ]
    assert_same_rows(predictions_df, expected)


def test_discipline_model_meets_name_prefix_baseline(sample_store, store):
    events_df = get_warehouse_table(sample_store, "silver_evento").read()
    labelled_pdf = get_labelled_events(events_df).toPandas()
    labelled_pdf["opening"] = labelled_pdf.name.str.split(" ").str[:2].str.join(" ")
    train_pdf = labelled_pdf[labelled_pdf.split == "train"]
    holdout_pdf = labelled_pdf[labelled_pdf.split == "holdout"]
    mode_by_prefix = train_pdf.groupby("opening").known_discipline.agg(
        lambda labels: labels.mode()[0]
    )
    baseline = holdout_pdf.opening.map(mode_by_prefix).fillna(
        train_pdf.known_discipline.mode()[0]
    )

    suggest_disciplines(events_df, store)
    metrics = store.table("models", "discipline_model_quality").read().first()
    assert (
        metrics.held_out == len(holdout_pdf)
        and metrics.accuracy >= (baseline == holdout_pdf.known_discipline).mean()
    )


def fit_least_squares(observations):
    log_values = np.log(np.array(observations, dtype=float))
    design_matrix = np.column_stack([np.ones(len(log_values)), log_values[:, :2]])
    return (
        design_matrix,
        design_matrix @ np.linalg.lstsq(design_matrix, log_values[:, 2], rcond=1e-9)[0],
    )


@pytest.mark.parametrize(
    "observations",
    [
        [(1e5, 30.0, 4)],
        [(1e5, 30.0, 4), (2e5, 10.0, 9)],
        [(1e5, 30.0, 4), (1e5, 30.0, 9), (1e5, 30.0, 1)],
        [(size * 1e3, size * 7.0, size % 5 + 1) for size in range(1, 20)],
    ],
    ids=["one region", "two regions", "equal regions", "collinear figures"],
)
def test_log_linear_fit_handles_rank_deficient_design_matrix(spark, observations):
    coefs = fit_log_linear(
        make_dataframe(
            spark, observations, "poblacion double, pib double, unique_athletes bigint"
        )
    )
    design_matrix, fitted = fit_least_squares(observations)
    assert design_matrix @ [
        coefs["intercept"],
        coefs["poblacion"],
        coefs["pib"],
    ] == pytest.approx(fitted, abs=1e-9)


def test_expected_medalists_match_least_squares_fit(spark, awkward_dir, store):
    regions_pdf = region_medal_regression(spark, awkward_dir, store).toPandas()
    columns, rows = run_reference_sql("region_medal_rates", awkward_dir)
    reference_pdf = pd.DataFrame(rows, columns=columns).query(
        "nivel == 3 and poblacion > 0 and pib > 0"
    )
    input_columns = ["id_nuts3", "poblacion", "pib", "unique_athletes"]
    assert_same_rows(
        regions_pdf[input_columns].values.tolist(),
        reference_pdf[["id_nuts", *input_columns[1:]]].values.tolist(),
    )

    _, fitted = fit_least_squares(regions_pdf[["poblacion", "pib", "unique_athletes"]])
    assert len(
        regions_pdf
    ) > 3 and regions_pdf.expected_athletes.to_numpy() == pytest.approx(np.exp(fitted))
    assert np.log(regions_pdf.performance).sum() == pytest.approx(0, abs=1e-9)
    assert store.table("models", "region_coefficients").read().count() == 3


def make_person_row(athlete, event, **overrides):
    defaults = {
        "medalist_name": f"Zoë Number{athlete}",
        "date_of_birth": f"{1900 + athlete}-01-01",
    }
    return source_row(athlete, event, **defaults | overrides)


def run_athlete_linkage(spark, rows, store):
    return link_athletes(
        Tables.from_source(make_dataframe(spark, rows, "medal_source")), store
    )


def test_linkage_matches_known_athletes_and_skips_unknown_or_ambiguous_records(
    spark, store
):
    rows = [
        make_person_row(athlete, event) for athlete in range(100) for event in range(6)
    ]
    rows += [
        make_person_row(5, event, medalist_wikidata_id="Q999") for event in range(6)
    ]
    rows += [
        make_person_row(1, 91, medalist_wikidata_id="NA", medalist_name="ZOE  number1"),
        make_person_row(
            2,
            92,
            medalist_wikidata_id="q12",
            medalist_name="married name",
            date_of_birth="NA",
        ),
        make_person_row(5, 93, medalist_wikidata_id=None),
        make_person_row(500, 94, medalist_wikidata_id=""),
    ]
    links_df = run_athlete_linkage(spark, rows, store).where("split = 'missing'")
    expected = [
        ("Q491", "Q11", "accept"),
        ("Q492", "Q12", "accept"),
        ("Q493", None, None),
        ("Q494", None, None),
    ]
    assert_same_rows(
        links_df.select("event_wikidata_id", "linked_id", "decision"), expected
    )
    metrics = store.table("models", "linkage_quality").read().first()
    assert metrics.held_out > 50 and metrics.precision == 1 and metrics.recall > 0.9


def test_low_support_rule_flags_links_for_review(spark, store):
    rows = [source_row(1, event) for event in range(8)] + [
        source_row(1, 9, medalist_wikidata_id="NA")
    ]
    links_df = run_athlete_linkage(spark, rows, store).where("split = 'missing'")
    assert links_df.select("linked_id", "decision").collect() == [("Q11", "review")]


def test_linkage_assigns_medal_to_athlete_whose_only_record_is_held_out(spark, store):
    rows = [
        make_person_row(athlete, event) for athlete in range(20) for event in range(4)
    ]
    rows += [make_person_row(athlete, 1) for athlete in range(20, 60)]
    rows += [
        make_person_row(athlete, 9, medalist_wikidata_id="NA")
        for athlete in range(20, 60)
    ]
    links_df = run_athlete_linkage(spark, rows, store)
    assert {row.known_id for row in links_df.where("split = 'holdout'").collect()} & {
        f"Q1{n}" for n in range(20, 60)
    }

    adopt_accepted_links(store)
    fact_df = Tables.from_source(make_dataframe(spark, rows, "medal_source"), store)[
        "fact_medalla"
    ]
    assert_same_rows(
        fact_df.where("id_evento = 'Q49'").select("id_atleta"),
        [(f"Q1{n}",) for n in range(20, 60)],
    )


def test_rule_confidence_excludes_records_resolved_by_stronger_rules(spark, store):
    rows = [
        make_person_row(athlete, event) for athlete in range(60) for event in range(6)
    ]
    twins = [(n, name) for n in range(60, 70) for name in ("Ann", "Beatrice")]
    rows += [
        make_person_row(
            n, 1, medalist_wikidata_id=f"Q{n}{len(name)}0", medalist_name=f"{name} Twin"
        )
        for n, name in twins
    ]
    rows += [
        make_person_row(3, 9, medalist_wikidata_id="NA", medalist_name="Sister Number3")
    ]
    assert (
        run_athlete_linkage(spark, rows, store)
        .where("split = 'missing'")
        .first()
        .linked_id
        is None
    )
    rules = {
        row.match_rule: row
        for row in store.table("models", "linkage_rules").read().collect()
    }
    assert (
        rules["last_word+birth_date+country"].right_links == 0
        and rules["name+birth_date"].confidence > 0.99
    )
