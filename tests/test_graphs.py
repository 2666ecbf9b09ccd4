"""Test graph operators and jobs against brute-force reference implementations."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from itertools import combinations, permutations
from random import Random

import numpy as np
import pytest

from podiumlake.graphs.athletes import duplicate_athlete_groups, find_duplicate_groups
from podiumlake.graphs.strength import DAMPING, compute_podium_strength
from podiumlake.operators.components import connected_components
from podiumlake.operators.hierarchy import build_ancestor_closure, find_chain_roots
from podiumlake.operators.similarity import link_similar_names
from podiumlake.warehouse.medals import MEDAL_TYPES
from tests.support import (
    assert_same_rows,
    make_dataframe,
    reference_connected_components,
    run_reference_sql,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def add_random_typos(name, rng):
    """Return a synthetic variant of the name with up to three random edits."""
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(name))
        name = (
            name[:position]
            + rng.choice(["", *"aé𠮷 "])
            + name[position + rng.randint(0, 1) :]
        )
    return name


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(1)
    edges = [(f"chain{node}", f"chain{node + 1}") for node in range(100)]
    edges += [("hub", f"leaf{node}") for node in range(50)]
    edges += [(str(rng.randrange(200)), str(rng.randrange(200))) for _ in range(100)]
    edges += [("alone", "alone"), ("", "hub"), ("", "hub")]
    components = connected_components(
        make_dataframe(spark, edges, "a string, b string")
    ).collect()
    assert reference_connected_components(components) == reference_connected_components(
        edges
    )
    assert len(components) == sum(map(len, reference_connected_components(edges)))


def test_ancestor_closure_uses_shortest_paths_with_cycles_and_multiple_parents(spark):
    edges = [(node, node + 1) for node in range(20)] + [
        (2, 15),
        (9, 5),
        (30, None),
        (31, 31),
        (3, None),
        (3, 4),
    ]
    expected = []
    for start in {node for node, _ in edges}:
        hops = {start: 0}
        for distance in range(len(edges)):
            frontier = [
                parent
                for node, parent in edges
                if hops.get(node) == distance and parent is not None
            ]
            hops = dict.fromkeys(frontier, distance + 1) | hops
        non_roots = {node for node, parent in edges if parent is not None}
        expected += [
            (start, ancestor, distance, ancestor not in non_roots)
            for ancestor, distance in hops.items()
        ]
    assert_same_rows(
        build_ancestor_closure(make_dataframe(spark, edges, "id int, parent int")),
        expected,
    )


def test_find_chain_roots_handles_long_chains_and_cycles(spark):
    parents = {node: node + 1 for node in range(70)} | {
        node: node + 1 for node in range(100, 140)
    }
    parents |= {140: 120, 200: 200, 300: None, 301: 300}

    def find_root(node):
        for hops in range(len(parents) + 1):
            if parents.get(node) is None:
                return node, hops
            node = parents[node]
        return None, None

    roots_df = find_chain_roots(
        make_dataframe(spark, parents.items(), "id int, parent int")
    )
    assert_same_rows(roots_df, [(node, *find_root(node)) for node in parents])


@pytest.mark.parametrize("sparse", [1, 4, 32])
def test_similar_name_components_match_pairs_within_edit_distance_two(spark, sparse):
    rng = Random(sparse)
    stems = ["".join(rng.choices("abé𠮷", k=rng.randint(1, 18))) for _ in range(300)]
    # Use two names per block so that transitive links cannot mask a missed pair.
    names = [
        (str(block), name)
        for block, stem in enumerate(stems)
        for name in (stem, add_random_typos(stem, rng))
    ]
    names += [
        ("crowded", add_random_typos(stem, rng))
        for stem in stems[:30]
        for _ in range(4)
    ]
    rows = [
        (block, name_id, name) for name_id, (block, name) in enumerate(names) if name
    ]
    expected = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and edit_distance(a[2], b[2]) <= 2
    ]
    edges = link_similar_names(
        make_dataframe(spark, rows, "block string, id int, name string"), sparse
    ).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        expected
    )


def test_duplicates_require_same_birth_date_and_place_and_match_transitively(spark):
    birth_date = date(2000, 1, 1)
    athletes = [
        ("Q3", "Mara Lind", birth_date, "Q7"),
        ("Q2", "MÁRA LINDT", birth_date, "Q7"),
        ("Q10", "Mára Lindtke", birth_date, "Q7"),
        ("Q4", "Mara Lind", date(2000, 1, 2), "Q7"),
        ("Q5", "Mara Lind", birth_date, "Q8"),
        ("Q6", "Mara Lind", birth_date, None),
        (None, "Mara Lind", birth_date, "Q7"),
        *(
            (f"Q2{i}", name, birth_date, "Q7")
            for i, name in enumerate(["", None, "Al", "Nora Lund"])
        ),
    ]
    schema = "wikidata_id_atleta string, nombre string, fecha_nacimiento date, wikidata_id_lugar string"
    groups_df = find_duplicate_groups(make_dataframe(spark, athletes, schema))
    assert_same_rows(
        groups_df, [(athlete_id, "Q10", 3) for athlete_id in ("Q3", "Q2", "Q10")]
    )


def test_sample_duplicate_groups_match_pairwise_comparison(
    spark, sample_dir, sample_store
):
    blocks = defaultdict(list)
    for athlete_id, name, _, birth_date, _, place_id in run_reference_sql(
        "silver_atleta", sample_dir
    )[1]:
        if name and None not in (athlete_id, birth_date, place_id):
            blocks[birth_date, place_id].append((athlete_id, name.upper()))
    pairs = [pair for block in blocks.values() for pair in combinations(block, 2)]
    groups = reference_connected_components(
        (a[0], b[0]) for a, b in pairs if edit_distance(a[1], b[1]) <= 2
    )
    expected = [
        (athlete_id, min(group), len(group)) for group in groups for athlete_id in group
    ]
    assert expected
    assert_same_rows(
        duplicate_athlete_groups(spark, sample_dir, sample_store), expected
    )


def test_podium_strength_matches_exact_pagerank(spark):
    rng = Random(4)
    medals = [
        (event, rng.choice([*"ABCDE", "", "N/A"]), medal)
        for event in range(60)
        for medal in MEDAL_TYPES * 2
    ]
    medals += [(0, "unbeaten", "gold"), (99, "unopposed", "bronze")]
    countries = sorted({country for _, country, _ in medals} - {"N/A"})
    best_rank = {}
    for event, country, medal in medals:
        if country in countries:
            key = (event, countries.index(country))
            best_rank[key] = min(best_rank.get(key, 2), MEDAL_TYPES.index(medal))
    size = len(countries)
    votes = np.zeros((size, size))
    for (event, loser), (other_event, winner) in permutations(best_rank, 2):
        votes[loser, winner] += (
            event == other_event and best_rank[event, winner] < best_rank[event, loser]
        )
    transitions = np.array(
        [
            weights / weights.sum() if weights.any() else np.full(size, 1 / size)
            for weights in votes
        ]
    )
    expected = np.linalg.solve(
        np.eye(size) - DAMPING * transitions.T, np.full(size, (1 - DAMPING) / size)
    )

    medals_df = make_dataframe(
        spark, medals, "wikidata_id_evento int, wikidata_id_pais string, tipo string"
    )
    actual = sorted(compute_podium_strength(medals_df).collect())
    assert [row[:3] for row in actual] == list(
        zip(countries, votes.sum(axis=0), votes.sum(axis=1), strict=True)
    )
    assert [row.strength for row in actual] == pytest.approx(expected, rel=1e-5)
