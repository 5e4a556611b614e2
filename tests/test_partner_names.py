"""Compare the graph and fuzzy matching operators with brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import pytest

from monthbook.analytics.partner_names import suggest_partner_mappings
from monthbook.operators.graphs import connected_components, resolve_roots
from tests.support import to_multiset, make_feed_row, values


def reference_root(node: str, parents: dict[str, str]) -> tuple[str, str, int, bool]:
    path = [node]
    while path[-1] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    has_cycle = path[-1] in parents
    root = min(path[path.index(parents[path[-1]]) :]) if has_cycle else path[-1]
    return node, root, path.index(root), has_cycle


def test_resolve_roots_on_long_chains_large_cycles_and_random_edges(frame):
    rng = random.Random(3)
    names = [f"n{number}" for number in rng.sample(range(1000), 400)]
    chain = names[:150]
    cyclic_chain = names[150:250]
    random_nodes = names[250:]
    parents = dict(zip(chain, chain[1:])) | dict(
        zip(cyclic_chain, [*cyclic_chain[1:], cyclic_chain[30]])
    )
    parents |= {
        name: rng.choice([other for other in random_nodes if other != name])
        for name in random_nodes[3:]
    }
    parents |= {"a": "b", "b": "a"}
    roots_df = resolve_roots(frame("node string, parent string", *parents.items()))
    assert to_multiset(roots_df) == to_multiset(
        reference_root(node, parents) for node in parents
    )


def test_connected_components_on_long_path_star_and_random_edges(frame):
    rng = random.Random(4)
    names = [f"n{number}" for number in rng.sample(range(1000), 500)]
    edges = [
        *zip(names[:200], names[1:200]),
        *(("star", name) for name in names[200:300]),
        ("alone", "alone"),
    ]
    edges += [tuple(rng.sample(names[300:], 2)) for _ in range(120)]
    components = {name: {name} for edge in edges for name in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (name, min(component))
        for name, component in components.items()
        if name != min(component)
    ]
    assert to_multiset(
        connected_components(frame("a string, b string", *edges)), "node", "root"
    ) == to_multiset(expected)


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a) + len(b)
    return min(
        edit_distance(a[1:], b) + 1,
        edit_distance(a, b[1:]) + 1,
        edit_distance(a[1:], b[1:]) + (a[0] != b[0]),
    )


@pytest.mark.parametrize("max_distance", [1, 2])
def test_suggested_mappings_match_brute_force(spark, tables, max_distance):
    rng = random.Random(max_distance)
    alphabet = "abB É😀\t"

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(name) + 1)
            name = (
                name[:index]
                + rng.choice(["", *alphabet])
                + name[index + rng.randrange(2) :]
            )
        return name

    def find_closest_match(name: str) -> tuple[str | None, int | None]:
        lowercase_map = str.maketrans(ascii_uppercase, ascii_lowercase)
        distance, best_match = min(
            (
                edit_distance(
                    *(x.strip(" ").translate(lowercase_map) for x in (name, k))
                ),
                k,
            )
            for k in known_names
        )
        return (best_match, distance) if distance <= max_distance else (None, None)

    known_names = [
        "".join(rng.choices(alphabet, k=size % 13)) + rng.choice(["", " Ltd"])
        for size in range(39)
    ]
    feed_names = [add_typos(name) for name in known_names * 6] + [
        "",
        "  ",
        "far from every name",
    ]
    data_dir = tables(
        partner_map=[
            {"partner": name} for name in [*known_names, *known_names[:5], None]
        ],
        inline_fact=[
            make_feed_row("2022-07", "ar", partner=name)
            for name in [*feed_names[::2], None]
        ],
        ecomm_fact=[
            make_feed_row("2022-07", partner=name) for name in feed_names[1::2]
        ],
    )
    expected = [
        (name, row_count, *find_closest_match(name))
        for name, row_count in Counter(feed_names).items()
        if name not in known_names
    ]
    assert sorted(
        values(suggest_partner_mappings(spark, data_dir, max_distance))
    ) == sorted(expected)
