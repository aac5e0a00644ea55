"""Validate graph algorithms against brute force on random graphs, long chains, hubs and cycles."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from addrecon.operators import graphs, lineage
from addrecon.queries import history
from tests.compare import to_multiset, get_reference_rows
from tests.extracts import ExtractBuilder, days_ago, make_df


def generate_edges(seed, node_id_limit, edge_count):
    rng = random.Random(seed)
    return [tuple(rng.sample(range(-5, node_id_limit), 2)) for _ in range(edge_count)]


def generate_shuffled_chain(length):
    return list(pairwise(random.Random(0).sample(range(2**62), length)))


def make_edges_df(spark, edges, *column_names):
    rows = ({"property_id": a, "lot_id": b} for a, b in edges)
    return (
        make_df(spark, "reg_property_lot", *rows).drop("end_date").toDF(*column_names)
    )


def reference_components(edges):
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def reference_origins(edges):
    nearest = {
        node: (0, node) for node in {a for a, _ in edges} - {b for _, b in edges}
    }
    changed = True
    while changed:
        changed = False
        for parent, node in edges:
            if parent in nearest and (
                candidate := (nearest[parent][0] + 1, nearest[parent][1])
            ) < nearest.get(node, (len(edges) + 1,)):
                nearest[node], changed = candidate, True
    return [(node, root, hops) for node, (hops, root) in nearest.items() if hops]


@pytest.fixture
def passes(monkeypatch):
    """Record the names of the tables staged by the graph algorithms."""
    staged_names = []
    original_stage = graphs.stage

    def recording_stage(df, name):
        staged_names.append(name)
        return original_stage(df, name)

    monkeypatch.setattr(graphs, "stage", recording_stage)
    monkeypatch.setattr(lineage, "stage", recording_stage)
    return staged_names


CYCLE_EDGES = [(n, (n + 1) % 7) for n in range(7)]
GRAPHS = {
    "sparse": generate_edges(1, 400, 300),
    "dense with cycles": generate_edges(2, 150, 300),
    "long chain": generate_shuffled_chain(1000),
    "hub": [(n, 0) for n in range(1, 300)] + [(0, -n) for n in range(1, 300)],
    "ring without an origin": [*CYCLE_EDGES, (3, 50), (60, 61)],
    "ring with an origin": [*CYCLE_EDGES, (50, 3)],
}


@pytest.mark.parametrize("name", ["sparse", "long chain", "hub"])
def test_connected_components(spark, many_partitions, passes, monkeypatch, name):
    monkeypatch.setattr(graphs, "FEW_EDGES", 5)
    nodes_by_component = defaultdict(list)
    for node, component in graphs.connected_components(
        make_edges_df(spark, GRAPHS[name], "a", "b")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_components(GRAPHS[name]))
    )
    assert passes.count("groups") < 20


def test_connected_components_when_edges_exceed_task_memory_limit(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    monkeypatch.setattr(graphs, "EDGES_IN_MEMORY", 200)
    monkeypatch.setattr(graphs, "FEW_EDGES", 0)
    components_df = graphs.connected_components(
        make_edges_df(spark, generate_shuffled_chain(300), "a", "b")
    )
    assert [
        row["count"] for row in components_df.groupBy("component").count().collect()
    ] == [300]


@pytest.mark.parametrize("name", GRAPHS)
def test_find_nearest_roots(spark, passes, name):
    roots_df = graphs.find_nearest_roots(
        make_edges_df(spark, GRAPHS[name], "parent", "node")
    )
    assert to_multiset(roots_df.collect()) == to_multiset(
        reference_origins(GRAPHS[name])
    )
    assert len(passes) < 20


def test_successors_converge_in_few_iterations_for_long_chain_and_hot_lot(
    spark, passes
):
    chain_ids = range(500)
    hot_lot_property_ids = range(1000, 21_000)
    properties = [
        {"property_id": n, "end_date": days_ago(1)}
        for n in [*chain_ids, *hot_lot_property_ids]
    ] + [{"property_id": 500}]
    links = [{"property_id": 500, "lot_id": -1}]
    links += [
        {"property_id": n, "lot_id": -1, "end_date": days_ago(n)}
        for n in hot_lot_property_ids
    ]
    links += [
        {"property_id": n, "lot_id": n, "end_date": days_ago(1)} for n in chain_ids
    ]
    links += [{"property_id": n + 1, "lot_id": n} for n in chain_ids]
    successors_df = lineage.find_successors(
        make_df(spark, "reg_property", *properties),
        make_df(spark, "reg_property_lot", *links),
    )
    assert to_multiset(successors_df.collect()) == to_multiset(
        [(n, 500, 500 - n) for n in chain_ids]
        + [(n, 500, 1) for n in hot_lot_property_ids]
    )
    assert passes.count("successors") < 15


def test_successors_match_reference_on_random_graph_of_mostly_expired_properties(
    spark, tmp_path
):
    rng, extract = random.Random(3), ExtractBuilder()
    for n in range(150):
        extract.add(
            "reg_property", property_id=n, end_date=days_ago(1) if n % 15 else None
        )
    for _ in range(330):
        extract.add(
            "reg_property_lot",
            property_id=rng.randrange(155),
            lot_id=rng.randrange(150),
            end_date=rng.choice([None, *map(days_ago, range(5))]),
        )
    data_dir = extract.write(tmp_path)
    assert to_multiset(
        history.successor_properties(spark, data_dir).collect()
    ) == to_multiset(get_reference_rows(data_dir, "successor_properties"))
