"""Connected components, compared with a search through the graph."""

from __future__ import annotations

import random

import pytest

from quarry.llm import components


@pytest.mark.parametrize("held", [components.HELD_EDGES, 40])
def test_components_equal_a_plain_search(spark, monkeypatch, held):
    monkeypatch.setattr(components, "HELD_EDGES", held)  # 40: the edges need several tasks and rounds
    draw = random.Random(3)
    edges = [(i, i + 1) for i in range(0, 60)] + [(draw.randrange(100, 200), draw.randrange(100, 200)) for _ in range(60)]
    edges += edges[:5] + [(300, 300)]
    beside = {}
    for a, b in edges:
        if a != b:
            beside.setdefault(a, set()).add(b)
            beside.setdefault(b, set()).add(a)
    least = {}
    for start in sorted(beside):
        queue = [start] if start not in least else []
        while queue:
            node = queue.pop()
            if node not in least:
                least[node] = start
                queue.extend(beside[node])
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted(least.items())


def test_no_edges(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
