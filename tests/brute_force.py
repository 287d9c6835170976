"""Brute-force reference implementations of the library's distributed algorithms."""

from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import permutations
from math import asin, cos, radians, sin, sqrt


def distance_km(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat_a, lon_a), (lat_b, lon_b) = map(radians, a), map(radians, b)
    haversine = (
        sin((lat_b - lat_a) / 2) ** 2
        + cos(lat_a) * cos(lat_b) * sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371 * asin(sqrt(haversine))


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    prefix_len = next(
        (index for index, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_len:], b[prefix_len:]
    if not a or not b:
        return len(a + b) <= max_edits
    return max_edits > 0 and any(
        is_within_edit_distance(x, y, max_edits - 1)
        for x, y in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
    )


def components(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component."""
    component_by_node: dict[int, set[int]] = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in component_by_node.items()}


def page_ranks(edges: list[tuple[int, int, int]], iterations: int) -> dict[int, float]:
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def most_similar(
    visits: Iterable[tuple[int, int]], top_n: int
) -> list[tuple[int, int, int, int]]:
    """Return (hotel, rank, other hotel, shared guest count) from (user, hotel) pairs, ranked by Jaccard similarity."""
    guests = defaultdict(set)
    candidates_by_hotel = defaultdict(list)
    for user, hotel in visits:
        guests[hotel].add(user)
    for a, b in permutations(guests, 2):
        if (shared_count := len(guests[a] & guests[b])) >= 2:
            candidates_by_hotel[a].append(
                (-shared_count / len(guests[a] | guests[b]), b, shared_count)
            )
    return [
        (hotel, rank, other_hotel, shared_count)
        for hotel, candidates in candidates_by_hotel.items()
        for rank, (_, other_hotel, shared_count) in enumerate(
            sorted(candidates)[:top_n], 1
        )
    ]
