"""Brute-force reference implementations for testing the operators."""

import math
from collections.abc import Hashable, Iterable


def great_circle_km(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> float:
    """Compute the great-circle distance in km from the chord length between two points on the unit sphere."""

    def to_unit_vector(lat: float, lon: float) -> tuple[float, float, float]:
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(
            min(1.0, math.dist(to_unit_vector(*point_a), to_unit_vector(*point_b)) / 2)
        )
    )


def find_components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Return the connected components of an undirected edge list."""
    component_by_node: dict[Hashable, frozenset] = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def group_by_label(
    labelled_items: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Group ``(item, label)`` pairs into one set of items per label."""
    items_by_label: dict[Hashable, set] = {}
    for item, label in labelled_items:
        items_by_label.setdefault(label, set()).add(item)
    return set(map(frozenset, items_by_label.values()))
