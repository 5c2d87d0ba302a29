"""Brute-force reference implementations used to verify the distributed algorithms."""

import csv
import io
import math
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable
from datetime import date

Position = tuple[float, float]


def distance_km(a: Position, b: Position) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    sin_half_dlat = math.sin((lat2 - lat1) / 2)
    sin_half_dlon = math.sin((lon2 - lon1) / 2)
    half_chord = math.sqrt(
        sin_half_dlat**2 + sin_half_dlon**2 * math.cos(lat1) * math.cos(lat2)
    )
    return 2 * 6372.8 * math.asin(min(half_chord, 1))


def neighbours(edges: Iterable[tuple]) -> dict[Hashable, set]:
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return dict(adjacency)


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    adjacency, labels = neighbours(edges), {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack.extend(adjacency[node])
    return labels


def pagerank(edges: Iterable[tuple], iterations: int) -> dict:
    adjacency = neighbours(edges)
    ranks = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        ranks = {
            node: 0.15 / len(adjacency)
            + 0.85 * sum(ranks[n] / len(adjacency[n]) for n in adjacent)
            for node, adjacent in adjacency.items()
        }
    return ranks


def density_clusters(
    points: dict[int, Position], radius_km: float, min_points: int
) -> list[tuple]:
    in_radius = {
        a: [b for b in points if distance_km(points[a], points[b]) <= radius_km]
        for a in points
    }
    core = {point for point in points if len(in_radius[point]) >= min_points}
    labels = components((a, b) for a in core for b in in_radius[a] if b in core)
    rows = []
    for point in points:
        cluster = min(
            (labels[other] for other in in_radius[point] if other in core), default=None
        )
        point_type = (
            "core" if point in core else "noise" if cluster is None else "border"
        )
        rows.append((point, point_type, cluster))
    return rows


def parse_review_records(contents: Iterable[str]) -> tuple[set[tuple], int]:
    """Return the distinct valid reviews in the files and the number of invalid records."""
    valid_reviews, n_invalid = set(), 0
    for content in contents:
        records = list(csv.reader(io.StringIO(content, newline=""), delimiter="\t"))
        for record in filter(None, records[1:]):
            try:
                listing_id, review_id, day, reviewer_id, name, comments = record
                ids = _id(review_id), _id(listing_id)
                valid_reviews.add(
                    (
                        *ids,
                        _parse_date(day),
                        _id(reviewer_id),
                        name or None,
                        comments or None,
                    )
                )
            except ValueError:
                n_invalid += 1
    return valid_reviews, n_invalid


def _id(text: str) -> int:
    if not re.fullmatch("[0-9]+", text) or int(text) >= 2**63:
        raise ValueError(text)
    return int(text)


def _parse_date(text: str) -> date:
    parsed = date.fromisoformat(text)
    if str(parsed) != text:
        raise ValueError(text)
    return parsed
