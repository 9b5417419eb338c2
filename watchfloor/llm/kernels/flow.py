"""Token allocation for a data mix, computed from per-source and per-pattern totals.

A pattern is a combination of sources.
"""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping
from fractions import Fraction

Source = Hashable
Pattern = tuple[Source, ...]

# Number of increments in repetition cost for each pass over a pattern.
STEPS_PER_PASS = 16


def allocate_capped_targets(
    budget: Fraction, weights: Mapping[Source, Fraction], caps: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, redistributing any excess over a cap to the other sources."""
    targets = dict.fromkeys(weights, Fraction(0))
    remaining_weight = sum(weights.values())
    active_sources = [source for source, weight in weights.items() if weight]
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        targets[source] = min(
            budget * weights[source] / remaining_weight, Fraction(caps[source])
        )
        budget -= targets[source]
        remaining_weight -= weights[source]
    return targets


def min_cost_max_flow(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[Source, dict[Pattern, int]]:
    """Compute how many tokens each source takes from each pattern, using min-cost max-flow.

    Tokens enter a pattern through parallel edges of increasing cost, each with a capacity of 1/16
    of the pattern size, so the cost is convex in the number of passes. They then flow at zero cost
    to any of the pattern's sources, up to that source's quota. Only the first edge of a path has a
    cost, so any path through the cheapest edge that still reaches an unfilled quota is a shortest
    augmenting path.
    """
    flow: dict[Source, dict[Pattern, int]] = {
        source: defaultdict(int) for source in quotas
    }
    remaining_quotas, blocked = dict(quotas), set()
    for step in range(max_passes * STEPS_PER_PASS):
        for pattern, size in pattern_sizes.items():
            capacity = (
                size * (step + 1) // STEPS_PER_PASS - size * step // STEPS_PER_PASS
            )
            while capacity and (
                path := _find_augmenting_path(pattern, flow, remaining_quotas, blocked)
            ):
                # Each pattern after the first reroutes flow away from the preceding source.
                reverse_edges = [
                    (supplier, source)
                    for (_, source), (supplier, _) in zip(path, path[1:])
                ]
                last_source = path[-1][1]
                bottleneck = min(
                    capacity,
                    remaining_quotas[last_source],
                    *(flow[src][supplier] for supplier, src in reverse_edges),
                )
                for supplier, source in path:
                    flow[source][supplier] += bottleneck
                for supplier, source in reverse_edges:
                    flow[source][supplier] -= bottleneck
                remaining_quotas[last_source] -= bottleneck
                capacity -= bottleneck
    return {
        source: {p: n for p, n in allocation.items() if n}
        for source, allocation in flow.items()
    }


def _find_augmenting_path(
    start: Pattern,
    flow: Mapping[Source, Mapping[Pattern, int]],
    remaining_quotas: Mapping[Source, int],
    blocked: set[Source],
) -> list[tuple[Pattern, Source]]:
    """Find a path to an unfilled quota by breadth-first search and return its forward edges.

    If there is no such path, add the visited sources to ``blocked`` and return an empty list.
    """
    paths = {source: [(start, source)] for source in start if source not in blocked}
    queue = deque(paths)
    while queue:
        source = queue.popleft()
        if remaining_quotas[source]:
            return paths[source]
        for pattern in filter(flow[source].get, flow[source]):
            for neighbor in pattern:
                if neighbor not in paths and neighbor not in blocked:
                    paths[neighbor] = [*paths[source], (pattern, neighbor)]
                    queue.append(neighbor)
    blocked.update(paths)
    return []
