"""Pure Python reference implementations that share no code with the library."""

import csv
import datetime
import gzip
import heapq
import json
import math
import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import cached_property
from itertools import combinations, groupby
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

Graph = Mapping[str, Mapping[str, int]]


class Tables:
    """A directory of Parquet tables, read without Spark."""

    def __init__(self, folder: Path):
        self.path = str(folder)

    def __getitem__(self, name: str) -> list[dict]:
        """Return a table's rows, sorted by its first column."""
        table = pq.read_table(f"{self.path}/{name}.parquet")
        return table.sort_by(table.column_names[0]).to_pylist()

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for file in Path(self.path).glob("*.parquet"):
                connection.read_parquet(str(file)).create_view(file.stem)
            return pa.table(connection.sql(statement))

    def names(self, table_name: str = "cities") -> set[str]:
        return {(row["city"] or "").strip().lower() for row in self[table_name]} - {""}

    @cached_property
    def pages(self) -> set[str]:
        return {
            row["content"] for row in self["wet_records"] if is_kept(row["content"])
        }

    @cached_property
    def city_edges(self) -> dict[tuple[str, str], int]:
        return compute_edge_weights(self.pages, self.names())

    @cached_property
    def city_graph(self) -> Graph:
        return build_graph(self.city_edges)

    @cached_property
    def valid_rows(self) -> list[dict]:
        """The valid edge rows in line order, each with its sorted endpoints in ``pair``."""
        return [
            {**row, "pair": tuple(sorted((row["src"], row["dst"])))}
            for row in self["edge_rows"]
            if None not in row.values()
            and row["src"] != row["dst"]
            and row["weight"] > 0
        ]

    @cached_property
    def place_edges(self) -> dict[tuple[str, str], int]:
        return {row["pair"]: row["weight"] for row in self.valid_rows}

    @cached_property
    def place_graph(self) -> Graph:
        return build_graph(self.place_edges)

    @cached_property
    def places(self) -> dict[str, dict]:
        return {
            row["city"].lower(): row
            for row in self["places"]
            if row["city"] is not None
        }

    @cached_property
    def latest_files(self) -> dict[str, dict]:
        by_time = sorted(self["wet_files"], key=lambda row: row["delivered_at"])
        return {row["file_path"]: row for row in by_time}

    @cached_property
    def adjacency(self) -> dict[str, set[str]]:
        neighbors = defaultdict(set)
        for row in self["adjacency_lines"]:
            if names := split_line(row["line_text"]):
                neighbors[names[0]] |= set(names) - {names[0]}
        return dict(neighbors)

    @cached_property
    def requests(self) -> dict[int, tuple]:
        """The lowercased start and target cities, keyed by request ID."""
        return {
            row["request_id"]: tuple(
                name and name.lower()
                for name in (row["start_city"], row["target_city"])
            )
            for row in self["search_requests"]
        }


def host(content: str) -> str:
    match = re.search(r"WARC-Target-URI: https?://([a-z0-9.]*)/", content)
    return match[1] if match else ""


def is_kept(content: str) -> bool:
    return ".au" in host(content)


def tokens(text: str) -> list[str]:
    return [word.lower() for word in re.findall(r"\w+", text, re.ASCII)]


def split_line(line: str) -> list[str]:
    return re.findall(r"\S+", line, re.ASCII)


def parse_timestamp(text: str | None) -> datetime.datetime | None:
    if not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", text or "", re.ASCII):
        return None
    try:
        return datetime.datetime(
            *map(int, re.findall(r"\d+", text)), tzinfo=datetime.UTC
        )
    except ValueError:
        return None


def parse_fetch_time(content: str) -> datetime.datetime | None:
    match = re.search(r"WARC-Date: ([^\r\n]*)", content)
    return parse_timestamp(match and match[1])


def extract_name_pairs(page: str, names: set[str]) -> Iterable[tuple[str, str]]:
    return combinations(sorted(names.intersection(tokens(page))), 2)


def compute_edge_weights(
    pages: Iterable[str], names: set[str]
) -> dict[tuple[str, str], int]:
    counts = Counter(
        pair for page in set(pages) for pair in extract_name_pairs(page, names)
    )
    return {pair: 2 * count for pair, count in counts.items()}


def edge_rows(edges: Mapping[tuple[str, str], int]) -> list[tuple]:
    return [(*pair, weight) for pair, weight in edges.items()]


def build_graph(edges: Mapping[tuple[str, str], int]) -> Graph:
    graph = defaultdict(dict)
    for (src, dst), weight in edges.items():
        graph[src][dst] = graph[dst][src] = weight
    return dict(graph)


def decode_file(path: str, payload: bytes | None) -> str | None:
    """Decode a file to text; return ``None`` if it has no bytes or cannot be decompressed."""
    if not payload:
        return None
    try:
        data = gzip.decompress(payload) if path.endswith(".gz") else payload
    except (OSError, EOFError, zlib.error):
        return None
    return data.decode(errors="replace")


def split_chunks(text: str | None) -> list[str]:
    chunks = (text or "").split("WARC/1.0")
    while chunks and not chunks[-1]:
        chunks.pop()
    return chunks


def split_warc_records(text: str | None) -> list[str]:
    return re.split(r"(?:\A|(?<=\r\n\r\n))WARC/1\.0(?=\r\n)", text or "")[1:]


def parse_gazetteer_line(line: bytes) -> tuple | None:
    """Parse a gazetteer line into nine typed fields; return ``None`` if it is malformed."""
    fields = [
        field or None for field in next(csv.reader([line.decode(errors="replace")]))
    ]
    if len(fields) != 9:
        return None
    for index, field_type in ((1, float), (2, float), (7, int), (8, int)):
        if fields[index] is not None:
            if not set(fields[index]) <= set("0123456789+-.eE"):
                return None
            try:
                fields[index] = field_type(fields[index])
            except ValueError:
                return None
            if field_type is int and not -(2**63) <= fields[index] < 2**63:
                return None
    return (fields[0] and fields[0].lower(), *fields[1:])


def compute_distances(
    graph: Mapping, start: str | None, max_hops: float = math.inf
) -> dict[str, int]:
    """Return hop counts from ``start`` in BFS order; empty if it has no adjacency list."""
    distances = {start: 0} if start in graph else {}
    queue = list(distances)
    for node in queue:
        for neighbor in graph.get(node, ()):
            if neighbor not in distances and distances[node] < max_hops:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
    return distances


def separation(
    graph: Mapping, distances: Mapping[str, int], target: str | None
) -> tuple:
    """Return ``(found, hops, separation, directions)``, given the distances from the start node."""
    hops = distances.get(target)
    if not hops:
        return (False, None, None, 0)
    parents = [
        node
        for node in distances
        if distances[node] == hops - 1 and target in graph.get(node, ())
    ]
    return (True, hops, hops - 1, len(parents))


def corridors(graph: Graph, requests: Iterable, max_hops: int = 21) -> list[tuple]:
    """Return the edges on the shortest paths for each distinct ``(start, target)`` pair."""
    requests = set(map(tuple, requests))
    distances = {
        end: compute_distances(graph, end, max_hops) for end in set().union(*requests)
    }
    return [
        (start, target, hops, step + 1, node, neighbor)
        for start, target in requests
        if (hops := distances[start].get(target))
        for node, step in distances[start].items()
        if distances[target].get(node) == hops - step
        for neighbor in graph[node]
        if distances[target].get(neighbor) == hops - step - 1
    ]


def count_shortest_paths(
    graph: Graph, start: str
) -> tuple[dict[str, int], dict[str, int]]:
    hops, counts = compute_distances(graph, start), {}
    for node in hops:
        counts[node] = (
            sum(counts[parent] for parent in graph[node] if hops[parent] < hops[node])
            or 1
        )
    return hops, counts


def betweenness(graph: Graph) -> dict[str, float]:
    scores = dict.fromkeys(graph, 0.0)
    for start in graph:
        hops, counts = count_shortest_paths(graph, start)
        dependency = {}
        for node in reversed(hops):
            children = (child for child in graph[node] if hops[child] > hops[node])
            dependency[node] = sum(
                counts[node] / counts[child] * (1 + dependency[child])
                for child in children
            )
            if node != start:
                scores[node] += dependency[node] / 2
    return scores


def compute_least_costs(graph: Graph, start: str) -> dict[str, float]:
    costs = {}
    heap = [(0.0, start)] if start in graph else []
    while heap:
        cost, node = heapq.heappop(heap)
        if node not in costs:
            costs[node] = cost
            for neighbor, weight in graph[node].items():
                heapq.heappush(heap, (cost + 1 / weight, neighbor))
    return costs


def find_components(graph: Graph) -> dict[str, str]:
    labels = {}
    for node in sorted(graph):
        if node not in labels:
            labels |= dict.fromkeys(compute_distances(graph, node), node)
    return labels


def modularity(
    edges: Mapping[tuple[str, str], int], community: Mapping[str, str]
) -> float:
    total = sum(edges.values())
    internal_weight = 0
    volumes = Counter()
    for (src, dst), weight in edges.items():
        internal_weight += weight * (community[src] == community[dst])
        volumes[community[src]] += weight
        volumes[community[dst]] += weight
    return internal_weight / total - sum(
        (volume / (2 * total)) ** 2 for volume in volumes.values()
    )


def compute_edge_strengths(
    edges: Mapping[tuple[str, str], int],
) -> dict[tuple[str, str], tuple]:
    """Return the min-max normalised weight and the strength of each edge."""
    low = min(edges.values(), default=0)
    high = max(edges.values(), default=0)
    normalised = {
        pair: (w - low) / (high - low) if high > low else None
        for pair, w in edges.items()
    }
    return {
        pair: (x, math.sqrt(x if x and x > 0.25 else 0.001))
        for pair, x in normalised.items()
    }


def pixels(
    edges: Mapping[tuple[str, str], int], places: Mapping, scale: int
) -> list[tuple]:
    pixel_coords = {
        name: (math.floor(scale * row["lng"]), math.floor(scale * row["lat"]))
        for name, row in places.items()
        if None not in (row["lat"], row["lng"])
        and abs(row["lat"]) <= 90
        and abs(row["lng"]) <= 180
    }
    weights = defaultdict(list)
    for (src, dst), weight in edges.items():
        if src in pixel_coords and dst in pixel_coords:
            axes = list(zip(pixel_coords[src], pixel_coords[dst]))
            n = max(1, *(abs(q - p) for p, q in axes))
            line = (
                [math.floor(p + (q - p) * i / n + 0.5) for i in range(n + 1)]
                for p, q in axes
            )
            for pixel in set(zip(*line)):
                weights[pixel].append(weight)
    return [
        (*pixel, len(values), sum(values), max(values))
        for pixel, values in weights.items()
    ]


def parse_geojson_features(text: str, strict: bool = False) -> list | None:
    """Extract features from concatenated Features and FeatureCollections; ``None`` if invalid."""
    remaining = text.removeprefix("\ufeff")
    values = []
    while remaining := remaining.lstrip(" \t\r\n"):
        try:
            value, end = json.JSONDecoder().raw_decode(remaining)
        except ValueError:
            return None
        values.append(value if isinstance(value, dict) else {})
        remaining = remaining[end:]
    types = [value.get("type") for value in values]
    if not types or set(types) - {"Feature", "FeatureCollection"}:
        return None
    if strict and types != ["FeatureCollection"]:
        return None
    return [feature for value in values for feature in value.get("features", [value])]


def rasterize_polygons(polygons: list, scale: int) -> list[tuple[int, int, int]]:
    """Return ``(y, x_from, x_to)`` runs by testing the centre of every pixel near the polygons."""
    points = [point for rings in polygons for ring in rings or () for point in ring]
    if not points:
        return []
    xs, ys = (
        range(int(min(axis) * scale) - 2, int(max(axis) * scale) + 2)
        for axis in zip(*points)
    )
    runs = []
    for y in ys:
        lat, covered = (y + 0.5) / scale, set()
        for rings in filter(None, polygons):
            interiors = []
            for ring in rings:
                edges = [
                    (p, q)
                    for p, q in zip(ring, ring[1:] + ring)
                    if (p[1] > lat) != (q[1] > lat)
                ]
                crossings = sorted(
                    p[0] + (q[0] - p[0]) * (lat - p[1]) / (q[1] - p[1])
                    for p, q in edges
                )
                interiors.append(
                    {x for x in xs if bisect_left(crossings, (x + 0.5) / scale) % 2}
                )
            covered |= interiors[0].difference(*interiors[1:])
        for _, run in groupby(
            enumerate(sorted(covered)), lambda pair: pair[1] - pair[0]
        ):
            run = [x for _, x in run]
            runs.append((y, run[0], run[-1]))
    return runs


def area_under_curve(positives: Iterable[float], negatives: Iterable[float]) -> float:
    negatives, positives = sorted(negatives), list(positives)
    twice_u_statistic = sum(
        bisect_left(negatives, x) + bisect_right(negatives, x) for x in positives
    )
    return twice_u_statistic / (2 * len(positives) * len(negatives))
