"""Shortest-path and degrees-of-separation queries between places."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placeweave.graph import distances, landmarks, routes, search
from placeweave.graph.adjacency_store import store_adjacency
from placeweave.graph.arc_store import ArcStore
from placeweave.graph.two_sided import BidirectionalSearch
from placeweave.operators import edges, gazetteer, spelling
from placeweave.plans import inputs
from placeweave.sources.tables import read_table
from placeweave.workspace import new_scratch_path


def bfs_distances(
    spark: SparkSession,
    tables: str,
    start: str = "abervarn",
    max_hops: int = search.MAX_HOPS,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute hops from ``start`` over the adjacency lists. Reuse ``out_dir`` to resume a run."""
    reached = search.bfs_distances(
        inputs.load_adjacency_lists(spark, tables),
        start,
        max_hops=max_hops,
        state_dir=out_dir or new_scratch_path(spark, "search"),
    )
    return reached.select("node", "distance")


def bfs_distances_parity(
    spark: SparkSession, tables: str, start: str = "abervarn"
) -> DataFrame:
    """Run the BFS that stalls at vertices with an even parent count, to verify legacy results."""
    return search.bfs_distances(
        inputs.load_adjacency_lists(spark, tables), start, merge="parity"
    )


def bfs_round_states(
    spark: SparkSession, tables: str, start: str = "abervarn", iterations: int = 3
) -> DataFrame:
    """Return the full BFS state after initialization and after each of ``iterations`` rounds."""
    states = search.bfs_states(
        inputs.load_adjacency_lists(spark, tables), start, iterations
    )
    snapshots = (
        state.select(
            F.lit(rounds_done).alias("rounds_done"), "node", "distance", "status"
        )
        for rounds_done, state in enumerate(states)
    )
    return reduce(DataFrame.union, snapshots)


def bfs_trace(
    spark: SparkSession, tables: str, start: str = "abervarn", target: str = "ulmethal"
) -> DataFrame:
    """Report the frontier size, values processed and target hits for each BFS iteration."""
    return search.bfs_trace(inputs.load_adjacency_lists(spark, tables), start, target)


def most_asked_separations(spark: SparkSession, tables: str, top: int = 3) -> DataFrame:
    """Compute separations for the ``top`` most requested pairs from a shared adjacency store.

    Each search starts from the name that sorts first, since edges usually point in that direction.
    """
    pairs = (
        inputs.requests(spark, tables)
        .filter("start != target")
        .selectExpr(
            "least(start, target) AS start", "greatest(start, target) AS target"
        )
    )
    ranked_pairs = (
        pairs.groupBy("start", "target")
        .count()
        .orderBy(F.desc("count"), "start", "target")
    )
    store = store_adjacency(
        inputs.load_adjacency_lists(spark, tables), new_scratch_path(spark, "adjacency")
    )
    report = spark.createDataFrame(
        [],
        "start_city string, target_city string, n_requests bigint, hops int, directions bigint",
    )
    for start, target, n_requests in ranked_pairs.take(top):
        separation = search.degrees_of_separation(store, start, target)
        report = report.union(
            separation.withColumn("n_requests", F.lit(n_requests))[report.columns]
        )
    return report


def batch_separation(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each request's directed and undirected separation in the crawl's city graph."""
    graph = inputs.city_graph(spark, tables)
    return distances.compute_separations_by_mode(graph, inputs.requests(spark, tables))


def two_sided_separation(
    spark: SparkSession, tables: str, max_hops: int = search.MAX_HOPS
) -> DataFrame:
    """Return exact hops in the place graph and the visited vertex count per distinct request."""
    store = ArcStore(spark, new_scratch_path(spark, "place-graph"))
    store.add(edges.canonicalize_pairs(read_table(spark, tables, "edge_rows")))
    separations = BidirectionalSearch(
        store, inputs.requests(spark, tables), max_hops
    ).answers()
    return separations.withColumnsRenamed(
        {"start": "start_city", "target": "target_city"}
    )


def approx_separation(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each request's hop count in the large place graph as a tight upper bound."""
    graph = inputs.place_graph(spark, tables)
    estimates = landmarks.estimate_hops(graph, inputs.requests(spark, tables))
    return estimates.select("request_id", "connected", "est_hops")


def correct_request_names(
    spark: SparkSession, tables: str, max_edits: int = 2
) -> DataFrame:
    """Suggest a spelling correction for each requested name not found in any gazetteer."""
    endpoints = F.array(
        spelling.normalize_name("start_city"), spelling.normalize_name("target_city")
    )
    requested_names = (
        read_table(spark, tables, "search_requests")
        .select("request_id", F.explode(endpoints).alias("typed_name"))
        .filter("typed_name IS NOT NULL")
        .groupBy("typed_name")
        .agg(F.count_distinct("request_id").alias("n_requests"))
    )
    known_places = read_table(spark, tables, "cities").union(
        read_table(spark, tables, "places")
    )
    known_names = known_places.select(spelling.normalize_name("city").alias("name"))
    return spelling.suggest_names(requested_names, known_names, max_edits)


def separation_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the distribution of degrees of separation over all city pairs in the crawl."""
    return distances.separation_distribution(inputs.city_graph(spark, tables))


def shortest_routes(
    spark: SparkSession, tables: str, start: str = "korrithal"
) -> DataFrame:
    """Return a shortest path from ``start`` to each reachable place and the count of such paths."""
    return routes.shortest_routes(inputs.place_graph(spark, tables), start)


def strongest_routes(
    spark: SparkSession, tables: str, start: str = "abervarn"
) -> DataFrame:
    """Compute weighted shortest paths from ``start``, where higher-weight edges cost less."""
    return routes.strongest_routes(inputs.place_graph(spark, tables), start)


def nearest_major_place(
    spark: SparkSession, tables: str, min_population: int = gazetteer.MAJOR_POPULATION
) -> DataFrame:
    """Return each place's nearest major place by hop count, or null if none is reachable."""
    nodes, links = edges.build_undirected_graph(read_table(spark, tables, "edge_rows"))
    major_places = inputs.places(spark, tables).filter(
        gazetteer.is_major(min_population, False)
    )
    nearest = routes.nearest_centres(links, major_places.selectExpr("city AS node"))
    return nodes.join(nearest, "node", "left").select("node", "centre", "hops")


def ego_network(
    spark: SparkSession, tables: str, centre: str = "sarnokeld", radius: int = 2
) -> DataFrame:
    """Extract the subgraph within ``radius`` hops of ``centre``, for mapping its surroundings."""
    return edges.extract_ego_network(inputs.place_graph(spark, tables), centre, radius)
