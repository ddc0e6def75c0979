"""Low-dimensional vertex embeddings in which adjacent vertices have similar vectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placeweave.graph.arcs import laid_out, iterate_until_converged
from placeweave.operators.edges import symmetrize_edges
from placeweave.workspace import checkpoint


def graph_embeddings(
    edges: DataFrame, dimensions: int = 16, steps: int = 6
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each ``node``.

    Each vector is initialized from a hash of the vertex name, then replaced ``steps`` times by the
    normalized sum of itself and its neighbors' vectors (based on Rychalska et al., 2021). There are
    no random walks or negative samples, so each step is one join and the result is deterministic.

    Propagation alone would oversmooth the neighbors of a large hub into the same vector. To prevent
    this, each vertex's initial vector is added back at the end, weighted by its average neighbor
    degree divided by the vertex count.
    """
    vector_columns = [f"x{index}" for index in range(dimensions)]
    norm_expr = f"sqrt({' + '.join(f'{column} * {column}' for column in vector_columns)}) AS length"
    # Components are uniform around zero, scaled so that an initial vector has roughly unit norm.
    init_exprs = {
        column: f"xxhash64(node, '{column}') * {(3 / dimensions) ** 0.5 / 2**63}"
        for column in vector_columns
    }

    def normalize(vectors: DataFrame) -> DataFrame:
        with_norm = vectors.toDF("node", *vector_columns).selectExpr("*", norm_expr)
        return with_norm.selectExpr(
            "node", *(f"{column} / length AS {column}" for column in vector_columns)
        )

    with laid_out(
        symmetrize_edges(edges.select("src", "dst")), fan_out=max(dimensions // 4, 1)
    ) as arcs:

        def propagate(state: DataFrame) -> DataFrame:
            messages = state.union(arcs.send(state).selectExpr("dst", *vector_columns))
            return normalize(messages.groupBy("node").sum(*vector_columns))

        degrees = checkpoint(arcs.frame.groupBy("node").count())
        initial_vectors = normalize(
            degrees.frame.selectExpr("node", *init_exprs.values())
        )
        smoothed = iterate_until_converged(initial_vectors, propagate, "true", steps)
        neighbor_degrees = arcs.send(degrees.frame).groupBy(F.col("dst").alias("node"))
        residual_weights = checkpoint(
            neighbor_degrees.agg((F.avg("count") / degrees.rows).alias("crowding"))
        ).frame
    residual_exprs = (
        f"{column} + crowding * {init_expr}" for column, init_expr in init_exprs.items()
    )
    embeddings = normalize(
        smoothed.join(residual_weights, "node").selectExpr("node", *residual_exprs)
    )
    return embeddings.select("node", F.array(*vector_columns).alias("embedding"))
