"""Exact best matches of vectors by inner product, found with M-trees.

The vectors are divided among routing vectors, and each part becomes a tree
of pages.  A page keeps its centre, the covering radius of all that lies
below it and its distance from its parent's centre; a leaf also keeps the
distance of every entry from its own centre.  For vectors of known length a
smaller distance means a greater inner product, so the triangle inequality
bounds the scores a page or an entry can reach: first from the stored
distances alone, and only where that leaves a chance, from a new one.  Pages
are visited in the order of the best score they may hold.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.ordered import top_k_per_group
from ledgerlens.session import stored
from ledgerlens.sources.tables import read_table

SAMPLE_ROWS = 4096
MAX_ROUTES = 1024
PAGE_ROWS = 128
FAN_OUT = 16
PAGES = ("tree bigint, node int, parent int, centre binary, radius double, norm double, to_parent double, "
         "ids array<bigint>, vectors binary, distances binary")


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _matrix(column: pa.Array, size: int, scale: float) -> np.ndarray:
    """The vectors of an array column, each component times ``scale`` rounded down, short ones filled up with zeros."""
    lengths = pc.list_value_length(column).to_numpy()
    out = np.zeros((len(column), size))
    out[np.arange(size) < lengths[:, None]] = np.floor(scale * pc.list_flatten(column).to_numpy().astype(np.float64))
    return out


def _stacked(column, size: int) -> np.ndarray:
    """The vectors of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, size)


def _binary(vectors: np.ndarray) -> list[bytes]:
    return [v.tobytes() for v in vectors]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of each row of ``a`` from each row of ``b``."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def _ceiling(squares: np.ndarray, norm: np.ndarray | float, gap: np.ndarray) -> np.ndarray:
    """The greatest inner product with a vector no longer than ``norm`` and at least ``gap`` away.

    ``squares`` are the squared lengths of the queries.  A little is added, so that rounding never hides a match.
    """
    top = (squares + norm ** 2 - np.maximum(gap, 0) ** 2) / 2
    return top + 1e-9 * (squares + norm ** 2) + 0.5


def _pages(tree: int, ids: np.ndarray, vectors: np.ndarray) -> Iterator[dict]:
    """The pages of one tree, the root first."""
    draw, n_nodes = np.random.default_rng(tree), 0
    waiting = [(np.arange(len(ids)), vectors[0], -1, 0.0)]
    while waiting:
        rows, centre, parent, to_parent = waiting.pop()
        node, n_nodes = n_nodes, n_nodes + 1
        away = _distances(vectors[rows], centre[None])[:, 0]
        page = {"tree": tree, "node": node, "parent": parent, "centre": centre.tobytes(), "radius": away.max(),
                "norm": math.sqrt((vectors[rows] ** 2).sum(1).max()), "to_parent": to_parent}
        if len(rows) <= PAGE_ROWS:
            yield page | {"ids": ids[rows], "vectors": vectors[rows].tobytes(), "distances": away.tobytes()}
            continue
        yield page | {"ids": None, "vectors": None, "distances": None}
        parts = min(FAN_OUT, -(-len(rows) // PAGE_ROWS))
        routes = vectors[draw.choice(rows, parts, replace=False)]
        nearest = _distances(vectors[rows], routes).argmin(1)
        if np.bincount(nearest).max() > 0.9 * len(rows):
            # Many equal vectors: no choice of centres divides them, so the order of distance does.
            nearest = np.argsort(np.argsort(away, kind="stable")) * parts // len(rows)
            routes = np.stack([vectors[rows[nearest == i][0]] for i in range(parts)])
        for i in np.unique(nearest):
            waiting.append((rows[nearest == i], routes[i], node, float(_distances(routes[i][None], centre[None])[0, 0])))


class _Best:
    """The ``k`` best matches of each query so far, and the score a further one must reach."""

    def __init__(self, k: int, floor: np.ndarray):
        self.k, self.floor = k, floor.copy()
        self.kept = [np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)]
        self.new: list[tuple] = []
        self.n_new = 0

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        self.new.append((query, score, ids))
        self.n_new += len(query)
        if self.n_new > self.k * len(self.floor):
            self.settle()

    def settle(self) -> None:
        query, score, ids = (np.concatenate(x) for x in zip(self.kept, *self.new))
        order = np.lexsort((ids, -score, query))
        query, score, ids = query[order], score[order], ids[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])
        self.kept, self.new, self.n_new = [x[rank < self.k] for x in (query, score, ids)], [], 0


def _search(pages: list[dict], queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int) -> _Best:
    """The best matches of a block of queries within one tree."""
    size, squares, best = queries.shape[1], (queries ** 2).sum(1), _Best(k, floor)
    below: dict[int, list[dict]] = {}
    for page in pages:
        page["centre"] = np.frombuffer(page["centre"], np.float64)
        below.setdefault(page["parent"], []).append(page)
    waiting: list[tuple] = []

    def consider(page: dict, rows: np.ndarray) -> None:
        if len(rows):
            away = _distances(queries[rows], page["centre"][None])[:, 0]
            top = _ceiling(squares[rows], page["norm"], away - page["radius"])
            heapq.heappush(waiting, (-float(top.max()), page["node"], page, rows, away, top))

    consider(below[-1][0], np.arange(len(queries)))
    while waiting:
        *_, page, rows, away, top = heapq.heappop(waiting)
        open_ = top >= best.floor[rows]
        rows, away = rows[open_], away[open_]
        if page["ids"] is None:
            for child in below[page["node"]]:
                gap = np.abs(away - child["to_parent"]) - child["radius"]
                consider(child, rows[_ceiling(squares[rows], child["norm"], gap) >= best.floor[rows]])
        elif len(rows):
            ids, distances = np.asarray(page["ids"]), np.frombuffer(page["distances"], np.float64)
            reach = _ceiling(squares[rows][:, None], page["norm"], np.abs(away[:, None] - distances))
            entries = np.flatnonzero((reach >= best.floor[rows][:, None]).any(0))
            vectors = np.frombuffer(page["vectors"], np.float64).reshape(-1, size)[entries]
            scores = queries[rows] @ vectors.T
            q, e = np.nonzero((scores >= best.floor[rows][:, None]) & (own[rows][:, None] != ids[entries]))
            best.add(rows[q], scores[q, e], ids[entries[e]])
    best.settle()
    return best


def best_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0, id_col: str = "vec_id",
                 vector_col: str = "embedding", tree_rows: int = 8192, block_rows: int = 16384) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the greatest inner product with each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Each component is multiplied by ``scale`` and rounded down, so that scores
    are whole numbers, exact up to 2^53; ties go to the smaller id.  A row
    with the query's own id is no match of it.  With fewer than ``k`` others,
    all are returned.  Rows without an id, null vectors and those with a
    component that is null or not finite take no part; shorter vectors are
    filled up with zeros.  Of queries that share an id, one is searched.

    Up to ``MAX_ROUTES`` routing vectors come from a sample of
    ``SAMPLE_ROWS`` rows, which also gives each query a first score to beat.
    No tree has many more than ``tree_rows`` entries: a route with more, such
    as one whose vectors are all equal, gets several trees.  A task compares
    one tree with one block of queries.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).filter(
        F.col("id").isNotNull() & usable(F.col("vector")))
    asked = queries.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).filter(
        F.col("id").isNotNull() & usable(F.col("vector"))).groupBy("id").agg(F.min("vector").alias("vector"))
    count_and_size = F.count(F.lit(1)), F.max(F.size("vector"))
    (n, size), (n_asked, asked_size) = rows.agg(*count_and_size).first(), asked.agg(*count_and_size).first()
    if not n or not n_asked:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    size = max(1, size, asked_size)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toArrow().combine_chunks()
    seen_ids, seen = sample["id"].to_numpy(), _matrix(sample["vector"].combine_chunks(), size, scale)
    routes = np.unique(seen[:min(MAX_ROUTES, -(-n // tree_rows))], axis=0)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _matrix(batch["vector"], size, scale)
            away = _distances(found, routes)
            nearest = away.argmin(1)
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"], "vector": _binary(found), "route": nearest,
                "away": away[np.arange(len(found)), nearest], "norm": np.sqrt((found ** 2).sum(1))})

    placed = stored(rows.mapInArrow(place, "id bigint, vector binary, route bigint, away double, norm double"), "placed-vectors")
    # One row for each route, of which there are MAX_ROUTES at most.
    regions = placed.groupBy("route").agg(
        F.max("away").alias("radius"), F.max("norm").alias("norm"), F.count(F.lit(1)).alias("n")).orderBy("route").toPandas()
    parts = np.ceil(regions["n"] / tree_rows).astype(int)
    most = int(parts.max())
    n_parts = F.create_map(*[F.lit(int(x)) for pair in zip(regions["route"], parts) for x in pair])[F.col("route").cast("int")]
    own_tree = F.col("route") * most + F.pmod(F.xxhash64("id", F.lit("tree")), n_parts)

    def grow(table: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(list(_pages(
            table["tree"][0].as_py(), table["id"].to_numpy(), _stacked(table["vector"], size))), pages_schema)

    pages_schema = spark.createDataFrame([], PAGES).toArrow().schema
    pages = stored(placed.select(own_tree.alias("tree"), "id", "vector").groupBy("tree").applyInArrow(grow, PAGES), "tree-pages")
    trees = [(int(r.route), r.radius, r.norm, [int(r.route) * most + i for i in range(p)])
             for r, p in zip(regions.itertuples(), parts)]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ids = _matrix(batch["vector"], size, scale), batch["id"].to_numpy()
            scores = np.where(ids[:, None] == seen_ids, -np.inf, found @ seen.T)
            floor = np.partition(scores, -k, 1)[:, -k] if len(seen) >= k else np.full(len(found), -np.inf)
            away, squares = _distances(found, routes), (found ** 2).sum(1)
            for route, radius, norm, numbers in trees:
                near = np.flatnonzero(_ceiling(squares, norm, away[:, route] - radius) >= floor)
                for tree in numbers:
                    yield pa.RecordBatch.from_pydict({
                        "tree": np.full(len(near), tree), "id": ids[near], "vector": pa.array(_binary(found[near]), pa.binary()),
                        "floor": floor[near]})

    blocks = -(-n_asked // block_rows)
    sent = asked.mapInArrow(send, "tree bigint, id bigint, vector binary, floor double").withColumn(
        "block", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)))

    def search(tree: pa.Table, block: pa.Table) -> pa.Table:
        best = [np.empty(0, np.int64)] * 3
        if len(block):
            own = block["id"].to_numpy()
            best = _search(tree.to_pylist(), _stacked(block["vector"], size), own, block["floor"].to_numpy(), k).kept
            best = [own[best[0]], best[2], best[1].astype(np.int64)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), best)))

    spread = pages.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    found = spread.groupBy("tree", "block").cogroup(sent.groupBy("tree", "block")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score bigint")
    return top_k_per_group(found, "query_id", [F.col("score").desc(), F.col("vec_id")], k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` best matches, among all embeddings, of those whose id is divisible by ``every``."""
    vectors = read_table(spark, tables, "embeddings")
    return best_matches(vectors, vectors.filter(F.col("vec_id") % every == 0), k)
