"""The vectors of highest inner product with each query, found exactly through an M-tree.

The tree has three levels. A few routing vectors, picked from a bounded sample, share out all vectors by
nearest distance. Large shares are cut into parts, and a task groups the vectors of a part into pages of
near ones. Every page keeps one of its vectors as centre, the covering radius around it, the centre's
distance to the routing vector above, and its members in order of their distance to the centre.

No member's product with a query q exceeds the centre's product by more than |q| times the distance
between the two. A search therefore opens the page with the best bound first and stops at the first page
that can't better the list. Bounds through the stored distances come before any product with a centre,
and members too near to a hopeless centre are skipped. Where vectors show no groups, bounds exclude
little, and the work grows with queries times vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.llm.common import materialize
from wayfarer.llm.vectors import lists, matrix
from wayfarer.session import ship_package

PAGE = 256  # vectors in a page
PART = 16384  # vectors of a part, about
CHUNK = 8192  # queries searched together, about
MAX_ROUTES = 256
SAMPLE = 4096  # vectors from which the routing vectors are picked
LIMIT = 1 << 26  # entries below it have products that fit a long, up to 2,000 dimensions
SLACK = 1e-12  # far more than rounding takes from a distance

PAGES = "route int, part int, centre array<long>, radius double, above double, ids array<long>, distances array<double>, members array<long>"
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


@dataclass
class Tree:
    """The root's routing vectors, with covering radius and number of parts each, and the table of pages."""

    routes: np.ndarray
    radii: np.ndarray
    parts: np.ndarray
    pages: DataFrame
    copies: int


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.linalg.norm(a - b, axis=-1)


def _far_apart(rows: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` different rows, each the farthest from those before it."""
    chosen, nearest = rows[:1], np.full(len(rows), np.inf)
    while len(chosen) < count:
        nearest = np.minimum(nearest, _distance(rows, chosen[-1]))
        if not nearest.any():
            break
        chosen = np.vstack([chosen, rows[nearest.argmax()]])
    return chosen


def _grouped(rows: np.ndarray, page: int) -> Iterator[np.ndarray]:
    """Row numbers in groups of at most `page`, halved between two far rows until they are small enough."""
    waiting = [np.arange(len(rows))]
    while waiting:
        group = waiting.pop()
        if len(group) <= page:
            yield group
            continue
        one = rows[group[_distance(rows[group], rows[group[0]]).argmax()]]
        away = _distance(rows[group], one)
        order = np.argsort(away - _distance(rows[group], rows[group[away.argmax()]]), kind="stable")
        waiting += [group[order[: len(group) // 2]], group[order[len(group) // 2 :]]]


def build(vectors: DataFrame, copies: int, page: int = PAGE, part: int = PART) -> Tree:
    """An index of `vectors` (vec_id, x), x lists of whole numbers of one length.

    Of equal vectors the `copies` smallest ids are kept: no list of fewer can need another. Rows without
    an id are left out, and a repeated row counts once."""
    ship_package(vectors.sparkSession)
    ranked = vectors.where("vec_id is not null").withColumn("copy", F.dense_rank().over(Window.partitionBy("x").orderBy("vec_id")))
    kept = materialize(ranked.where(F.col("copy") <= copies).select("vec_id", "x"), "tree-vectors")
    count = kept.count()
    sample = kept.orderBy(F.xxhash64("x"), "vec_id").select("x").limit(SAMPLE).toArrow()
    routes = _far_apart(matrix(sample["x"]).astype(float), min(MAX_ROUTES, -(-count // part))) if count else np.zeros((0, 0))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away = np.stack([_distance(matrix(batch["x"]), route) for route in routes])
                yield pa.record_batch([batch["vec_id"], batch["x"], away.argmin(0).astype(np.int32), away.min(0)], ["vec_id", "x", "route", "away"])

    placed = kept.mapInArrow(nearest, "vec_id long, x array<long>, route int, away double")
    radii, parts = np.zeros(len(routes)), np.zeros(len(routes), int)
    for row in placed.groupBy("route").agg(F.max("away").alias("radius"), F.count("*").alias("rows")).collect():
        radii[row["route"]] = row["radius"]
        parts[row["route"]] = -(-row["rows"] // part)

    def pages(table: pa.Table) -> pa.Table:
        route = table["route"][0].as_py()
        ids, first = np.unique(table["vec_id"].to_numpy(), return_index=True)
        x = matrix(table["x"])
        if len(ids) < len(x):  # an id may come with several vectors, but counts once with each
            first = np.unique(np.column_stack([table["vec_id"].to_numpy(), x]), axis=0, return_index=True)[1]
        ids, x = table["vec_id"].to_numpy()[first], x[first]
        out = []
        for group in _grouped(x.astype(float), page):
            centre = x[group[_distance(x[group], x[group].mean(0)).argmin()]]
            away = _distance(x[group], centre)
            order = np.argsort(away, kind="stable")
            out.append({"route": route, "part": table["part"][0].as_py(), "centre": centre, "radius": away.max(), "above": _distance(centre, routes[route]),
                        "ids": ids[group[order]], "distances": away[order], "members": x[group[order]].reshape(-1)})
        return pa.Table.from_pylist(out, schema=table_schema)

    whole, real = pa.list_(pa.int64()), pa.list_(pa.float64())
    table_schema = pa.schema([("route", pa.int32()), ("part", pa.int32()), ("centre", whole), ("radius", pa.float64()), ("above", pa.float64()),
                              ("ids", whole), ("distances", real), ("members", whole)])
    dealt = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), _per_route(parts)).cast("int"))
    grouped = dealt.groupBy("route", "part").applyInArrow(pages, PAGES)
    return Tree(routes, radii, parts, materialize(grouped, "tree-pages"), copies)


def _per_route(values: np.ndarray) -> Column:
    """The route's entry of a short list."""
    return F.get(F.array(*[F.lit(int(value)) for value in values]).cast("array<int>"), F.col("route"))


class Best:
    """The k best results of each query so far, ties to the smaller id."""

    def __init__(self, floor: np.ndarray, k: int):
        self.floor, self.k = floor, k
        self.query, self.ids, self.scores = np.zeros((3, 0), np.int64)

    def add(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        query, ids, scores = (np.concatenate([old, *new]) for old, new in zip((self.query, self.ids, self.scores), zip(*found)))
        order = np.lexsort([ids, -scores, query])
        query, ids, scores = query[order], ids[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        kept = place < self.k
        last = place == self.k - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], scores[last])
        self.query, self.ids, self.scores = query[kept], ids[kept], scores[kept]


def search_pages(pages: dict, route: np.ndarray, ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[Best, int]:
    """The best members of the pages for each query, none below the query's floor, and the number of products worked out.

    Every round opens each query's next pages in order of their bounds, twice as many as the round before.
    Queries that open the same page are multiplied with it together."""
    length = np.linalg.norm(queries, axis=1)
    reach = length.max(initial=0) * max((np.abs(members).max(initial=0) for members in pages["members"]), default=0) * np.sqrt(queries.shape[1])
    kind = float if reach < 2**53 else np.int64
    exact = queries.astype(kind)
    centres, radius = pages["centre"], pages["radius"] * (1 + SLACK) + SLACK * np.linalg.norm(pages["centre"], axis=1)
    bound = (queries @ route)[:, None] + length[:, None] * (pages["above"] * (1 + SLACK) + radius + SLACK * np.linalg.norm(route))
    hopeful = np.flatnonzero((bound >= floor[:, None]).any(0))
    product = np.full(bound.shape, -np.inf)
    product[:, hopeful] = exact @ centres[hopeful].T.astype(kind)
    bound[:, hopeful] = np.minimum(bound[:, hopeful], product[:, hopeful] + length[:, None] * radius[hopeful])
    order = np.argsort(-bound, axis=1, kind="stable")
    best, done, width, products = Best(floor, k), 0, 1, len(queries) * len(hopeful)
    while done < len(centres):
        query = np.repeat(np.arange(len(queries)), min(width, len(centres) - done))
        page = order[:, done : done + width].reshape(-1)
        open_ = bound[query, page] >= best.floor[query]
        query, page = query[open_], page[open_]
        if not len(query):
            break
        found, by_page = [], np.argsort(page, kind="stable")
        for group in np.split(by_page, np.flatnonzero(np.diff(page[by_page])) + 1):
            at, asking = page[group[0]], query[group]
            # Members nearer to the centre than this can't reach the floor of any query.
            missing = (best.floor[asking] - product[asking, at]) / np.maximum(length[asking], SLACK)
            near = np.searchsorted(pages["distances"][at] + (radius[at] - pages["radius"][at]), missing.min())
            members = pages["ids"][at][near:]
            scores = exact[asking] @ pages["members"][at][near:].T.astype(kind)
            products += scores.size
            others = ids[asking][:, None] != members
            floors = best.floor[asking]
            if len(members) > k + 1:
                # One member at most is the query itself.
                floors = np.maximum(floors, np.partition(scores, -k - 1, axis=1)[:, -k - 1])
            i, j = np.nonzero((scores >= floors[:, None]) & others)
            found.append((asking[i], members[j], scores[i, j].astype(np.int64)))
        best.add(found)
        done, width = done + width, 2 * width
    return best, products


def _search(tree: Tree, visits: DataFrame, k: int) -> DataFrame:
    """Lists of the queries in `visits` (query_id, x, floor, route) from every part of their routes."""
    waiting = {row["route"]: row["count"] for row in visits.groupBy("route").count().collect()}
    chunks = np.array([-(-waiting.get(route, 0) // CHUNK) for route in range(len(tree.routes))])
    asked = (visits.withColumn("part", F.explode(F.sequence(F.lit(0), _per_route(tree.parts) - 1)))
             .withColumn("chunk", F.pmod(F.xxhash64("query_id"), _per_route(chunks)).cast("int")))
    pages = tree.pages.where(_per_route(chunks) > 0).withColumn("chunk", F.explode(F.sequence(F.lit(0), _per_route(chunks) - 1)))
    routes = tree.routes

    def search(queries: pa.Table, part: pa.Table) -> pa.Table:
        if not queries.num_rows or not part.num_rows:
            return FOUND.empty_table()
        ids, x = queries["query_id"].to_numpy(), matrix(queries["x"])
        floor = queries["floor"].to_numpy().copy()
        columns = {name: part[name].to_numpy() for name in ("radius", "above")} | {"centre": matrix(part["centre"])}
        columns |= {name: [np.asarray(one.values) for one in part[name]] for name in ("ids", "distances", "members")}
        columns["members"] = [members.reshape(-1, x.shape[1]) for members in columns["members"]]
        best, _ = search_pages(columns, routes[queries["route"][0].as_py()], ids, x, floor, k)
        return pa.table([ids[best.query], best.ids, best.scores], schema=FOUND)

    keys = ["route", "part", "chunk"]
    return asked.groupBy(*keys).cogroup(pages.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score long")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(tree: Tree, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the k indexed vectors of highest inner product with each query.

    `queries` has vec_id and x as in the index, and no query finds a vector of its own id. Ties go to the
    smaller vec_id, and lists are shorter where there are fewer vectors. The tree must keep k + 1 copies.
    Queries without an id are left out; of several vectors of one id the smallest asks."""
    if tree.copies <= k:
        raise ValueError(f"an index with {tree.copies} copies of equal vectors can't fill lists of {k}")
    asked = materialize(queries.where("vec_id is not null").groupBy(F.col("vec_id").alias("query_id")).agg(F.min("x").alias("x")), "tree-queries")
    if not len(tree.routes):
        return asked.select("query_id", F.lit(1).alias("rank"), F.col("query_id").alias("vec_id"), F.lit(0).cast("long").alias("score")).limit(0)
    routes, radii = tree.routes, tree.radii * (1 + SLACK) + SLACK * np.linalg.norm(tree.routes, axis=1)

    def route(best_only: bool):
        """Adds to each query the routes it visits: the most promising one, or all others that may reach its floor."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    x = matrix(batch["x"]).astype(float)
                    bound = x @ routes.T + np.linalg.norm(x, axis=1)[:, None] * radii
                    first = bound.argmax(1)[:, None] == np.arange(len(routes))
                    i, j = np.nonzero(first if best_only else ~first & (bound >= batch["floor"].to_numpy()[:, None]))
                    chosen = batch.select(["query_id", "x", "floor"]).take(pa.array(i))
                    yield pa.record_batch([*chosen.columns, pa.array(j, pa.int32())], ["query_id", "x", "floor", "route"])
        return run

    visit = "query_id long, x array<long>, floor double, route int"
    nothing = F.lit(float("-inf"))
    first = materialize(_search(tree, asked.withColumn("floor", nothing).mapInArrow(route(True), visit), k), "tree-first")
    floors = _ranked(first, k).where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("floor"))
    others = asked.join(floors, "query_id", "left").select("query_id", "x", F.coalesce("floor", nothing).alias("floor"))
    found = first.union(_search(tree, materialize(others.mapInArrow(route(False), visit), "tree-visits"), k))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
