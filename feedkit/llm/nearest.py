"""Nearest vectors by inner product, with balanced posting lists.

* Equal vectors are searched once. Of each distinct vector the smallest ids are kept,
  as many as one answer can use, so a vector that a third of all rows share costs no more.
* One more component makes every vector equally long; the largest inner product is then
  the smallest distance. Centroids are fitted on SAMPLE_ROWS distinct vectors at most,
  with a penalty on full lists.
* Every vector goes to its nearest list, and vectors near a boundary also to the next
  ones. Lists are found by a best-first walk over a graph of neighbouring centroids.
* A query walks the same graph. It visits the nearest lists that surely hold a full answer,
  and all others whose centroids are at most ``reach`` times as far as those. How far that must be depends on the number of lists and on how clustered the
  vectors are, so it is measured: about TRIAL_QUERIES queries are compared with all
  vectors, and the reach is the least that finds RECALL of their true neighbours.
* Lists and their queries are cut into blocks, so one task compares two blocks with one
  matrix product, in double precision on the vectors as given.

The driver holds the sample and MAX_LISTS centroids at most, which go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedkit.llm.tables import saved, short_batches
from feedkit.operators.joins import skew_join

SAMPLE_ROWS = 20_000
LIST_SIZE = 512
MAX_LISTS = 2_000
NEIGHBOURS = 16
COPIES = 2
COPY_RATIO = 1.01
TRIAL_QUERIES = 300
RECALL = 0.95
BLOCK = 512
HELD_ROWS = 1_000_000
PAIR = np.dtype([("query", "<i8"), ("node", "<i8"), ("low", "<i8"), ("score", "<f8")])
PAIR_SCHEMA = "query BIGINT, node BIGINT, low BIGINT, score DOUBLE"


@dataclass
class Lists:
    centroids: np.ndarray
    near: np.ndarray  # each centroid's neighbours
    longest: float  # squared length of the longest vector
    sizes: np.ndarray | None = None  # how many vectors each list holds
    need: int = 0  # how many of them surely hold a full answer
    reach: float = 1.0
    width: int = NEIGHBOURS  # how many lists most queries visit

    def lifted(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest - (vectors**2).sum(axis=1), 0))
        return np.column_stack((vectors, rest)).astype(np.float32)

    def measured(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """What ``walk`` returns, by measuring all centroids."""
        centre = self.centroids.astype(np.float64)
        square = (points.astype(np.float64) ** 2).sum(axis=1)[:, None] - 2 * points @ centre.T + (centre**2).sum(axis=1)
        far = np.sqrt(np.maximum(square, 0))
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        return order, np.take_along_axis(far, order, axis=1)

    def unit(self, found: np.ndarray, far: np.ndarray) -> np.ndarray:
        """How far each query must look for lists that surely hold a full answer; infinite if
        those found don't. A query may be a centroid itself, so it is never zero."""
        seen = np.cumsum(self.sizes[found], axis=1)
        place = (seen < self.need).sum(axis=1)
        last = far[np.arange(len(far)), np.minimum(place, far.shape[1] - 1)]
        return np.where(place < far.shape[1], np.maximum(last, 1e-6 * np.sqrt(self.longest)), np.inf)

    def lists_of(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query's row and a list that it visits."""
        points, total = self.lifted(queries, query=True), len(self.centroids)
        waiting, width, rows, lists = np.arange(len(queries)), self.width, [], []
        while len(waiting):
            found, far = self.walk(points[waiting], width)
            inside = far <= (self.reach * (1 + 1e-5) * self.unit(found, far))[:, None]
            done = ~inside[:, -1] | (width >= total)
            row, column = np.nonzero(inside & done[:, None])
            rows.append(waiting[row])
            lists.append(found[row, column])
            waiting, width = waiting[~done], 4 * width
        return np.concatenate(rows), np.concatenate(lists)

    def walk(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Each point's ``width`` nearest centroids, nearest first, and their distances. A walk
        to a quarter of all centroids would cost more than measuring them all."""
        n, total = len(points), len(self.centroids)
        if 4 * width >= total:
            return self.measured(points, width)
        rows = np.arange(n)[:, None]
        seen, open_ = np.zeros((n, total), dtype=bool), np.zeros((n, total), dtype=bool)
        distance = np.full((n, total), np.inf, dtype=np.float32)

        def visit(found: np.ndarray) -> None:
            new = ~seen[rows, found]
            distance[rows, found] = np.sqrt(((points[:, None] - self.centroids[found]) ** 2).sum(axis=2))
            open_[rows, found] |= new
            seen[rows, found] = True

        for some in np.array_split(np.linspace(0, total - 1, width).astype(int), -(-width // NEIGHBOURS)):
            visit(np.broadcast_to(some, (n, len(some))))
        while True:
            best = np.argpartition(distance, width - 1, axis=1)[:, :width]
            waiting = np.where(open_[rows, best], distance[rows, best], np.inf)
            if np.isinf(waiting).all():
                break
            step = best[rows[:, 0], waiting.argmin(axis=1)]
            open_[rows[:, 0], step] = False
            visit(self.near[step])
        order = np.argsort(distance[rows, best], axis=1, kind="stable")
        best = best[rows, order]
        return best, distance[rows, best]


def fit(sample: np.ndarray, longest: float, rows: int) -> Lists:
    """Balanced centroids for ``rows`` vectors, from a sample of them."""
    lists = Lists(np.empty(0), np.empty(0), longest)
    points = lists.lifted(sample, query=False)
    count = int(min(max(rows // LIST_SIZE, 1), MAX_LISTS, max(len(points) // 8, 1)))
    rng = np.random.default_rng(0)
    centre, full = points[rng.choice(len(points), count, replace=False)], np.zeros(count)
    for _ in range(12):
        far = (centre**2).sum(axis=1) - 2 * points @ centre.T + (points**2).sum(axis=1)[:, None]
        own = (far + full).argmin(axis=1)
        size = np.bincount(own, minlength=count)
        full += 0.2 * far.min(axis=1).mean() * (size / max(size.mean(), 1) - 1)  # longer lists seem further away
        total = np.zeros_like(centre)
        np.add.at(total, own, points)
        centre = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centre)
    far = ((centre**2).sum(axis=1) - 2 * centre @ centre.T + (centre**2).sum(axis=1)[:, None])
    lists.centroids, lists.near = centre, np.argsort(far, axis=1)[:, : NEIGHBOURS + 1]
    return lists


def some_vectors(nodes: DataFrame, count: int, most: int) -> np.ndarray:
    """About ``most`` of the ``count`` vectors of ``nodes``, chosen by a hash."""
    share = min(1_000_000, int(1_000_000 * most / count) + 1)
    some = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < share).select("vector").limit(most).toPandas()
    if some.empty:
        some = nodes.select("vector").limit(most).toPandas()
    return np.stack(some["vector"]).astype(np.float64)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has the table's usual length, only finite components, and one
    that is not zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    good = vectors.where(finite & F.exists("vector", lambda x: x != 0))
    usual = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (usual["n"] if usual else 0))


def vectors_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.float64)


@short_batches
def to_lists(nodes: DataFrame, index: Lists, query: bool) -> DataFrame:
    """(list, node, low, data): each vector, as bytes, in every list that it belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A query may go to all lists, so fewer are taken at once when there are many.
        step = max(1, min(1024, 200_000 // len(index.centroids))) if query else 1024
        for whole in batches:
            for at in range(0, whole.num_rows, step):
                batch = whole.slice(at, step)
                vectors = vectors_of(batch)
                if query:
                    row, own = index.lists_of(vectors)
                else:
                    found, far = index.walk(index.lifted(vectors, query), 8 * COPIES)
                    keep = far <= far[:, :1] * COPY_RATIO
                    keep[:, COPIES:] = False
                    row, own = np.nonzero(keep)[0], found[keep]
                data = pa.array([v.astype("<f8").tobytes() for v in vectors], pa.binary())
                row = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), batch.column("node").take(row), batch.column("low").take(row), data.take(row)],
                    names=["list", "node", "low", "data"])

    return nodes.select("node", "low", "vector").mapInArrow(run, "list BIGINT, node BIGINT, low BIGINT, data BINARY")


def in_blocks(rows: DataFrame, name: str) -> DataFrame:
    """One row per block of about BLOCK entries of a list. ``rows`` are read twice."""
    blocks = rows.groupBy("list").agg(F.ceil(F.count("node") / BLOCK).alias("blocks"))  # MAX_LISTS rows at most
    placed = rows.join(F.broadcast(blocks), "list").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    return placed.groupBy("list", "block").agg(F.collect_list(F.struct("node", "low", "data")).alias(name)).drop("block")


def best_pairs(x: np.ndarray, y: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``x``, row of ``y`` and inner product of at least the ``best`` pairs of each
    row of ``x``, with all pairs that tie with the last of them.

    A matrix product finds them. Their scores are then added up component by component, so
    that equal vectors score equally in every block."""
    rough = x @ y.T
    last = max(len(y) - best, 0)
    error = 4 * x.shape[1] * np.finfo(float).eps * np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1).max()
    row, column = np.nonzero(rough >= (np.partition(rough, last, axis=1)[:, last] - error)[:, None])
    score = np.zeros(len(row))
    for d in range(x.shape[1]):
        score += x[row, d] * y[column, d]
    return row, column, score


def merged(found: list[np.ndarray], best: int) -> np.ndarray:
    """Each query's ``best`` nodes of all that were found; one found twice counts once."""
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows["node"], rows["low"], -rows["score"], rows["query"]))]
    query, node = rows["query"], rows["node"]
    rows = rows[np.append(True, (query[1:] != query[:-1]) | (node[1:] != node[:-1]))[: len(rows)]]
    place = np.arange(len(rows)) - np.searchsorted(rows["query"], rows["query"])
    return rows[place < best]


def pairs_of(query: np.ndarray, node: np.ndarray, low: np.ndarray, score: np.ndarray) -> np.ndarray:
    found = np.empty(len(query), dtype=PAIR)
    found["query"], found["node"], found["low"], found["score"] = query, node, low, score
    return found


def batch_of(rows: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(rows[c])) for c in rows.dtype.names], names=rows.dtype.names)


@short_batches
def compare_with_all(nodes: DataFrame, trial: np.ndarray, least: np.ndarray, best: int) -> DataFrame:
    """(query, node, low, score): each task's best nodes for each row of ``trial``, which
    ``query`` numbers, but for equal vectors and scores below the row's ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, dtype=PAIR)
        for batch in batches:
            if batch.num_rows:
                vectors = vectors_of(batch)
                row, column, score = best_pairs(trial, vectors, best + 1)
                keep = (score >= least[row]) & (trial[row] != vectors[column]).any(axis=1)
                row, column, score = row[keep], column[keep], score[keep]
                node, low = batch.column("node").to_numpy(), batch.column("low").to_numpy()
                held = merged([held, pairs_of(row, node[column], low[column], score)], best)
        yield batch_of(held)

    return nodes.select("node", "low", "vector").mapInArrow(run, PAIR_SCHEMA)


def set_reach(index: Lists, nodes: DataFrame, entries: DataFrame, sample: np.ndarray, trial: np.ndarray, k: int) -> None:
    """Give ``index`` the least reach with which the rows of ``trial`` find RECALL of their ``k``
    nearest nodes, themselves left out. ``sample`` holds some of the nodes' vectors: what scores
    below a row's best ones there is none of its nearest."""
    least = np.full(len(trial), -np.inf)
    if len(sample) > k:
        error = 1e-9 * np.linalg.norm(trial, axis=1) * np.sqrt(index.longest)
        least = np.partition(trial @ sample.T, -k - 1, axis=1)[:, -k - 1] - error
    best = Window.partitionBy("query").orderBy(F.desc("score"), "low")
    true = compare_with_all(nodes, trial, least, k).withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    placed = entries.select("node", "list").join(F.broadcast(true.select("query", "node")), "node").toPandas()
    found, far = index.measured(index.lifted(trial, query=True), len(index.centroids))
    times = far / index.unit(found, far)[:, None]
    if len(placed):
        placed["reach"] = np.take_along_axis(times, np.argsort(found, axis=1), axis=1)[placed["query"], placed["list"]]
        index.reach = max(1.0, float(np.quantile(placed.groupby(["query", "node"])["reach"].min(), RECALL, method="higher")))
    index.width = int(np.quantile((times <= index.reach).sum(axis=1), 0.9)) + 1


@short_batches
def compare(pairs: DataFrame, best: int) -> DataFrame:
    """(query, node, low, score): each query's best nodes within all pairs of blocks that
    one task compares. A task holds about HELD_ROWS rows and hands them on beyond that."""

    def unpack(entries: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        flat = entries.flatten()
        data = np.frombuffer(b"".join(flat.field("data").to_pylist()), "<f8").reshape(len(flat), -1)
        return flat.field("node").to_numpy(), flat.field("low").to_numpy(), data

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for k in range(batch.num_rows):
                query, _, x = unpack(batch.column("queries").slice(k, 1))
                node, low, y = unpack(batch.column("entries").slice(k, 1))
                row, column, score = best_pairs(x, y, best)
                held.append(pairs_of(query[row], node[column], low[column], score))
                size += len(row)
                if size > HELD_ROWS:
                    held = [merged(held, best)]
                    size = len(held[0])
                    if size > HELD_ROWS // 2:
                        yield batch_of(held[0])
                        held, size = [], 0
        if held:
            yield batch_of(merged(held, best))

    return pairs.select("queries", "entries").mapInArrow(run, PAIR_SCHEMA)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the largest
    inner product with each row of ``queries``, but for those with the query's own id.

    Both have (vec_id, embedding). Equal scores go by the smaller vec_id. Vectors that are
    null, zero, of unusual length or hold null or non-finite components take no part, nor
    do rows without an id. Rows that repeat an id and a vector count once."""
    rows = usable(vectors.select("vec_id", F.col("embedding").alias("vector")).where("vec_id IS NOT NULL"))
    asked = usable(queries.select("vec_id", F.col("embedding").alias("vector")).where("vec_id IS NOT NULL"))
    # One row more than the answer has, as a query leaves out itself.
    first = Window.partitionBy("vector").orderBy("vec_id")
    kept = rows.withColumn("place", F.dense_rank().over(first)).where(F.col("place") <= k + 1)
    nodes = kept.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    nodes = saved(nodes.select(F.monotonically_increasing_id().alias("node"), F.col("ids")[0].alias("low"), "ids", "vector"), "vectors")
    query_nodes = asked.select("vector").distinct()
    query_nodes = saved(query_nodes.select(F.monotonically_increasing_id().alias("node"), F.lit(0).cast("bigint").alias("low"), "vector"), "query-vectors")

    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, longest = nodes.agg(F.count("node"), F.max(square)).first()
    asked_count = query_nodes.count()
    if not count or not asked_count:
        return vectors.sparkSession.createDataFrame([], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE")
    sample = some_vectors(nodes, count, SAMPLE_ROWS)
    lists = fit(sample, longest, count)

    entries = saved(to_lists(nodes, lists, query=False), "entries")
    sizes = entries.groupBy("list").count().toPandas()  # MAX_LISTS rows at most
    lists.sizes = np.bincount(sizes["list"], sizes["count"], len(lists.centroids))
    lists.need = COPIES * (k + 1)  # a vector is in COPIES lists at most, and one is the query's own
    set_reach(lists, nodes, entries, sample, some_vectors(query_nodes, asked_count, TRIAL_QUERIES), k)
    visits = saved(to_lists(query_nodes, lists, query=True), "queries")
    pairs = in_blocks(visits, "queries").join(in_blocks(entries, "entries"), "list")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "low")
    found = compare(pairs, k + 1).distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    ids = found.join(nodes.select("node", "ids"), "node").groupBy("query").agg(
        F.flatten(F.collect_list(F.transform("ids", lambda i: F.struct((-F.col("score")).alias("down"), i.alias("vec_id"))))).alias("all"))
    answers = ids.join(query_nodes.select(F.col("node").alias("query"), "vector"), "query").select(
        "vector", F.slice(F.array_sort("all"), 1, k + 1).alias("all"))
    others = F.slice(F.filter("all", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        skew_join(answers, asked.select("vector", F.col("vec_id").alias("query_id")).distinct(), "vector", large_rows_distinct=True)
        .select("query_id", F.posexplode(others).alias("rank", "x"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), "x.vec_id", (-F.col("x.down")).alias("score"))
    )
