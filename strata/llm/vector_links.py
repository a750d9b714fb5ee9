"""Near-duplicate embeddings found with robust-pruned neighbour graphs.

Vectors are dealt to the clusters that lie nearest to them, each to more than one, so the
shards overlap.  Every shard gets a graph whose edges are pruned where a kept neighbour is
already much closer to the other end; the edges of a vector from all its shards are united.  A
search starts at medoids, follows the closest vectors greedily, and once it is in range
expands everything in range.  Each pair it finds is checked by its cosine in double precision.

A link can lead to any cluster whose border is near, and the more clusters there are, the more
borders are.  How far to look beyond them is measured first: some vectors are compared with all
others, and the reach is set so that it covers the wanted share of their links.

A vector is counted only in the shard of its nearest cluster, and of two clusters only one sends
its vectors to the other, so that no link counts twice.  Each shard passes on one edge per vector
to its local component instead of all pairs.  Equal vectors are one node.  A shard with too many
vectors is cut into blocks, each searched by all queries of the shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.session import ensure_checkpoint_dir

COSINE = 0.9
#: Vectors that the clusters are fitted on, at most, and vectors of a shard, about.
SAMPLE = 20_000
SHARD = 4000
#: Clusters a vector is indexed in, and clusters in which its links are searched at least.
OVERLAP = 2
PROBES = 4
#: Share of links whose cluster must be searched, vectors this is measured on, and the steps of the reach.
COVERED = 0.99
MEASURED = 500
STEP = 0.005
#: Indexed vectors and queries of one task at most, about, and queries searched together.
BLOCK = 12_000
ASKED = 50_000
QUERIES = 512
#: Edges kept for a vector, the nearest vectors they are chosen from, and the pruning factor.
EDGES = 16
NEAREST = 48
PRUNE = 1.2
#: Entry points of a search, expansions without progress that end it, and the share of links that must be found.
MEDOIDS = 32
PATIENCE = 12
RECALL = 0.95
#: Numbers multiplied and vectors expanded at once, which bounds memory.
PRODUCTS = 1 << 22
FRONTIER = 1 << 15


def _units(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of the usable rows, and which rows these are."""
    rows, units = [], []
    for i, values in enumerate(vectors):
        if not values.is_valid or values.values.null_count or not len(values.values):
            continue
        x = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
        top = np.abs(x).max()
        if np.isfinite(top) and top > 0:
            x = x / top
            rows.append(i)
            units.append(x / np.sqrt(x @ x))
    return (np.array(units) if units else np.zeros((0, 0))), np.array(rows, np.int64)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units, rows = _units(batch.column(2))
        yield pa.RecordBatch.from_arrays(
            [*batch.select([0, 1]).take(pa.array(rows)).columns, pa.array([u.tobytes() for u in units], pa.binary())],
            ["id", "node", "unit"])


def _matrix(units) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def cluster(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` clusters of unit vectors by spherical k-means."""
    rng = np.random.default_rng(0)
    centres = sample[rng.choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        near = np.concatenate([(sample[i:i + 2000] @ centres.T).argmax(1) for i in range(0, len(sample), 2000)])
        sums = np.zeros_like(centres)
        np.add.at(sums, near, sample)
        size = np.sqrt((sums ** 2).sum(1, keepdims=True))
        centres = np.where(size > 1e-9, sums / np.maximum(size, 1e-9), centres)
    return centres


def borders(units: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cosine of each vector to each centre, and its distance to the border of that cluster."""
    near = units @ centres.T
    home = near.argmax(1)
    apart = np.sqrt(np.maximum(2.0 - 2.0 * centres[home] @ centres.T, 1e-12))
    return near, (near[np.arange(len(units)), home][:, None] - near) / apart


def _covering(steps: np.ndarray, weights: np.ndarray) -> float:
    """The smallest reach that covers the wanted share of the weights."""
    order = np.argsort(steps)
    share = np.cumsum(weights[order]) / weights.sum()
    return float(steps[order][min(np.searchsorted(share, COVERED), len(order) - 1)] * STEP)


def measure_reach(nodes: DataFrame, measured: np.ndarray, sample: np.ndarray, centres: np.ndarray) -> tuple[float, np.ndarray]:
    """How far beyond the borders of its own cluster the links of a vector must be searched.

    Also returned is the number of links of each of the ``measured`` nodes, the first of the sample.

    Counted are the links of some vectors to all ``nodes``, each vector with equal weight, and,
    as links may be rare, neighbours made up at the lowest cosine in the direction of other vectors.
    """
    asked = sample[:MEASURED]
    far = borders(asked, centres)[1]
    aside = np.roll(sample, len(sample) // 2, axis=0)[:MEASURED]
    aside = aside - (aside * asked).sum(1, keepdims=True) * asked
    aside /= np.maximum(np.sqrt((aside ** 2).sum(1, keepdims=True)), 1e-9)
    made_up = ((COSINE * asked + np.sqrt(1 - COSINE ** 2) * aside) @ centres.T).argmax(1)
    steps = np.ceil(far[np.arange(len(asked)), made_up] / STEP)
    reach = _covering(steps, np.ones(len(steps)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                node, copies, x = part.column(0).to_numpy(), part.column(1).to_numpy(), _matrix(part.column(2).to_pylist())
                query, other = np.nonzero((asked @ x.T >= COSINE) & (measured[:, None] != node))
                at = np.ceil(far[query, (x @ centres.T).argmax(1)[other]] / STEP).astype(np.int64)
                found, place = np.unique(np.stack([query, at]), axis=1, return_inverse=True)
                n = np.bincount(place.ravel(), copies[other], found.shape[1]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(n)], ["query", "step", "n"])

    found = (nodes.select("node", "copies", "unit").mapInArrow(count, "query long, step long, n long")
             .groupBy("query", "step").agg(F.sum("n").alias("n")).toPandas())
    if len(found):
        weights = found["n"] / found.groupby("query")["n"].transform("sum")
        reach = max(reach, _covering(found["step"].to_numpy(), weights.to_numpy()))
    return reach, np.bincount(found["query"].astype(np.int64), found["n"], len(asked)).astype(np.int64)


def pruned_neighbours(x: np.ndarray) -> list[np.ndarray]:
    """For each vector its nearest ones, without those that a kept one is much closer to."""
    n = len(x)
    if n < 2:
        return [np.zeros(0, np.int64)] * n
    take = min(NEAREST, n - 1)
    kept: list[np.ndarray] = []
    step = max(1, PRODUCTS // (take * x.shape[1]))
    for low in range(0, n, step):
        far = 1.0 - x[low:low + step] @ x.T
        rows = np.arange(len(far))
        far[rows, rows + low] = np.inf
        near = np.argpartition(far, take - 1, axis=1)[:, :take]
        near = np.take_along_axis(near, np.take_along_axis(far, near, 1).argsort(axis=1), 1)
        own = np.take_along_axis(far, near, 1)
        among = x[near]
        between = 1.0 - among @ among.transpose(0, 2, 1)
        alive, chosen = np.ones_like(near, bool), np.zeros_like(near, bool)
        for _ in range(EDGES):
            first = alive.argmax(1)
            chosen[rows, first] |= alive[rows, first]
            alive[rows, first] = False
            alive &= PRUNE * between[rows, first] > own
            if not alive.any():
                break
        kept += [v[c] for v, c in zip(near, chosen)]
    return kept


class Graph:
    """Unit vectors with their neighbours, followed in both directions."""

    def __init__(self, x: np.ndarray, neighbours: list[np.ndarray]):
        n = len(x)
        self.x = x
        a = np.repeat(np.arange(n), [len(k) for k in neighbours])
        b = np.concatenate(neighbours).astype(np.int64)
        pairs = np.unique(np.concatenate([a * n + b, b * n + a]))
        self.lists, self.starts = pairs % n, np.searchsorted(pairs, np.arange(n + 1) * n)
        #: Searches start at the vectors nearest to the centres of small clusters.
        self.medoids = np.unique((x @ cluster(x, min(n, MEDOIDS), rounds=3).T).argmax(0))

    def range_search(self, queries: np.ndarray, least: float, patience: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a query and a vector found for it with a cosine of ``least`` or more.

        The work depends on the vectors visited; only the marks of visited ones span all of them.
        """
        n, q = len(self.x), len(queries)
        seen, claim = np.zeros(q * n, bool), np.empty(q * n, np.int32)
        found: list[np.ndarray] = []

        def compare(keys: np.ndarray) -> np.ndarray:
            """Cosines of new pairs, numbered query * n + vector; those in range are noted."""
            seen[keys] = True
            rows, nodes = np.divmod(keys, n)
            step = max(1, PRODUCTS // self.x.shape[1])
            cosine = np.concatenate([np.zeros(0)] + [
                np.einsum("ij,ij->i", queries[rows[i:i + step]], self.x[nodes[i:i + step]]) for i in range(0, len(keys), step)])
            found.append(keys[cosine >= least])
            return cosine

        def around(keys: np.ndarray) -> np.ndarray:
            """The neighbours of the vectors, each with its query, that were not seen yet."""
            rows, nodes = np.divmod(keys, n)
            start, degree = self.starts[nodes], self.starts[nodes + 1] - self.starts[nodes]
            at = np.arange(degree.sum()) + np.repeat(start - np.cumsum(degree) + degree, degree)
            new = np.repeat(rows * n, degree) + self.lists[at]
            new = new[~seen[new]]
            order = np.arange(len(new), dtype=np.int32)
            claim[new] = order
            return new[claim[new] == order]

        keys = (np.arange(q)[:, None] * n + self.medoids).ravel()
        pool = keys.reshape(q, -1)
        near = compare(keys).reshape(q, -1)
        best, waited, active = near.max(1), np.zeros(q, np.int64), np.arange(q)
        while True:
            # A pool holds the closest vectors whose neighbours were not visited yet.
            going = (best < least) & (waited < patience) & (near.max(1) > -2.0)
            active, pool, near, best, waited = active[going], pool[going], near[going], best[going], waited[going]
            if not len(active):
                break
            rows, first = np.arange(len(active)), near.argmax(1)
            new = around(pool[rows, first])
            near[rows, first] = -2.0
            cosine = compare(new)
            row = np.searchsorted(active, new // n)
            place = np.arange(len(new)) - np.searchsorted(row, row)
            width = place.max(initial=-1) + 1
            more, values = np.zeros((len(active), width), np.int64), np.full((len(active), width), -2.0)
            more[row, place], values[row, place] = new, cosine
            top = values.max(1, initial=-2.0)
            waited = np.where(top > best, 0, waited + 1)
            best = np.maximum(best, top)
            pool, near = np.concatenate([pool, more], 1), np.concatenate([near, values], 1)
            if pool.shape[1] > patience:
                keep = np.argpartition(-near, patience - 1, axis=1)[:, :patience]
                pool, near = np.take_along_axis(pool, keep, 1), np.take_along_axis(near, keep, 1)
        done = 0
        while done < len(found):
            for i in range(0, len(found[done]), FRONTIER):
                compare(around(found[done][i:i + FRONTIER]))
            done += 1
        return np.divmod(np.concatenate(found), n)


def joined(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The labels after the groups of each a and b became one; a label is the smallest position of its group."""
    a, b = np.divmod(np.unique(label[a] * len(label) + label[b]), len(label))
    up = np.arange(len(label))
    while (up[a] != up[b]).any():
        low, high = np.minimum(up[a], up[b]), np.maximum(up[a], up[b])
        np.minimum.at(up, high, low)
        while (up[up] != up).any():
            up = up[up]
    return up[label]


def _build(group: pd.DataFrame) -> pd.DataFrame:
    nodes = group["node"].to_numpy()
    found = pruned_neighbours(_matrix(group["unit"]))
    return pd.DataFrame({"node": nodes, "neighbours": [nodes[k].tolist() for k in found]})


def _searcher(patience: int):
    """A function that finds the links of queries to the vectors at home in a shard."""

    def search(key: tuple, index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(index) or not len(asked):
            return pd.DataFrame(columns=["node", "n_links", "root"]).astype("int64")
        index = index.sort_values("node")
        nodes = index["node"].to_numpy()
        neighbours = []
        for found in index["neighbours"]:
            at = np.minimum(np.searchsorted(nodes, found), len(nodes) - 1)
            neighbours.append(at[nodes[at] == found])
        graph = Graph(_matrix(index["unit"]), neighbours)
        home, copies = index["home"].to_numpy(), index["copies"].to_numpy()
        asked_nodes, asked_copies, visits = (asked[c].to_numpy() for c in ("node", "copies", "visits"))
        every = np.union1d(nodes, asked_nodes)
        at_index, at_asked = np.searchsorted(every, nodes), np.searchsorted(every, asked_nodes)
        counts, label = np.zeros(len(every), np.int64), np.arange(len(every))
        for low in range(0, len(asked), QUERIES):
            query, other = graph.range_search(_matrix(asked["unit"].iloc[low:low + QUERIES]), COSINE, patience)
            query += low
            linked = home[other] & (asked_nodes[query] != nodes[other])
            query, other = query[linked], other[linked]
            np.add.at(counts, at_asked[query], copies[other])
            # Two clusters are compared in one direction only, so these links count for both ends.
            np.add.at(counts, at_index[other], np.where(visits[query], asked_copies[query], 0))
            label = joined(label, at_asked[query], at_index[other])
        return pd.DataFrame({"node": every, "n_links": counts, "root": every[label]})

    return search


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col, n_links, component_id, kept`` for every row.

    ``n_links`` counts the other rows with a cosine of at least 0.9, ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks the row with that id.  Null, empty and
    zero vectors and those with null or non-finite components have no links.  Where lengths
    differ, shorter vectors count as if zeros followed.  Other columns are ignored.

    The links found are audited against those of some vectors compared with all others; where
    too many are missing, the search is repeated with more patience.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(vector_col).alias("node"),
                          F.col(vector_col).alias("vector"))
    usable = rows.mapInArrow(_nodes, "id long, node long, unit binary").checkpoint()
    nodes = usable.groupBy("node").agg(F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit"))
    total, shortest, longest = nodes.agg(F.count(F.lit(1)), F.min(F.length("unit")), F.max(F.length("unit"))).first()
    if not total:
        return vectors.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).cast("long").alias("component_id"),
                              F.lit(True).alias("kept"))
    if shortest < longest:
        nodes = nodes.withColumn("unit", F.concat("unit", F.expr(f"unhex(repeat('00', {longest} - length(unit)))")))
    chosen = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("node", "unit").collect()
    sample = _matrix([r["unit"] for r in chosen])
    centres = cluster(sample, max(1, min(total // SHARD, len(sample) // 5)))
    measured = np.array([r["node"] for r in chosen[:MEASURED]])
    reach, true_links = measure_reach(nodes, measured, sample, centres)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each shard that indexes a vector or is searched by it; rank 0 is its home."""
        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                near, far = borders(_matrix(part.column(2).to_pylist()), centres)
                order = np.argsort(-near, axis=1)
                searched = np.take_along_axis(far, order, 1) <= reach
                searched[:, :PROBES] = True
                # Of two clusters only one sends its vectors to the other.
                own = order[:, :1]
                searched &= (order == own) | (((order + own) % 2 == 0) == (own < order))
                dealt = searched.copy()
                dealt[:, :OVERLAP] = True
                row, rank = np.nonzero(dealt)
                yield pa.RecordBatch.from_arrays(
                    [*part.take(pa.array(row)).columns, pa.array(order[row, rank], pa.int32()), pa.array(rank, pa.int32()),
                     pa.array(searched[row, rank])], ["node", "copies", "unit", "shard", "rank", "searched"])

    dealt = nodes.mapInArrow(deal, "node long, copies long, unit binary, shard int, rank int, searched boolean").checkpoint()
    # Large shards are cut into blocks of the index and parts of the queries; each block meets each part.
    cuts = (dealt.groupBy("shard")
            .agg(F.ceil(F.count_if(F.col("rank") < OVERLAP) / BLOCK).cast("int").alias("blocks"),
                 F.greatest(F.lit(1), F.ceil(F.count_if("searched") / ASKED)).cast("int").alias("parts")))
    placed = dealt.join(F.broadcast(cuts), "shard")
    index = (placed.filter(F.col("rank") < OVERLAP)
             .withColumn("block", F.pmod(F.xxhash64("node", "shard"), F.col("blocks")).cast("int")))
    edges = (index.groupBy("shard", "block").applyInPandas(_build, "node long, neighbours array<long>")
             .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")))
    index = (index.join(edges, "node")
             .select("shard", "block", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), "node", "copies", "unit",
                     "neighbours", (F.col("rank") == 0).alias("home")).checkpoint())
    asked = placed.filter("searched").select(
        F.col("shard").alias("asked_shard"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("asked_block"),
        F.pmod(F.xxhash64("shard", "node"), F.col("parts")).cast("int").alias("asked_part"),
        *(F.col(c).alias(c) for c in ("node", "copies", "unit")), (F.col("rank") > 0).alias("visits"))
    patience = PATIENCE
    while True:
        found = (index.groupBy("shard", "block", "part").cogroup(asked.groupBy("asked_shard", "asked_block", "asked_part"))
                 .applyInPandas(_searcher(patience), "node long, n_links long, root long").checkpoint())
        links = found.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        counted = dict(links.filter(F.col("node").isin(measured.tolist())).collect())
        missing = sum(max(0, n - counted.get(node, 0)) for node, n in zip(measured.tolist(), true_links.tolist()))
        if missing <= (1 - RECALL) * true_links.sum() or patience > BLOCK:
            break
        patience *= 8
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    placed_rows = (usable.select("id", "node").join(nodes.select("node", "copies"), "node").join(links, "node", "left")
                   .join(groups.withColumnRenamed("id", "member"), F.col("node") == F.col("member"), "left")
                   .select("id", "node", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("root", "node").alias("root")))
    smallest = placed_rows.groupBy("root").agg(F.min("id").alias("component_id"))
    known = placed_rows.join(smallest, "root").select("node", "n_links", "component_id").distinct()
    return (rows.select("id", "node").join(known, "node", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def audit_recall(vectors: DataFrame, linked: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 checked: int = 200) -> float:
    """Share of true links that ``linked`` counts, for up to ``checked`` vectors compared with all others."""
    chosen = (vectors.filter(F.col(id_col).isNotNull()).orderBy(F.xxhash64(id_col)).limit(checked)
              .select(F.col(id_col).cast("long"), F.xxhash64(id_col), F.col(vector_col)).toArrow().combine_chunks())
    units, rows = _units(chosen.column(2).combine_chunks())
    ids = chosen.column(0).to_numpy()[rows]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            other, _ = _units(batch.column(0))
            near = (units @ other.T >= COSINE).sum(1) if len(other) else np.zeros(len(ids), int)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(near, pa.int64())], ["id", "near"])

    true = vectors.select(vector_col).mapInArrow(count, "id long, near long").groupBy("id").agg((F.sum("near") - 1).alias("near"))
    row = (true.join(linked, F.col("id") == F.col(id_col))
           .agg(F.sum(F.least("near", "n_links")).alias("found"), F.sum("near").alias("near")).first())
    return 1.0 if not row["near"] else row["found"] / row["near"]


def vector_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding"))
