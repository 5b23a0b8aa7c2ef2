"""Near-duplicate vectors: an exact join of all vectors within a distance.

Vectors of unit length are partitioned by their nearest pivot.  A vector can
only be close to a member of another cell if its distance to that cell's pivot
is at most the cell's radius plus the distance joined at (triangle inequality),
and only then is it copied there.  Cells are cut into blocks of bounded size, so
each task compares two blocks, however full a cell is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.groups import connected
from carelake.llm.working import stored

COSINE = 0.9
#: Pivots are drawn from so many vectors at most; more pivots make smaller cells.
PIVOTS = 32
#: Vectors in a block; small cells that lie close together share one.
BLOCK = 8192
#: Vectors of a block that are compared at once with another block.
TILE = 512


def _units(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors scaled to length 1, one row each, filled up with zeros; their sizes; and whether each is usable (not null, not zero, all finite)."""
    lists = column.cast(pa.list_(pa.float64()))
    sizes = np.array([len(v) if v is not None else 0 for v in lists.to_pylist()]) if lists.null_count else np.diff(lists.offsets.to_numpy())
    width = int(sizes.max()) if len(sizes) else 0
    rows = np.full((len(lists), width), np.nan)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    for size in np.unique(sizes[sizes > 0]).tolist():
        which = np.flatnonzero(sizes == size)
        rows[which, :size] = values[(ends[which] - size)[:, None] + np.arange(size)]
        rows[which, size:] = 0.0
    with np.errstate(all="ignore"):
        rows = rows / np.abs(rows).max(axis=1, initial=0.0)[:, None]
        rows = rows / np.sqrt((rows * rows).sum(axis=1))[:, None]
    return rows, sizes, np.isfinite(rows).all(axis=1) & (sizes > 0)


def _distinct_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """Usable vectors as `unit` arrays, with their size and how often each occurs."""
    column = F.col(vector).cast("array<double>")

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sizes, usable = _units(batch.column(1))
            at = np.flatnonzero(usable)
            raw = pa.array([rows[i, : sizes[i]].astype("<f8").tobytes() for i in at], pa.binary())
            yield pa.record_batch([batch.column(0).take(pa.array(at)), raw], ["node", "unit"])

    return vectors.select(F.col("_node").alias("node"), column.alias("v")).mapInArrow(scale, "node long, unit binary")


def _distances(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * units @ pivots.T, 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = [np.frombuffer(v.as_buffer(), "<f8") for v in column]
    return np.vstack(rows) if rows else np.empty((0, 0))


def _shared_cells(pivots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Group of each cell: the cells nearest to each other, until they hold a block of vectors."""
    group, open_cells, n = np.zeros(len(pivots), np.int64), np.arange(len(pivots)), 0
    while len(open_cells):
        near = open_cells[np.argsort(_distances(pivots[open_cells], pivots[open_cells[:1]])[:, 0], kind="stable")]
        fits = max(1, int(np.searchsorted(np.cumsum(counts[near]), BLOCK, side="right")))
        group[near[:fits]] = n
        open_cells, n = np.sort(near[fits:]), n + 1
    return group


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what `linked` (left by right) connects, no more than there are rows and columns."""
    links, rows, columns = [], linked.any(axis=1), np.ones(len(right), bool)
    while rows.any():
        start = int(np.argmax(rows))
        front, centre = np.array([start]), int(left[start])
        while len(front):
            rows[front] = False
            links += [(centre, int(left[i])) for i in front if left[i] != centre]
            reached = np.flatnonzero(linked[front].any(axis=0) & columns)
            columns[reached] = False
            links += [(centre, int(right[j])) for j in reached if right[j] != centre]
            front = np.flatnonzero(linked[:, reached].any(axis=1) & rows) if len(reached) else reached
    return links


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per vector: key, n_links (other vectors at `cosine` or more) and component_id (smallest id reachable by links).

    Cosines are computed in double precision where single precision cannot
    decide.  A null or zero vector, or one with null or infinite components, has
    no links and is its own component; so are vectors of different sizes to each
    other.  Equal vectors are compared once, as one with a count.
    """
    reach = float(np.sqrt(2 - 2 * cosine))
    rows = vectors.select(F.col(key).alias("_key"), F.col(vector).alias(vector), F.col(key).cast("long").alias("_node"))
    scaled = stored(_distinct_vectors(rows, vector))
    nodes = stored(scaled.groupBy("unit").agg(F.min("node").alias("node"), F.count("*").alias("copies")))
    sizes = [r["n"] for r in nodes.select(F.length("unit").alias("n")).distinct().collect()]
    counted, links = [], []
    for size in sizes:
        found = _compared(nodes.where(F.length("unit") == size), cosine, reach)
        counted.append(found.where("other is null").select("node", "n"))
        links.append(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    if not sizes:
        return rows.select(F.col("_key").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("_key").alias("component_id"))
    union = lambda frames: frames[0] if len(frames) == 1 else frames[0].union(union(frames[1:]))
    totals = union(counted).groupBy("node").agg(F.sum("n").alias("n"))
    groups = connected(union(links))
    placed = nodes.join(totals, "node", "left").join(groups.withColumnRenamed("node", "_in"), F.col("node") == F.col("_in"), "left").select(
        "unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    known = scaled.join(placed, "unit").groupBy(F.col("node").alias("_of")).agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return rows.join(known, F.col("_node") == F.col("_of"), "left").select(
        F.col("_key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "_node").alias("component_id")
    )


def _compared(nodes: DataFrame, cosine: float, reach: float) -> DataFrame:
    """Links between distinct vectors of one size: rows (node, n) with link counts, and (node, other) that connect what is linked."""
    tile = TILE
    pivots = _matrix(nodes.orderBy(F.xxhash64("unit"), "node").limit(PIVOTS).select("unit").toArrow()["unit"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            distances = _distances(_matrix(batch.column(1)), pivots)
            cell = distances.argmin(axis=1)
            yield pa.record_batch([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(distances.min(axis=1))], ["node", "unit", "copies", "cell", "distance"])

    assigned = stored(nodes.select("node", "unit", "copies").mapInArrow(assign, "node long, unit binary, copies long, cell int, distance double"))
    cells = {r["cell"]: r for r in assigned.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    group = _shared_cells(pivots, np.array([cells[c]["n"] if c in cells else 0 for c in range(len(pivots))]))
    held = np.bincount(group, [cells[c]["n"] if c in cells else 0 for c in range(len(pivots))]).astype(np.int64)
    blocks = -(-held // BLOCK)
    before = np.append(0, np.cumsum(blocks))
    radius = np.array([cells[c]["radius"] if c in cells else -np.inf for c in range(len(pivots))])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sends each vector to its own block's pairs, and to those of earlier blocks that it can reach."""
        for batch in batches:
            if not len(batch):
                continue
            cell, node = batch.column(3).to_numpy(), batch.column(0).to_numpy()
            own = before[group[cell]] + (node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % blocks[group[cell]]
            cells_near = _distances(_matrix(batch.column(1)), pivots) <= radius + reach + 1e-6
            near = np.column_stack([cells_near[:, group == g].any(axis=1) for g in range(len(blocks))])
            other = np.repeat(np.arange(len(blocks)), blocks)
            for block in range(before[-1]):
                there = np.flatnonzero(near[:, other[block]] & (own >= block))
                here = np.flatnonzero(own == block)
                later = np.arange(block, before[-1])
                at = np.concatenate([there, np.repeat(here, len(later))])
                left = np.full(len(at), block, np.int32)
                right = np.concatenate([own[there], np.tile(later, len(here))]).astype(np.int32)
                side = np.arange(len(at)) >= len(there)
                yield pa.record_batch([pa.array(left), pa.array(right), pa.array(side), *[c.take(pa.array(at)) for c in batch.columns[:3]]], ["left", "right", "first", "node", "unit", "copies"])

    def compare(pair: pa.Table) -> pa.Table:
        first = pair["first"].to_numpy()
        node, copies, unit = pair["node"].to_numpy(), pair["copies"].to_numpy(), _matrix(pair["unit"])
        a, b = np.flatnonzero(first), np.flatnonzero(~first)
        if not len(a) or not len(b):
            return pa.table({"node": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
        same = pair["left"][0].as_py() == pair["right"][0].as_py()
        counts, links, others = [], [np.empty((0, 2), np.int64)], np.zeros(len(b), np.int64)
        left, right = unit[a].astype(np.float32), unit[b].astype(np.float32).T
        for start in range(0, len(a), tile):
            part = a[start : start + tile]
            rough = left[start : start + tile] @ right
            linked = rough >= cosine
            i, j = np.nonzero(np.abs(rough - np.float32(cosine)) < 1e-5)
            linked[i, j] = np.einsum("ij,ij->i", unit[part[i]], unit[b[j]]) >= cosine
            if same:
                linked &= node[part][:, None] != node[b][None]
            counts.append((node[part], linked @ copies[b]))
            others += copies[part] @ linked
            links.append(np.array(_forest(linked, node[part], node[b]), np.int64).reshape(-1, 2))
        if not same:
            counts.append((node[b], others))
        links = np.concatenate(links)
        who, n = (np.concatenate(x) for x in zip(*counts))
        who, n = who[n > 0], n[n > 0]
        nothing = pa.nulls(len(who), pa.int64())
        return pa.table({
            "node": pa.array(np.append(who, links[:, 0])),
            "n": pa.array(np.append(n, np.zeros(len(links), np.int64))),
            "other": pa.concat_arrays([nothing, pa.array(links[:, 1])]),
        })

    dealt = assigned.mapInArrow(deal, "left int, right int, first boolean, node long, unit binary, copies long")
    return stored(dealt.groupBy("left", "right").applyInArrow(compare, "node long, n long, other long"))
