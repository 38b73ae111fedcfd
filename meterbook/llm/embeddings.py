"""Near-duplicate embeddings: exact threshold links by a dual traversal of cover trees."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterbook.llm.graph import connected_components
from meterbook.llm.workspace import Workspace

#: Covering radii of the levels below a cell: each half of the one above, down to single vectors.
RADII = (0.5, 0.25, 0.0)


def unit_vectors(rows: list[bytes]) -> np.ndarray:
    """Vectors of one length, scaled to length 1 in double precision."""
    x = np.frombuffer(b"".join(rows), "<f8").reshape(len(rows), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cover_levels(x: np.ndarray) -> np.ndarray:
    """For each level of ``RADII``, the vector that covers each vector; levels are nested.

    A vector that no earlier centre of its parent covers becomes a centre.
    """
    parent, levels = np.zeros(len(x), np.int64), []
    for radius in RADII[:-1]:
        own = np.full(len(x), -1)
        least = 1 - radius**2 / 2
        for i in range(len(x)):
            if own[i] < 0:
                near = x @ x[i] >= least
                near[i] = True
                own[near & (own < 0) & (parent == parent[i])] = i
        levels.append(own)
        parent = own
    return np.stack([*levels, np.arange(len(x))], axis=1)


class _Tree:
    """The nodes of one block by level: centres, covering radii, and members."""

    def __init__(self, x: np.ndarray, levels: np.ndarray):
        self.x, self.nodes = x, []
        for own in levels.T:
            centres, node = np.unique(own, return_inverse=True)
            apart = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", x, x[own])))
            radius = np.zeros(len(centres))
            np.maximum.at(radius, node, np.where(np.arange(len(x)) == own, 0, apart))
            order = np.argsort(node, kind="stable")
            members = np.split(order, np.searchsorted(node[order], np.arange(1, len(centres))))
            self.nodes.append((centres, radius, members, node))


def linked_blocks(a: _Tree, b: _Tree, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Rows of ``a``, rows of ``b``, and which of their pairs reach ``cosine`` (none given: all of them).

    A pair of nodes is dropped when its centres are too far apart for any of its
    vectors to be linked, taken whole when they are near enough for all, and
    otherwise replaced by the pairs of its children.
    """
    reach, slack = math.sqrt(2 - 2 * cosine), 1e-7
    todo = [(0, np.arange(len(a.nodes[0][0])), np.arange(len(b.nodes[0][0])))]
    while todo:
        level, i, j = todo.pop()
        (ca, ra, ma, _), (cb, rb, mb, _) = a.nodes[level], b.nodes[level]
        dots = a.x[ca[i]] @ b.x[cb[j]].T
        if level == len(RADII) - 1:
            if (found := dots >= cosine).any():
                yield ca[i], cb[j], found
            continue
        most = reach + slack + ra[i].max() + rb[j].max()
        at, to = np.nonzero(dots >= 1 - min(most, 2.0) ** 2 / 2)
        apart = np.sqrt(np.maximum(0, 2 - 2 * dots[at, to]))
        spread = ra[i[at]] + rb[j[to]]
        near = apart <= reach + slack + spread
        for p, q, whole in zip(i[at[near]], j[to[near]], (apart + spread <= reach - slack)[near], strict=True):
            if whole:
                yield ma[p], mb[q], None
            else:
                below = a.nodes[level + 1][3], b.nodes[level + 1][3]
                todo.append((level + 1, np.unique(below[0][ma[p]]), np.unique(below[1][mb[q]])))


def _count_links(ids_a: np.ndarray, ids_b: np.ndarray | None, a: _Tree, b: _Tree, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids with a link between two blocks (or within one), their numbers of links, and the least id each reaches here."""
    same = ids_b is None
    ids = ids_a if same else np.concatenate([ids_a, ids_b])
    shift, count, least = 0 if same else len(ids_a), np.zeros(len(ids), np.int64), ids.copy()
    blocks = list(linked_blocks(a, b, cosine))
    for rows, cols, found in blocks:
        count[rows] += len(cols) if found is None else found.sum(1)
        if not same:
            count[cols + shift] += len(rows) if found is None else found.sum(0)
    if same:
        count -= 1  # every vector reaches itself
    changed = True
    while changed:
        before = least.copy()
        for rows, cols, found in blocks:
            x, y = least[rows], least[cols + shift]
            if found is None:
                least[rows], least[cols + shift] = np.minimum(x, y.min()), np.minimum(y, min(x.min(), y.min()))
            else:
                top = np.iinfo(np.int64).max
                x = np.minimum(x, np.where(found, y[None, :], top).min(1))
                least[rows] = x
                least[cols + shift] = np.minimum(least[cols + shift], np.where(found, x[:, None], top).min(0))
        changed = (least != before).any()
    some = count > 0
    return ids[some], count[some], least[some]


def similar_embeddings(vectors: DataFrame, cosine: float = 0.9, block: int = 4096, max_cells: int = 256) -> DataFrame:
    """Link all pairs of vectors with at least the given cosine, and group them by their links.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the least id reachable) and ``kept`` (whether that is its
    own) for every vector.  Vectors that are null, zero, or hold null or
    non-finite components link with nothing, and vectors of different lengths do
    not link.  A row repeated in full counts once.

    The root's children are cells around at most ``max_cells`` sampled vectors;
    every vector joins the nearest.  Cells are cut into blocks, each of which
    gets a cover tree of its own.  Only blocks of cells whose covering radii let
    them hold a link meet, one pair of blocks in a task, which returns counts
    and groups, never pairs.  So a group of copies of any size is spread over
    many tasks.
    """
    work = Workspace(vectors.sparkSession, "embeddings")
    wide = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v")).distinct()
    good = F.exists("v", lambda x: x != 0) & F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = work.save(wide.withColumn("v", F.when(good & F.col("vec_id").isNotNull(), F.col("v"))), "vectors")
    usable = rows.where("v is not null").withColumn("size", F.size("v"))

    pivots: dict[int, np.ndarray] = {}
    for r in usable.groupBy("size").agg(F.count("*").alias("n")).collect():
        some = usable.where(F.col("size") == r.size).orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(1, min(max_cells, r.n // block)))
        x = np.array([v.v for v in some.select("v").collect()])
        pivots[r.size] = x / np.linalg.norm(x, axis=1, keepdims=True)
    first = dict(zip(pivots, np.cumsum([0, *(len(p) for p in pivots.values())]), strict=False))

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = [np.array(x, "<f8") for x in batch.column("v").to_pylist()]
            cells, apart = [], []
            for x in v:
                dots = pivots[len(x)] @ (x / np.linalg.norm(x))
                cells.append(int(first[len(x)] + dots.argmax()))
                apart.append(math.sqrt(max(0.0, 2 - 2 * dots.max())))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array([x.tobytes() for x in v], pa.binary()), pa.array(cells, pa.int32()), pa.array(apart, pa.float64())], names=["vec_id", "v", "cell", "apart"])

    placed = work.save(usable.select("vec_id", "v").mapInArrow(to_cells, "vec_id long, v binary, cell int, apart double"), "cells")
    cells = sorted(placed.groupBy("cell").agg(F.count("*").alias("n"), F.max("apart").alias("radius")).collect())  # at most max_cells for each length
    blocks, of_cell = [], {}
    for r in cells:
        of_cell[r.cell] = range(len(blocks), len(blocks) + math.ceil(r.n / block))
        blocks += [r.cell] * len(of_cell[r.cell])
    where = {first[s] + k: (s, p) for s, x in pivots.items() for k, p in enumerate(x)}

    def meet(x, y) -> bool:
        (s, p), (t, q) = where[x.cell], where[y.cell]
        return s == t and np.linalg.norm(p - q) <= x.radius + y.radius + math.sqrt(2 - 2 * cosine) + 1e-7

    near = [(r.cell, of_cell[r.cell].start, len(of_cell[r.cell]), [b for s in cells if meet(r, s) for b in of_cell[s.cell]]) for r in cells]
    spark = vectors.sparkSession
    table = spark.createDataFrame(near, "cell int, first int, parts int, partners array<int>")
    own = placed.join(F.broadcast(table.drop("partners")), "cell").select("cell", "vec_id", "v", (F.col("first") + F.pmod(F.xxhash64("vec_id", "v"), F.col("parts"))).cast("int").alias("block"))

    def build(group: pa.Table) -> pa.Table:
        levels = cover_levels(unit_vectors(group.column("v").to_pylist()))
        return group.append_column("levels", pa.array(list(levels.astype(np.int32)), pa.list_(pa.int32()))).append_column("row", pa.array(range(len(levels)), pa.int32()))

    trees = work.save(own.groupBy("block").applyInArrow(build, "cell int, vec_id long, v binary, block int, levels array<int>, row int"), "trees")
    pairs = trees.join(F.broadcast(table.select("cell", "partners")), "cell").withColumn("other", F.explode("partners")).select(
        F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "block", "row", "vec_id", "v", "levels")

    def compare(group: pa.Table) -> pa.Table:
        sides = []
        for side in dict.fromkeys([group.column("a")[0].as_py(), group.column("b")[0].as_py()]):
            part = group.filter(pc.equal(group.column("block"), side)).sort_by("row")
            sides.append((part.column("vec_id").to_numpy(), _Tree(unit_vectors(part.column("v").to_pylist()), np.array(part.column("levels").to_pylist()))))
        (ids_a, a), (ids_b, b) = sides[0], sides[1] if len(sides) > 1 else (None, sides[0][1])
        return pa.table(dict(zip(("id", "links", "least"), map(pa.array, _count_links(ids_a, ids_b, a, b, cosine)), strict=True)))

    found = work.save(pairs.groupBy("a", "b").applyInArrow(compare, "id long, links long, least long"), "links")
    work.drop("cells", "trees")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")), work)
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    out = rows.select("vec_id").distinct().join(counts, F.col("vec_id") == F.col("id"), "left").drop("id").join(groups, F.col("vec_id") == F.col("id"), "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
