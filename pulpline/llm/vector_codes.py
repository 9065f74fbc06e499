"""Compressing vectors: each part of a vector becomes the number of the nearest codebook entry.

A codebook for each part position is fitted by Lloyd's rounds: assign every part to its nearest
entry, then move each entry to the mean of its parts. All arithmetic is on integers, so neither the
order of the rows nor their partitions change a result.

The parts don't move between rounds. So each task first arranges its vectors, in blocks, in cover
trees, one per part position, which are written once to the shared folder. A node covers its parts
within a radius around one of them. If an entry is nearer to that centre than any other by more
than twice the radius, it is the nearest to all parts of the node, whose sum a difference of two
cumulative sums gives. Only undecided nodes pass their parts on to their children, and only
undecided leaves compare part by part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from pulpline.llm.batches import pieces
from pulpline.session import fresh_path, ship_code_with_tasks

#: A component x counts as the integer floor(SCALE * x), which may have up to LARGEST as its size.
SCALE, LARGEST = 4096, 1 << 27
#: Vectors of a block of trees, and the parts from which on a node has children.
BLOCK_ROWS, LEAF_PARTS = 4096, 12
#: Arrays of a stored tree: places of the parts in their block, the parts, and the nodes.
TREE = StructType([StructField(name, BinaryType()) for name in ("order", "parts", "nodes", "radii")])


@dataclass
class Tree:
    """Parts of one position so ordered that every node holds a range of them, its centre first."""

    order: np.ndarray
    parts: np.ndarray
    nodes: np.ndarray  #: start, end, first child and end of children of each node
    radii: np.ndarray

    def stored(self) -> dict[str, bytes]:
        arrays = (self.order.astype("<i4"), self.parts.astype("<i4"), self.nodes.astype("<i4"), self.radii.astype("<f8"))
        return dict(zip(TREE.fieldNames(), [a.tobytes() for a in arrays], strict=True))

    @staticmethod
    def read(stored: dict[str, bytes]) -> Tree:
        order = np.frombuffer(stored["order"], "<i4")
        parts = np.frombuffer(stored["parts"], "<i4").reshape(len(order), -1).astype(np.int64)
        return Tree(order, parts, np.frombuffer(stored["nodes"], "<i4").reshape(-1, 4), np.frombuffer(stored["radii"], "<f8"))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def cover_tree(parts: np.ndarray) -> Tree:
    """A cover tree of integer points: children cover half their parent's radius and lie that far apart.

    All nodes of a level are split at once. In each step every node makes the first of its points
    that no child covers yet the centre of a further child.
    """
    order = np.arange(len(parts))
    nodes, radii = [], []
    starts, ends = np.array([0]), np.array([len(parts)])
    while len(starts):
        group = np.repeat(np.arange(len(starts)), ends - starts)
        place = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends, strict=True)])
        reach = np.zeros(len(starts), np.int64)
        np.maximum.at(reach, group, _distances(parts[order[place]], parts[order[starts]][group]))
        split = (reach > 0) & (ends - starts > LEAF_PARTS)
        child = np.zeros(len(place), np.int64)
        left, step = np.flatnonzero(split[group]), 0
        while len(left):
            owner = group[left]
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            centres = parts[order[place[left[first]]]]
            centre = np.repeat(centres, np.diff(first, append=len(left)), axis=0)
            covered = 4 * _distances(parts[order[place[left]]], centre) <= reach[owner]
            child[left[covered]] = step
            left, step = left[~covered], step + 1
        sorting = np.lexsort((child, group))
        order[place] = order[place[sorting]]
        inner = split[group]
        edges = np.flatnonzero(inner & ((np.diff(group, prepend=-1) != 0) | (np.diff(child[sorting], prepend=-1) != 0)))
        children = np.bincount(group[edges], minlength=len(starts))
        base = sum(len(n) for n in nodes) + len(starts)
        until = base + np.cumsum(children)
        nodes.append(np.stack([starts, ends, until - children, until], 1))
        radii.append(np.sqrt(reach.astype(float)))
        follows = np.append(edges[1:], len(place)) if len(edges) else edges
        # A child ends where the next one starts, or with its parent.
        starts, ends = place[edges], np.minimum(place[follows - 1] + 1, ends[group[edges]])
    return Tree(order, parts[order], np.concatenate(nodes), np.concatenate(radii))


def nearest_entries(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every part in the tree's order, and each entry's sum and number of parts.

    Of equally near entries it is the first one.
    """
    nearest = np.zeros(len(tree.parts), np.int64)
    totals = np.concatenate([np.zeros((1, tree.parts.shape[1]), np.int64), np.cumsum(tree.parts, axis=0)])
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    asked = np.array([0])
    while len(asked):
        start, end, child, until = tree.nodes[asked].T
        away = _distances(tree.parts[start][:, None], entries[None])
        best = away.argmin(1)
        closest = np.sqrt(np.partition(away, min(1, len(entries) - 1), axis=1)[:, :2].astype(float))
        lead = closest[:, -1] - closest[:, 0] if len(entries) > 1 else np.full(len(asked), np.inf)
        # Square roots are rounded; what that could decide wrongly goes on to the children.
        decided = (tree.radii[asked] == 0) | (lead > 2 * tree.radii[asked] + 1e-9 * (1 + closest[:, -1]))
        np.add.at(sums, best[decided], totals[end[decided]] - totals[start[decided]])
        np.add.at(counts, best[decided], (end - start)[decided])
        for a, b, entry in zip(start[decided], end[decided], best[decided], strict=True):
            nearest[a:b] = entry
        leaf = ~decided & (child == until)
        if leaf.any():
            at = np.concatenate([np.arange(a, b) for a, b in zip(start[leaf], end[leaf], strict=True)])
            nearest[at] = _distances(tree.parts[at][:, None], entries[None]).argmin(1)
            np.add.at(sums, nearest[at], tree.parts[at])
            np.add.at(counts, nearest[at], 1)
        ahead = [np.arange(a, b) for a, b in zip(child[~decided], until[~decided], strict=True)]
        asked = np.concatenate(ahead) if ahead else np.array([], int)
    return nearest, sums, counts


def _plant(vectors: DataFrame, vector_col: str, parts: int, path: str) -> DataFrame:
    """Blocks of vectors (`rows`, a list of all other columns) with a cover tree for each part position."""
    others = StructType([StructField(f"c{i}", f.dataType) for i, f in enumerate(f for f in vectors.schema if f.name != vector_col)])
    schema = StructType([StructField("rows", ArrayType(others)), StructField("trees", ArrayType(TREE))])
    at = vectors.columns.index(vector_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        for batch in pieces(batches, BLOCK_ROWS):
            flat = batch.column(at).flatten().to_numpy(zero_copy_only=False).astype(float)
            whole = np.floor(flat * SCALE)
            if len(whole) and np.abs(whole).max() > LARGEST:
                raise ValueError(f"vectors may have components up to {LARGEST / SCALE:g}")
            cut = whole.astype(np.int64).reshape(batch.num_rows, parts, -1)
            columns = [c for i, c in enumerate(batch.columns) if i != at]
            rows = pa.StructArray.from_arrays(columns, names=others.fieldNames())
            trees = pa.array([[cover_tree(cut[:, p]).stored() for p in range(parts)]], to_arrow_type(ArrayType(TREE)))
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, batch.num_rows], rows), trees], names=["rows", "trees"])

    ship_code_with_tasks()
    vectors.mapInArrow(run, schema).write.parquet(path)
    return vectors.sparkSession.read.parquet(path)


def _moved(blocks: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """The codebooks after one round: each entry is the mean of the parts nearest to it, rounded down."""
    width = books[0].shape[1]
    names = ["part", "entry", "n", *[f"s{i}" for i in range(width)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(b), width + 1), np.int64) for b in books]
        for batch in pieces(batches, 1):
            for p, stored in enumerate(batch.column("trees")[0].as_py()):
                _, moved, counts = nearest_entries(Tree.read(stored), books[p])
                sums[p] += np.column_stack([counts, moved])
        table = np.array([[p, e, *row] for p, part in enumerate(sums) for e, row in enumerate(part)], np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in table.T], names=names)

    added = blocks.select("trees").mapInArrow(run, ", ".join(f"{n} long" for n in names))
    moved = [b.copy() for b in books]
    # One row per entry reaches the driver.
    for part, entry, n, *total in added.groupBy("part", "entry").agg(*[F.sum(c) for c in names[2:]]).collect():
        if n:
            moved[part][entry] = np.array(total) // n
    return moved


def compress(
    vectors: DataFrame, vector_col: str = "embedding", id_col: str = "vec_id",
    parts: int = 8, entries: int = 16, rounds: int = 6, keep: list[str] | None = None,
) -> tuple[DataFrame, list[np.ndarray]]:
    """`vectors` (or its columns `keep`, never the vector) with `code` and `error`, and the codebooks.

    `code` has two hex digits for each part: the number of its nearest entry. `error` is the sum of
    the squared distances to them, in units of 1 / SCALE. There are `parts` equal consecutive parts,
    each with up to `entries` entries (256 at most), which start as the parts of the vectors with the
    smallest ids. An entry that is nearest to no part stays where it is.

    Vectors that are NULL or hold a NULL or a number that isn't finite are left out. Repeated rows
    all count; ids that repeat start one entry, of the smallest vector. An id may be NULL and then
    starts none, unless all are. Vectors of different lengths, lengths that don't divide into parts,
    and components beyond LARGEST / SCALE raise an error. Without vectors there are no codebooks.
    """
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(F.coalesce(usable, F.lit(False)))
    kept = [c for c in (vectors.columns if keep is None else keep) if c not in (vector_col, "code", "error")]
    spark = vectors.sparkSession
    schema = StructType([*[vectors.schema[c] for c in kept], StructField("code", StringType()), StructField("error", LongType())])
    shortest, longest = vectors.agg(F.min(F.size(vector_col)), F.max(F.size(vector_col))).first()
    if shortest is None:
        return spark.createDataFrame([], schema), []
    if shortest != longest or shortest % parts:
        raise ValueError(f"vectors must have one length that divides into {parts} parts, not {shortest} to {longest} components")

    first = vectors.groupBy(F.col(id_col).alias("id")).agg(F.min(vector_col).alias("vector")).orderBy(F.col("id").asc_nulls_last()).limit(entries)
    known = [r for r in first.collect()]
    start = np.floor(np.array([r["vector"] for r in known if r["id"] is not None] or [known[0]["vector"]], float) * SCALE).astype(np.int64)
    books = list(start.reshape(len(start), parts, -1).transpose(1, 0, 2))
    source = vectors.select(*[vectors[f"`{c}`"] for c in kept], vectors[f"`{vector_col}`"])
    blocks = _plant(source, vector_col, parts, fresh_path(spark, "vector-trees"))
    for _ in range(rounds):
        books = _moved(blocks, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 1):
            rows = batch.column("rows").flatten()
            codes, errors = np.zeros((len(rows), parts), np.uint8), np.zeros(len(rows), np.int64)
            for p, stored in enumerate(batch.column("trees")[0].as_py()):
                tree = Tree.read(stored)
                nearest, _, _ = nearest_entries(tree, books[p])
                codes[tree.order, p] = nearest
                errors[tree.order] += _distances(tree.parts, books[p][nearest])
            made = [pa.array([c.tobytes().hex() for c in codes]), pa.array(errors)]
            yield pa.RecordBatch.from_arrays([*rows.flatten(), *made], names=schema.fieldNames())

    return blocks.mapInArrow(run, schema), books
