"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors with cosine c lie at squared distance 2 - 2c. Cut into blocks of coordinates,
that distance is the sum of the blocks' distances, so in at least one block the two are no
further apart than the block's share of it. Each block is joined by range on its own, in few
dimensions, and every pair that comes up is checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendlens.llm.components import connected_components, merge_labels
from sendlens.llm.scratch import Scratch
from sendlens.llm.tables import read_table

TILE = 1024  # its square is the number of pairs compared at a time
SLACK = 1e-9  # on squared distances, far above rounding errors


def rotate(x: np.ndarray) -> np.ndarray:
    """A fixed rotation that spreads each vector evenly over all coordinates.

    Random signs, then a Walsh-Hadamard transform. It works element by element, so a vector
    comes out the same to the last bit in whatever batch it is.
    """
    size = 1 << max(3, (x.shape[1] - 1).bit_length())
    out = np.zeros((len(x), size))
    out[:, : x.shape[1]] = x
    out *= np.random.default_rng(5).choice([-1.0, 1.0], size)
    step = 1
    while step < size:
        pairs = out.reshape(len(x), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
        step *= 2
    return out / np.sqrt(size)


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    x = np.concatenate([chunk.flatten().to_numpy() for chunk in column.chunks]).reshape(len(column), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class BlockRange:
    """Splits one block's space into cells and finds the pairs in range that meet in a cell."""

    def __init__(self, cosine: float, blocks: int, halvings: int):
        self.cosine, self.blocks, self.halvings = cosine, blocks, halvings
        self.budget = (2 - 2 * cosine) / blocks
        self.radius = np.sqrt(self.budget + SLACK)

    def cells(self, rotated: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
        """(vector, cell) rows. The first coordinates of the block are halved at 0.

        A vector also goes to upper halves as long as their common cell lies in range: two vectors
        in range of each other then share the cell that takes the upper half wherever one of them does.
        """
        width = rotated.shape[1] // self.blocks
        rows, cells, away = np.arange(len(rotated)), np.zeros(len(rotated), np.int64), np.zeros(len(rotated))
        for k in range(min(self.halvings, width)):
            x = rotated[rows, block * width + k]
            moved = away + x**2  # squared distance to the cell
            both = (x < 0) & (moved <= self.budget + SLACK)
            cells = np.concatenate([cells * 2 + (x >= 0), cells[both] * 2 + 1])
            rows, away = np.concatenate([rows, rows[both]]), np.concatenate([away, moved[both]])
        return rows, cells

    def in_range(self, here: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Every pair of rows in range of each other in one block, once, the smaller row left.

        Rows are sorted by the signs of their last coordinates. Those with the same signs are only
        compared with rows in range of the corner that these signs enclose.
        """
        n, limit = len(here), self.budget + SLACK
        signs = min(here.shape[1], max(0, int(np.log2(max(n, 1) / 32))))
        last = here[:, here.shape[1] - signs :]
        code = (last >= 0) @ (1 << np.arange(signs))
        order = np.argsort(code, kind="stable")
        here, last, code = here[order], last[order], code[order]
        norms, ones = (here**2).sum(axis=1, keepdims=True), np.ones((n, 1))
        left_side, right_side = np.hstack([here, norms, ones]), np.hstack([-2 * here, ones, norms])
        below, above = np.where(last < 0, last**2, 0), np.where(last >= 0, last**2, 0)
        corners, begin = np.unique(code, return_index=True)
        for corner, first, end in zip(corners, begin, [*begin[1:], n]):
            upper = (corner >> np.arange(signs)) & 1
            to_corner = below[first:] @ upper + above[first:] @ (1 - upper)
            others = first + np.flatnonzero(to_corner <= limit)
            step = TILE * TILE // min(TILE, end - first)
            for i in range(first, end, TILE):
                for j in range(0, len(others), step):
                    some = others[j : j + step]
                    left, right = np.nonzero(left_side[i : min(i + TILE, end)] @ right_side[some].T <= limit)
                    left, right = left + i, some[right]
                    once = left < right
                    left, right = order[left[once]], order[right[once]]
                    yield np.minimum(left, right), np.maximum(left, right)

    def links(self, vectors: np.ndarray, block: int, cell: int, part: np.ndarray, crossing: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Linked pairs of rows that this block and cell are the first to bring together.

        ``crossing`` asks only for pairs between the two parts.
        """
        rotated = rotate(vectors)
        width = rotated.shape[1] // self.blocks
        here = rotated[:, block * width : (block + 1) * width]
        halved = here[:, : min(self.halvings, width)]
        for left, right in self.in_range(here):
            if crossing:
                apart = part[left] != part[right]
                left, right = left[apart], right[apart]
            for k in range(0, len(left), 100_000):
                l, r = left[k : k + 100_000], right[k : k + 100_000]
                near = np.einsum("ij,ij->i", vectors[l], vectors[r]) >= self.cosine
                l, r = l[near], r[near]
                # The pair's own cell takes the upper half wherever either vector lies there.
                upper = (np.maximum(halved[l], halved[r]) >= 0) @ (1 << np.arange(halved.shape[1])[::-1])
                shares = ((rotated[l] - rotated[r]) ** 2).reshape(len(l), self.blocks, width).sum(axis=2)
                first = (shares <= self.budget + SLACK).argmax(axis=1)
                own = (upper == cell) & (first == block)
                yield l[own], r[own]


def _usable(column: str) -> F.Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda v: v != 0), F.lit(False))


def near_vectors(
    vectors: DataFrame, cosine: float = 0.95, blocks: int = 8, cell_rows: int = 16384
) -> tuple[DataFrame, DataFrame]:
    """Count each vector's near duplicates and connect them.

    ``vectors`` has ``vec_id`` (long) and ``embedding`` (array of numbers). Returns two tables:
    ``(vec_id, links)`` with the number of other rows at or above the cosine, and edges
    ``(a, b)`` that connect the same rows as all links do. Rows without links are in neither.
    Null or zero vectors and ones with null or non-finite components link with nothing. Vectors
    of different lengths are not compared. Pairs never leave a task: a cell yields at most one
    count and one edge per vector. A cell over ``cell_rows`` rows is split into parts, and each
    pair of parts is a group of its own, so hot regions spread over many tasks of bounded size.
    """
    scratch = Scratch(vectors.sparkSession, "near-vectors")
    known = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(_usable("embedding"))
    largest = F.array_max(F.transform("embedding", F.abs))
    scaled = F.transform("embedding", lambda v: v / largest)  # keeps squares in range
    known = known.withColumn("embedding", F.when((largest < 1e-100) | (largest > 1e100), scaled).otherwise(F.col("embedding")))
    known = known.withColumn("row", F.monotonically_increasing_id())
    known = scratch.write(known)
    halvings = max(0, int(np.ceil(np.log2(max(known.count(), 1) / cell_rows))))
    ranges = BlockRange(cosine, blocks, halvings)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("embedding"))
            for size in pc.unique(lengths).to_pylist():
                same = pa.Table.from_batches([batch.filter(pc.equal(lengths, size))])
                rotated = rotate(_unit(same["embedding"]))
                for block in range(blocks):
                    rows, cells = ranges.cells(rotated, block)
                    n = len(rows)
                    columns = [same["row"].to_numpy()[rows], np.full(n, size), np.full(n, block), cells]
                    yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["row", "size", "block", "cell"])

    placed = known.select("row", "embedding").mapInArrow(place, "row long, size long, block long, cell long")
    cell = ["size", "block", "cell"]
    parts = placed.groupBy(cell).agg(F.ceil(F.count("*") / cell_rows).alias("parts"))
    part = F.pmod(F.xxhash64("row"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    dealt = placed.join(parts, cell).withColumn("part", part).withColumn("other", other)
    dealt = dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
    dealt = dealt.join(known, "row").select("vec_id", "row", "embedding", *cell, "part", "low", "high")

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, block, cell, low, high = (k.as_py() for k in key)
        table = table.sort_by("row")
        labels, counts = np.arange(len(table)), np.zeros(len(table), np.int64)
        for left, right in ranges.links(_unit(table["embedding"]), block, cell, table["part"].to_numpy(), low != high):
            counts += np.bincount(left, minlength=len(table)) + np.bincount(right, minlength=len(table))
            merge_labels(labels, left, right)
        linked = np.flatnonzero(counts)
        row, vec_id = table["row"].take(linked), table["vec_id"].take(linked)
        return pa.table({"row": row, "vec_id": vec_id, "links": counts[linked], "root": table["vec_id"].take(labels[linked])})

    found = dealt.groupBy(*cell, "low", "high").applyInArrow(compare, "row long, vec_id long, links long, root long")
    found = scratch.write(found)
    links = found.groupBy("row", "vec_id").agg(F.sum("links").alias("links")).drop("row")
    return links, found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))


def near_vector_groups(spark: SparkSession, source_dir: str, cosine: float = 0.95) -> DataFrame:
    """Each vector's number of near duplicates and the smallest vector connected with it."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    links, edges = near_vectors(vectors, cosine)
    # A repeated id is one vector here: its rows' links meet under the id.
    links = links.groupBy("vec_id").agg(F.max("links").alias("n_links"))
    groups = connected_components(edges).withColumnRenamed("id", "vec_id")
    joined = vectors.select("vec_id").join(links, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"),
    )
