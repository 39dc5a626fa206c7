"""Compress vectors to a few bytes by product quantisation with exact integer k-means.

Vectors are cut into parts, and each part position has a codebook that k-means fits
to all vectors.  The parts of a block of vectors are kept in a metric tree, built from
the middle out: anchors share the parts among themselves, each taking those nearer to
it than to its elders; the anchors' balls are then merged pairwise to a root and
divided likewise to leaves.  Each ball caches the sum and number of its parts.  In an
assignment the codebook's entries travel down the tree, and a ball passes on only those
that could be nearest to something in it.  Once a single entry is left it owns the
ball, whose cached sum goes to that entry without a look at the parts.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import split_join
from ..sources.sinks import cut_lineage


@dataclass(frozen=True)
class CodeRules:
    """Parts of a vector, entries of a codebook (at most 256), assignments before the last, steps in a unit, sizes of blocks and leaves."""

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024
    block_vectors: int = 8192
    leaf_vectors: int = 24


class MetricTree:
    """A tree of balls over integer points; each ball holds the points ``order[first:last]``.

    Children stand before their parent, so the root is the last ball."""

    FIELDS = ("order", "first", "last", "left", "right", "radius", "total")

    def __init__(self, order, first, last, left, right, radius, total):
        self.order, self.first, self.last, self.left, self.right = order, first, last, left, right
        self.radius, self.total = radius, total
        self.centre = total / (last - first)[:, None]

    @classmethod
    def build(cls, points: np.ndarray, leaf: int) -> MetricTree:
        tree = _Builder(points.astype(np.float64), leaf)
        root = tree.grow(np.arange(len(points)))
        order, spans = [], {}
        stack = [(root, False)]
        while stack:
            ball, seen = stack.pop()
            members, left, right = tree.balls[ball]
            if members is not None:
                spans[ball] = (len(order), len(order) + len(members))
                order += members.tolist()
            elif seen:
                spans[ball] = (spans[left][0], spans[right][1])
            else:
                stack += [(ball, True), (right, False), (left, False)]
        place = {ball: at for at, ball in enumerate(spans)}
        kin = np.array([[place.get(tree.balls[b][1], -1), place.get(tree.balls[b][2], -1)] for b in spans])
        bounds = np.array(list(spans.values()))
        order = np.array(order)
        sums = np.concatenate([np.zeros((1, points.shape[1]), dtype=np.int64), np.cumsum(points[order], axis=0)])
        total = sums[bounds[:, 1]] - sums[bounds[:, 0]]
        centre = total / (bounds[:, 1] - bounds[:, 0])[:, None]
        radius = np.array([np.sqrt(((points[order[a:b]] - c) ** 2).sum(axis=1).max()) for (a, b), c in zip(bounds.tolist(), centre, strict=True)])
        return cls(order, bounds[:, 0], bounds[:, 1], kin[:, 0], kin[:, 1], radius, total)

    def assign(self, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The nearest entry of each point (the first among equals), and each entry's points summed and counted."""
        nearest = np.empty(len(points), dtype=np.int64)
        sums, counts = np.zeros(entries.shape, dtype=np.int64), np.zeros(len(entries), dtype=np.int64)
        # An entry equal to an earlier one is never chosen.
        _, distinct = np.unique(entries, axis=0, return_index=True)
        exact = entries.astype(np.float64)
        stack = [(len(self.first) - 1, np.sort(distinct))]
        while stack:
            ball, able = stack.pop()
            able = able[self._able(ball, exact[able])]
            first, last = self.first[ball], self.last[ball]
            if len(able) == 1:
                nearest[self.order[first:last]] = able[0]
                sums[able[0]] += self.total[ball]
                counts[able[0]] += last - first
            elif self.left[ball] >= 0:
                stack += [(self.left[ball], able), (self.right[ball], able)]
            else:
                own = self.order[first:last]
                chosen = able[((points[own, None] - entries[able]) ** 2).sum(axis=2).argmin(axis=1)]
                nearest[own] = chosen
                np.add.at(sums, chosen, points[own])
                np.add.at(counts, chosen, 1)
        return nearest, sums, counts

    def _able(self, ball: int, entries: np.ndarray) -> np.ndarray:
        """Which entries could be nearest to a point of the ball.

        An entry is out if even the ball's point farthest towards it is nearer to the
        entry nearest to the centre.  The small allowance keeps ties and rounding safe."""
        apart = ((entries - self.centre[ball]) ** 2).sum(axis=1)
        best = apart.argmin()
        between = np.sqrt(((entries - entries[best]) ** 2).sum(axis=1))
        margin = 2 * self.radius[ball] * between
        return apart - apart[best] <= margin + 1e-9 * (apart + margin + 1)


class _Builder:
    """Grows a tree's balls: (members or None, left ball, right ball)."""

    def __init__(self, points: np.ndarray, leaf: int):
        self.points, self.leaf = points, leaf
        self.balls: list[tuple[np.ndarray | None, int, int]] = []

    def grow(self, members: np.ndarray) -> int:
        """The ball of ``members``: anchors' balls, each grown likewise, merged into one."""
        groups = self.anchors(members) if len(members) > self.leaf else [members]
        if len(groups) == 1:
            self.balls.append((members, -1, -1))
            return len(self.balls) - 1
        return self.merge([self.grow(g) for g in groups], groups)

    def anchors(self, members: np.ndarray) -> list[np.ndarray]:
        """Members divided among about as many anchors as the root of their number; equal points stay together."""
        points = self.points[members]
        wanted = int(np.ceil(np.sqrt(len(members))))
        chosen = [0]
        apart = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
        owner = np.zeros(len(members), dtype=np.int64)
        while len(chosen) < wanted:
            # The next anchor is the point farthest from its own; it takes what is nearer to it.
            far = int(apart.argmax())
            if not apart[far]:
                break
            between = np.sqrt(((points[chosen] - points[far]) ** 2).sum(axis=1))
            # Parts within half the way between two anchors stay where they are.
            loose = np.flatnonzero(2 * apart > between[owner])
            new = np.sqrt(((points[loose] - points[far]) ** 2).sum(axis=1))
            taken = new < apart[loose]
            owner[loose[taken]], apart[loose[taken]] = len(chosen), new[taken]
            chosen.append(far)
        order = np.argsort(owner, kind="stable")
        return np.split(members[order], np.flatnonzero(np.diff(owner[order])) + 1)

    def merge(self, balls: list[int], groups: list[np.ndarray]) -> int:
        """Join the two balls whose common ball is smallest, again and again."""
        sizes = np.array([len(g) for g in groups], dtype=np.float64)
        centres = np.array([self.points[g].mean(axis=0) for g in groups])
        radii = np.array([np.sqrt(((self.points[g] - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, centres, strict=True)])

        def around(i: int) -> np.ndarray:
            apart = np.sqrt(((centres - centres[i]) ** 2).sum(axis=1))
            size = np.maximum((apart + radii + radii[i]) / 2, np.maximum(radii, radii[i]))
            size[~alive] = np.inf
            size[i] = np.inf
            return size

        alive = np.ones(len(balls), dtype=bool)
        common = np.array([around(i) for i in range(len(balls))])
        for _ in range(len(balls) - 1):
            a, b = np.unravel_index(common.argmin(), common.shape)
            self.balls.append((None, balls[a], balls[b]))
            radii[a] = common[a, b]
            centres[a] = (centres[a] * sizes[a] + centres[b] * sizes[b]) / (sizes[a] + sizes[b])
            balls[a], sizes[a], alive[b] = len(self.balls) - 1, sizes[a] + sizes[b], False
            common[b], common[:, b] = np.inf, np.inf
            common[a] = common[:, a] = around(a)
        return balls[int(np.flatnonzero(alive)[0])]


@dataclass(frozen=True)
class VectorCodes:
    """Compressed vectors.

    ``rows`` holds (id, label, code, error): ``code`` has one byte for each part, the
    place of its entry in ``codebooks``; ``error`` is the squared distance, in steps,
    between the vector and its entries.  Entry ``e`` of part ``p`` stands for the
    components ``codebooks[p][e] / scale``."""

    rows: DataFrame
    codebooks: list[np.ndarray]


def compress_vectors(
    vectors: DataFrame, rules: CodeRules = CodeRules(), id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> VectorCodes:
    """Fit codebooks to all vectors and encode each.

    Components are rounded down to whole steps.  The codebooks start from the vectors
    with the least ids, so fewer vectors than entries give smaller codebooks.  Left
    out are vectors that are null or hold null or non-finite components, and those
    whose length differs from that of the vector with the least id.  Repeated rows
    count as often as they occur.  Components too large for exact sums raise an error."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.where("v IS NOT NULL AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))")
    start = [r["v"] for r in rows.orderBy(F.col("id").asc_nulls_last(), "v").limit(rules.entries).collect()]
    width = len(start[0]) if start else rules.parts
    if width % rules.parts or not width:
        raise ValueError(f"vectors of {width} components can't be cut into {rules.parts} equal parts")
    rows = rows.where(F.size("v") == width)
    columns = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    kept = f"ids array<{columns['id']}>, labels array<{columns['label']}>"
    blocks = cut_lineage(rows.mapInArrow(_blocks(rules), f"{kept}, trees binary"))
    codebooks = np.split(_steps(np.array([v for v in start if len(v) == width]).reshape(-1, width), rules), rules.parts, axis=1)
    for _ in range(rules.rounds if start else 0):
        found = blocks.select("trees").mapInArrow(_summing(codebooks), "part int, entry int, place int, total long, points long")
        sums = found.groupBy("part", "entry", "place").agg(F.sum("total").alias("total"), F.sum("points").alias("points")).collect()
        codebooks = [c.copy() for c in codebooks]
        for r in sums:
            codebooks[r["part"]][r["entry"], r["place"]] = r["total"] // r["points"]
    coded = blocks.mapInArrow(_coding(codebooks), f"id {columns['id']}, label {columns['label']}, code binary, error long")
    return VectorCodes(coded, codebooks)


def _steps(vectors: np.ndarray, rules: CodeRules) -> np.ndarray:
    steps = np.floor(vectors * rules.scale)
    if steps.size and 4 * np.abs(steps).max() ** 2 * vectors.shape[1] >= 2**62:
        raise ValueError("vector components are too large for exact sums")
    return steps.astype(np.int64)


def _blocks(rules: CodeRules):
    """Gather a partition's vectors in blocks, with the points and tree of each part position as one archive."""

    def pack(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("v")
        points = _steps(lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1), rules)
        arrays = {}
        for part, own in enumerate(np.split(points, rules.parts, axis=1)):
            tree = MetricTree.build(own, rules.leaf_vectors)
            arrays |= {f"{part} {name}": getattr(tree, name) for name in MetricTree.FIELDS} | {f"{part} points": own.astype(np.int32)}
        archive = io.BytesIO()
        np.savez(archive, **arrays)
        ends = pa.array([0, len(batch)], pa.int32())
        kept = [pa.ListArray.from_arrays(ends, batch.column(name)) for name in ("id", "label")]
        return pa.RecordBatch.from_arrays([*kept, pa.array([archive.getvalue()], pa.binary())], names=["ids", "labels", "trees"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            for start in range(0, len(batch), rules.block_vectors):
                some = batch.slice(start, rules.block_vectors)
                if rows and rows + len(some) > rules.block_vectors:
                    yield pack(pa.concat_batches(waiting))
                    waiting, rows = [], 0
                waiting.append(some)
                rows += len(some)
        if rows:
            yield pack(pa.concat_batches(waiting))

    return gather


def _trees(archive: bytes, parts: int) -> Iterator[tuple[np.ndarray, MetricTree]]:
    arrays = np.load(io.BytesIO(archive))
    for part in range(parts):
        yield arrays[f"{part} points"].astype(np.int64), MetricTree(*[arrays[f"{part} {name}"] for name in MetricTree.FIELDS])


def _summing(codebooks: list[np.ndarray]):
    """Each entry's parts summed and counted over a whole partition."""

    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(codebooks), *codebooks[0].shape), dtype=np.int64)
        counts = np.zeros(sums.shape[:2], dtype=np.int64)
        for batch in batches:
            for archive in batch.column("trees"):
                for part, (points, tree) in enumerate(_trees(archive.as_py(), len(codebooks))):
                    _, total, number = tree.assign(points, codebooks[part])
                    sums[part] += total
                    counts[part] += number
        part, entry = np.nonzero(counts)
        width = sums.shape[2]
        columns = [np.repeat(part, width), np.repeat(entry, width), np.tile(np.arange(width), len(part))]
        arrays = [pa.array(c.astype(np.int32)) for c in columns]
        arrays += [pa.array(sums[part, entry].ravel()), pa.array(np.repeat(counts[part, entry], width))]
        yield pa.RecordBatch.from_arrays(arrays, names=["part", "entry", "place", "total", "points"])

    return sum_up


def _coding(codebooks: list[np.ndarray]):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, archive in zip(*[batch.column(name) for name in ("ids", "labels", "trees")], strict=True):
                code = np.zeros((len(ids.values), len(codebooks)), dtype=np.uint8)
                error = np.zeros(len(code), dtype=np.int64)
                for part, (points, tree) in enumerate(_trees(archive.as_py(), len(codebooks))):
                    nearest, _, _ = tree.assign(points, codebooks[part])
                    code[:, part] = nearest
                    error += ((points - codebooks[part][nearest]) ** 2).sum(axis=1)
                codes = pa.array([row.tobytes() for row in code], pa.binary())
                yield pa.RecordBatch.from_arrays([ids.values, labels.values, codes, pa.array(error)], names=["id", "label", "code", "error"])

    return encode


def run_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as four-byte codes in hex, with their errors, their labels' errors and a digest of the codebooks."""
    found = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    rows = cut_lineage(found.rows)
    by_label = rows.groupBy("label").agg(F.sum("error").alias("label_error"))
    numbers = ",".join(str(x) for book in found.codebooks for x in book.ravel().tolist())
    return split_join(rows, by_label, "label", "left").select(
        F.col("id").alias("vec_id"),
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"),
    )
