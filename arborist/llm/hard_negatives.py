"""Hard negatives for training an embedding model, found by reading as few blocks as possible.

An anchor's positives are the nearest vectors of its own label.  Its hard
negatives have another label and a score in a window below that of a positive:
close enough to teach something, not so close that the label may be wrong.

All vectors are sorted by label and along a Hilbert curve, which keeps neighbours
together, and stored in blocks.  A block knows the least and the greatest value of
every dimension (its zone map).  Interval arithmetic turns them into the least and
the greatest score that an anchor can have in the block, so only blocks that meet
one of its windows are read.  While a task reads them, a window narrows to what
can still enter its list.

Anchors are handled in batches.  A task holds one batch and a few blocks,
whatever the sizes of the labels; nothing but counts comes to the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arborist.llm.tables import stored
from arborist.operators.numbering import number_rows
from arborist.session import materialize

# Vectors of a block, of the blocks that one task reads, and of those whose zone maps it holds.
BLOCK = 512
READ = 16 * BLOCK
ZONES = 4096 * BLOCK

# Anchors of a batch.
BATCH = 1024

# The curve runs through this many dimensions, those with the most variance, in steps of 1/16 of their range.
DIMENSIONS = 15
BITS = 4

NO_LIMIT = 1 << 62


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each cell of a grid on the Hilbert curve; ``cells`` has a row of coordinates for each."""
    x = cells.astype(np.int64).T.copy()
    for bit in reversed(range(1, bits)):
        high, low = 1 << bit, (1 << bit) - 1
        for axis in x:  # turn and mirror the cube that the cell lies in
            mirrored = axis & high != 0
            swapped = np.where(mirrored, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(mirrored, low, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    x ^= np.bitwise_xor.reduce([np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0) for bit in range(1, bits)] or [0 * x[0]])
    place = np.zeros(x.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Lists of numbers as rows of equal length, with zeros behind short ones."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def _along_curve(axes: list[int], low: np.ndarray, high: np.ndarray, width: int):
    """A task that adds each vector's place on the curve through some dimensions."""

    def run(batches):
        for batch in batches:
            values = _matrix(batch.column("vector"), width)[:, axes]
            cells = (values - low) * (1 << BITS) // np.maximum(1, high - low + 1)
            yield pa.record_batch([*batch.columns, pa.array(hilbert_places(cells, BITS))], [*batch.schema.names, "place"])

    return run


def _pack(width: int):
    """A task that turns runs of sorted rows into blocks with zone maps."""

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                rows = batch.slice(start, BLOCK)
                vectors, labels = _matrix(rows.column("vector"), width), rows.column("label").to_numpy()
                block = {
                    "block": [rows.column("number")[0].as_py()], "low": pa.array([vectors.min(0)], pa.list_(pa.int32())), "high": pa.array([vectors.max(0)], pa.list_(pa.int32())),
                    "first_label": [labels[0]], "last_label": [labels[-1]],
                    "ids": [rows.column("id").to_numpy()], "labels": [labels], "vectors": pa.array([vectors.ravel()], pa.list_(pa.int32())),
                }
                yield pa.RecordBatch.from_pydict(block)

    return run


class _Anchors:
    """A batch of anchors and the windows in which each looks for others.

    ``same`` tells whether it looks for its own label or for all others.
    """

    def __init__(self, table: pa.Table, width: int, same: bool):
        self.ids, self.labels = table.column("anchor").to_numpy(), table.column("label").to_numpy()
        self.vectors, self.same = _matrix(table.column("vector"), width), same
        windows = table.column("windows").combine_chunks()
        self.owner = np.repeat(np.arange(len(self.ids)), np.diff(windows.offsets.to_numpy()))
        self.window, self.low, self.high = (windows.flatten().field(f).to_numpy().copy() for f in ("window", "low", "high"))

    def reaching(self, low: np.ndarray, high: np.ndarray, first_label: int, last_label: int) -> np.ndarray:
        """Which windows may find something in a block with this zone map."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        most, least = up @ high + down @ low, up @ low + down @ high
        own = (self.labels >= first_label) & (self.labels <= last_label) if self.same else (self.labels != first_label) | (self.labels != last_label)
        return (most[self.owner] >= self.low) & (least[self.owner] <= self.high) & own[self.owner]


def _choose(width: int, same: bool):
    """A task that picks the blocks that a batch of anchors must read, by their zone maps alone."""

    def run(zones: pa.Table, anchors: pa.Table) -> pa.Table:
        looking = _Anchors(anchors, width, same)
        low, high = _matrix(zones.column("low"), width), _matrix(zones.column("high"), width)
        labels = zip(zones.column("first_label").to_pylist(), zones.column("last_label").to_pylist())
        needed = [bool(looking.reaching(a, b, *c).any()) for a, b, c in zip(low, high, labels)]
        blocks = zones.column("block").filter(pa.array(needed, pa.bool_()))
        return pa.table({"block": blocks, "batch": pa.array([anchors.column("batch")[0].as_py()] * len(blocks), pa.int64())})

    return run


def _read(width: int, same: bool, count: int):
    """A task that reads blocks for a batch of anchors and returns the best finds of every window."""

    def run(blocks: pa.Table, anchors: pa.Table) -> pa.Table:
        looking = _Anchors(anchors, width, same)
        window, score, found = (np.zeros(0, np.int64) for _ in range(3))
        for row in blocks.to_batches(max_chunksize=1):
            ids, labels = row.column("ids")[0].values.to_numpy(), row.column("labels")[0].values.to_numpy()
            vectors = row.column("vectors")[0].values.to_numpy().astype(np.int64).reshape(-1, width)
            active = np.flatnonzero(looking.reaching(vectors.min(0), vectors.max(0), labels[0], labels[-1]))
            if not len(active):
                continue
            owners, own = np.unique(looking.owner[active], return_inverse=True)
            scores = _products(looking.vectors[owners], vectors)
            allowed = ((labels == looking.labels[owners, None]) == same) & (ids != looking.ids[owners, None])
            inside = allowed[own] & (scores[own] >= looking.low[active, None]) & (scores[own] <= looking.high[active, None])
            i, j = np.nonzero(inside)
            window, score, found = (np.concatenate(x) for x in ((window, active[i]), (score, scores[own[i], j]), (found, ids[j])))
            order = np.lexsort((found, -score, window))
            window, score, found = window[order], score[order], found[order]
            rank = np.arange(len(window)) - np.searchsorted(window, window)
            full = window[rank == count - 1]
            looking.low[full] = np.maximum(looking.low[full], score[rank == count - 1])
            window, score, found = (x[rank < count] for x in (window, score, found))
        return pa.table({"anchor": looking.ids[looking.owner[window]], "window": looking.window[window], "id": found, "score": score})

    return run


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two sets of whole vectors; in floating point where that is exact."""
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class CandidateBlocks:
    """Labelled whole vectors in blocks with zone maps, sorted by label and along a Hilbert curve.

    ``vectors`` has ``id``, ``label`` and ``vector`` without nulls.
    """

    def __init__(self, vectors: DataFrame):
        spread = (
            vectors.select(F.posexplode("vector").alias("axis", "x")).groupBy("axis")
            .agg(F.min("x").alias("low"), F.max("x").alias("high"), F.variance("x").alias("variance"))
            .toPandas().sort_values(["variance", "axis"], ascending=False)
        )
        self.width = len(spread)
        axes = spread.head(DIMENSIONS)
        placed = vectors.mapInArrow(
            _along_curve(axes["axis"].tolist(), axes["low"].to_numpy(np.int64), axes["high"].to_numpy(np.int64), self.width),
            "id long, label long, vector array<int>, place long",
        )
        self.rows = number_rows(placed, ["label", "place", "id"], "number")
        self.blocks = stored(
            self.rows.select("id", "label", "vector", "number").mapInArrow(
                _pack(self.width),
                "block long, low array<int>, high array<int>, first_label long, last_label long, ids array<long>, labels array<long>, vectors array<int>",
            ),
            "vector-blocks",
        )

    def search(self, anchors: DataFrame, *, same: bool, count: int) -> DataFrame:
        """The ``count`` best finds of every window: ``anchor``, ``window``, ``rank``, ``id`` and ``score``.

        ``anchors`` has ``batch`` (from 0), ``anchor``, ``label``, ``vector`` and
        ``windows``, an array of ``window`` (a name), ``low`` and ``high`` (the least
        and the greatest score, both included).
        """
        zones = self.blocks.select("block", "low", "high", "first_label", "last_label", F.floor(F.col("block") / ZONES).alias("zone"))
        numbers = [anchors.select("batch").distinct(), zones.select("zone").distinct()]
        keys = ["zone", "batch"]
        # Both sides are repeated for the parts of the other: batches of queries against blocks of zone maps.
        last_batch, last_zone = (n.agg(F.coalesce(F.max(n.columns[0]), F.lit(0))).first()[0] for n in numbers)
        left = zones.withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(last_batch)).cast("array<long>")))
        right = anchors.withColumn("zone", F.explode(F.sequence(F.lit(0), F.lit(last_zone)).cast("array<long>")))
        chosen = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(_choose(self.width, same), "block long, batch long")
        chosen = materialize(chosen.withColumn("part", F.floor(F.col("block") / READ)))
        read = self.blocks.select("block", "ids", "labels", "vectors").join(chosen.withColumnRenamed("batch", "reader"), "block")
        wanted = anchors.join(chosen.select(F.col("part").alias("place"), "batch").distinct(), "batch")
        found = read.groupBy("part", "reader").cogroup(wanted.groupBy("place", "batch")).applyInArrow(
            _read(self.width, same, count), "anchor long, window long, id long, score long"
        )
        best = Window.partitionBy("anchor", "window").orderBy(F.col("score").desc(), "id")
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: Column | str = "label",
    steps: int = 256,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """The best negatives of each anchor in a window below each of its positives.

    ``anchors`` says which rows are anchors.  A component x counts as
    floor(``steps`` * x), and a score is the inner product of two such vectors; it
    must fit into 64 bits, a component into 32.  Higher scores come first, equal ones
    by ``key``.  Positives are the first ``positives`` other rows with the anchor's
    label.  For each, the first ``negatives`` rows with another label and a score
    between the two ``percent`` of the positive's are returned: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null key, label or vector, or with a null or non-finite component,
    take no part.  A shorter vector counts as if it ended in zeros.  Of rows with the
    same key, the one with the smallest label and vector counts.  An empty table
    gives no rows.
    """
    name = F.col(label) if isinstance(label, str) else label
    finite = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * steps).cast("int"))
    usable = vectors.filter(F.col(key).isNotNull() & name.isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.struct(name.cast("long").alias("label"), whole.alias("vector"), anchors.alias("is_anchor")).alias("row")
    )
    rows = materialize(usable.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    candidates = CandidateBlocks(rows.drop("is_anchor"))
    chosen = candidates.rows.join(rows.filter("is_anchor").select("id"), "id", "left_semi")
    everywhere = F.array(F.struct(F.lit(0).cast("long").alias("window"), F.lit(-NO_LIMIT).alias("low"), F.lit(NO_LIMIT).alias("high")))
    looking = number_rows(chosen.select(F.col("id").alias("anchor"), "label", "vector", F.col("number").alias("at")), ["at"], "turn").select(
        F.floor((F.col("turn") - 1) / BATCH).alias("batch"), "anchor", "label", "vector", everywhere.alias("windows")
    )
    near = materialize(candidates.search(looking, same=True, count=positives).select("anchor", F.col("id").alias("positive"), "score"))
    low, high = percent
    windows = near.filter("score >= 0").groupBy("anchor").agg(
        F.collect_list(F.struct(F.col("positive").alias("window"), F.expr(f"(score * {low} + 99) div 100").alias("low"), F.expr(f"score * {high} div 100").alias("high"))).alias("windows")
    )
    far = candidates.search(looking.drop("windows").join(windows, "anchor").select("batch", "anchor", "label", "vector", "windows"), same=False, count=negatives)
    far = far.select("anchor", F.col("window").alias("positive"), "rank", F.col("id").alias("negative"), F.col("score").alias("negative_score"))
    return far.join(near, ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("negative").alias("negative_id"), F.col("score").alias("positive_score"), "negative_score",
    )
