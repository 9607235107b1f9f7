"""Mines hard negatives: rows that score almost as high as a positive but have another label.

Rows are laid out in blocks along a Hilbert curve, so neighbours in a block are neighbours in
space, and written as Parquet with each block's smallest and largest value per dimension. From
these zone maps, interval arithmetic bounds the score between an anchor and any row of a block.
An anchor reads only blocks that can hold one of its positives, and then only those that can
hold a score inside one of the windows that its positives open. Blocks that are read are scored
exactly.

Anchors are taken in portions of bounded size, which Spark sends to the tasks that read blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clvforge.llm.tables import gathered, materialised
from clvforge.session import scratch_location

# Components become whole numbers, so scores are exact wherever and in whatever order they are summed.
SCALE = 256
BLOCK_ROWS = 2048
BLOCKS_IN_FILE = 16
ANCHORS_AT_ONCE = 8192
SCORES_AT_ONCE = 4_000_000
# The curve runs through the dimensions that vary most, cut into 2^4 steps each.
CURVE_DIMENSIONS = 15
CURVE_BITS = 4
POSITIVES = 5
NEGATIVES = 5
# A negative has at least this share of the positive's score, in hundredths, and at most all of it.
LEAST_SHARE = 80
BLOCK = "file int, block long, rows int, low binary, high binary, numbers binary, ids binary, labels binary, vectors binary"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
# Stands for a missing vec_id, so that it comes last.
NO_ID = int(HIGHEST)


def whole_vectors(rows: DataFrame) -> DataFrame:
    """(number, vec_id, label, anchor, vector): usable rows, numbered, with whole components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    return usable.select(
        F.monotonically_increasing_id().alias("number"),
        F.coalesce(F.col("vec_id").cast("long"), F.lit(NO_ID)).alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        F.coalesce("anchor", F.lit(False)).alias("anchor"),
        F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double")).cast("long")).alias("vector"),
    )


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row for each vector; a shorter one ends in zeros."""
    if all(len(v) == width for v in vectors):
        return np.array(vectors.tolist(), dtype=np.int64).reshape(len(vectors), width)
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


@dataclass(frozen=True)
class Space:
    """Number of rows and, for each dimension, mean, spread and largest absolute value."""

    rows: int
    mean: np.ndarray
    spread: np.ndarray
    largest: np.ndarray

    def exact_type(self) -> type:
        """The fastest type in which every sum of products is exact."""
        most = sum(int(x) ** 2 for x in self.largest)
        return np.float32 if most < 2**24 else np.float64 if most < 2**53 else object

    def stored_type(self) -> str:
        return "<i2" if self.largest.max(initial=0) < 2**15 else "<i8"


def measured(vectors: DataFrame) -> Space:
    """One row for each dimension reaches the driver."""
    each = vectors.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(
        F.sum(F.col("x").cast("double")).alias("total"), F.sum(F.col("x").cast("double") ** 2).alias("squares"), F.max(F.abs("x")).alias("largest")
    )
    n, dims = max(vectors.count(), 1), each.orderBy("at").collect()
    mean = np.array([d.total / n for d in dims])
    spread = np.sqrt(np.maximum(np.array([d.squares / n for d in dims]) - mean**2, 0))
    return Space(n, mean, spread, np.array([d.largest for d in dims], dtype=np.int64))


def hilbert_places(cells: np.ndarray, bits: int) -> np.ndarray:
    """Where each cell (row of coordinates below 2^bits) comes along the Hilbert curve."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in x:
            # Within the half of the cube where this bit is set the curve is mirrored, elsewhere turned.
            mirrored = axis >> bit & 1 == 1
            turn = np.where(mirrored, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(mirrored, below, turn)
            axis ^= turn
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= flips
    place = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> bit & 1
    return place


def curve_place(space: Space) -> Column:
    """A vector's place on the curve through the most varying dimensions."""
    chosen = np.argsort(-space.spread, kind="stable")[:CURVE_DIMENSIONS]
    width, steps = len(space.mean), 1 << CURVE_BITS

    @F.pandas_udf("long")
    def place(vectors: pd.Series) -> pd.Series:
        if not len(chosen):
            return pd.Series(np.zeros(len(vectors), dtype=np.int64))
        scaled = (matrix(vectors, width)[:, chosen] - space.mean[chosen]) / np.maximum(space.spread[chosen], 1e-9)
        return pd.Series(hilbert_places(np.clip((scaled + 2) * steps / 4, 0, steps - 1).astype(np.int64), CURVE_BITS))

    return place("vector")


def written_blocks(vectors: DataFrame, space: Space) -> DataFrame:
    """The rows in blocks, as Parquet: by label, and along the curve within a label.

    A label or place that very many rows share is spread over blocks by the rows' numbers.
    """
    width, stored = len(space.mean), space.stored_type()
    files = -(-space.rows // (BLOCK_ROWS * BLOCKS_IN_FILE))
    parallel = vectors.sparkSession.sparkContext.defaultParallelism
    tasks = max(files, min(parallel, -(-space.rows // BLOCK_ROWS)))
    order = ["label", "place", "number"]
    placed = materialised(vectors.withColumn("place", curve_place(space)))
    laid = placed.repartitionByRange(tasks, *order).sortWithinPartitions(*order).withColumn("file", F.spark_partition_id())

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made = 0
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                rows = batch.iloc[at : at + BLOCK_ROWS]
                # The label is one more dimension of the zone maps.
                values = np.column_stack([rows["label"].to_numpy(), matrix(rows["vector"], width)])
                file = int(rows["file"].iloc[0])
                yield pd.DataFrame([{
                    "file": file, "block": file << 32 | made, "rows": len(rows), "low": values.min(axis=0).tobytes(), "high": values.max(axis=0).tobytes(),
                    "numbers": rows["number"].to_numpy().tobytes(), "ids": rows["vec_id"].to_numpy().tobytes(),
                    "labels": values[:, 0].tobytes(), "vectors": values[:, 1:].astype(stored).tobytes(),
                }])
                made += 1

    where = scratch_location(vectors.sparkSession, "vector-blocks")
    laid.select("file", "number", "vec_id", "label", "vector").mapInPandas(each, BLOCK).write.partitionBy("file").parquet(where)
    return vectors.sparkSession.read.schema(BLOCK).parquet(where)


@dataclass
class Anchors:
    """A portion of the anchors, with the windows of scores that each of them looks for.

    ``low`` and ``high`` have one column for each window, both ends included; a window whose low
    end is above its high end is empty. ``alike`` says whether to look among rows of the anchor's
    own label, itself left out, or among all others.
    """

    numbers: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    alike: bool

    def may_need(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Which anchors can find a score from ``least`` up to ``high`` in a block with this zone map."""
        label = self.labels
        labels = (low[0] <= label) & (label <= high[0]) if self.alike else (low[0] != label) | (high[0] != label)
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        highest = up @ high[1:].astype(up.dtype) + down @ low[1:].astype(up.dtype)
        lowest = up @ low[1:].astype(up.dtype) + down @ high[1:].astype(up.dtype)
        open_windows = (least <= self.high) & (highest[:, None] >= least) & (lowest[:, None] <= self.high)
        return labels & open_windows.any(axis=1)


class BestRows:
    """The ``top`` best rows in each window so far, equal scores by the smaller id."""

    def __init__(self, anchors: Anchors, top: int):
        self.anchors, self.top = anchors, top
        self.least = anchors.low.copy()
        self.kept = pd.DataFrame({c: [] for c in ("anchor", "window", "score", "vec_id", "number")}, dtype=np.int64)

    def add(self, chosen: np.ndarray, numbers: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        a = self.anchors
        scores = (a.vectors[chosen] @ vectors.T).astype(np.int64)
        allowed = (a.labels[chosen, None] == labels) == a.alike
        if a.alike:
            allowed &= a.numbers[chosen, None] != numbers
        found = []
        for window in range(a.low.shape[1]):
            least, high = self.least[chosen, window], a.high[chosen, window]
            fits = allowed & (scores >= least[:, None]) & (scores <= high[:, None])
            if np.count_nonzero(fits) > 16 * self.top * len(chosen):
                # Far more rows fit than can stay: only those that reach each anchor's last place do.
                last = np.partition(np.where(fits, scores, LOWEST), -self.top, axis=1)[:, -self.top]
                fits &= scores >= last[:, None]
            anchor, row = np.nonzero(fits)
            found.append(pd.DataFrame({"anchor": chosen[anchor], "window": window, "score": scores[anchor, row], "vec_id": ids[row], "number": numbers[row]}))
        new = pd.concat(found)
        if len(new):
            touched = self.kept["anchor"].isin(new["anchor"].unique())
            every = pd.concat([self.kept[touched], new]).sort_values(["anchor", "window", "score", "vec_id", "number"], ascending=[True, True, False, True, True])
            place = every.groupby(["anchor", "window"]).cumcount()
            last = every[place == self.top - 1]
            self.least[last["anchor"], last["window"]] = last["score"]
            self.kept = pd.concat([self.kept[~touched], every[place < self.top]])


def best_in_windows(blocks: DataFrame, stored: str, anchors: Anchors, top: int) -> DataFrame:
    """(anchor, window, score, vec_id, rank): the ``top`` best rows in each window of each anchor."""
    spark = blocks.sparkSession
    shipped = spark.sparkContext.broadcast(anchors)

    def zone(row) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(row.low, np.int64), np.frombuffer(row.high, np.int64)

    def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        anchors = shipped.value
        for batch in batches:
            yield batch.loc[[anchors.may_need(*zone(row), anchors.low).any() for row in batch.itertuples()], ["file"]]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = BestRows(shipped.value, top)
        for batch in batches:
            for row in batch.itertuples():
                chosen = np.flatnonzero(best.anchors.may_need(*zone(row), best.least))
                numbers, ids, labels = (np.frombuffer(x, np.int64) for x in (row.numbers, row.ids, row.labels))
                vectors = np.frombuffer(row.vectors, stored).reshape(row.rows, -1).astype(best.anchors.vectors.dtype)
                at_once = max(1, SCORES_AT_ONCE // row.rows)
                for at in range(0, len(chosen), at_once):
                    best.add(chosen[at : at + at_once], numbers, ids, labels, vectors)
        yield best.kept

    # One number for each file with a needed block; Spark then lists and reads only those files.
    files = [r.file for r in blocks.select("file", "low", "high").mapInPandas(needed, "file int").distinct().collect()]
    found = blocks.where(F.col("file").isin(files)).drop("file").mapInPandas(search, "anchor long, window long, score long, vec_id long, number long")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id", "number")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def anchor_portions(vectors: DataFrame, space: Space, at_once: int) -> Iterator[Anchors]:
    """Anchors in portions of at most ``at_once``, each looking for any row of its own label."""

    def portion(rows: list) -> Anchors:
        numbers, ids, labels = (np.array([r[i] for r in rows], dtype=np.int64) for i in range(3))
        whole = matrix(pd.Series([r.vector for r in rows]), len(space.mean)).astype(space.exact_type())
        every = np.full((len(rows), 1), LOWEST), np.full((len(rows), 1), HIGHEST)
        return Anchors(numbers, ids, labels, whole, *every, alike=True)

    rows = []
    for row in vectors.where("anchor").select("number", "vec_id", "label", "vector").toLocalIterator():
        rows.append(row)
        if len(rows) == at_once:
            yield portion(rows)
            rows = []
    if rows:
        yield portion(rows)


def mine_hard_negatives(rows: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES, anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor.

    ``rows`` has vec_id, label, embedding and a boolean ``anchor``. A score is the inner product
    of two vectors of whole numbers, 256 times the components rounded down. An anchor's positives
    are the ``positives`` best other rows of its label; each gets the ``negatives`` best rows of
    other labels that have at least 80 hundredths of its score and no more than all of it. Equal
    scores go by the smaller vec_id.

    Rows without a label or a vector, or with a missing or infinite component, take no part.
    Vectors of different lengths are compared as if the shorter ended in zeros. Repeated rows each
    count. A row without a vec_id comes after all others of its score. Other columns are ignored.
    Without anchors the result is empty.
    """
    vectors = materialised(whole_vectors(rows))
    space = measured(vectors)
    blocks = written_blocks(vectors, space)

    def mined() -> Iterator[DataFrame]:
        for anchors in anchor_portions(vectors, space, anchors_at_once):
            found = best_in_windows(blocks, space.stored_type(), anchors, positives).select("anchor", "rank", "vec_id", "score").toPandas()
            anchors.low = np.full((len(anchors.ids), positives), HIGHEST)
            anchors.high = np.full((len(anchors.ids), positives), LOWEST)
            at = found["anchor"].to_numpy(), found["rank"].to_numpy() - 1
            score = found["score"].to_numpy()
            anchors.low[at], anchors.high[at] = -(-LEAST_SHARE * score // 100), score
            anchors.alike = False
            known = blocks.sparkSession.createDataFrame(
                [(int(a), int(r) - 1, int(anchors.ids[a]), int(v), int(s)) for a, r, v, s in found.itertuples(index=False)],
                "anchor long, window long, anchor_id long, positive_id long, positive_score long",
            )
            best = best_in_windows(blocks, space.stored_type(), anchors, negatives).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
            yield best.join(known, ["anchor", "window"]).selectExpr(*(c.split()[0] for c in MINED.split(", ")))

    found = gathered(rows.sparkSession, mined(), MINED)
    return found.withColumns({c: F.when(F.col(c) != NO_ID, F.col(c)) for c in ("anchor_id", "positive_id", "negative_id")})
