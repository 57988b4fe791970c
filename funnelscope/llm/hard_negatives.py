"""Hard negatives for contrastive training, by a branch-and-bound scan of columns.

Vectors are dealt into blocks, each held by one task as columns, one for each
dimension. Every anchor visits every block. It reads the columns in the order of
its own largest entries. After each few columns, the least and greatest value of
the columns not yet read bound what a vector's score can still become, and vectors
that can no longer matter leave the bitmap of candidates. What is left at the end
has exact scores.

A first visit finds the anchor's positives, and so the windows of scores in which
its negatives must lie; a second one finds the negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelscope.llm.shared import keep
from funnelscope.llm.vectors import matrix

#: Bytes of columns in one task, vectors that are worth a task, and columns read between two looks at the bounds.
BLOCK_BYTES, LEAST_ROWS, STEP = 1 << 27, 1000, 16


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "vector",
) -> DataFrame:
    """The best-scored vectors of other labels for each anchor and each of its positives.

    A score is the inner product with the anchor. Positives are the ``positives``
    other vectors of the anchor's label with the highest scores; negatives of a
    positive are the ``negatives`` highest-scored vectors of other labels whose
    scores are at least ``least_percent`` and at most ``most_percent`` of its score.
    The smaller id wins a tie. ``vector_column`` holds arrays of whole numbers, all
    of one length, ids are long, and ``is_anchor`` may use all columns.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id, label or vector
    take no part. Of rows with one id the first by label and vector counts. An
    anchor without positives, or a positive without negatives, has no rows; so has
    an empty table.

    Every anchor is compared with every vector, so work grows with both numbers.
    """
    spark = vectors.sparkSession
    own = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), F.col(vector_column).cast("array<int>").alias("vector"), is_anchor.alias("anchor")
    ).where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
    own = keep(own, "scored-vectors")
    greatest = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    n, width, limit = own.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(greatest)).first()
    width, limit = width or 0, limit or 0
    exact = np.float32 if limit * limit * width < 2**24 else np.float64 if limit * limit * width < 2**53 else np.int64
    small = min(2 * spark.sparkContext.defaultParallelism, -(-n // LEAST_ROWS))
    parts = max(1, small, -(-n * width * np.dtype(exact).itemsize // BLOCK_BYTES))

    columns = ["part", "asks", "id", "label", "vector", "scores"]
    held = own.select(F.pmod(F.hash("id"), F.lit(parts)).alias("part"), F.lit(False).alias("asks"), "id", "label", "vector", F.lit(None).cast("array<long>").alias("scores"))

    def visit(asking: DataFrame, search: Callable) -> DataFrame:
        """``search`` of every block for every asking anchor, as rows of (anchor, which, id, score)."""
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
        asked = asking.select(everywhere.alias("part"), F.lit(True).alias("asks"), "id", "label", "vector", "scores")
        dealt = held.unionByName(asked.select(columns)).repartitionById(parts, "part").sortWithinPartitions("part", "asks", "id", "label", "vector")
        return dealt.mapInArrow(_visits(search, exact), "anchor long, which int, id long, score long")

    best = lambda by, most: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id")) <= most
    first = F.min(F.struct("label", "vector")).alias("own")
    anchors = own.where("anchor").groupBy("id").agg(first).select("id", "own.label", "own.vector", F.lit(None).cast("array<long>").alias("scores"))
    near = visit(anchors, lambda block, anchor: block.positives(anchor, positives))
    near = keep(near.withColumn("best", best(["anchor"], positives)).where("best").select("anchor", "id", "score"), "positives")

    # At most ``positives`` of them for an anchor, in the order of which the search counts them.
    ranked = near.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("score"), "id"))).alias("near"))
    windows = anchors.drop("scores").join(ranked.withColumnRenamed("anchor", "id"), "id").withColumn("scores", F.transform("near", lambda x: -x["score"]))
    found = visit(windows, lambda block, anchor: block.negatives(anchor, negatives, least_percent, most_percent))
    place = Window.partitionBy("anchor", "which").orderBy(F.desc("score"), "id")
    found = found.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= negatives)
    near = ranked.select("anchor", F.posexplode("near").alias("which", "positive"))
    return found.join(near, ["anchor", "which"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive.id").alias("positive_id"),
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        (-F.col("positive.score")).alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


class Anchor:
    """One anchor, with the scores of its positives where they are known."""

    def __init__(self, id: int, label: object, vector: np.ndarray, scores: list[int] | None):
        self.id, self.label, self.vector, self.scores = id, label, vector, scores


class Block:
    """Vectors as columns, with the least and greatest value of each."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, exact: type):
        first = np.append(True, ids[1:] != ids[:-1])  # rows come in the order of ids
        self.ids, self.labels = ids[first], labels[first]
        self.columns = np.ascontiguousarray(rows[first].T, dtype=exact)
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, vector: np.ndarray, bitmap: np.ndarray, narrow: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of the candidates in ``bitmap`` that ``narrow`` keeps to the end.

        ``narrow`` gets the least and the greatest score that each candidate can still reach.
        """
        order = np.argsort(-np.abs(vector), kind="stable")
        entries = vector[order].astype(self.columns.dtype)
        ends = entries * self.least[order], entries * self.greatest[order]
        # What the columns from each place on can still add.
        low, high = (np.append(np.cumsum(end[::-1])[::-1], 0) for end in (np.minimum(*ends), np.maximum(*ends)))
        scores = np.zeros(int(bitmap.sum()), dtype=self.columns.dtype)
        for start in range(0, len(order), STEP):
            if not len(scores):
                break
            read = self.columns[order[start : start + STEP]]
            scores += entries[start : start + STEP] @ (read if len(scores) == len(bitmap) else read[:, bitmap])
            end = min(start + STEP, len(order))
            stay = narrow(scores + low[end], scores + high[end])
            if not stay.all():
                bitmap = bitmap.copy()
                bitmap[bitmap] = stay
                scores = scores[stay]
        return np.flatnonzero(bitmap), scores.astype(np.int64)

    def _best(self, places: np.ndarray, scores: np.ndarray, most: int) -> list[tuple[int, int]]:
        """The ids and scores of the first places by score and id."""
        first = np.lexsort((self.ids[places], -scores))[:most]
        return list(zip(self.ids[places[first]].tolist(), scores[first].tolist()))

    def positives(self, anchor: Anchor, most: int) -> Iterator[tuple[int, int, int]]:
        def narrow(low, high):
            return high >= np.partition(low, -most)[-most] if len(low) > most else np.full(len(low), True)

        same = (self.labels == anchor.label) & (self.ids != anchor.id)
        yield from ((0, *row) for row in self._best(*self.scan(anchor.vector, same, narrow), most))

    def negatives(self, anchor: Anchor, most: int, least_percent: int, most_percent: int) -> Iterator[tuple[int, int, int]]:
        # Scores are whole numbers, so the ends of a window are rounded inwards.
        windows = [(-(-least_percent * score // 100), most_percent * score // 100) for score in anchor.scores]

        def narrow(low, high):
            stay = np.full(len(low), False)
            for least, greatest in set(windows):
                within = low[(low >= least) & (high <= greatest)]
                enough = np.partition(within, -most)[-most] if len(within) >= most else least
                stay |= (high >= enough) & (low <= greatest)
            return stay

        places, scores = self.scan(anchor.vector, self.labels != anchor.label, narrow)
        for which, (least, greatest) in enumerate(windows):
            inside = (scores >= least) & (scores <= greatest)
            yield from ((which, *row) for row in self._best(places[inside], scores[inside], most))


def _visits(search: Callable[[Block, Anchor], Iterator[tuple[int, int, int]]], exact: type) -> Callable:
    """Builds the blocks of a partition, one after the other, and answers the anchors that follow each."""
    schema = pa.schema([("anchor", pa.int64()), ("which", pa.int32()), ("id", pa.int64()), ("score", pa.int64())])

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, block = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("part", "asks")], axis=1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(keys)]):
                if start == end:
                    continue
                if keys[start, 0] != part:
                    part, waiting, block = keys[start, 0], [], None
                run = batch.slice(start, end - start)
                ids, labels = (run.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                vectors = matrix(run, "vector")
                if not keys[start, 1]:
                    waiting.append((ids, labels, vectors.astype(exact)))
                    continue
                if waiting:
                    block, waiting = Block(*map(np.concatenate, zip(*waiting)), exact), []
                if block is None:
                    continue
                anchors = map(Anchor, ids.tolist(), labels.tolist(), vectors, run.column("scores").to_pylist())
                found = [(anchor.id, *row) for anchor in anchors for row in search(block, anchor)]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)] if found else [pa.array([], f.type) for f in schema], schema=schema)

    return visits
