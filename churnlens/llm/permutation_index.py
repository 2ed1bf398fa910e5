"""Nearest neighbours by a permutation index.

A vector is represented by its nearest pivots in order of nearness. Every shard of the vectors
posts them in inverted files, one per pivot. A query walks the files of its own pivots and adds
up how well the places agree, which ranks all vectors of the shard by footrule distance between
the two orders. The best of them are ranked again by the exact inner product. Equal vectors are
posted once, so that copies of one vector take no places from others; the rows that hold a vector
are looked up after the exact ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.arrow_text import gather_runs

PIVOTS = 256
# A vector is posted under this many of its nearest pivots.
PLACES = 32
SHARD_ROWS = 8192
# This share of a shard's distinct vectors is ranked exactly, whatever the shard's size. With 1.0 no
# neighbour is missed.
CANDIDATE_SHARE = 0.75


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: neither null nor zero, and all components finite."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """For each vector the numbers of its nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :places]


def equal_rows(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows group by group of equal vectors, and the n + 1 offsets that bound the groups.

    Rows ascend within a group, and groups ascend by their first row.
    """
    plain = np.ascontiguousarray(vectors + 0.0)  # -0.0 equals 0.0 but has other bytes
    keys = plain.view(f"V{plain.itemsize * plain.shape[1]}").ravel()
    _, first, group = np.unique(keys, return_index=True, return_inverse=True)
    rows = np.argsort(first[group], kind="stable")
    return rows, np.append(np.searchsorted(first[group][rows], np.sort(first)), len(rows))


class Shard:
    """The inverted files over one shard's distinct vectors; its rows are sorted by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, places: int):
        self.ids, self.pivots = ids, pivots
        self.rows, self.bounds = equal_rows(vectors)
        self.vectors = vectors[self.rows[self.bounds[:-1]]]
        self.places = min(places, len(pivots))
        near = nearest_pivots(self.vectors, pivots, self.places)
        order = np.argsort(near, axis=None, kind="stable")
        self.posted = order // self.places
        self.values = (self.places - order % self.places).astype(np.int32)
        self.starts = np.searchsorted(near.ravel()[order], np.arange(len(pivots) + 1))

    def search(self, queries: np.ndarray, own_ids: np.ndarray, candidates: int, k: int) -> Iterator[tuple]:
        """For each query the ids and inner products of its ``k`` nearest, ties to smaller ids.

        At least ``candidates`` distinct vectors are ranked exactly, and all that tie with the last.
        """
        n = len(self.vectors)
        own_rows = np.searchsorted(self.ids, own_ids, "right") - np.searchsorted(self.ids, own_ids)
        for query, own, near, wanted in zip(
            queries, own_ids, nearest_pivots(queries, self.pivots, self.places), (k + own_rows).tolist()
        ):
            # For a pivot at places a and b of two lists, the footrule falls by twice the smaller
            # of (places - a) and (places - b) against lists that share nothing.
            agreement = np.zeros(n, np.int32)
            for place, pivot in enumerate(near):
                file = slice(self.starts[pivot], self.starts[pivot + 1])
                agreement[self.posted[file]] += np.minimum(self.values[file], self.places - place)
            last = max(0, n - max(candidates, wanted))
            best = np.flatnonzero(agreement >= np.partition(agreement, last)[last])
            scores = np.einsum("ij,j->i", self.vectors[best], query)
            # The query's own rows are dropped below, so as many more are taken.
            last = max(0, len(best) - wanted)
            top = np.flatnonzero(scores >= np.partition(scores, last)[last])
            starts = self.bounds[best[top]]
            counts = np.minimum(self.bounds[best[top] + 1] - starts, wanted)
            ids, scores = self.ids[gather_runs(self.rows, starts, counts)], np.repeat(scores[top], counts)
            order = np.lexsort((ids, -scores))
            order = order[ids[order] != own][:k]
            yield ids[order], scores[order]


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    pivots: int = PIVOTS,
    places: int = PLACES,
    shard_rows: int = SHARD_ROWS,
    candidate_share: float = CANDIDATE_SHARE,
) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest found for every row that ``is_query``.

    Candidates are all rows but those with the query's own id. Nearness is the inner product in
    double precision, ties go to the smaller id. Vectors that are null, zero, not finite or not of
    the most frequent length take no part, nor do rows without an id. Rows that repeat an
    id are found like others. Rows that repeat both id and vector ask once; different vectors with one id
    are separate queries with ranks of their own. With ``k`` candidates or fewer, all are returned. A
    ``candidate_share`` of 1.0 ranks every vector exactly and gives the true neighbours. An empty
    table gives an empty result.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = vectors.where(usable(vector) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks")
    )
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    usual, n = lengths.orderBy(F.desc("n"), "length").first() or (0, 0)
    rows = rows.where(F.size("vector") == usual)
    shards = max(1, -(-n // shard_rows))
    # More pivots are read than used, as common vectors may be picked several times.
    picked = rows.orderBy(F.xxhash64("id"), "id").limit(4 * pivots).select("vector").toArrow().column("vector").to_pylist()
    distinct = list(dict.fromkeys(map(tuple, picked)))[:pivots]
    base = np.array(distinct).reshape(len(distinct), usual)
    base = base / np.maximum(np.linalg.norm(base, axis=1, keepdims=True), 1e-300)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, index, ids, parts = None, None, [], []
        for batch in batches:
            for at in pc.unique(batch.column("shard")).to_pylist():
                own = batch.filter(pc.equal(batch.column("shard"), at))
                if at != current:
                    current, index, ids, parts = at, None, [], []
                for asks in (False, True):  # a shard's vectors are sorted before its queries
                    part = own.filter(pc.equal(own.column("asks"), asks))
                    if not part.num_rows:
                        continue
                    found_ids = part.column("id").to_numpy()
                    found = part.column("vector").flatten().to_numpy().reshape(-1, usual)
                    if not asks:
                        ids.append(found_ids)
                        parts.append(found)
                        continue
                    index = index or Shard(np.concatenate(ids), np.concatenate(parts), base, places)
                    candidates = math.ceil(candidate_share * len(index.vectors))
                    hits = [*index.search(found, found_ids, candidates, k)]
                    counts = [len(x) for x, _ in hits]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(found_ids, counts)),
                            part.column("query").take(pa.array(np.repeat(np.arange(len(hits)), counts))),
                            pa.array(np.concatenate([x for x, _ in hits])),
                            pa.array(np.concatenate([s for _, s in hits])),
                        ],
                        ["query_id", "query", "vec_id", "score"],
                    )

    posted = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(False).alias("asks"), "id", "vector")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")).alias("shard")
    asked = rows.where("asks").dropDuplicates(["id", "vector"]).select(every_shard, F.lit(True).alias("asks"), "id", "vector")
    dealt = posted.union(asked).withColumn("query", F.when(F.col("asks"), F.xxhash64("vector"))).repartition("shard").sortWithinPartitions("shard", "asks", "id")
    found = dealt.mapInArrow(search, "query_id long, query long, vec_id long, score double")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
