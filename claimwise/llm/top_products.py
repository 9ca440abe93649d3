"""Exact search for the vectors with the largest inner products, by an impact-ordered index.

Vectors are indexed in blocks. A block's postings are segments: one dimension and one
quantised component value with the vectors that have it, in descending order of the
value's size. A search adds up segment after segment for a group of queries at once.
What is left can change a sum by at most the product of the norms of the query and the
vector's rest; as soon as that proves that few vectors can still be among the best, only
those are scored exactly. Without such a proof all segments are processed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP = 20
SCALE = 64
BLOCK_VECTORS = 8192
GROUP_QUERIES = 256
# Shares of the postings after which a search looks for a proof, and what it may rescore of a block.
PROOF_AT = (0.5, 0.8)
RESCORED = 0.02


def quantised(vectors: DataFrame, vec_id: str, embedding: str, scale: int) -> DataFrame:
    """``id`` and ``parts`` (floor of each component times ``scale``) of all vectors that are whole and finite."""
    parts = F.transform(F.col(embedding), lambda x: x.cast("double"))
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull() & sound).select(
        F.col(vec_id).cast("long").alias("id"), F.transform(parts, lambda x: F.floor(x * scale)).alias("parts")
    )


def _matrix(parts: pd.Series) -> np.ndarray:
    """Rows of equal length, of 32-bit numbers if they fit; shorter vectors end in zeros."""
    width = max(map(len, parts))
    rows = np.stack([np.pad(np.asarray(x, np.int64), (0, width - len(x))) for x in parts])
    return rows.astype(np.int32) if np.abs(rows).max(initial=0) < 1 << 31 else rows


def _unpacked(data: bytes, rows: int, width: int) -> np.ndarray:
    return np.frombuffer(data, np.int32 if len(data) == 4 * rows * width else np.int64).reshape(rows, width)


def _segments(block: np.ndarray) -> tuple[np.ndarray, ...]:
    """Non-zero components in descending order of their size: where each segment begins, and the vector,
    dimension and value of each posting."""
    vector, dimension = np.nonzero(block)
    value = block[vector, dimension]
    order = np.lexsort((vector, dimension, value, -np.abs(value)))
    vector, dimension, value = vector[order], dimension[order], value[order]
    new = (dimension[1:] != dimension[:-1]) | (value[1:] != value[:-1])
    return np.flatnonzero(np.concatenate(([True], new))) if len(value) else np.zeros(0, np.int64), vector, dimension, value


def search_block(block: np.ndarray, queries: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (vector, query) that include each query's best ``top`` vectors of a block, ties included."""
    width = max(block.shape[1], queries.shape[1])
    block, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (block, queries))
    heads, vector, dimension, value = _segments(block)
    sums, by_dimension = np.zeros((len(block), len(queries))), queries.T.astype(float)
    rest = (block.astype(float) ** 2).sum(axis=1)
    lengths = np.sqrt((by_dimension ** 2).sum(axis=0))
    take = min(top, len(block))
    ends, proofs = np.append(heads[1:], len(value)), [len(value) * x for x in PROOF_AT]

    def possible(slack: np.ndarray | float) -> np.ndarray:
        least = np.partition(sums - slack, len(block) - take, axis=0)[len(block) - take]
        return sums + slack >= least

    for begin, end in zip(heads.tolist(), ends.tolist()):
        who, impact = vector[begin:end], value[begin]
        sums[who] += impact * by_dimension[dimension[begin]]
        rest[who] -= impact * impact
        if proofs and end >= proofs[0]:
            proofs.pop(0)
            members = possible(np.sqrt(np.maximum(rest, 0))[:, None] * lengths + 1e-6)
            if members.sum() <= RESCORED * members.size:
                return np.nonzero(members)
    return np.nonzero(possible(0.0))


def top_products(
    vectors: DataFrame,
    queries: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    top: int = TOP,
    scale: int = SCALE,
) -> DataFrame:
    """The ``top`` vectors with the largest inner product with each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components count as floor(``scale`` * x). Ties go to the smaller id; a vector with the
    query's own id is no candidate. Vectors that are NULL or hold NULL or non-finite
    components, and rows without an id, take no part. Repeated queries are answered once.
    """
    base, asked = (quantised(x, vec_id, embedding, scale) for x in (vectors, queries))
    asked = asked.distinct()
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    groups = max(1, -(-queries.count() // GROUP_QUERIES))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        matrix = _matrix(rows["parts"])
        return pd.DataFrame({"ids": [rows["id"].to_numpy()], "width": [matrix.shape[1]], "data": [matrix.tobytes()]})

    def packed(rows: DataFrame, parts: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id", "parts"), F.lit(parts))
        return rows.groupBy(part.alias("part")).applyInPandas(pack, "ids array<long>, width int, data binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, asked_ids = np.array(row["ids"], np.int64), np.array(row["q_ids"], np.int64)
                block = _unpacked(row["data"], len(ids), row["width"])
                group = _unpacked(row["q_data"], len(asked_ids), row["q_width"])
                same = np.sort(ids)
                own = np.searchsorted(same, asked_ids, "right") - np.searchsorted(same, asked_ids)
                vector, query = search_block(block, group, top + int(own.max()))  # rows with the query's own id go
                other = ids[vector] != asked_ids[query]
                vector, query = vector[other], query[other]
                wide = min(block.shape[1], group.shape[1])
                score = np.einsum("ij,ij->i", block[vector, :wide].astype(np.int64), group[query, :wide].astype(np.int64))
                order = np.lexsort((ids[vector], -score, query))
                vector, query, score = vector[order], query[order], score[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                vector, query, score = (x[place < top] for x in (vector, query, score))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(asked_ids[query]), pa.array(query + (row["group"] << 32)), pa.array(ids[vector]), pa.array(score)],
                    ["query_id", "query_row", "vec_id", "score"],
                )

    every_group = F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group")
    index = packed(base, blocks).select("*", every_group)
    grouped = asked.withColumn("group", F.pmod(F.xxhash64("id", "parts"), F.lit(groups)).cast("int"))

    def pack_group(rows: pd.DataFrame) -> pd.DataFrame:
        return pack(rows).rename(columns=lambda c: f"q_{c}").assign(group=rows["group"].iloc[0])

    asked_groups = grouped.groupBy("group").applyInPandas(
        pack_group, "q_ids array<long>, q_width int, q_data binary, group int"
    )
    pairs = index.join(asked_groups, "group").repartition(blocks * groups)
    found = pairs.mapInArrow(search, "query_id long, query_row long, vec_id long, score long")
    best = Window.partitionBy("query_id", "query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score"
    )
