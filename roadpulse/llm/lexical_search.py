"""Find the documents that match queries best by their terms.

``build_index`` deals documents to shards of bounded size and writes an inverted list for
every term of a shard: compressed blocks of postings, and beside them each block's
highest frequency and shortest document, which bound what any of its documents can score.

``search`` looks for the best documents of every shard with Block-Max MaxScore.  Terms
are taken by falling bounds.  While the terms left could lift an unseen document to the
best k, whole lists are read (they are essential).  The rest of the lists only add to the
candidates found so far: a candidate whose score and block bounds stay below the k-th
best goes before any of its blocks is decompressed.  The shards' results are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from roadpulse.llm.staging import stage
from roadpulse.llm.text import terms

# Bytes of text whose documents form a shard; a longer document has one of its own.
SHARD_BYTES = 32_000_000
BLOCK = 128
# Terms of the queries that are searched together, with repeats between queries.
QUERY_TERMS = 500_000
# No term is empty, so this name is free for the row with a shard's documents.
DIRECTORY = ""

_BLOCKS = np.dtype([("last", "<i4"), ("most", "<i4"), ("shortest", "<i8"), ("end", "<i4")])


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seven bits a byte, lowest first, the last byte of each number below 128; and the end of each number."""
    sizes = 1 + sum((values >= 1 << bits).astype(np.int64) for bits in range(7, 35, 7))
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
    for at in range(int(sizes.max(initial=0))):
        some = sizes > at
        more = (sizes[some] > at + 1).astype(np.int64) << 7
        out[(ends - sizes)[some] + at] = (values[some] >> (7 * at)) & 127 | more
    return out, ends


def unpack_numbers(data: np.ndarray) -> np.ndarray:
    last = np.flatnonzero(data < 128)
    starts = np.append(0, last[:-1] + 1)
    place = np.arange(len(data)) - np.repeat(starts, last - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), starts)


def inverted_lists(texts: list[str | None]) -> tuple[np.ndarray, list[tuple[str, int, bytes, bytes]]]:
    """Number of terms of each text; and for each term its number of texts, blocks and postings."""
    names: dict[bytes, int] = {}
    found = [np.array([names.setdefault(x, len(names)) for x in terms(text)], dtype=np.int64) for text in texts]
    lengths = np.array([len(x) for x in found], dtype=np.int64)
    if not names:
        return lengths, []
    pairs = np.concatenate(found) * len(texts) + np.repeat(np.arange(len(texts)), lengths)
    pairs, times = np.unique(pairs, return_counts=True)
    term, doc = np.divmod(pairs, len(texts))
    first = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
    sizes = np.diff(np.append(first, len(term)))
    place = np.arange(len(term)) - np.repeat(first, sizes)
    steps = np.where(place == 0, doc, np.diff(doc, prepend=0))
    data, ends = pack_numbers(np.stack([steps, times], axis=1).ravel())
    begins = np.flatnonzero(place % BLOCK == 0)
    lasts = np.append(begins[1:], len(term)) - 1
    blocks = np.zeros(len(begins), dtype=_BLOCKS)
    blocks["last"], blocks["most"] = doc[lasts], np.maximum.reduceat(times, begins)
    blocks["shortest"] = np.minimum.reduceat(lengths[doc], begins)
    list_start = np.append(0, ends[2 * first[1:] - 1])
    list_end = np.append(list_start[1:], len(data))
    blocks["end"] = ends[2 * lasts + 1] - np.repeat(list_start, -(-sizes // BLOCK))
    block_at = np.append(0, np.cumsum(-(-sizes // BLOCK)))
    rows = [
        (name.decode("utf-8"), int(n), blocks[a:b].tobytes(), data[c:d].tobytes())
        for name, n, a, b, c, d in zip(names, sizes, block_at[:-1], block_at[1:], list_start, list_end, strict=True)
    ]
    return lengths, rows


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the inverted lists of whole texts to the shared folder, one row for each shard and term.

    Every row of ``docs`` is a document, also where keys are NULL or repeated.  A NULL text
    has no terms.  One more row for each shard holds its keys, in order, and text lengths.
    """
    keys = docs.schema[key].dataType
    schema = StructType([
        StructField("shard", StringType()), StructField("term", StringType()), StructField("n_docs", LongType()),
        StructField("n_terms", LongType()), StructField("blocks", BinaryType()), StructField("postings", BinaryType()),
        StructField("keys", ArrayType(keys)),
    ])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[object, str | None]] = []
        size = n_shards = 0

        def shard() -> Iterator[pa.RecordBatch]:
            held.sort(key=lambda x: (x[0] is not None, x[0]))
            name = f"{TaskContext.get().partitionId()}-{n_shards}"
            lengths, lists = inverted_lists([x[1] for x in held])
            directory = (DIRECTORY, int((lengths > 0).sum()), b"", lengths.astype("<i8").tobytes())
            target = pa.schema([(f.name, t) for f, t in zip(schema, arrow_types, strict=True)])
            for start in range(0, len(lists) + 1, 20_000):
                rows = [directory, *lists][start : start + 20_000]
                own_keys = [[x[0] for x in held] if start + at == 0 else None for at in range(len(rows))]
                n_terms = [int(lengths.sum()) if start + at == 0 else None for at in range(len(rows))]
                columns = [[name] * len(rows), *([r[i] for r in rows] for i in (0, 1)), n_terms, *([r[i] for r in rows] for i in (2, 3)), own_keys]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target, strict=True)], schema=target)

        for batch in batches:
            arrow_types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(batch.schema.field(0).type)]
            for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.append(row)
                size += len(row[1] or "")
                if size >= SHARD_BYTES:
                    yield from shard()
                    held, size, n_shards = [], 0, n_shards + 1
        if held:
            yield from shard()

    return stage(docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(index, schema), "search-index")


@dataclass
class Postings:
    """One term's list in a shard, with the highest score that it can add in each block."""

    weight: int
    blocks: np.ndarray
    data: np.ndarray
    bounds: np.ndarray

    def read(self, chosen: np.ndarray | slice = slice(None)) -> tuple[np.ndarray, np.ndarray]:
        """Documents and frequencies of some blocks, given in order."""
        ends = self.blocks["end"]
        starts, before = np.append(0, ends[:-1])[chosen], np.append(0, self.blocks["last"][:-1])[chosen]
        data = self.data
        if not isinstance(chosen, slice):
            data = np.concatenate([data[a:b] for a, b in zip(starts, ends[chosen], strict=True)])
        steps, times = unpack_numbers(data).reshape(-1, 2).T
        reached = np.cumsum(steps)
        if isinstance(chosen, slice):
            return reached, times
        first = np.arange(len(chosen)) * BLOCK
        sizes = np.diff(np.append(first, len(steps)))
        return reached + np.repeat(before - np.append(0, reached)[first], sizes), times


def impact(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds to a score per unit of weight; grows with its frequency and falls with the text's length."""
    return 1_000_000_000 * times // (1000 * times + 8 * norm)


def best_documents(lists: list[Postings], norms: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the ``k`` documents with the highest scores above 0; ties go to the first place.

    Terms in over half of the documents weigh less than nothing; what they can take away
    is left off the k-th best score as long as their lists are unread.
    """
    lists = sorted(lists, key=lambda x: -max(0, int(x.bounds.max())))
    gain = np.array([max(0, int(x.bounds.max())) for x in lists] + [0])[::-1].cumsum()[::-1]
    loss = np.array([min(0, int(x.bounds.min())) for x in lists] + [0])[::-1].cumsum()[::-1]
    scores, least, at = np.zeros(len(norms), dtype=np.int64), 1, 0
    while at < len(lists) and gain[at] >= least:
        places, times = lists[at].read()
        scores[places] += lists[at].weight * impact(times, norms[places])
        at += 1
        if at < len(lists) and len(scores) > k and scores.max() > gain[at]:
            least = max(least, int(np.partition(scores, -k)[-k] + loss[at]))
    found = np.flatnonzero(scores + gain[at] >= least)
    blocks = [np.searchsorted(x.blocks["last"], found) for x in lists[at:]]
    reach = [np.append(np.maximum(x.bounds, 0), 0)[b] for x, b in zip(lists[at:], blocks, strict=True)]
    left = sum(reach, np.zeros(len(found), dtype=np.int64))
    alive = scores[found] + left >= least
    for this, (own, block, bound) in enumerate(zip(lists[at:], blocks, reach, strict=True), start=at + 1):
        left -= bound
        asked = np.flatnonzero(alive & (block < len(own.blocks)))
        if len(asked):
            places, times = own.read(np.unique(block[asked]))
            where = np.minimum(np.searchsorted(places, found[asked]), len(places) - 1)
            held = places[where] == found[asked]
            hit, times = found[asked[held]], times[where[held]]
            scores[hit] += own.weight * impact(times, norms[hit])
        current = scores[found]
        if alive.sum() > k:
            least = max(least, int(np.partition(current[alive], -k)[-k] + loss[this]))
        alive &= current + left >= least
    found = found[alive]
    found = found[scores[found] > 0]
    found = found[np.lexsort((found, -scores[found]))[:k]]
    return found, scores[found]


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, query_key: str = "item_id", query_text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """The ``k`` best documents of every query: query key, ``rank`` from 1, document key and ``score``.

    Only documents with a score above 0 are found.  Equal scores go to the smaller key,
    NULL first.  Queries that share a key are one query with the terms of all; a query
    without known terms finds nothing.  The queries are searched in blocks of bounded
    size, each against the whole index.
    """
    spark = index.sparkSession

    @F.pandas_udf("array<string>")
    def distinct_terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: sorted({t.decode("utf-8") for t in terms(x)}))

    asked = stage(
        queries.select(F.col(query_key).alias("query"), F.explode(distinct_terms(F.col(query_text))).alias("term")).distinct(),
        "search-terms",
    )
    totals = index.where(F.col("term") == DIRECTORY).agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = totals[0] or 0, totals[1] or 0
    n_blocks = max(1, -(-asked.count() // QUERY_TERMS))
    query_type = queries.schema[query_key].dataType
    key_type = index.schema["keys"].dataType.elementType
    schema = StructType([StructField("query", query_type), StructField("key", key_type), StructField("score", LongType())])

    def of_block(number: int) -> DataFrame:
        block = asked.where(F.pmod(F.xxhash64("query"), F.lit(n_blocks)) == number)
        lists = index.join(block.select("term").distinct(), "term", "left_semi")
        known = lists.groupBy("term").agg(F.sum("n_docs").alias("n")).toArrow().to_pydict()
        weights = {
            term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for term, n in zip(known["term"], known["n"], strict=True)
        }
        wanted: dict[object, list[str]] = {}
        for row in block.toArrow().to_pylist():
            if weights.get(row["term"]):
                wanted.setdefault(row["query"], []).append(row["term"])
        shared = spark.sparkContext.broadcast((weights, wanted))

        def best(shard: pa.Table) -> pa.Table:
            weights, wanted = shared.value
            lists, keys, norms = {}, [], np.zeros(0, dtype=np.int64)
            rows = shard.select(["term", "blocks", "postings", "keys"]).to_pylist()
            for row in rows:
                if row["term"] == DIRECTORY:
                    keys, norms = row["keys"], 10 + 90 * np.frombuffer(row["postings"], dtype="<i8") * n_docs // max(1, n_terms)
            for row in rows:
                if weights.get(row["term"]):
                    weight, blocks = weights[row["term"]], np.frombuffer(row["blocks"], dtype=_BLOCKS)
                    shortest = 10 + 90 * blocks["shortest"] * n_docs // max(1, n_terms)
                    bounds = weight * impact(blocks["most"].astype(np.int64), shortest)
                    lists[row["term"]] = Postings(weight, blocks, np.frombuffer(row["postings"], dtype=np.uint8), bounds)
            found = []
            for query, own in wanted.items():
                places, scores = best_documents([lists[x] for x in own if x in lists], norms, k)
                found += [(query, keys[at], score) for at, score in zip(places.tolist(), scores.tolist(), strict=True)]
            columns = zip(*found, strict=True) if found else ([], [], [])
            return pa.table({name: pa.array(c, t) for name, c, t in zip(("query", "key", "score"), columns, types, strict=True)})

        types = [block.limit(0).toArrow().schema.field("query").type, index.limit(0).toArrow().schema.field("keys").type.value_type, pa.int64()]
        directories = index.where(F.col("term") == DIRECTORY)
        return lists.select(directories.columns).unionByName(directories).groupBy("shard").applyInArrow(best, schema)

    found = of_block(0)
    for number in range(1, n_blocks):
        found = found.unionByName(of_block(number))
    rank = F.row_number().over(W.partitionBy("query").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        F.col("query").alias(query_key), "rank", F.col("key").alias(key), "score"
    )
