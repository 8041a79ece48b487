"""Join near copies of texts by the Jaccard similarity of their word n-grams.

Every text gets a MinHash signature for each tree of an LSH forest: a tree is a trie
of signatures, kept as sorted prefixes.  Texts are candidates if they share a prefix
in some tree.  The prefix starts at full depth and is shortened until pairs at the
wanted similarity meet with the target recall; longer matches are contained in the
shorter ones, so that only the last depth has to be joined.  Candidates are then
compared exactly.

Texts with equal n-grams are one class from the start and are represented once.
Groups that share a prefix are compared in blocks: what leaves a task is one row per
member, never one per pair.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.staging import stage
from roadpulse.operators.components import connected_components

TREES = 10
MAX_DEPTH = 8
# Members of a group that are compared within one task.
BLOCK = 512
# Candidate ids up to this many (8 bytes each) are sent to all tasks; more are joined by shuffle.
BROADCAST_IDS = 4_000_000

_RNG = np.random.default_rng(20)
# Products must wrap around: factors of 32 bits would put all n-grams in the same order.
_FACTORS = _RNG.integers(1, 1 << 63, TREES * MAX_DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(0, 1 << 63, TREES * MAX_DEPTH, dtype=np.uint64)


def ngram_hashes(text: str, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; a shorter text is one n-gram, an empty one has none."""
    words = np.fromiter(map(zlib.crc32, text.lower().encode("utf-8", "replace").split()), dtype=np.uint64)
    if not len(words):
        return words
    width = min(n, len(words))
    grams = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for at in range(width):
        grams = (grams ^ words[at : at + len(grams)]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def prefix_depth(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix at which pairs of this similarity meet in some tree with the target recall."""
    for depth in range(MAX_DEPTH, 1, -1):
        if 1 - (1 - similarity**depth) ** trees >= recall:
            return depth
    return 1


def tree_prefixes(grams: np.ndarray, depth: int) -> np.ndarray:
    """One 64-bit key per tree for the first ``depth`` minima of its signature."""
    keys = np.arange(1, TREES + 1, dtype=np.uint64)
    for level in range(depth):
        least = np.array([
            ((grams * _FACTORS[at] + _SHIFTS[at]) >> np.uint64(20)).min() for at in range(level, TREES * MAX_DEPTH, MAX_DEPTH)
        ])
        keys = (keys ^ least) * np.uint64(0xBF58476D1CE4E5B9)
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def _linked(matrix: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the smallest row that it reaches."""
    label = np.arange(len(matrix))
    while True:
        nearest = np.where(matrix, label[None, :], len(matrix)).min(axis=1, initial=len(matrix))
        new = np.minimum(label, nearest)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _shared_grams(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections."""
    rows = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    grams, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.flatnonzero(times > 1)
    column = np.full(len(grams), -1)
    column[common] = np.arange(len(common))
    column = column[place]
    total = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, len(common), 4096):
        part = np.flatnonzero((column >= first) & (column < first + 4096))
        present = np.zeros((len(sets), min(4096, len(common) - first)), dtype=np.float32)
        present[rows[part], column[part] - first] = 1
        total += present @ present.T
    return total


def _compare(group: pd.DataFrame, similarity: float) -> pd.DataFrame | None:
    """Links within one group (or between its two blocks): one row per linked member."""
    prefixes = np.stack([np.frombuffer(x, dtype=np.int64) for x in group["prefixes"]])
    tree = int(group["tree"].iat[0])
    fresh = np.ones((len(group), len(group)), dtype=bool)
    for earlier in range(tree):  # pairs that met in an earlier tree were compared there
        fresh &= prefixes[:, earlier][:, None] != prefixes[:, earlier][None, :]
    if group["first_block"].iat[0] != group["second_block"].iat[0]:
        own = group["block"].to_numpy()
        fresh &= own[:, None] != own[None, :]
    np.fill_diagonal(fresh, False)
    if not fresh.any():
        return None
    sets = [np.frombuffer(x, dtype=np.uint64) for x in group["grams"]]
    sizes = np.array([len(x) for x in sets], dtype=np.float32)
    shared = _shared_grams(sets)
    links = fresh & (shared >= np.float32(similarity) * (sizes[:, None] + sizes[None, :] - shared) - 1e-3)
    if not links.any():
        return None
    members = group["members"].to_numpy()
    ids = group["representative"].to_numpy()
    roots = _linked(links)
    met = links.any(axis=1)
    return pd.DataFrame({
        "representative": ids[met], "root": ids[roots[met]], "n_links": (links @ members)[met].astype(np.int64)
    })


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Groups of rows with equal keys from sorted batches."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        cuts = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if held and (held[-1][keys].to_numpy()[-1] != values[0]).any():
            yield pd.concat(held)
            held = []
        for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            held.append(batch.iloc[start:end])
            if end < len(batch):
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
    if held:
        yield pd.concat(held)


def join_near_copies(
    docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8, n: int = 5, recall: float = 0.999
) -> DataFrame:
    """Return ``key, class_id, n_links`` for every row of ``docs``.

    ``n_links`` counts the other rows whose n-gram similarity is at least
    ``similarity``; ``class_id`` is the smallest key among all rows that links
    connect, directly or through others.  Texts are compared in full and without
    regard to case.  Rows without a word (NULL, empty) and rows without a key link to
    nothing and keep their own key as class.  Repeated rows link to each other.
    """
    depth = prefix_depth(similarity, recall)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for content in batch["text"]:
                grams = ngram_hashes(content, n)
                same = hashlib.blake2b(grams.tobytes(), digest_size=16).digest() if len(grams) else None
                rows.append((same, tree_prefixes(grams, depth).tobytes() if len(grams) else None))
            yield pd.DataFrame({"key": batch["key"], "same": [r[0] for r in rows], "prefixes": [r[1] for r in rows]})

    texts = docs.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    key_type = docs.schema[key].dataType.simpleString()
    signed = stage(texts.mapInPandas(sign, f"key {key_type}, same binary, prefixes binary"), "join-signatures")

    classes = stage(
        signed.where(F.col("same").isNotNull() & F.col("key").isNotNull())
        .groupBy("same").agg(F.min("key").alias("representative"), F.count(F.lit(1)).alias("members"), F.first("prefixes").alias("prefixes")),
        "join-classes",
    )

    def prefix(tree: int) -> Column:
        return F.substring("prefixes", tree * 8 + 1, 8)

    in_trees = classes.select(
        "representative", "same", "prefixes",
        F.posexplode(F.array(*[prefix(tree) for tree in range(TREES)])).alias("tree", "prefix"),
    )
    # A group is needed unless all its members already met in one earlier tree.
    met = [F.when((F.col("tree") > t) & (F.min(prefix(t)) == F.max(prefix(t))), F.lit(1)) for t in range(TREES - 1)]
    groups = stage(
        in_trees.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("size"), F.coalesce(*met).alias("met"))
        .where((F.col("size") > 1) & F.col("met").isNull())
        .select("tree", "prefix", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks")),
        "join-groups",
    )
    candidates = stage(
        in_trees.drop("prefixes").join(groups, ["tree", "prefix"])
        .groupBy("representative", "same").agg(F.collect_list(F.struct("tree", "prefix", "blocks")).alias("groups")),
        "join-candidates",
    )

    def grams_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = [ngram_hashes(content, n).tobytes() for content in batch["text"].iloc[first : first + 1000]]
                yield pd.DataFrame({"same": [hashlib.blake2b(x, digest_size=16).digest() for x in part], "grams": part})

    wanted = candidates.select(F.col("representative").alias("key"))
    if candidates.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    grams = texts.join(wanted, "key", "left_semi").mapInPandas(grams_of, "same binary, grams binary")
    compared = (
        candidates.join(grams.dropDuplicates(["same"]), "same")
        .join(classes.select("same", "members", "prefixes"), "same")
        .withColumn("group", F.explode("groups"))
        .select("representative", "members", "prefixes", "grams", "group.*")
        .withColumn("block", F.pmod(F.xxhash64("representative"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first_block", F.least("block", "other"))
        .withColumn("second_block", F.greatest("block", "other"))
        .drop("blocks", "other")
    )
    unit = ["tree", "prefix", "first_block", "second_block"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, unit):
            found = _compare(group, similarity) if len(group) > 1 else None
            if found is not None:
                yield found

    links = stage(
        compared.repartition(*unit).sortWithinPartitions(*unit)
        .mapInPandas(compare, f"representative {key_type}, root {key_type}, n_links long"),
        "join-links",
    )
    # A root stands for the members that it reached in one comparison.
    components = connected_components(
        links.select("representative", "root").union(links.select("root", "root")), "representative", "root"
    )
    joined = (
        links.groupBy("representative").agg(F.sum("n_links").alias("n_links"))
        .join(components.select("representative", "component_id"), "representative")
    )
    found = stage(
        classes.select("same", "members", "representative").join(joined, "representative", "left").select(
            "same",
            F.coalesce("component_id", "representative").alias("class_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("members") - 1).alias("n_links"),
        ),
        "join-found",
    )
    return signed.select("key", "same").join(found, "same", "left").select(
        F.col("key").alias(key),
        F.when(F.col("key").isNotNull(), F.coalesce("class_id", "key")).alias("class_id"),
        F.when(F.col("key").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_links"),
    )
