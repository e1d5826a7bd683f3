"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact. Shingles are ordered from rare to common over the whole corpus. Two documents that
are alike enough share one of their rarest shingles, which gives clusters of possible partners; within
a cluster a prefix tree over the ordered sets finds the links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm import blocks
from pricelens.llm.components import connected_components
from pricelens.llm.storage import stored
from pricelens.llm.words import COARSE, shingles, texts

CHUNK = 1000


def least_overlap(n: int, percent: int) -> int:
    """The fewest shingles that a set of ``n`` shares with any set it is linked to."""
    return -(-n * percent // 100)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked when 100 * intersection >= ``percent`` * union of their sets of lower-cased
    word shingles; component_id is the smallest doc_id reachable by links. A text with fewer words is
    one shingle; NULL and blank texts have no shingles and no links. Rows that repeat a doc_id and text
    come out as often as they went in. Other columns are not read.
    """
    sets = stored(_rare_first(docs.select("doc_id", "text"), shingle_words, percent), "shingle-sets")
    distinct = (sets.where("digest is not null").groupBy("digest")
                .agg(F.min("doc_id").alias("first"), F.min_by("shingles", "doc_id").alias("shingles"),
                     F.first("n_shingles").alias("n_shingles")))
    distinct = stored(distinct, "distinct-sets")
    copies = (sets.where("digest is not null").select("doc_id", "digest")
              .join(distinct.select("digest", "first"), "digest").select(F.col("doc_id").alias("a"), F.col("first").alias("b")))
    linked = connected_components(_links(distinct, percent).union(copies))
    return (sets.select("doc_id", "n_shingles").join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def _rare_first(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Each document's recurring shingles, rarest first; NULL where too few recur for any link.

    A shingle is stored as its number of documents, up to 32,767, and 48 bits of its hash: its place in the order.
    """
    n_blocks, n_shards = blocks.sizes(docs)
    docs = blocks.gathered(blocks.with_hash_block(docs, n_blocks))
    packed = blocks.packed_ngrams(docs, lambda _, text: (_set_of(text, shingle_words), 1), n_shards)
    recurring = packed.groupBy("shard").applyInArrow(_recurring, "block int, keys binary, counts binary")

    def order(found: pa.Table, known: pa.Table) -> pa.Table:
        keys, counts = _merged(known)
        rows = []
        for doc_id, text in zip(found["doc_id"].to_pylist(), texts(found["text"])):
            own = _set_of(text or b"", shingle_words)
            at, there = blocks.lookup(keys, own)
            if len(own) and there.sum() >= least_overlap(len(own), percent):
                places = np.sort((counts[at[there]].astype(np.uint64) << np.uint64(48)) | (own[there] >> np.uint64(16))).astype(np.int64)
                rows.append((doc_id, len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), places))
            else:
                rows.append((doc_id, len(own), None, None))
        columns = list(zip(*rows)) or [[]] * 4
        return pa.table({"doc_id": pa.array(columns[0], pa.int64()), "n_shingles": pa.array(columns[1], pa.int64()),
                         "digest": pa.array(columns[2], pa.binary()), "shingles": pa.array(columns[3], pa.list_(pa.int64()))})

    return (docs.groupBy("block").cogroup(recurring.groupBy("block"))
            .applyInArrow(order, "doc_id long, n_shingles long, digest binary, shingles array<long>"))


def _set_of(text: bytes, shingle_words: int) -> np.ndarray:
    return np.unique(shingles(text.lower().split(), shingle_words) & COARSE)


def _recurring(shard: pa.Table) -> pa.Table:
    """For each block, those of its shingles that more than one document has, and in how many."""
    own = [(b, blocks.unpack_keys(k), blocks.from_planes(c, np.int64)) for b, k, c in zip(
        shard["block"].to_pylist(), shard["keys"].to_pylist(), shard["counts"].to_pylist())]
    keys, counts = blocks.totals(np.concatenate([k for _, k, _ in own]), np.concatenate([c for *_, c in own]))
    keys, counts = keys[counts > 1], np.minimum(counts[counts > 1], 32_767).astype(np.uint16)
    rows = []
    for block, wanted, _ in own:
        at, there = blocks.lookup(keys, wanted)
        if there.any():
            rows.append((block, blocks.pack_keys(wanted[there]), blocks.planes(counts[at[there]])))
    columns = list(zip(*rows)) or [[]] * 3
    return pa.table({"block": pa.array(columns[0], pa.int32()), "keys": pa.array(columns[1], pa.binary()),
                     "counts": pa.array(columns[2], pa.binary())})


def _merged(known: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    if not len(known):
        return np.empty(0, np.uint64), np.empty(0, np.uint16)
    keys = np.concatenate([blocks.unpack_keys(k) for k in known["keys"].to_pylist()])
    counts = np.concatenate([blocks.from_planes(c, np.uint16) for c in known["counts"].to_pylist()])
    order = np.argsort(keys)
    return keys[order], counts[order]


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """(a, b): enough links between the distinct sets (first, n_shingles, shingles) to connect all that are linked."""
    overlap = F.ceil(F.col("n_shingles") * percent / 100).cast("int")
    rarest = sets.select("first", F.explode(F.slice("shingles", F.lit(1), F.size("shingles") - overlap + 1)).alias("shingle"))
    hubs = rarest.groupBy("shingle").agg(F.min("first").alias("hub"))
    near = rarest.join(hubs, "shingle").where("first != hub").select(F.col("first").alias("a"), F.col("hub").alias("b")).distinct()
    clusters = connected_components(near)
    # Large clusters are compared chunk against chunk, so that a task holds two chunks at most.
    chunks = clusters.groupBy("component").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    placed = (sets.join(clusters.join(chunks, "component").withColumnRenamed("node", "first"), "first")
              .withColumn("own", F.pmod(F.xxhash64("first"), F.col("chunks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .select("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      "first", "n_shingles", "shingles"))
    groups = 1 + clusters.count() // CHUNK
    return (placed.withColumn("task", F.pmod(F.xxhash64("component", "i", "j"), F.lit(groups)))
            .groupBy("task").applyInArrow(_tree_links(percent), "a long, b long"))


def _tree_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    def link(task: pa.Table) -> pa.Table:
        task = task.sort_by([("component", "ascending"), ("i", "ascending"), ("j", "ascending")])
        group = np.stack([task[c].to_numpy() for c in ("component", "i", "j")])
        cuts = [0, *(np.flatnonzero((group[:, 1:] != group[:, :-1]).any(axis=0)) + 1).tolist(), len(task)]
        links = []
        for start, end in zip(cuts, cuts[1:]):
            part = task.slice(start, end - start)
            links += tree_join(part["first"].to_pylist(), part["n_shingles"].to_pylist(),
                               [np.asarray(s.values) for s in part["shingles"]], percent)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return link


def tree_join(ids: list[int], lengths: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all linked sets; sets hold the shared shingles in their global order.

    The sets, commonest shingle first and sorted, are the leaves of a prefix tree: neighbours share the
    path of their common beginning. A search walks the leaves, keeps the overlap counted on the shared
    path, and skips a subtree when what is left can't reach the overlap needed. Sets that are connected
    already are not compared.
    """
    values, ranks = np.unique(-np.concatenate(sets), return_inverse=True)
    paths = [np.sort(p) for p in np.split(ranks, np.cumsum([len(s) for s in sets])[:-1])]
    order = sorted(range(len(ids)), key=lambda i: paths[i].astype(">u4").tobytes())
    shared = [0]
    for x, y in zip(order, order[1:]):
        n = min(len(paths[x]), len(paths[y]))
        differ = paths[x][:n] != paths[y][:n]
        shared.append(int(differ.argmax()) if differ.any() else n)
    parent = list(range(len(ids)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    present = np.zeros(len(values) + 1, bool)
    links = []
    for at, x in enumerate(order):
        mine, need = paths[x], least_overlap(lengths[x], percent)
        present[mine] = True
        counted, known, dead = np.zeros(1, np.int64), 0, None
        for k in range(at + 1, len(order)):
            y = order[k]
            known = min(known, shared[k])
            if dead is not None and known >= dead:
                continue
            dead = None
            if root(x) == root(y):
                continue
            if 100 * min(lengths[x], lengths[y]) < percent * max(lengths[x], lengths[y]):
                continue
            path = paths[y]
            counted = np.concatenate([counted[:known + 1], counted[known] + np.cumsum(present[path[known:]])])
            known = len(path)
            both = int(counted[-1])
            if 100 * both >= percent * (lengths[x] + lengths[y] - both):
                links.append((ids[x], ids[y]))
                parent[root(y)] = root(x)
            elif both < need:
                reach = counted[1:] + len(mine) - np.searchsorted(mine, path, "right")
                if (reach < need).any():
                    dead = int((reach < need).argmax()) + 1
        present[mine] = False
    return links
