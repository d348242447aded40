"""MinHash near-dedup: groups of documents with similar sets of word shingles.

Candidates come from a chosen-path join. In each of several independent trees a document
follows the path of its minwise tokens under that tree's hash functions; documents that stay
together down to a small node are compared there by their signatures. The trees are as many
as the target recall needs. Candidate groups are then confirmed on full shingle sets. Documents
with equal sets count once throughout.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import attach, written
from panelcast.llm.components import components
from panelcast.llm.hashing import Stretches, as_long, chunks, mix, word_hashes

#: Tokens of a path; the first ones deal the nodes to tasks, the others split large nodes.
DEALT_DEPTH, DEPTH = 3, 5

#: Chance that documents of just the threshold's similarity meet in some tree.
RECALL = 0.9999

#: A node with more documents branches again while its path has tokens left.
SMALL_NODE = 64

#: Signatures may underrate the similarity by this much, over three standard deviations.
SLACK = 0.2

#: Full sets of at most twice this many documents are compared in one task.
BLOCK = 1000


def _shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, A-Z lower-cased."""
    for _, data, offsets in chunks(column):
        hashes, _, _, first = word_hashes(data, offsets, lower=True)
        run = Stretches(hashes)
        for a, b in zip(first[:-1], first[1:]):
            at = np.arange(a, max(b - width + 1, a + (b > a)))
            yield np.unique(run.hash(at, np.minimum(at + width, b)))


def _groups(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Label the connected groups of ``n`` things; ``near(i, rest)`` marks the links of i.

    Each thing is compared only with those not yet reached, so a tight group costs one pass.
    """
    label, rest = np.arange(n), np.arange(n)
    while len(rest):
        root, rest = rest[0], rest[1:]
        queue = [root]
        while queue and len(rest):
            hit = near(queue.pop(), rest)
            label[rest[hit]] = root
            queue.extend(rest[hit])
            rest = rest[~hit]
    return label


def signatures(docs: DataFrame, width: int, trees: int) -> DataFrame:
    """Per document: set size, 128-bit hash of the set, tree paths and a byte per token."""
    factors = np.random.default_rng(9).integers(0, 2**63, trees * DEPTH, np.uint64) * 2 + 1

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, paths, deeper, sketches = [], [], [], [], []
            for s in _shingle_sets(batch["text"], width):
                sizes.append(len(s))
                sums.append((s.sum(dtype=np.uint64), mix(s * np.uint64(3)).sum(dtype=np.uint64)))
                low = np.full(len(factors), 2**64 - 1, np.uint64)
                for i in range(0, len(s), 4096):
                    low = np.minimum(low, (s[i:i + 4096] * factors[:, None]).min(axis=1))
                tree = mix(low).reshape(trees, DEPTH)
                path = np.arange(1, trees + 1, dtype=np.uint64)
                for level in range(DEALT_DEPTH):
                    path = mix(path + tree[:, level])
                paths.append(path)
                deeper.append((tree[:, -2] >> np.uint64(32) << np.uint64(32))
                              | (tree[:, -1] >> np.uint64(32)))
                sketches.append((tree & np.uint64(255)).astype(np.uint8).tobytes())
            if not sizes:
                continue
            sums = np.array(sums, np.uint64)
            ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * trees)
            lists = [pa.ListArray.from_arrays(ends, as_long(np.concatenate(x)))
                     for x in (paths, deeper)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), as_long(sums[:, 0]),
                 as_long(sums[:, 1]), *lists, pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "h1", "h2", "path", "deeper", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, h1 long, h2 long, path array<long>, "
              "deeper array<long>, sketch binary")


def _meet(threshold: float) -> Callable:
    """Compare the documents of each node by signature; return links to each group's first."""
    def nodes(order: np.ndarray, path: np.ndarray, deeper: np.ndarray) -> Iterator[np.ndarray]:
        for level in range(DEALT_DEPTH, DEPTH + 1):
            cut = np.flatnonzero(np.diff(path[order])) + 1
            parts = np.split(order, cut) if len(cut) < len(order) - 1 else []
            large = []
            for part in parts:
                if level < DEPTH and len(part) > SMALL_NODE:
                    large.append(part)
                elif len(part) > 1:
                    yield part
            if not large:
                return
            order = np.concatenate(large)
            token = deeper >> np.uint64(32) if level == DEALT_DEPTH else deeper
            path = mix(path + token)
            order = order[np.argsort(path[order], kind="stable")]

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        rows = pa.Table.from_batches(batches).combine_chunks()
        path = rows["path"].to_numpy().view(np.uint64)
        deeper = rows["deeper"].to_numpy().view(np.uint64)
        ids, sketch = rows["doc_id"].to_numpy(), rows["sketch"]
        order = np.lexsort((ids, path))
        same = np.diff(path[order]) == 0
        together = np.r_[False, same] | np.r_[same, False]
        found = []
        for node in nodes(order[together], path, deeper):
            s = np.frombuffer(b"".join(sketch.take(pa.array(node)).to_pylist()), np.uint8)
            s = s.reshape(len(node), -1)
            label = _groups(len(node), lambda i, rest: (s[rest] == s[i]).mean(axis=1) >= threshold)
            linked = np.flatnonzero(label != np.arange(len(node)))
            found.append(np.stack([ids[node[linked]], ids[node[label[linked]]]]))
        if found:
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return meet


def _confirm(percent: int) -> Callable:
    """Group documents whose full sets have the similarity; return links to each least id."""
    def confirm(rows: pa.Table) -> pa.Table:
        ids = rows["doc_id"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"].to_pylist()]
        size = np.array([len(x) for x in sets])
        token = np.unique(np.concatenate(sets), return_inverse=True)[1]
        ends = np.r_[0, np.cumsum(size)]
        owner = np.repeat(np.arange(len(ids)), size)
        mark = np.zeros(token.max() + 1, bool)
        left = [token, owner]

        def near(i: int, rest: np.ndarray) -> np.ndarray:
            waiting = np.zeros(len(ids), bool)
            waiting[rest] = True
            keep = waiting[left[1]]
            left[:] = left[0][keep], left[1][keep]
            own = token[ends[i]:ends[i + 1]]
            mark[own] = True
            both = np.bincount(left[1][mark[left[0]]], minlength=len(ids))[rest]
            mark[own] = False
            return 100 * both >= percent * (size[i] + size[rest] - both)

        label = _groups(len(ids), near)
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, label, ids)
        return pa.table({"a": ids, "b": least[label]})

    return confirm


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the Jaccard similarity of their sets of ``width``-word shingles
    is at least ``percent`` hundredths; a component holds all documents that links connect and
    is named by its smallest id, the one that is kept. A text of fewer words is one shingle; a
    text without words has none and is linked with nothing. Rows without an id are kept and
    get no component. Rows that repeat an id are one document with several texts.
    """
    threshold = percent / 100
    trees = math.ceil(math.log(1 - RECALL) / math.log(1 - threshold ** DEPTH))
    signed = written(signatures(docs, width, trees), "signatures")

    same = ["h1", "h2", "n_shingles"]
    usable = signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    first = written(usable.groupBy(*same).agg(
        F.min_by(F.struct("doc_id", "path", "deeper", "sketch"), "doc_id").alias("s"))
        .select(*same, "s.*"), "distinct_sets")

    branches = first.select("doc_id", "sketch", F.explode(F.arrays_zip("path", "deeper"))
                            .alias("t")).select("t.path", "t.deeper", "doc_id", "sketch")
    links = branches.repartition("path").mapInArrow(_meet(threshold - SLACK), "a long, b long")
    candidates = components(links)
    members = candidates.union(candidates.select("least", "least").distinct()).toDF(
        "doc_id", "candidate")

    blocks = members.groupBy("candidate").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = members.join(blocks, "candidate").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in _shingle_sets(batch["text"], width)]
            columns = {k: batch[k] for k in ("doc_id", "candidate", "blocks", "block")}
            yield pa.RecordBatch.from_pydict(columns | {"shingles": pa.array(sets, pa.binary())})

    sets = (attach(docs.select("doc_id", "text"), members, "candidate_members")
            .filter("candidate IS NOT NULL")
            .mapInArrow(full_sets, "doc_id long, candidate long, blocks int, block int, "
                                   "shingles binary"))
    # Two blocks meet in one task, so every pair of a candidate group is covered.
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.array_except(
        F.sequence(F.lit(0), F.col("blocks") - 1), F.array("block")))
    pairs = sets.withColumn("other", F.explode(other)).select(
        "candidate", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
        "doc_id", "shingles")
    confirmed = components(pairs.groupBy("candidate", "i", "j").applyInArrow(
        _confirm(percent), "a long, b long"))

    named = first.select(*same, F.col("doc_id").alias("id")).join(confirmed, "id", "left").select(
        *same, F.coalesce("least", "id").alias("component_id"))
    return (signed.select("doc_id", *same).join(named, same, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce(
                "component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
                    .alias("kept")))
