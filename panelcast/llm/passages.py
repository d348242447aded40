"""Repeated passages: seed on winnowed anchors, extend both ways, keep the maximal repeats.

A passage is ``length`` consecutive units (words or bytes). Every window of that length has one
anchor, its k-gram of least hash, so equal windows have equal anchors. An anchor stands for the
neighbouring windows that chose it; its context is the text that those windows cover.

1. Anchors meet by hash. Where a whole context recurs, all its windows are repeats.
2. Where only the anchor recurs, at the ends of a repeat, the windows around it are compared one
   by one, a single time for each distinct context.
3. Repeated windows are merged into maximal spans.

Step 2 brings open anchors and texts together; the rest moves hashes and positions only. Contexts that recur within a batch are
settled there, so a passage of a third of all documents sends one row per batch, not one per
document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import written
from panelcast.llm.hashing import Stretches, as_long, byte_values, chunks, mix, word_hashes

_NO_ID = -2**63


class Unit(NamedTuple):
    """What a passage is made of, and how long its anchors' k-grams are."""

    bytes: bool
    k: int


WORDS, BYTES = Unit(False, 10), Unit(True, 18)


def _values(unit: Unit, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every unit of a chunk, and the first unit of each of its texts."""
    if unit.bytes:
        return byte_values(data), offsets
    hashes, _, _, first = word_hashes(data, offsets)
    return hashes, first


def _anchors(values: np.ndarray, first: np.ndarray, length: int, k: int) -> dict | None:
    """The anchors of a chunk's texts: text number, first window, number of windows (under 64),
    hash of the k-gram and hash of the context."""
    if len(values) < length:
        return None
    run, at = Stretches(values), np.arange(len(values) - k + 1)
    grams = run.hash(at, at + k)
    position = np.uint64(2**31 - 1)
    least, reach, window = (grams & ~position) | at.astype(np.uint64), 1, length - k + 1
    while reach < window:
        step = min(reach, window - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(least)]
    inside = np.flatnonzero(np.arange(len(least)) + length <= first[text + 1])
    if not len(inside):
        return None
    owner, text = (least[inside] & position).astype(np.int64), text[inside]
    new = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(text) != 0)])
    count = np.diff(np.r_[new, len(inside)])
    start, owner, text = inside[new], owner[new], text[new]
    context = run.hash(start, start + count - 1 + length) + (owner - start).astype(np.uint64)
    return {"text": text, "start": start - first[text], "windows": count,
            "key": grams[owner], "context": mix(context)}


def _repeats(context: np.ndarray, ids: np.ndarray, earlier: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which contexts recur (with ``earlier``: in a smaller id), and one bearer of each."""
    order = np.lexsort((ids, context))
    new = np.r_[True, np.diff(context[order]) != 0]
    group = np.cumsum(new) - 1
    least = ids[order][new][group]
    repeated, bearer = np.empty((2, len(ids)), bool)
    repeated[order] = ids[order] > least if earlier else np.bincount(group)[group] > 1
    bearer[order] = ids[order] == least if earlier else new
    return repeated, bearer


def _seed(unit: Unit, length: int, earlier: bool) -> Callable:
    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch["doc_id"].to_numpy(), []
            for row, data, offsets in chunks(batch["text"]):
                values, first = _values(unit, data, offsets)
                if a := _anchors(values, first, length, unit.k):
                    found.append(a | {"id": ids[row + a.pop("text")]})
            if not found:
                continue
            a = {name: np.concatenate([f[name] for f in found]) for name in found[0]}
            known, bearer = _repeats(a["context"], a["id"], earlier)
            # Of contexts that recur anywhere, one bearer still has to meet the other batches.
            settled = known if earlier else known & ~bearer
            # What is settled needs no meeting place and is spread evenly.
            a["key"][settled] = mix(a["context"][settled] + a["start"][settled].astype(np.uint64))
            place = a["start"] << 8 | a["windows"] << 2 | known << 1 | settled
            yield pa.RecordBatch.from_arrays(
                [as_long(a["key"]), as_long(a["context"]), pa.array(a["id"]), pa.array(place)],
                names=["key", "context", "doc_id", "place"])

    return seed


def _all(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    batches = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(batches) if batches else None


def _meet(earlier: bool) -> Callable:
    """Settle the anchors of a partition: whole contexts that recur, and those left open."""
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (rows := _all(batches)):
            return
        place = rows["place"].to_numpy()
        repeated, is_open = place & 2 > 0, np.zeros(len(place), bool)
        live = np.flatnonzero(place & 1 == 0)
        context, key = rows["context"].to_numpy()[live], rows["key"].to_numpy()[live]
        again, bearer = _repeats(context, rows["doc_id"].to_numpy()[live], earlier)
        repeated[live] |= again
        # An anchor with several contexts: its windows have to be compared one by one.
        order = np.lexsort((context, key))
        group = np.cumsum(np.r_[True, np.diff(key[order]) != 0]) - 1
        other = np.r_[False, (np.diff(context[order]) != 0) & (np.diff(group) == 0)]
        several = np.bincount(group, other)[group] > 0 if len(group) else other[:0]
        is_open[live[order]] = several
        is_open[live] &= bearer
        keys, ids = rows["key"].to_numpy(), rows["doc_id"].to_numpy()
        for i in range(0, len(place), 100_000):
            part = np.flatnonzero((repeated | is_open)[i:i + 100_000]) + i
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[part]), pa.array(ids[part]),
                 pa.array((place[part] >> 8).astype(np.int32)),
                 pa.array((place[part] >> 2 & 63).astype(np.int16)),
                 pa.array(repeated[part]), pa.array(is_open[part])],
                names=["key", "doc_id", "start", "windows", "repeated", "open"])

    return meet


def _extend(unit: Unit, length: int) -> Callable:
    """Emit the windows around the open anchors of each text: their bytes, which take less room
    than a hash for every byte, or the hash of each window of words."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, anchors = batch["doc_id"], batch["anchors"]
            for row, data, offsets in chunks(batch["text"]):
                values, first = _values(unit, data, offsets)
                mine = anchors.slice(row, len(first) - 1)
                flat = mine.flatten()
                text = np.repeat(np.arange(len(mine)), mine.value_lengths().to_numpy())
                start = flat.field("start").to_numpy() + first[text]
                count = flat.field("windows").to_numpy().astype(np.int64)
                fits = start + count - 1 + length <= first[text + 1]
                text, start, count = text[fits], start[fits], count[fits]
                size = count - 1 + length if unit.bytes else count
                ends = np.r_[0, np.cumsum(size)]
                at = np.repeat(start - ends[:-1], size) + np.arange(ends[-1])
                content = data[at] if unit.bytes else Stretches(values).hash(at, at + length)
                packed = pa.Array.from_buffers(pa.binary(), len(count), [
                    None, pa.py_buffer((content.itemsize * ends).astype(np.int32)),
                    pa.py_buffer(content)])
                yield pa.RecordBatch.from_arrays(
                    [flat.field("key").filter(pa.array(fits)), ids.take(pa.array(row + text)),
                     pa.array((start - first[text]).astype(np.int32)), packed],
                    names=["key", "doc_id", "start", "content"])

    return extend


def _window_hashes(unit: Unit, length: int, content: list[bytes]
                   ) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every window in what ``_extend`` emits, and the number of windows of each row."""
    size = np.array([len(x) for x in content])
    if not unit.bytes:
        return np.frombuffer(b"".join(content), np.uint64), size // 8
    count, hashes = size - length + 1, []
    for i in range(0, len(content), 10_000):
        some = count[i:i + 10_000]
        at = np.repeat(np.arange(len(some)) * (length - 1), some) + np.arange(some.sum())
        values = byte_values(np.frombuffer(b"".join(content[i:i + 10_000]), np.uint8))
        hashes.append(Stretches(values).hash(at, at + length))
    return np.concatenate(hashes), count


def _compare(unit: Unit, length: int, earlier: bool) -> Callable:
    """Find the repeated windows of a partition."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (rows := _all(batches)):
            return
        hashes, count = _window_hashes(unit, length, rows["content"].to_pylist())
        ids = np.repeat(rows["doc_id"].to_numpy(), count)
        ends = np.cumsum(count)
        at = np.repeat(rows["start"].to_numpy() - ends + count, count) + np.arange(ends[-1])
        hit = np.flatnonzero(_repeats(hashes, ids, earlier)[0])
        if not len(hit):
            return
        new = np.flatnonzero(np.r_[True, (np.diff(at[hit]) != 1) | (np.diff(ids[hit]) != 0)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[hit[new]]), pa.array(at[hit[new]].astype(np.int32)),
             pa.array(np.diff(np.r_[new, len(hit)]).astype(np.int32))],
            names=["doc_id", "start", "windows"])

    return compare


def _merge(length: int) -> Callable:
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, ends = [], []
            for found in batch["found"]:
                a = found.values.field("start").to_numpy()
                order = np.argsort(a, kind="stable")
                b = np.maximum.accumulate(
                    (a + found.values.field("windows").to_numpy() - 1 + length)[order])
                a = a[order]
                gap = np.flatnonzero(a[1:] > b[:-1])
                starts.append(a[np.r_[0, gap + 1]])
                ends.append(b[np.r_[gap, len(b) - 1]])
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(starts, kind), pa.array(ends, kind)],
                names=["doc_id", "starts", "ends"])

    return merge


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text")


def repeated_spans(docs: DataFrame, unit: Unit, length: int, earlier: bool) -> DataFrame:
    """Maximal spans covered by repeated passages: ``doc_id``, ``starts``, ``ends`` (exclusive).

    A passage of ``length`` units is repeated if it also starts anywhere else, in the same
    document or another; with ``earlier``, only if it starts in a document with a smaller id.
    Positions count units from 0. Documents without such spans have no row. A NULL text is
    empty, and a NULL id comes before all others. Rows that repeat an id are one document.
    """
    return _spans(_texts(docs), unit, length, earlier).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def _spans(texts: DataFrame, unit: Unit, length: int, earlier: bool) -> DataFrame:
    anchors = texts.mapInArrow(_seed(unit, length, earlier), (
        "key long, context long, doc_id long, place long"))
    met = written(anchors.repartition("key").mapInArrow(_meet(earlier), (
        "key long, doc_id long, start int, windows short, repeated boolean, open boolean")),
        "passage_anchors")

    undecided = met.filter("open").groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "start", "windows")).alias("anchors"))
    windows = (texts.join(undecided.hint("merge"), "doc_id")
               .mapInArrow(_extend(unit, length),
                           "key long, doc_id long, start int, content binary"))
    ends = windows.repartition("key").mapInArrow(
        _compare(unit, length, earlier), "doc_id long, start int, windows int")
    found = met.filter("repeated").select("doc_id", "start", F.col("windows").cast("int")).union(
        ends).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("found"))
    return found.mapInArrow(
        _merge(length), "doc_id long, starts array<int>, ends array<int>")


def _cut(unit: Unit) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, starts, ends in zip(*(batch[c].to_pylist()
                                            for c in ("text", "starts", "ends"))):
                text = (text or "").encode()
                parts = np.frombuffer(text, np.uint8) if unit.bytes else text.split()
                keep = np.ones(len(parts), bool)
                for a, b in zip(starts or (), ends or ()):
                    keep[a:b] = False
                kept = (parts[keep].tobytes() if unit.bytes else
                        b" ".join(parts if starts is None else compress(parts, keep)))
                rows.append((len(parts), len(parts) - int(keep.sum()), len(starts or ()), kept,
                             hashlib.sha256(kept).hexdigest()))
            names = ["n_units", "n_removed", "n_spans", "kept", "kept_sha256"]
            if rows:
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": batch["doc_id"]} | dict(zip(names, map(list, zip(*rows)))))

    return cut


def remove_repeated_passages(docs: DataFrame, unit: Unit, length: int, earlier: bool) -> DataFrame:
    """Every document without its repeated spans: ``doc_id``, ``n_units``, ``n_removed``,
    ``n_spans``, ``kept`` (bytes; words joined by one space) and ``kept_sha256``."""
    # Both joins deal the same texts by id, within one query: Spark moves them a single time.
    texts = _texts(docs)
    cut = texts.join(_spans(texts, unit, length, earlier).hint("merge"), "doc_id", "left")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID))).mapInArrow(
        _cut(unit), "doc_id long, n_units long, n_removed long, n_spans long, kept binary, "
                    "kept_sha256 string")
