"""Draw documents that look like a target: importance resampling over hashed n-grams.

Runs of one to three words fall into hash buckets. A bucket's gain is the logarithm of how much
likelier it is in the target than in the corpus; a document weighs the sum of its gains. Adding
Gumbel noise to the weights and taking the highest draws documents without replacement, in
proportion to their importance.

Words are handled as Arrow dictionary codes, so every distinct word and every distinct n-gram of
a batch is hashed once. The hash of a longer n-gram follows from that of its beginning.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.common import attach, written
from panelcast.llm.decontaminate import SEPARATOR
from panelcast.operators.quantiles import global_rank

#: Hash buckets of the n-grams, and the longest n-gram.
BUCKETS, LONGEST = 10_000, 3

#: Texts are taken together until they reach this many bytes; a longer text is taken alone.
CHUNK_BYTES = 4 << 20

#: Documents with fewer words are never drawn.
LEAST_WORDS = 20


def _chunks(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column, each with its first row."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, before + CHUNK_BYTES, "right")), first + 1)
        yield first, texts.slice(first, last - first)
        first = last


@lru_cache(maxsize=4096)
def _appended(size: int) -> np.ndarray:
    """How ``size`` more bytes move a CRC-32, as one table per byte of the old value."""
    zeros = bytes(size)
    bits = [zlib.crc32(zeros, 1 << i) ^ zlib.crc32(zeros) for i in range(32)]
    table = np.zeros((4, 256), np.uint32)
    for i, bit in enumerate(bits):
        table[i // 8, np.arange(256) >> (i % 8) & 1 == 1] ^= np.uint32(bit)
    return table


def _extend(crc: np.ndarray, following: np.ndarray, tails: np.ndarray, sizes: np.ndarray
            ) -> np.ndarray:
    """CRC-32 of texts with checksums ``crc`` after a space and the word ``following``."""
    lengths, at = np.unique(sizes, return_inverse=True)
    tables = np.stack([_appended(int(n)) for n in lengths])
    at = at[following]
    moved = tails[following]
    for i in range(4):
        moved = moved ^ tables[at, i, crc >> np.uint32(8 * i) & np.uint32(255)]
    return moved


def _encoded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(code of every value, distinct values)."""
    found = pa.array(values).dictionary_encode()
    return (found.indices.to_numpy(zero_copy_only=False).astype(np.int64),
            found.dictionary.to_numpy(zero_copy_only=False))


def ngram_buckets(texts: pa.Array, buckets: int = BUCKETS, longest: int = LONGEST
                  ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``longest`` words: (row of every n-gram, its bucket), repeats included.

    A-Z is lower-cased; everything in ASCII but letters and digits separates words. The words
    of an n-gram are joined by one space; its bucket is the CRC-32 of the UTF-8 bytes, modulo
    ``buckets``.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=f"{SEPARATOR}+")
    found = pc.list_flatten(lists)
    real = pc.greater(pc.binary_length(found), 0)
    rows = pc.list_parent_indices(lists).filter(real).to_numpy(zero_copy_only=False)
    found = found.filter(real).dictionary_encode()
    codes = found.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    distinct = [w.encode() for w in found.dictionary.to_pylist()]
    if not distinct:
        return
    crc = np.array([zlib.crc32(w) for w in distinct], np.uint32)
    tails = np.array([zlib.crc32(b" " + w) for w in distinct], np.uint32)
    sizes = np.array([len(w) + 1 for w in distinct])
    yield rows, (crc % buckets)[codes]
    grams = codes
    for n in range(2, longest + 1):
        whole = np.flatnonzero(rows[n - 1:] == rows[:len(rows) - n + 1])
        if not len(whole):
            return
        pairs = np.zeros(len(rows), np.int64)
        pairs[whole], distinct_pairs = _encoded(
            grams[whole] * len(distinct) + codes[whole + n - 1])
        crc = _extend(crc[distinct_pairs // len(distinct)], distinct_pairs % len(distinct),
                      tails, sizes)
        grams = pairs
        yield rows[whole], (crc % buckets)[grams[whole]]


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """How many n-grams of all texts fall into each bucket; every task adds up its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in _chunks(batch.column("text")):
                for _, found in ngram_buckets(texts, buckets):
                    total += np.bincount(found, minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": at.astype(np.int32), "n": total[at]})

    counts = [0] * buckets
    for r in (docs.select("text").mapInArrow(count, "bucket int, n long")
              .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        counts[r["bucket"]] = r["n"]
    return counts


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Per bucket, 1000 · ln(P(bucket | target) / P(bucket | corpus)), rounded down.

    Both sides count one n-gram more in every bucket.
    """
    s_all, t_all = float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
            for s, t in zip(corpus, target)]


def importance(docs: DataFrame, gains: list[int]) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (sum of gains) of every document."""
    table = np.array(gains, np.int64)
    schema = T.StructType([docs.schema["doc_id"]] + [
        T.StructField(c, T.LongType()) for c in ("n_words", "n_features", "weight")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, features, weight = np.zeros((3, batch.num_rows), np.int64)
            for first, texts in _chunks(batch.column("text")):
                here = slice(first, first + len(texts))
                for n, (rows, found) in enumerate(ngram_buckets(texts, len(table))):
                    count = np.bincount(rows, minlength=len(texts))
                    features[here] += count
                    if n == 0:
                        words[here] = count
                    starts = np.flatnonzero(np.diff(rows, prepend=-1))
                    weight[first + rows[starts]] += np.add.reduceat(table[found], starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (words, features, weight))],
                schema.fieldNames())

    return docs.select("doc_id", "text").mapInArrow(weigh, schema)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, fixed by the seed and the document's id."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0))).cast("long")


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42,
                     least_words: int = LEAST_WORDS) -> DataFrame:
    """Draw ``percent`` of the documents, preferring those that resemble the ``target`` texts.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_features`` (its n-grams),
    ``weight``, ``score`` (weight plus noise) and ``rank`` (from 1, the highest score first;
    NULL if not drawn). Ties go to the smaller id. The share is taken of the documents with
    ``least_words`` words or more, and only those are drawn.

    A NULL or empty text has no n-grams and weight 0. Repeated rows are weighed and drawn one by
    one, with the same noise; a NULL id comes last among ties. Without target texts each
    document still gets a weight, from its buckets' counts in the corpus alone. An empty table
    gives an empty result. Other columns of ``docs`` are left out; ``drawn_documents`` brings
    them back.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = written(importance(docs, gains).withColumn(
        "score", F.col("weight") + noise(F.col("doc_id"), seed)), "importance")
    long_enough = F.col("n_words") >= least_words
    # The sketch is off by a ten-thousandth of the rows at most; a thousandth more is taken.
    share = min(percent / 100 + 0.001, 1.0)
    n, low = scored.filter(long_enough).agg(
        F.count(F.lit(1)), F.percentile_approx("score", 1 - share, 10_000)).first()
    near_top = long_enough & (F.col("score") >= F.lit(low).cast("long"))
    ranked = global_rank(scored.filter(near_top),
                         [F.desc("score"), F.asc_nulls_last("doc_id")], rank_type="long")
    drawn = F.when(F.col("rank") <= n * percent // 100, F.col("rank"))
    rest = scored.filter(~F.coalesce(near_top, F.lit(False)))
    return ranked.withColumn("rank", drawn).unionByName(
        rest.withColumn("rank", F.lit(None).cast("long")))


def drawn_documents(docs: DataFrame, scored: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``resample_towards`` drew, whole; repeated ids come together."""
    ids = scored.filter("rank IS NOT NULL").select("doc_id", F.lit(True).alias("_drawn")).distinct()
    return attach(docs, ids, "drawn").filter("_drawn").select(docs.columns)
