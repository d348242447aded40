"""Benchmark decontamination: find passages of evaluation items inside documents.

Winnowing keeps the smallest k-gram hash of every sliding window of k-grams, so two texts that
share a span of k + window − 1 words share a fingerprint. Fingerprints of documents and items
are joined, and in every document with a hit the item's spans are looked up at each word, so hits
extend as far as they go. Only document ids and hashes are exchanged, never texts, unless the hits
outgrow a broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import attach, bind, words, written

#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"

#: Words of a k-gram, and k-grams of a winnowing window: together they span ten words.
K, WINDOW = 5, 6

#: Consecutive words of an item whose recurrence counts as a leak.
SPAN = K + WINDOW - 1

def lower_words(text: Column) -> Column:
    """Words of ``text`` after lower-casing A-Z only; pure ASCII texts take the fast path."""
    text = F.coalesce(text, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))
    return words(lowered, SEPARATOR)


def fingerprints(tokens: Column, k: int, window: int) -> Column:
    """Winnowed fingerprints of an array of words: the distinct smallest k-gram hashes."""
    n = F.size(tokens)

    def smallest(grams: Column) -> Column:
        if window == 1:
            return F.array_distinct(grams)
        return F.array_distinct(F.transform(
            F.sequence(F.lit(0), F.size(grams) - window),
            lambda i: F.least(*[F.get(grams, i + j) for j in range(window)])))

    grams = F.transform(F.sequence(F.lit(0), n - k),
                        lambda i: F.xxhash64(*[F.get(tokens, i + j) for j in range(k)]))
    return F.when(n >= k + window - 1, bind(grams, smallest)).otherwise(
        F.array().cast("array<long>"))


def spans(tokens: Column, length: int) -> Column:
    """The hash of every run of ``length`` consecutive words, by its first word."""
    return F.when(F.size(tokens) >= length, F.transform(
        F.sequence(F.lit(0), F.size(tokens) - length),
        lambda i: F.xxhash64(F.slice(tokens, i + 1, length)))).otherwise(
            F.array().cast("array<long>"))


def leaks(tokens: Column, hits: Column, length: int) -> Column:
    """Where ``tokens`` hold a span of ``length`` words of the items in ``hits``, and whose.

    The spans are looked up by hash, so a text that repeats itself costs no more than others.
    """
    items = F.filter(hits, lambda item: item["length"] == length)

    def found(ours: Column) -> Column:
        shared = F.array_intersect(ours, F.flatten(F.transform(items, lambda x: x["spans"])))
        starts = bind(shared, lambda known: F.filter(
            F.transform(ours, lambda h, i: F.when(F.array_contains(known, h), i)),
            lambda i: i.isNotNull()))
        theirs = F.filter(items, lambda x: F.arrays_overlap(x["spans"], ours))
        return F.struct(starts.alias("starts"), F.lit(length).alias("length"),
                        F.flatten(F.transform(theirs, lambda x: x["ids"])).alias("ids"))

    return F.when(F.size(items) > 0, bind(spans(tokens, length), found))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``items`` and ``contaminated`` to every document.

    ``n_hit`` counts words inside any occurrence of ten consecutive words of an item; an item
    of fewer words must occur whole. ``items`` lists the distinct ids of such items as sorted
    strings. NULL texts have no words, and items without words match nothing. Repeated
    documents and items are each judged alike; an item without an id counts for ``n_hit`` but
    cannot be listed. Columns of ``docs`` with the names of results are replaced.
    """
    items = written(
        benchmark.select(F.col("item_id").cast("string").alias("id"),
                         lower_words(F.col("text")).alias("item_words"))
        .filter(F.size("item_words") > 0)
        .groupBy("item_words").agg(F.collect_set("id").alias("ids"))
        .withColumn("item", F.xxhash64("item_words")), "benchmark_items")
    length = F.least(F.lit(SPAN), F.size("item_words"))
    lengths = sorted(r[0] for r in items.select(length).distinct().collect())  # at most SPAN
    tokens = docs.select("doc_id", lower_words(F.col("text")).alias("w"))

    hits, known = [], []
    for n in lengths:
        k, window = (K, WINDOW) if n == SPAN else (n, 1)
        chosen = items.filter(length == n)
        theirs = chosen.select("item", F.explode(
            fingerprints(F.col("item_words"), k, window)).alias("h"))
        ours = tokens.select("doc_id", F.explode(bind(
            F.col("w"), lambda w, k=k, window=window: fingerprints(w, k, window))).alias("h"))
        hits.append(ours.join(theirs, "h").select("doc_id", "item"))
        known.append(chosen.select("item", F.struct(
            "ids", F.lit(n).alias("length"),
            F.array_distinct(spans(F.col("item_words"), n)).alias("spans")).alias("found")))
    if not lengths:  # no item has a word, so nothing can leak
        return docs.withColumns({
            "n_words": F.size(lower_words(F.col("text"))).cast("long"),
            "n_hit": F.lit(0).cast("long"), "items": F.array().cast("array<string>"),
            "contaminated": F.lit(False)})

    by_doc = (reduce(DataFrame.union, hits).distinct().join(reduce(DataFrame.union, known), "item")
              .groupBy("doc_id").agg(F.collect_list("found").alias("__item_hits")))

    def result(w: Column) -> Column:
        each = F.array(*[leaks(w, F.col("__item_hits"), n) for n in lengths])
        return F.struct(F.size(w).cast("long").alias("n_words"), F.when(
            F.col("__item_hits").isNotNull(), F.filter(each, lambda x: F.size(x["starts"]) > 0)
        ).alias("leaks"))

    found = F.coalesce("_r.leaks", F.array())
    covered = F.array_distinct(F.flatten(F.transform(found, lambda x: F.flatten(F.transform(
        x["starts"], lambda i: F.sequence(i, i + x["length"] - 1))))))
    ids = F.array_sort(F.array_distinct(F.flatten(F.transform(found, lambda x: x["ids"]))))
    return (attach(docs, by_doc, "benchmark_hits")
            .withColumn("_r", bind(lower_words(F.col("text")), result))
            .withColumns({"n_words": F.col("_r.n_words"), "n_hit": F.size(covered).cast("long"),
                          "items": ids, "contaminated": F.size(found) > 0})
            .drop("_r", "__item_hits"))
