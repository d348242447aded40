"""Quality rules: text statistics and a hashed n-gram likelihood ratio per document.

The verdict compares two multinomials over hashed word n-grams: one of trusted documents, one
of the whole corpus. A document whose n-grams are, on average, much likelier in the corpus than
in the trusted texts is rejected. Both count every distinct line once, so a text is not held
against itself for having many copies. Everything runs as DataFrame expressions: one pass counts
the distinct lines, one pass scores the documents.

A few insults hardly move the mean of a long text, so words that mark toxic texts are learned on
their own, from the number of labelled texts that hold them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import SPACE, attach, bind, words, written

#: Hash buckets of the n-gram multinomials; fixes the size of the model.
BUCKETS = 1 << 14

#: One in so many trusted documents is held out of the multinomial, to set the threshold.
HELD_OUT = 4

#: Scores are counted in steps of one over this, so that the threshold is found from few numbers.
SCORE_STEPS = 10_000

#: A word marks toxic texts if it is in so many times the share of them that it is in of others,
TOXIC_RATIO = 8

#: and if such a surplus would be chance less often than this.
TOXIC_CHANCE = 1e-6

#: Documents with so many different words of toxic texts are rejected.
TOXIC_WORDS = 2

SYMBOLS = "#*$%&|<>"


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """Words inside windows of ``width`` words that occur at least twice in ``tokens``.

    Each window becomes one long, its hash rounded down to a multiple of the array's length
    plus its position. Sorted, equal windows are neighbours and still tell where they start.
    """
    n = F.size(tokens).cast("long")

    def key(i: Column) -> Column:
        window = F.shiftright(F.xxhash64(*[F.get(tokens, i + j) for j in range(width)]), 1)
        return window - F.pmod(window, n) + i

    def starts(keys: Column) -> Column:
        def repeated(k: Column, j: Column) -> Column:
            low = k - F.pmod(k, n)
            return (F.coalesce(F.get(keys, j - 1) >= low, F.lit(False))
                    | F.coalesce(F.get(keys, j + 1) < low + n, F.lit(False)))
        return F.sort_array(F.transform(F.filter(keys, repeated), lambda k: F.pmod(k, n)))

    def covered(at: Column) -> Column:
        new = F.transform(at, lambda p, j: F.least(
            F.lit(width).cast("long"), F.coalesce(F.get(at, j + 1) - p, F.lit(width))))
        return F.aggregate(new, F.lit(0).cast("long"), lambda a, b: a + b)

    keys = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(tokens) - width), key))
    return F.when(n >= width, bind(bind(keys, starts), covered)).otherwise(F.lit(0)).cast("long")


def text_statistics(text: Column, tokens: Column) -> dict[str, Column]:
    """The rule statistics of one text, given its words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE[1:]}"))
    return {
        "n_words": F.size(tokens).cast("long"),
        "word_chars": F.length(F.array_join(tokens, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_window_words(tokens),
    }


def word_hashes(tokens: Column) -> Column:
    """One hash per word, from which the buckets of words and pairs follow."""
    return F.transform(tokens, lambda w: F.xxhash64(w))


def ngram_buckets(hashes: Column, buckets: int = BUCKETS) -> Column:
    """The bucket of every word and of every pair of neighbouring words, given ``word_hashes``."""
    size = F.lit(buckets)
    single = F.transform(hashes, lambda h: F.pmod(h, size).cast("int"))
    pairs = F.transform(hashes, lambda h, i: F.pmod(
        F.xxhash64(h, F.get(hashes, i + 1)), size).cast("int"))
    return F.concat(single, F.slice(pairs, 1, F.greatest(F.size(hashes) - 1, F.lit(0))))


def with_labels(docs: DataFrame, trusted: DataFrame, poor: DataFrame | None = None,
                toxic: DataFrame | None = None) -> DataFrame:
    """Ids and texts of all documents, and whether each is ``trusted``, ``held_out`` of the
    trusted, ``poor`` or ``toxic``."""
    names = ["trusted", "poor", "toxic"]
    ids = None
    for name, known in zip(names, (trusted, poor, toxic)):
        if known is not None:
            part = known.select("doc_id", *[F.lit(n == name).alias(n) for n in names])
            ids = part if ids is None else ids.unionByName(part)
    ids = (ids.filter(F.col("doc_id").isNotNull())
           .groupBy("doc_id").agg(*[F.max(n).alias(n) for n in names]))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("held out")), F.lit(HELD_OUT)) == 0
    return attach(docs.select("doc_id", "text"), ids, "document_labels").select(
        "doc_id", "text", *[F.coalesce(n, F.lit(False)).alias(n) for n in names],
        (F.coalesce("trusted", F.lit(False)) & held_out).alias("held_out"))


def ngram_weights(known: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Per bucket, log P(bucket | trusted documents) − log P(bucket | all documents).

    ``known`` comes from :func:`with_labels`; trusted documents that are held out do not count as
    trusted. The corpus side counts every document. A line that occurs more than once counts once
    on either side. The corpus side adds one to each bucket, the trusted side as many in total, but
    dealt like the corpus: what few trusted documents leave unseen counts as ordinary. Without
    trusted documents all weights are 0.
    """
    lines = (known.select(F.when(F.col("trusted") & ~F.col("held_out"), 1).alias("_trusted"),
                          F.explode(F.split("text", "\n")).alias("line"))
             .groupBy("line").agg(F.max("_trusted").alias("_trusted")))
    grams = lines.select("_trusted", F.explode(bind(
        word_hashes(words(F.col("line"))), lambda h: ngram_buckets(h, buckets))).alias("bucket"))
    counts = (grams.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"),
                                          F.count("_trusted").alias("t")).collect())
    total, chosen = sum(r["n"] for r in counts), sum(r["t"] for r in counts)
    if not chosen:
        return [0.0] * buckets
    weights = [math.log(buckets / (chosen + buckets))] * buckets
    for r in counts:
        usual = (r["n"] + 1) / (total + buckets)
        weights[r["bucket"]] = math.log((r["t"] / usual + buckets) / (chosen + buckets))
    return weights


def likelihood_ratio(tokens: Column, weights: list[float]) -> Column:
    """Mean weight of the n-grams of ``tokens``; 0 without words."""
    table = F.split(F.lit(",".join(f"{w:.6g}" for w in weights)), ",").cast("array<double>")
    size = F.lit(len(weights))

    def mean(hashes: Column) -> Column:
        def add(total: Column, i: Column) -> Column:
            word, following = F.get(hashes, i), F.get(hashes, i + 1)
            pair = F.get(table, F.pmod(F.xxhash64(word, following), size).cast("int"))
            return (total + F.get(table, F.pmod(word, size).cast("int"))
                    + F.when(following.isNotNull(), pair).otherwise(0.0))

        n = F.size(hashes)
        total = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), add)
        return F.when(n > 0, total / (2 * n - 1)).otherwise(0.0)

    return bind(word_hashes(tokens), mean)


def toxic_words(known: DataFrame) -> list[str]:
    """Words that are far more common in toxic texts than in trusted ones.

    ``known`` comes from :func:`with_labels`. Each distinct text counts once for each of its words.
    The surplus of a word is tested with the Chernoff bound of the binomial distribution. Words
    that too few toxic texts hold to pass it are dropped before the trusted texts are searched.
    """
    known = known.filter("toxic OR trusted").select(
        F.xxhash64("text").alias("text_id"), "text", "toxic")
    texts = known.groupBy("text_id").agg(F.count(F.lit(1)).alias("copies"),
                                         F.max("toxic").alias("any_toxic"))
    total = texts.agg(F.count(F.lit(1)).alias("n"), F.count_if("any_toxic").alias("toxic")).first()
    if not total["toxic"] or total["toxic"] == total["n"]:
        return []
    usual = total["toxic"] / total["n"]

    # Every copy of a text counts for its share, so that texts need not be brought together.
    found = attach(known, texts.filter("copies > 1"), "copied_labelled_texts", "text_id").select(
        F.coalesce("any_toxic", "toxic").alias("toxic"),
        (1 / F.coalesce("copies", F.lit(1))).alias("part"), "text")

    def in_texts(rows: DataFrame) -> DataFrame:
        return rows.select("part", F.explode(F.array_distinct(words(F.col("text")))).alias("word"))

    number = F.round(F.sum("part"))
    least = math.log(TOXIC_CHANCE) / math.log(usual)
    marks = (in_texts(found.filter("toxic")).groupBy("word").agg(number.alias("toxic"))
             .filter(F.col("toxic") >= math.floor(least)))
    others = F.coalesce("others", F.lit(0.0))
    share = F.col("toxic") / (F.col("toxic") + others)
    surplus = F.col("toxic") * F.log(share / usual) + F.when(
        others > 0, others * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    marks = written(marks, "words_of_toxic_texts")
    elsewhere = (attach(in_texts(found.filter("NOT toxic")), marks, "searched_words", "word")
                 .filter("toxic IS NOT NULL").groupBy("word").agg(number.alias("others")))
    marks = marks.join(elsewhere, "word", "left").filter(
        (F.col("toxic") * (1 - usual) >= TOXIC_RATIO * usual * others)
        & (surplus >= -math.log(TOXIC_CHANCE)))
    return sorted(r["word"] for r in marks.select("word").collect())


def best_threshold(steps: list[tuple[float, float, int, int]]) -> float:
    """The score that parts good documents from poor ones with the fewest errors.

    ``steps`` holds the lowest and the highest score of a step, and its numbers of good and of poor
    scores. A good score stands for ``HELD_OUT`` documents. The threshold lies halfway between
    neighbouring steps; without poor scores it is the lowest good one, and without good ones
    nothing is rejected.
    """
    steps = sorted(steps)
    if not any(good for _, _, good, _ in steps):
        return -math.inf
    least, at, errors = 0, 0, 0
    for i, (_, _, good, poor) in enumerate(steps, 1):
        errors += HELD_OUT * good - poor
        if errors < least:
            least, at = errors, i
    if at == 0:
        return steps[0][0]
    return (steps[at - 1][1] + steps[at][0]) / 2 if at < len(steps) else steps[-1][1]


def _base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < 50) | (100 * n_repeat_words > 50 * n_words)


def learn_threshold(known: DataFrame, weights: list[float]) -> float:
    """Threshold for the scores under ``weights``, from all held-out and poor documents that pass
    the base rules. ``known`` comes from :func:`with_labels`. Equal scores count once a side."""
    # A failed document gets no score. Spark would move a filter on it below the join and judge
    # every document.
    scores = (known.filter("held_out OR poor").select(
        "held_out", "poor", bind(words(F.col("text")), lambda w: F.when(
            ~_base_failed(F.size(w), repeated_window_words(w)),
            likelihood_ratio(w, weights))).alias("llr"))
        .groupBy("llr").agg(F.max("held_out").alias("good"), F.max("poor").alias("poor")))
    steps = scores.groupBy(F.floor(F.col("llr") * SCORE_STEPS).alias("step")).agg(
        F.min("llr").alias("low"), F.max("llr").alias("high"),
        F.count_if("good").alias("good"), F.count_if("poor").alias("poor")).collect()
    return best_threshold([(r["low"], r["high"], r["good"], r["poor"]) for r in steps
                           if r["step"] is not None])


def judge_quality(docs: DataFrame, trusted: DataFrame, poor: DataFrame | None = None,
                  toxic: DataFrame | None = None) -> DataFrame:
    """Add the rule statistics, ``base_failed``, ``llr``, ``n_toxic_words`` and ``kept`` to every
    document.

    ``trusted``, ``poor`` and ``toxic`` hold the ids of documents known to be good, bad, or well
    written but toxic; all of them are learned from. A part of the trusted ones is held out of the likelihoods and sets the
    threshold together with the poor.

    ``base_failed``: under 50 words, or over half of the words in repeated 3-word windows.
    ``kept``: not failed, a mean log-likelihood ratio of at least the threshold, and fewer than
    ``TOXIC_WORDS`` different words of toxic texts. A NULL or empty text has no words and fails.
    Repeated rows are judged one by one, alike; columns of ``docs`` with the names of results are
    replaced.
    """
    known = with_labels(docs, trusted, poor, toxic)
    weights = ngram_weights(known)
    threshold = learn_threshold(known, weights)
    marks = [] if toxic is None else toxic_words(known)

    def judged(tokens: Column) -> Column:
        stats = text_statistics(F.col("text"), tokens)
        return F.struct(*[c.alias(k) for k, c in stats.items()],
                        likelihood_ratio(tokens, weights).alias("llr"),
                        F.size(F.array_distinct(F.filter(tokens, lambda w: w.isin(marks))))
                        .cast("long").alias("n_toxic_words"))

    s = F.col("_stats")
    failed = _base_failed(s["n_words"], s["n_repeat_words"])
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "llr",
             "n_toxic_words"]
    return (docs.withColumn("_stats", bind(words(F.col("text")), judged))
            .withColumns({**{k: s[k] for k in names}, "base_failed": failed,
                          "kept": ~failed & (s["llr"] >= threshold)
                          & (s["n_toxic_words"] < TOXIC_WORDS)})
            .drop("_stats"))


def labelled(labels: DataFrame) -> dict[str, DataFrame]:
    """Ids of the documents that ``labels`` calls good and not toxic, poor, and good but toxic."""
    return {"trusted": labels.filter("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id"),
            "poor": labels.filter("quality = 0").select("doc_id"),
            "toxic": labels.filter("quality = 1 AND toxic = 1").select("doc_id")}
