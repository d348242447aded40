"""Line dedup: delete later copies of runs of lines, found with a suffix array over lines.

Every line gets a rank (its place among all distinct lines), and the ranks of two neighbouring
prefixes give the rank of the prefix that is one line longer. Equal ranks are the intervals of
the suffix array whose suffixes share that many lines. Suffixes whose prefix is already unique
are discarded after each round. A longest repeated run is the union of its overlapping prefixes
of the minimum length, so the rounds stop there. Shorter runs count if they hold enough words;
each round has just the runs of its length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.common import attach, bind, words, written

#: Shortest run of consecutive lines whose later copies are deleted.
MIN_LINES = 3

#: Shorter runs are deleted as well if they hold at least this many words.
MIN_WORDS = 50


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Replace ``keys`` by one rank in their order, keep only ranks that at least two suffixes
    share, and add the first of those suffixes.

    Only distinct keys are sorted, after partial aggregation, so a line that fills a third of
    the corpus is one row there.
    """
    ranks = (suffixes.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct("doc", "at")).alias("first"))
             .filter("_n > 1").orderBy(*keys)
             .select(*keys, "first", F.monotonically_increasing_id().alias("_rank")))
    joined = suffixes.drop("first").join(written(ranks, "line_ranks"), keys)
    return written(joined.select("doc", "at", "own_words", "n_words", F.col("_rank").alias("rank"),
                                 "first"), "line_suffixes")


def repeated_runs(lines: DataFrame, min_lines: int = MIN_LINES,
                  min_words: int = MIN_WORDS) -> DataFrame:
    """Runs (``doc``, ``at``, ``length``) that occur at least twice, with the first such run.

    They have ``min_lines`` lines, or fewer lines and at least ``min_words`` words. ``lines`` has
    ``doc``, ``at`` and ``line``.
    """
    size = F.size(words(F.col("line"))).cast("long")
    ranks = _ranked(lines.select("doc", "at", F.xxhash64("line").alias("rank"),
                                 size.alias("own_words"), size.alias("n_words")), ["rank"])
    ahead = Window.partitionBy("doc").orderBy("at").rangeBetween(1, 1)
    found = []
    for length in range(1, min_lines + 1):
        if length > 1:
            ranks = _ranked(ranks.withColumns({
                "next": F.max("rank").over(ahead),
                "n_words": F.col("own_words") + F.max("n_words").over(ahead),
            }).filter("next IS NOT NULL"), ["rank", "next"])
        enough = F.lit(True) if length == min_lines else F.col("n_words") >= min_words
        found.append(ranks.filter(enough).select(
            "doc", "at", F.lit(length).cast("long").alias("length"), "first"))
    return reduce(DataFrame.unionByName, found)


def delete_repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES,
                         min_words: int = MIN_WORDS) -> DataFrame:
    """Delete every line inside a run that occurs earlier and has at least ``min_lines`` lines or
    ``min_words`` words.

    Earlier means in a smaller document id, or higher up in the same document; blank lines are
    lines like any other. Adds ``n_lines`` and ``n_removed`` and replaces ``text`` by the lines
    that are left. A NULL text stays NULL and has no lines. Rows that repeat both id and text
    count as one document and are cut alike.
    """
    split = F.split("text", "\n")
    lines = docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("doc"),
                        F.posexplode(split).alias("at", "line")).withColumn(
        "at", F.col("at").cast("long"))
    later = repeated_runs(lines, min_lines, min_words).filter(F.struct("doc", "at") > F.col("first"))
    cuts = (later.groupBy("doc").agg(F.collect_set(F.struct("at", "length")).alias("runs"))
            .groupBy("doc.doc_id").agg(F.map_from_entries(F.collect_list(
                F.struct("doc.hash", "runs"))).alias("_cuts")))

    starts = F.coalesce(F.try_element_at("_cuts", F.xxhash64("text")),
                        F.array().cast("array<struct<at:long,length:long>>"))
    removed = F.flatten(F.transform(starts, lambda run: F.sequence(
        run["at"], run["at"] + run["length"] - 1)))

    def kept(all_lines):
        left = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(all_lines) - 1), removed)
        return F.struct(F.size(all_lines).cast("long").alias("n_lines"),
                        F.transform(left, lambda i: F.get(all_lines, i.cast("int"))).alias("left"))

    return (attach(docs, cuts, "line_cuts")
            .withColumn("_kept", F.when(F.col("text").isNotNull(), bind(split, kept)))
            .withColumns({
                "n_lines": F.coalesce("_kept.n_lines", F.lit(0)),
                "n_removed": F.coalesce(F.col("_kept.n_lines") - F.size("_kept.left"), F.lit(0)),
                "text": F.array_join("_kept.left", "\n")})
            .drop("_kept", "_cuts"))
