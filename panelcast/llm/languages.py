"""Language identification: which languages a text mixes, and in what proportions.

Every language is a multinomial over hashed byte trigrams. Expectation-maximisation estimates
the proportions in which a document's trigrams come from the languages; a further language
joins the set only if it raises the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.hashing import chunks

#: Hash buckets of the trigrams; with the number of languages it bounds the model's size.
BUCKETS = 1 << 15

#: A further language must add this many times log(trigrams) to the log-likelihood.
#: Neighbouring trigrams share letters, so the usual half is far too little.
PENALTY = 3.0

#: Rounds of expectation-maximisation.
ROUNDS = 12

UNKNOWN = "und"


def _trigrams(data: np.ndarray) -> np.ndarray:
    """The bucket of the trigram at every byte but the last two; A-Z count as a-z."""
    x = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint32)
    code = x[:-2] << np.uint32(16) | x[1:-1] << np.uint32(8) | x[2:]
    return (code * np.uint32(2654435761) >> np.uint32(17)).astype(np.int64)


def language_counts(docs: DataFrame) -> DataFrame:
    """Trigram counts of every language over all of ``docs``: ``lang``, ``bucket``, ``n``.

    Rows without a text or a language count nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for row, data, offsets in chunks(batch["text"]):
                grams = _trigrams(data) if len(data) > 2 else np.zeros(0, np.int64)
                for lang, a, b in zip(langs[row:], offsets[:-1], offsets[1:]):
                    own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    own += np.bincount(grams[a:max(b - 2, a)], minlength=BUCKETS)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_pydict(
                {"lang": [lang] * len(used), "bucket": used, "n": own[used]})

    return (docs.filter("lang IS NOT NULL").select("lang", "text")
            .mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


def _mixture(counts: np.ndarray, likely: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the languages (rows of ``likely``) and the log-likelihood they give."""
    share = np.full(len(likely), 1 / len(likely))
    for _ in range(ROUNDS if len(likely) > 1 else 0):
        weight = counts / (share @ likely)
        share = share * (likely @ weight) / counts.sum()
    return share, float(counts @ np.log(share @ likely))


def text_languages(counts: np.ndarray, likely: np.ndarray) -> dict[int, float]:
    """The languages of one text and their proportions, the largest first.

    The set starts with the likeliest single language. Others join in the order of their share
    in a mixture of all, as long as each pays for its penalty.
    """
    alone = np.log(likely) @ counts
    chosen = [int(alone.argmax())]
    best, share = float(alone.max()), np.ones(1)
    penalty = PENALTY * np.log(counts.sum() + 1)
    for other in np.argsort(-_mixture(counts, likely)[0], kind="stable"):
        if other in chosen:
            continue
        more, fit = _mixture(counts, likely[[*chosen, other]])
        if fit - best <= penalty:
            break
        chosen, best, share = [*chosen, int(other)], fit, more
    order = np.argsort(-share, kind="stable")
    return {chosen[i]: float(share[i]) for i in order}


def identify_languages(docs: DataFrame, learn: Column) -> DataFrame:
    """Per document: ``doc_id``, ``lang_pred``, ``score`` and ``languages`` (all proportions).

    The languages are learned from the rows where ``learn`` holds; predictions use the text
    alone. ``lang_pred`` is the language with the largest proportion, ``score``. A NULL text, one
    without letters, or any text when nothing was learned is ``und`` with score 0. Texts under
    three bytes take the first language in order.
    """
    rows = language_counts(docs.filter(learn)).collect()  # languages × buckets at most
    names = sorted({r["lang"] for r in rows})
    number = {name: i for i, name in enumerate(names)}
    counts = np.full((len(names), BUCKETS), 0.5)
    for r in rows:
        counts[number[r["lang"]], r["bucket"]] += r["n"]
    model = docs.sparkSession.sparkContext.broadcast(
        (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = model.value
        for batch in batches:
            found = []
            letters = batch["letters"].to_pylist()
            for row, data, offsets in chunks(batch["text"]):
                grams = _trigrams(data) if len(data) > 2 else np.zeros(0, np.int64)
                for known, a, b in zip(letters[row:], offsets[:-1], offsets[1:]):
                    if not known or not names:
                        found.append({})
                        continue
                    n = np.bincount(grams[a:max(b - 2, a)], minlength=BUCKETS)
                    used = np.flatnonzero(n)
                    found.append(text_languages(n[used].astype(float),
                                                likely[:, used].astype(float))
                                 if len(used) else {0: 1 / len(names)})
            named = [[(names[i], share) for i, share in x.items()] for x in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x[0][0] if x else UNKNOWN for x in named], pa.string()),
                 pa.array([min(x[0][1], 1.0) if x else 0.0 for x in named], pa.float64()),
                 pa.array(named, pa.map_(pa.string(), pa.float64()))],
                names=["doc_id", "lang_pred", "score", "languages"])

    return docs.select("doc_id", "text", F.coalesce(
        F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages map<string,double>")
