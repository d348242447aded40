"""Personal data: patterns for direct identifiers, and terms that give them away.

Emails, IP addresses, card and phone numbers are found by pattern; each value is a protected
entity. A term that appears in the same texts as an entity may reveal it even after the entity is
masked. Corpus co-occurrence says how much: the pointwise mutual information of term and entity
as a share of the entity's own information. Terms over the threshold are marked as well. Copies
of a text count once. Everything marked is replaced by its kind, such as ``[email]``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import attach, written
from panelcast.llm.hashing import chunks

KINDS = ("email", "ip", "card", "phone", "term")

#: A term must share this many texts with an entity, or all texts of an entity that has fewer.
SUPPORT = 3

#: Share of an entity's information that a term may disclose.
DISCLOSURE = 0.8

#: A task passes its term counts on when it holds this many.
COUNTED_TERMS = 300_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match always starts at the first digit of a run, so later digits needn't be tried.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_TERM = re.compile(r"[^\W\d_]{3,}")


def _luhn(digits: str) -> bool:
    """Whether a number ends in its right check digit."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every direct identifier, by kind and start, in code points."""
    found = []
    done = 0  # no address starts before the end of the last one
    at = text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((0, start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
               for part in m.groups()):
            found.append((1, *m.span()))
    for kind, pattern, low, high in ((2, _CARD, 13, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if low <= len(digits) <= high and (kind == 3 or _luhn(digits)):
                found.append((kind, *m.span()))
    return found


_SPANS = "array<struct<kind:int,start:int,end:int>>"


def _terms(text: str) -> set[str]:
    """The different terms of a text, in lower case."""
    return {term.lower() for term in set(_TERM.findall(text))}


def _searched(column: pa.Array) -> Iterator[tuple[int, str, list[tuple[int, int, int]]]]:
    """(row, text, identifiers) of the texts that hold any.

    Only texts with a digit, or an at sign, are searched.
    """
    for row, data, offsets in chunks(column):
        marks = np.r_[0, np.cumsum(((data >= 48) & (data <= 57)) | (data == 64))]
        for i in np.flatnonzero(marks[offsets[1:]] > marks[offsets[:-1]]).tolist():
            text = column[row + i].as_py()
            if found := identifiers(text):
                yield row + i, text, found


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entities and terms of each text that holds an identifier; NULL for the others."""
    for batch in batches:
        entities, terms = [None] * batch.num_rows, [None] * batch.num_rows
        for row, text, found in _searched(batch["text"]):
            entities[row] = list({f"{KINDS[kind]}:{text[a:b]}" for kind, a, b in found})
            terms[row] = list(_terms(text))
        kind = pa.list_(pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch["text_id"], pa.array(entities, kind), pa.array(terms, kind)],
            names=["text_id", "entities", "terms"])


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts that hold each term. Each of n copies counts as an nth of a text."""
    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(texts), pa.string()), pa.array(list(texts.values()), pa.float64())],
            names=["term", "texts"])

    texts = Counter()
    for batch in batches:
        for text, copies in zip(batch["text"], batch["copies"].to_pylist()):
            terms = _terms(text.as_py())
            if copies is None:
                texts.update(terms)
            else:
                for term in terms:
                    texts[term] += 1 / copies
            if len(texts) >= COUNTED_TERMS:
                yield counted()
                texts.clear()
    yield counted()


def sanitised(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every span replaced by its kind; spans that overlap by the first one's."""
    parts, done = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= done:
            parts += text[done:start], f"[{KINDS[kind]}]"
        done = max(done, end)
    return "".join(parts) + text[done:]


def _mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Identifiers of each text, every occurrence of its revealing terms outside them, and the
    text without either."""
    kind = pa.list_(pa.struct([(x, pa.int32()) for x in ("kind", "start", "end")]))
    for batch in batches:
        spans, clean = [[] for _ in range(batch.num_rows)], []
        changed = np.zeros(batch.num_rows, bool)
        for row, text, found in _searched(batch["text"]):
            if terms := set(batch["terms"][row].as_py() or ()):
                inside = np.zeros(len(text) + 1, bool)
                for _, start, end in found:
                    inside[start:end] = True
                found += [(KINDS.index("term"), *m.span()) for m in _TERM.finditer(text)
                          if m[0].lower() in terms and not inside[m.start():m.end()].any()]
            spans[row] = [dict(zip(("kind", "start", "end"), x)) for x in found]
            changed[row] = True
            clean.append(sanitised(text, found))
        texts = pc.replace_with_mask(batch["text"], pa.array(changed),
                                     pa.array(clean, batch["text"].type))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind), texts],
                                         names=["doc_id", "spans", "clean"])


def revealing_terms(texts: DataFrame) -> DataFrame:
    """Per text (``text_id``): the ``terms`` that disclose too much about an entity in it.

    ``texts`` has a row with ``text_id`` and ``text`` for every copy of a text. Entities that
    stand in the same texts have the same revealing terms, so they are judged together.
    """
    found = written(texts.mapInArrow(
        _find, "text_id long, entities array<string>, terms array<string>"), "identifiers")
    copies = written(found.groupBy("text_id").agg(F.count(F.lit(1)).alias("copies")), "copies")
    total = float(copies.count())
    holding = found.filter("entities IS NOT NULL")

    held = holding.select("text_id", F.explode("entities").alias("entity")).distinct()
    groups = held.groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_entity"), F.bit_xor("text_id").alias("group"),
        F.bit_xor(F.xxhash64("text_id")).alias("group_check"))
    group = ["n_entity", "group", "group_check"]
    held = held.join(groups, "entity").select("text_id", *group).distinct()

    counts = attach(texts, copies.filter("copies > 1"), "copied_texts", "text_id").select(
        "text", "copies").mapInArrow(_count_terms, "term string, texts double")
    counts = counts.groupBy("term").agg(F.round(F.sum("texts")).alias("n_term"))

    # A term shares at most all texts of an entity, which bounds how common it may be.
    information = F.log2(total / F.col("n_entity"))
    together = written(
        holding.select("text_id", F.explode("terms").alias("term")).distinct()
        .join(counts, "term").join(held, "text_id")
        .filter((information > 0)
                & (F.log2(total / F.col("n_term")) >= DISCLOSURE * information - 1e-9)),
        "entity_terms")
    shared = F.log2(F.col("both") * total / (F.col("n_entity") * F.col("n_term")))
    revealing = together.groupBy(*group, "term", "n_term").agg(
        F.count(F.lit(1)).alias("both")).filter(
        (F.col("both") >= F.least(F.lit(SUPPORT), "n_entity"))
        & (shared >= DISCLOSURE * information - 1e-9)).select(*group, "term")
    return together.join(revealing, [*group, "term"]).groupBy("text_id").agg(
        F.collect_set("term").alias("terms"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``spans`` (kind number, start, end; see ``KINDS``), ``clean``.

    Positions are code points, ends exclusive, sorted by kind and start. A revealing term is
    marked wherever it stands in a document that holds its entity, except inside an identifier.
    ``clean`` is the text with every span replaced by its kind. A NULL text has no spans and
    stays NULL.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    terms = revealing_terms(texts.filter("text IS NOT NULL").select("text_id", "text"))
    texts = attach(texts, terms, "text_terms", "text_id").select("doc_id", "text", "terms")
    return texts.mapInArrow(_mark, f"doc_id long, spans {_SPANS}, clean string").withColumn(
        "spans", F.array_sort("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
