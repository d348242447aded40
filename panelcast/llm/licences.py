"""Find licence notices inside documents with a positional index of the notices' rare words.

How many documents hold each word of the notices tells which words are rare. For every notice,
the rarest of its words that a document holds are looked up; where two of them stand as far
apart as in the notice, the notice may start. Such a place counts if the notice's key phrase is
there word for word and enough of the other words are. Everything happens inside the document's
row, as DataFrame expressions; only counts for the notices' few hundred words are brought
together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import bind
from panelcast.llm.decontaminate import lower_words

#: Words of a notice that are looked up in each document: the rarest that it holds.
LOOKED_UP = 3

#: A notice is found where at least this share of its words stands in its place.
LEAST_SHARE = 0.8


@dataclass(frozen=True)
class Notice:
    """A licence's label, its words (lower case, single spaces), and the phrase it can't lack."""

    label: str
    text: str
    key: str


#: The licences' names as they are mostly written.
NAMES = [
    Notice("mit", "mit license", "mit license"),
    Notice("apache", "apache license", "apache license"),
    Notice("gpl", "general public license", "general public license"),
]

#: Opening words of the notices that the licences ask to be kept with a work, and short forms.
NOTICES = NAMES + [
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of "
           "this software and associated documentation files",
           "hereby granted free of charge"),
    Notice("apache", "you may not use this file except in compliance with the license you may "
           "obtain a copy of the license at", "except in compliance with the license"),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under "
           "the terms of the gnu general public license as published by the free software "
           "foundation", "gnu general public license"),
    Notice("lgpl", "lesser general public license", "lesser general public license"),
    Notice("agpl", "affero general public license", "affero general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification "
           "are permitted provided that the following conditions are met",
           "redistribution and use in source and binary forms"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose "
           "with or without fee is hereby granted", "for any purpose with or without fee"),
    Notice("mpl", "mozilla public license", "mozilla public license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4"),
    Notice("cc-by", "creative commons attribution 4 0 international", "attribution 4 0"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc-by-sa", "creative commons attribution sharealike", "attribution sharealike"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-nc", "creative commons attribution noncommercial", "attribution noncommercial"),
]


def documents_with(tokens: Column, docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How many documents hold each word of ``vocabulary``; absent words are left out."""
    held = F.array_intersect(tokens, F.lit(vocabulary))
    counts = docs.select(F.explode(held).alias("word")).groupBy("word").count().collect()
    return {r["word"]: r["count"] for r in counts}


def _index(notices: list[Notice], held_by: dict[str, int]) -> Column:
    """The notices as one constant: words, places of the distinct words from the rarest on, and
    the place of the key phrase."""
    entries = []
    for number, notice in enumerate(notices):
        words = notice.text.split()
        key = notice.key.split()
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        places = sorted({w: words.index(w) for w in words}.items(),
                        key=lambda p: (held_by.get(p[0], 0), p))
        if len(places) < 2:
            raise ValueError(f"a notice needs two different words: {notice.text!r}")
        entries.append(F.struct(
            F.lit(number).alias("number"), F.lit(notice.label).alias("label"),
            F.lit(words).alias("words"),
            F.array(*[F.struct(F.lit(w).alias("word"), F.lit(i).alias("at"))
                      for w, i in places]).alias("places"),
            F.lit(at).alias("key_at"), F.lit(len(key)).alias("key_size")))
    return F.array(*entries)


def _found(tokens: Column, held: Column, notice: Column, least_share: float) -> Column:
    """Places of one notice among ``tokens``, of which ``held`` are words of any notice."""
    n = F.size(notice["words"])

    def starts(place: Column) -> Column:
        same = F.filter(F.sequence(F.lit(0), F.size(tokens) - 1),
                        lambda i: F.get(tokens, i) == place["word"])
        return F.transform(same, lambda i: i - place["at"])

    def stands(start: Column, i: Column) -> Column:
        return F.get(tokens, start + i).eqNullSafe(F.get(notice["words"], i))

    def judged(start: Column) -> Column:
        right = F.size(F.filter(F.sequence(F.lit(0), n - 1), lambda i: stands(start, i)))
        key = F.forall(F.sequence(notice["key_at"], notice["key_at"] + notice["key_size"] - 1),
                       lambda i: stands(start, i))
        return F.struct(notice["number"].alias("notice"), notice["label"].alias("label"),
                        start.cast("long").alias("start"),
                        F.when(key, right / n).otherwise(0.0).alias("share"))

    def aligned(looked_up: Column) -> Column:
        every = F.sort_array(F.flatten(F.transform(looked_up, starts)))
        return bind(every, lambda e: F.array_distinct(
            F.filter(e, lambda s, i: s.eqNullSafe(F.get(e, i - 1)))))

    present = F.slice(F.filter(notice["places"], lambda p: F.array_contains(held, p["word"])),
                      1, LOOKED_UP)
    places = bind(present, lambda p: F.when(F.size(p) >= 2, F.filter(
        F.transform(aligned(p), judged), lambda m: m["share"] >= least_share)))
    return F.coalesce(places, F.array().cast(
        "array<struct<notice:int,label:string,start:bigint,share:double>>"))


def find_licences(docs: DataFrame, notices: list[Notice] | None = None,
                  least_share: float = LEAST_SHARE) -> DataFrame:
    """Add ``n_words`` and ``licences``, every place of a notice, to every document.

    An entry of ``licences`` holds the ``notice`` (its number in the list), the ``label``, the
    ``start`` (word, from 0) and the ``share`` of the notice's words that stand in place.
    Entries are ordered by notice and start. Words are runs of letters and digits; A-Z is
    lower-cased.

    A NULL or empty text has no words and no licences. Repeated rows are judged one by one,
    alike. An empty table stays empty. Columns of ``docs`` with the names of results are
    replaced.
    """
    notices = NOTICES if notices is None else notices
    vocabulary = sorted({w for notice in notices for w in notice.text.split()})
    held_by = documents_with(lower_words(F.col("text")), docs, vocabulary)
    index = _index(notices, held_by)
    none = F.array().cast("array<struct<notice:int,label:string,start:bigint,share:double>>")

    def scan(tokens: Column) -> Column:
        held = F.array_intersect(tokens, F.lit(vocabulary))
        found = bind(held, lambda h: F.when(F.size(h) >= 2, F.flatten(F.transform(
            index, lambda notice: _found(tokens, h, notice, least_share)))).otherwise(none))
        return F.struct(F.size(tokens).cast("long").alias("n_words"), found.alias("licences"))

    scanned = docs.withColumn("_scan", bind(lower_words(F.col("text")), scan))
    return scanned.withColumns({"n_words": F.col("_scan.n_words"),
                                "licences": F.col("_scan.licences")}).drop("_scan")
