"""The document queries, with their own settings, against brute force over a small folder.

Everything in the folder is made up for the test: prose from invented words, copies and near
copies, odd texts, addresses and numbers that belong to nobody, and quoted licence notices.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.session import run_dir

SPACES = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this " \
      "software and associated documentation files"


def _folder_rows():
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijé", k=rng.randint(2, 7))) for _ in range(500)]

    def prose(n):
        return "\n".join(" ".join(rng.choices(words, k=rng.randint(5, 20))) for _ in range(n))

    texts = {i: prose(rng.randint(1, 12)) for i in range(1, 80)}
    texts |= {i: texts[i - 70] for i in range(80, 95)}                        # exact copies
    texts |= {i: texts[i - 60] + " Some more words" for i in range(95, 105)}  # near copies
    passage = " ".join(rng.choices(words, k=60))
    texts |= {i: f"{prose(2)} {passage} {prose(2)}" for i in range(105, 110)}
    texts |= {
        110: None, 111: "", 112: " \n\t ", 113: "ONE", 114: "Two words", 115: "a " * 400,
        116: "x" * 20_000, 117: "Released under the MIT License. mit  LICENSE!",
        118: f"{prose(3)} {MIT.replace('software', 'program')} {prose(1)}",
        119: "GNU General Public License, version 3 and Apache License",
        120: "Mail jo@mail.example.org or a.b@c.example, call +1 (555) 010-0199, see 10.0.0.256 "
             "and 10.20.30.40; card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        121: "é" * 30 + " +49 30 0000000 jo@mail.example.org", 122: "license permission hereby"}
    items = [(1, " ".join(texts[3].split()[2:16])), (2, "Two, words"), (3, None), (4, "!!"),
             (5, texts[4]), (6, "never seen here at all in any of these documents, is it")]
    vectors = [(i, [rng.gauss(0, 0.2) + (i % 3) * (j % 2) for j in range(64)]) for i in range(200)]
    vectors += [(i, vectors[5][1]) for i in range(200, 230)]
    vectors += [(230, None), (231, []), (232, [1.0] * 63), (233, [math.nan] * 64),
                (234, [None] + [0.0] * 63), (235, [math.inf] * 64), (236, [100_000.0] * 64),
                (237, [-100_000.5] * 64)]
    return texts, items, vectors


TEXTS, ITEMS, VECTORS = _folder_rows()


@pytest.fixture(scope="module")
def folder(spark):
    path = run_dir(spark, "test_folder")
    rows = [(i, t, "ab"[i % 2], None if i % 7 == 0 else f"s{i % 4}", 1, "clash")
            for i, t in TEXTS.items()]
    for name, data, schema in (
            ("documents", rows, "doc_id long, text string, lang string, source string, "
                                "rank int, licences string"),
            ("benchmark", ITEMS, "item_id int, text string"),
            ("embeddings", VECTORS, "vec_id long, embedding array<double>"),
            ("labels", [(i, int(i % 5 > 0), 0) for i in range(1, 60)],
             "doc_id long, quality int, toxic int")):
        spark.createDataFrame(data, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, folder):
    path = run_dir(spark, "test_empty_folder")
    for name in ("documents", "benchmark", "embeddings", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{path}/{name}.parquet")
    return path


def _sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def _lower_words(text):
    return LETTERS.findall((text or "").translate(UPPER))


def _by_id(df, *columns):
    rows = df.select("doc_id", *columns).collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(rows) == len(found)
    return found


def test_token_files(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    start, expected = 0, {}
    for i in sorted(TEXTS):
        ids = [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 2]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert _by_id(queries.token_files(spark, folder), "start", "n_tokens", "ids_crc32") == expected


def test_source_mix(spark, folder):
    size = {i: len(SPACES.findall(t or "")) for i, t in TEXTS.items()}
    source = {i: None if i % 7 == 0 else f"s{i % 4}" for i in TEXTS}
    names = sorted({s for s in source.values() if s}) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total = {s: sum(n for i, n in size.items() if source[i] == s) for s in names}
    target, left, full = {}, 1.5 * sum(total.values()), set()
    while True:
        free = [s for s in names if s not in full]
        share = {s: (left - sum(2 * total[f] for f in full)) * weight[s]
                 / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * total[s]}
        if not over:
            break
        full |= over
    target = share | {s: 2 * total[s] for s in full}
    got = _by_id(queries.source_mix(spark, folder), "size", "source_size", "target", "taken")
    taken = Counter()
    for i, (n, of_source, aim, words) in got.items():
        assert (n, of_source) == (size[i], total[source[i]])
        assert aim == pytest.approx(target[source[i]]) and words <= 2 * n
        taken[source[i]] += words
    assert all(abs(taken[s] - target[s]) <= max(size.values()) for s in names)


def test_repeated_passages(spark, folder):
    words = {i: SPACES.findall(t or "") for i, t in TEXTS.items()}
    count = Counter(tuple(w[j:j + 35]) for w in words.values() for j in range(len(w) - 34))
    expected = {}
    for i, w in words.items():
        gone = {k for j in range(len(w) - 34) if count[tuple(w[j:j + 35])] > 1
                for k in range(j, j + 35)}
        expected[i] = (len(w), len(gone),
                       _sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    assert _by_id(queries.repeated_passages(spark, folder),
                  "n_words", "n_removed", "kept_sha256") == expected


def test_repeated_bytes(spark, folder):
    raw = {i: (t or "").encode() for i, t in TEXTS.items()}
    first = {}
    for i in sorted(raw):
        for j in range(len(raw[i]) - 49):
            first.setdefault(raw[i][j:j + 50], i)
    expected = {}
    for i, b in raw.items():
        gone = np.zeros(len(b) + 1, bool)
        for j in range(len(b) - 49):
            if first[b[j:j + 50]] < i:
                gone[j:j + 50] = True
        expected[i] = (len(b), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) > 0).sum()),
                       _sha(bytes(x for x, g in zip(b, gone) if not g)))
    assert _by_id(queries.repeated_bytes(spark, folder),
                  "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_document_languages(spark, folder):
    got = _by_id(queries.document_languages(spark, folder), "held_out", "lang_pred", "score")
    for i, (held_out, language, score) in got.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and 0 <= score <= 1
        assert (language == "und") == (not any(c.isalpha() for c in TEXTS[i] or ""))


def test_quality_statistics(spark, folder):
    expected = {}
    for i, t in TEXTS.items():
        w = SPACES.findall(t or "")
        grams = [tuple(w[j:j + 3]) for j in range(len(w) - 2)]
        count = Counter(grams)
        inside = {k for j, g in enumerate(grams) if count[g] > 1 for k in range(j, j + 3)}
        lines = [x for x in (t or "").split("\n") if SPACES.search(x)]
        expected[i] = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")),
                       len(lines) - len(set(lines)), len(inside),
                       len(w) < 50 or 100 * len(inside) > 50 * len(w))
    got = _by_id(queries.quality_rules(spark, folder), "n_words", "word_chars", "n_symbols",
                 "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    assert {i: r[:6] for i, r in got.items()} == expected
    assert not any(r[5] and r[6] for r in got.values())


def test_benchmark_leaks(spark, folder):
    windows = defaultdict(set)
    for item, text in ITEMS:
        w = _lower_words(text)
        for j in range(max(len(w) - 9, min(len(w), 1))):
            windows[tuple(w[j:j + 10])].add(str(item))
    lengths = {len(w) for w in windows}
    expected = {}
    for i, t in TEXTS.items():
        w, hit, items = _lower_words(t), set(), set()
        for n in lengths:
            for j in range(len(w) - n + 1):
                if found := windows.get(tuple(w[j:j + n])):
                    hit |= set(range(j, j + n))
                    items |= found
        expected[i] = (len(w), len(hit), len(items), _sha(",".join(sorted(items))), bool(hit))
    assert _by_id(queries.benchmark_leaks(spark, folder), "n_words", "n_hit", "n_items",
                  "items_sha256", "contaminated") == expected


def _luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+",
             lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and _luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}


def test_personal_data(spark, folder):
    expected = {}
    for i, t in TEXTS.items():
        spans = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, t or "")
                        if right(m[0])] for kind, (pattern, right) in PERSONAL.items()}
        expected[i] = (*map(len, spans.values()), _sha(",".join(sum(spans.values(), []))))
    assert expected[120][:4] == (2, 1, 1, 1)
    assert _by_id(queries.personal_data(spark, folder), "n_email", "n_ip", "n_card", "n_phone",
                  "base_sha256") == expected


def test_near_duplicates(spark, folder):
    sets = {}
    for i, t in TEXTS.items():
        w = [x.translate(UPPER) for x in SPACES.findall(t or "")]
        sets[i] = {tuple(w[j:j + 3]) for j in range(max(len(w) - 2, min(len(w), 1)))}
    group = {i: i for i in sets}
    for _ in range(4):
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[j] = group[i] = min(group[i], group[j])
    assert _by_id(queries.near_duplicates(spark, folder), "n_shingles", "component_id", "kept") == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def _features(text):
    w = _lower_words(text)
    return [" ".join(w[j:j + n]) for n in (1, 2, 3) for j in range(len(w) - n + 1)]


def test_target_resampling(spark, folder):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % 10_000

    s = Counter(bucket(f) for t in TEXTS.values() for f in _features(t))
    t = Counter(bucket(f) for _, text in ITEMS for f in _features(text))
    all_s, all_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in s}
    expected, long_enough = {}, []
    for i, text in TEXTS.items():
        features = _features(text)
        weight = sum(gain[bucket(f)] for f in features)
        h = int(_sha(f"42:{i}")[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = [len(features), weight, score, None]
        if len(_lower_words(text)) >= 20:
            long_enough.append((-score, i))
    for rank, (_, i) in enumerate(sorted(long_enough)[:5 * len(long_enough) // 100], 1):
        expected[i][3] = rank
    got = _by_id(queries.target_resampling(spark, folder), "n_features", "weight", "score", "rank")
    assert got == {i: tuple(r) for i, r in expected.items()}


def test_drawn_documents_come_back_whole(spark, folder):
    from panelcast.llm.resampling import drawn_documents, resample_towards

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    drawn = resample_towards(docs, docs.filter("doc_id < 5"), percent=20)
    back = drawn_documents(docs, drawn)
    assert back.columns == docs.columns
    assert {r.doc_id for r in back.collect()} == {
        r.doc_id for r in drawn.filter("rank IS NOT NULL").collect()}
    assert drawn.filter("rank IS NOT NULL").count() == drawn.filter("n_words >= 20").count() // 5


def test_repeated_and_unnamed_rows_are_drawn_one_by_one(spark):
    from panelcast.llm.resampling import resample_towards

    text = " ".join("abcdefghijklmnopqrstuvwxyz")
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)],
                                 "doc_id long, text string")
    got = resample_towards(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3]
    assert [r["rank"] for r in got if r.doc_id == 2] == [None]


def test_vector_clusters(spark, folder):
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in VECTORS
            if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: _sha(f"3:{i}"))
    centroids = [kept[i] for i in order[:8]]

    def distances(v):
        return [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids]

    for _ in range(10):
        members = defaultdict(list)
        for v in kept.values():
            d = distances(v)
            members[d.index(min(d))].append(v)
        for c, vs in members.items():
            centroids[c] = [sum(x) // len(vs) for x in zip(*vs)]
    assigned = {i: distances(v) for i, v in kept.items()}
    cluster = {i: d.index(min(d)) for i, d in assigned.items()}
    inertia = Counter()
    for i, c in cluster.items():
        inertia[c] += min(assigned[i])
    expected = {i: (c, min(assigned[i]), inertia[c], sum(inertia.values()),
                    _sha(",".join(map(str, centroids[c])))) for i, c in cluster.items()}
    got = queries.vector_clusters(spark, folder).withColumnRenamed("vec_id", "doc_id")
    assert _by_id(got, "cluster", "distance", "cluster_inertia", "inertia",
                  "centroid_sha256") == expected


def test_licence_notices(spark, folder):
    names = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    got = _by_id(queries.licence_notices(spark, folder), "n_words", "n_base", "first_word",
                 "last_word", "base_labels", "labels", "score")
    for i, t in TEXTS.items():
        w = _lower_words(t)
        places = [(j, label) for phrase, label in names.items() for j in range(len(w))
                  if w[j:j + len(phrase.split())] == phrase.split()]
        starts = [j for j, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        assert got[i][:5] == (len(w), len(places), min(starts, default=None),
                              max(starts, default=None), labels), i
        assert set(labels.split(",")) <= {*got[i][5].split(","), ""} and 0 <= got[i][6] <= 1
    assert got[118][5] == "mit" and 0.9 < got[118][6] < 1  # one word of the notice was changed
    assert got[122][5] == "" and got[117][1] == 2


def test_empty_tables_give_empty_results(spark, empty):
    for query in (queries.source_mix, queries.repeated_passages, queries.document_languages,
                  queries.quality_rules, queries.benchmark_leaks, queries.personal_data,
                  queries.near_duplicates, queries.target_resampling, queries.vector_clusters,
                  queries.licence_notices):
        assert query(spark, empty).count() == 0, query.__name__


def test_pipeline(spark, folder, empty):
    import corpus_pipeline

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, folder).collect()}
    assert not kept & set(range(80, 95)) and set(range(1, 80)) <= kept
    clean = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert clean.columns == docs.columns
    assert not {3, 4, 114} & {r.doc_id for r in clean.collect()}
    whole = corpus_pipeline.run(spark, folder)
    assert whole.count() > 0 and whole.agg(F.min("n_tokens")).first()[0] > 1
    assert corpus_pipeline.run(spark, empty).count() == 0
