"""Every document operator against a brute-force statement of its result, on odd rows.

The texts are made up for the tests: copies, near copies, NULLs, empty and very long texts, and
columns whose names clash with results.
"""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelcast.llm import personal_data, quality, token_files
from panelcast.llm.components import components
from panelcast.llm.decontaminate import find_contamination
from panelcast.llm.languages import identify_languages
from panelcast.llm.line_runs import delete_repeated_runs
from panelcast.llm.mixing import mix_sources, take_copies
from panelcast.llm.near_duplicates import near_duplicate_groups
from panelcast.llm.passages import BYTES, WORDS, remove_repeated_passages
from panelcast.llm.quality import judge_quality
from panelcast.llm.token_files import read_token_files, write_token_files
from panelcast.session import run_dir

SCHEMA = ("doc_id long, text string, lang string, source string, n_words string, _hits int, "
          "path int, copies int")


def _texts() -> dict[int, str | None]:
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 7))) for _ in range(400)]
    texts = {i: "\n".join(" ".join(rng.choices(vocabulary, k=rng.randint(5, 25)))
                          for _ in range(rng.randint(1, 9))) for i in range(1, 60)}
    for i in range(60, 75):
        texts[i] = texts[i - 50]  # exact copies
    for i in range(75, 90):
        texts[i] = texts[i - 40] + " more words here"  # near copies
    texts |= {90: None, 91: "", 92: " \n\t ", 93: "one", 94: "Two words", 95: "a " * 3000,
              96: "x" * 70_000, 97: texts[5].upper(), 98: "12 34!? 56", 99: texts[7] + texts[8]}
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "ab"[i % 2], None if i % 7 == 0 else f"s{i % 3}", "clash", 1, 2, 3)
            for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("unit,length,earlier", [(WORDS, 12, False), (BYTES, 50, True)])
def test_repeated_passages(docs, none, unit, length, earlier):
    units = {i: (t or "").encode() if unit.bytes else _words(t) for i, t in TEXTS.items()}
    starts = [(tuple(u[j:j + length]), i) for i, u in units.items()
              for j in range(len(u) - length + 1)]
    first, count = {}, Counter(w for w, _ in starts)
    for w, i in starts:
        first[w] = min(first.get(w, i), i)
    for r in remove_repeated_passages(docs, unit, length, earlier).collect():
        u = units[r.doc_id]
        gone = {k for j in range(len(u) - length + 1) for w in [tuple(u[j:j + length])]
                if (first[w] < r.doc_id if earlier else count[w] > 1)
                for k in range(j, j + length)}
        kept = [x for k, x in enumerate(u) if k not in gone]
        assert bytes(r.kept) == (bytes(kept) if unit.bytes else b" ".join(kept)), r.doc_id
        assert (r.n_units, r.n_removed) == (len(u), len(gone))
    assert remove_repeated_passages(none, unit, length, earlier).count() == 0


def test_line_runs(docs, none):
    lines = {i: t.split("\n") for i, t in TEXTS.items() if t is not None}
    first = {}
    for i in sorted(lines):
        for j in range(len(lines[i]) - 2):
            first.setdefault(tuple(lines[i][j:j + 3]), (i, j))
    for r in delete_repeated_runs(docs).collect():
        if TEXTS[r.doc_id] is None:
            assert (r.text, r.n_lines, r.n_removed) == (None, 0, 0)
            continue
        own = lines[r.doc_id]
        gone = {k for j in range(len(own) - 2) if first[tuple(own[j:j + 3])] < (r.doc_id, j)
                for k in range(j, j + 3)}
        assert r.text == "\n".join(x for k, x in enumerate(own) if k not in gone)
    assert delete_repeated_runs(none).count() == 0


def test_short_runs_with_many_words(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(n)) for x, n in (("a", 50), ("b", 30), ("c", 20)))
    rows = [(1, a), (2, f"x\n{a}\ny"), (3, f"{b}\n{c}"), (4, f"{b}\n{c}\nz"), (5, f"{c}\n{b}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in delete_repeated_runs(docs).collect()}
    assert got == {1: a, 2: "x\ny", 3: f"{b}\n{c}", 4: "z", 5: f"{c}\n{b}"}


def test_near_duplicates(docs, none):
    sets = {i: {tuple(w[j:j + 5]) for w in [[x.lower() for x in _words(t)]]
                for j in range(max(len(w) - 4, min(len(w), 1)))} for i, t in TEXTS.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[j] = group[i] = min(group[i], group[j])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert all(r.n_shingles == len(sets[i]) and r.kept == (group[i] == i) for i, r in got.items())
    assert near_duplicate_groups(none).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.id, r.least) for r in components(edges).collect()} == {(i, 1) for i in range(2, 301)}


def test_contamination(spark, docs, none):
    items = spark.createDataFrame(
        [(1, " ".join(TEXTS[3].split()[2:16])), (1, "Two, words"), (2, None), (3, "!!"),
         (None, TEXTS[4]), (4, "never seen here at all in any of these documents, is it?")],
        "item_id int, text string")
    got = {r.doc_id: r for r in find_contamination(docs, items).collect()}
    assert got[3].n_hit >= 10 and got[3]["items"] == ["1"] and got[94]["items"] == ["1"]
    assert got[4].n_hit == got[4].n_words and got[4]["items"] == []  # its item has no id
    assert not got[90].contaminated and not got[20].contaminated
    assert find_contamination(docs, items.limit(0)).filter("contaminated").count() == 0
    assert find_contamination(none, items).count() == 0


def test_repeated_passages_move_texts_once(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents")
    result = remove_repeated_passages(spark.read.parquet(f"{tmp_path}/documents"), BYTES, 50, True)
    assert len(result.collect()) == len(TEXTS)
    # Cutting takes the texts that were dealt by id to compare the ends of repeats.
    plan = result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("ReusedExchange") == 1


def test_contamination_of_texts_that_repeat_themselves(spark):
    """Every word of a long text can match a long item in thousands of places."""
    text = " ".join(["a b", "a b a"][i % 7 == 0] for i in range(10_000))
    docs = spark.createDataFrame([(1, text), (2, "a b " * 4)], "doc_id long, text string")
    items = spark.createDataFrame([("x", "b a " * 1500), ("y", text[:6000])],
                                  "item_id string, text string")
    got = {r.doc_id: r for r in find_contamination(docs, items).collect()}
    assert got[1].n_hit == got[1].n_words == len(text.split()) and got[1].items == ["x", "y"]
    assert (got[2].n_hit, got[2].items, got[2].contaminated) == (0, [], False)


def test_quality_statistics(docs, none):
    got = {r.doc_id: r for r in judge_quality(docs, docs.select("doc_id").limit(20)).collect()}
    for i, r in got.items():
        words = (TEXTS[i] or "").split()
        grams = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        count = Counter(grams)
        inside = {k for j, g in enumerate(grams) if count[g] > 1 for k in range(j, j + 3)}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(inside))
        assert r.base_failed == (len(words) < 50 or 2 * len(inside) > len(words))
    assert judge_quality(none, none).count() == 0


def _prose(rng, vocabulary, lines=6):
    return "\n".join(" ".join(rng.choices(vocabulary, k=30)) for _ in range(lines))


def test_a_clean_text_with_many_copies_is_kept(spark):
    """Made-up prose: one unlabelled text fills a third of the rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)]
    rows = [(i, _prose(rng, vocabulary)) for i in range(300)]
    rows += [(i, _prose(random.Random(6), vocabulary)) for i in range(300, 450)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = judge_quality(docs, docs.filter("doc_id < 300").select("doc_id"))
    assert got.filter("kept").count() == 450


def test_few_trusted_documents_do_not_reject_clean_ones(spark):
    """Made-up prose with rare words, and made-up junk with a symbol after each word."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    rows = [(i, _prose(rng, vocabulary)) for i in range(200)]
    rows += [(i, _prose(rng, vocabulary).replace(" ", "$$$ ")) for i in range(200, 230)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = judge_quality(docs, docs.filter("doc_id < 40").select("doc_id"),
                        docs.filter("doc_id >= 215").select("doc_id"))
    kept = {r.doc_id for r in got.filter("kept").collect()}
    assert len(kept & set(range(40, 200))) >= 150 and not kept & set(range(200, 230))


def test_a_few_insults_in_a_clean_text_are_caught(spark):
    """Made-up prose; three made-up insults stand in every fourth text."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = [(i, _prose(rng, vocabulary) + " zounder quibbet vexling" * (i % 4 == 0))
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = docs.filter("doc_id < 200").select("doc_id")
    got = judge_quality(docs, known.filter("doc_id % 4 > 0"), toxic=known.filter("doc_id % 4 = 0"))
    unseen = got.filter("doc_id >= 200").collect()
    assert all(r.n_toxic_words == 3 * (r.doc_id % 4 == 0) for r in unseen)
    assert not any(r.kept for r in unseen if r.doc_id % 4 == 0)
    assert sum(r.kept for r in unseen) >= 65


def test_the_threshold_is_set_from_every_labelled_document(spark, monkeypatch):
    """Made-up texts of random words, more than a few thousand of them labelled."""
    docs = spark.range(3000).selectExpr("id AS doc_id", """array_join(transform(sequence(1, 60),
        i -> substr(sha2(concat(id, ' ', i), 256), 1, 3)), ' ') AS text""")
    known = quality.with_labels(docs, docs.limit(0), docs)
    seen = []
    monkeypatch.setattr(quality, "best_threshold", lambda steps: seen.extend(steps) or 0.0)
    quality.learn_threshold(known, [math.sin(i) for i in range(512)])
    assert sum(poor for _, _, _, poor in seen) == 3000


def test_steps_of_scores_are_parted_with_the_fewest_errors():
    steps = [(0.5, 0.6, 9, 1), (-1.0, -0.8, 0, 7), (-0.4, -0.2, 1, 6), (0.1, 0.1, 2, 1)]
    assert quality.best_threshold(steps) == pytest.approx(-0.05)
    assert quality.best_threshold([(0.5, 0.6, 9, 0), (0.1, 0.2, 1, 0)]) == 0.1
    assert quality.best_threshold([(0.5, 0.6, 0, 3)]) == -math.inf


def test_mix_meets_targets(docs, none):
    size = F.length(F.coalesce("text", F.lit("")))
    mixed = mix_sources(docs, size)
    rows = mixed.collect()
    assert sorted(rows, key=str) == sorted(mix_sources(docs.repartition(2), size).collect(), key=str)
    largest = max(r["size"] for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= largest
    assert all(0 <= r.copies <= 2 for r in rows)
    assert take_copies(docs, mixed).count() == sum(r.copies for r in rows)
    assert mix_sources(none, size).count() == 0


def test_token_files_round_trip(spark, docs, none):
    from tokenizers import Tokenizer

    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer, start = Tokenizer.from_file(file), 0
    path = run_dir(spark, "test_tokens")
    write_token_files(docs, path, file, 2)
    got = {r.doc_id: r for r in read_token_files(spark, path).collect()}
    for i in sorted(TEXTS):
        ids = [*tokenizer.encode(TEXTS[i] or "", add_special_tokens=False).ids, 2]
        raw = np.array(ids, "<u4").tobytes()
        assert (got[i].start, bytes(got[i].ids), got[i].ids_crc32) == (start, raw, zlib.crc32(raw))
        start += len(ids)
    write_token_files(none, path + "_none", file, 2)
    assert read_token_files(spark, path + "_none").count() == 0


def test_encoder_equals_the_tokenizer_on_any_white_space(monkeypatch):
    from tokenizers import Tokenizer

    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", encoding="utf-8") as f:
        definition = f.read()
    rng, tokenizer = random.Random(4), Tokenizer.from_str(definition)
    parts = [" ", " ", " ", "\n", "\t", "\xa0", "\u3000", "\x85", "\x1c", "a", "it's", "12", "\u65e5",
             "\U0001f600", "!?", "<|endoftext|>"]
    texts = [None, *("".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000))]
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    monkeypatch.setattr(token_files, "REMEMBERED_PIECES", 500)  # so that it has to forget
    encoder = token_files.Encoder(definition)
    got = [x.tolist() for i in range(0, len(texts), 100)
           for x in encoder.encode(pa.array(texts[i:i + 100], pa.string()))]
    assert got == expected


def test_languages(spark, none):
    rng = random.Random(1)
    make = {"ab": "abcd ", "xy": "wxyz "}
    rows = [(i, "".join(rng.choices(make[k], k=200)), k) for i in range(60)
            for k in [("ab", "xy")[i % 2]]]
    both = "".join(rng.choices(make["ab"], k=600)) + "".join(rng.choices(make["xy"], k=300))
    rows += [(60, both, None), (61, None, "ab"), (62, "1 2 3", "ab"), (63, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") < 30).collect()}
    assert all(got[i].lang_pred == rows[i][2] for i in range(60))
    assert got[60].lang_pred == "ab" and 0.6 < got[60].score < 0.73
    assert all((got[i].lang_pred, got[i].score) == ("und", 0) for i in (61, 62, 63))
    assert identify_languages(none, F.lit(True)).count() == 0


def test_revealing_terms(spark, none):
    """Made-up addresses: one name keeps standing next to one of them."""
    rng = random.Random(2)

    def filler():
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12))

    rows = [(i, f"{filler()} Quillon wrote to q.lon@mail.example.org yesterday {filler()}")
            for i in range(5)]
    rows += [(i, f"{filler()} wrote to me yesterday {filler()}") for i in range(5, 60)]
    rows += [(60, None), (61, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for r in personal_data.find_personal_data(docs).collect():
        text = rows[r.doc_id][1]
        found = [(personal_data.KINDS[s.kind], text[s.start:s.end]) for s in r.spans]
        assert found == ([("email", "q.lon@mail.example.org"), ("term", "Quillon")]
                         if r.doc_id < 5 else [])
    assert personal_data.find_personal_data(none).count() == 0


def _found_terms(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: {texts[r.doc_id][s.start:s.end] for s in r.spans
                       if personal_data.KINDS[s.kind] == "term"}
            for r in personal_data.find_personal_data(docs).collect()}


def test_revealing_terms_of_rare_identifiers_and_copied_texts(spark):
    """Made-up addresses: in one text with many copies, and in two texts, far from the term."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(40)]

    def filler():
        return " ".join(rng.choices(vocabulary, k=300))

    texts = [f"Quillon {filler()} q.lon@mail.example.org"] * 50
    texts += [f"{x} Vandermol {filler()} +1 (555) 555-0100" for x in ("Once", "Twice")]
    texts += [filler() for _ in range(100)]
    got = _found_terms(spark, texts)
    assert all(got[i] == {"Quillon"} for i in range(50))
    assert got[50] == got[51] == {"Vandermol"}
    assert not any(got[i] for i in range(52, 152))


def test_personal_data_is_replaced_by_its_kind(spark):
    """Made-up addresses and numbers; the phone number also passes as a card number."""
    common = "we wrote about the garden and the weather"
    rows = [(0, f"Quillon: é q.lon@mail.example.org, {common}"),
            (1, f"+3782 822463 10005 {common}"), (2, None), (3, ""), (4, common)]
    rows += [(i, f"{common} {i}") for i in range(5, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.clean for r in personal_data.find_personal_data(docs).collect()}
    assert got == dict(rows) | {0: f"[term]: é [email], {common}", 1: f"[phone] {common}"}
    assert personal_data.sanitised("a 1234 b", [(2, 3, 6), (3, 2, 5)]) == "a [phone] b"
