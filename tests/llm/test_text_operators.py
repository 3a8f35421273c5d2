"""The text operators on small made-up documents, against brute force, round trips and held-out labels."""

from __future__ import annotations

import collections
import datetime
import hashlib
import itertools
import math
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nestloom.llm import common, context_tree, dart_minhash, languages, licenses, mixing, near, neighbours, packing, paragraphs, pseudonyms, queries, sketches

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, syllables=("an", "er", "on", "th", "ing", "re", "st")) -> str:
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: plain ones, copies, near copies, a very long one, null and empty texts."""
    rng = random.Random(5)
    texts = [words(rng, rng.randrange(20, 120)) for _ in range(60)]
    base = words(rng, 200).split()
    for i in range(12):
        copy = list(base)
        copy[10 + 12 * i] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0], None, None, "", " \n ", "one", "1 2 3", words(rng, 20_000)]
    return [(i * 7, t, ("xx", "yy", None)[i % 3], (None, "a", "b", "hot", "hot")[i % 5], 0) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def runs(text: str | None) -> set:
    w = (text or "").lower().split()
    n = collections.Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else {}
    return {(k, i) for k, c in n.items() for i in range(c)}


def classes(rows, threshold=0.8) -> dict[int, int]:
    """Class by brute force over all pairs."""
    sets, label = {r[0]: runs(r[1]) for r in rows}, {r[0]: r[0] for r in rows}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {k: low if v == high else v for k, v in label.items()}
    return label


def test_context_tree_and_word_counts(docs, rows, none):
    learn = F.col("doc_id") % 2 == 0
    model = context_tree.train(docs, learn=learn, depth=3)
    found = {r["doc_id"]: r for r in context_tree.score(docs, model, held=50).collect()}
    split = {r[0]: (r[1] or "").lower().split() + ["\n"] for r in rows}
    count = collections.Counter(w for k, s in split.items() if k % 2 == 0 for w in s)
    total = math.log10(sum(count.values()) + len(count) + 1)
    assert found.keys() == split.keys()
    for k, s in split.items():
        assert found[k]["n_tokens"] == len(s) and found[k]["n_known"] == sum(count[w] > 0 for w in s)
        assert found[k]["base_score"] == pytest.approx(sum(math.log10(count[w] + 1) - total for w in s))
        assert found[k]["score"] < 0
    # codes after one context are a probability distribution over the bytes seen there and the rest
    sums = model.runs.groupBy(F.shiftright("key", 8)).agg(F.sum(F.pow(F.lit(10.0), "code")).alias("p"))
    assert sums.agg(F.max("p")).first()[0] <= 1 + 1e-6
    assert context_tree.score(none, context_tree.train(none)).count() == 0


def test_packing_holds_every_token_once(docs, rows, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = packing.Tokenizer.from_file(path)
    pieces = packing.pack(docs, path).toPandas()
    for doc_id, text, *_ in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert b"".join(own.ids) == np.array(ids, "<u4").tobytes() and (own.doc_tokens == len(ids)).all()
        assert [zlib.crc32(x) for x in own.ids] == list(own.ids_crc32)
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.length.sum() <= 1024 and list(window.offset) == [0, *window.length.cumsum()[:-1]]
    assert packing.pack(none, path).count() == 0


def test_encoder_equals_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) as f:
        encoder = packing.Encoder(f.read())
    rng = random.Random(1)
    parts = ["a", "B", "é", " ", "  ", "\n", "\t", "\xa0", "　", "1", "!", "'s", "<|endoftext|>", "中", "\x1c", "\r\n", "🙂", "\x01", ","]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(5000)]
    want = [np.array(x.ids, "<u4").tobytes() for x in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == want


def test_differencing_balances():
    rng = random.Random(2)
    sizes = [rng.randrange(1, 257) for _ in range(500)]
    parts = packing.balanced(sizes, 1024)
    assert sorted(i for p in parts for i in p) == list(range(500))
    assert max(sum(sizes[i] for i in p) for p in parts) <= 1024 and len(parts) <= 1.03 * sum(sizes) / 1024 + 1


def test_licence_statements(spark, rows, none):
    plain = [(r[0], r[1]) for r in rows]
    said = [(-1, "x\nLicensed under CC BY-NC 4.0.\ny"), (-2, "Released under the MIT License."), (-3, "Licensed under the Apache License, Version 2.0."), (-4, "All rights reserved.")]
    docs = spark.createDataFrame(plain + said, "doc_id long, text string")
    found = {r["doc_id"]: (r["line"], r["family"]) for r in licenses.scan(docs, licenses.train(docs)).collect()}
    assert found == {-1: (1, "cc-by-nc"), -2: (0, "mit"), -3: (0, "apache-2.0"), -4: (0, "unknown")}
    assert licenses.scan(none, licenses.train(none)).count() == 0


STATEMENTS = {
    "cc-by-nc-sa": "Licensed under CC BY-NC-SA 4.0.", "cc-by-nd": "Licensed under CC BY-ND 4.0.", "cc-by": "Licensed under CC BY 4.0.",
    "agpl": "This work is licensed under the GNU Affero General Public License, version 3.", "gpl": "Licensed under the GNU General Public License, version 2.",
    "epl": "Licensed under the Eclipse Public License, version 2.0.", "mpl": "Licensed under the Mozilla Public License, version 2.0.",
    "bsd": "Released under the BSD 3-Clause License.", "apache-2.0": "This project is released under the Apache 2.0 license.",
}


def test_licence_families_left_out_of_training_are_unknown(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(r[0], r[1]) for r in rows], "doc_id long, text string")
    said = spark.createDataFrame([(i, s) for i, s in enumerate(STATEMENTS.values())], "doc_id long, text string").coalesce(1)
    found = lambda: [r["family"] for r in licenses.scan(said, licenses.train(docs)).orderBy("doc_id").collect()]
    assert found() == list(STATEMENTS)
    for left_out in ({"cc-by-nc-sa", "agpl", "epl", "bsd"}, {"cc-by-nd", "gpl", "mpl", "apache-2.0"}):
        with monkeypatch.context() as m:
            m.setattr(licenses, "EXAMPLES", {f: e for f, e in licenses.EXAMPLES.items() if f not in left_out})
            assert found() == ["unknown" if f in left_out else f for f in STATEMENTS]


def test_licence_identifiers(spark, rows):
    said = ["// SPDX-License-Identifier: MIT", "# SPDX-License-Identifier: GPL-2.0-or-later", "SPDX-License-Identifier: CC-BY-NC-SA-4.0", "SPDX-License-Identifier: Made-Up-1.0"]
    docs = spark.createDataFrame([(r[0], r[1]) for r in rows] + [(-i, s) for i, s in enumerate(said, 1)], "doc_id long, text string")
    found = {r["doc_id"]: r["family"] for r in licenses.scan(docs, licenses.train(docs)).collect()}
    assert found == {-1: "mit", -2: "gpl", -3: "cc-by-nc-sa", -4: "unknown"}


def test_wrapped_licence_notices(spark, rows):
    mit = """Copyright (c) A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software"""
    gpl = """/*
 * A program.
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */
int main;"""
    docs = spark.createDataFrame([(r[0], r[1]) for r in rows] + [(-1, mit), (-2, gpl)], "doc_id long, text string")
    found = {(r["doc_id"], r["line"], r["family"]) for r in licenses.scan(docs, licenses.train(docs)).collect()}
    assert {f for f in found if f[2] != "unknown"} == {(-1, 2, "mit"), (-2, 3, "gpl")}


def test_near_duplicates_equal_brute_force(docs, rows, none):
    found = dart_minhash.near_duplicates(docs).toPandas()
    assert dict(zip(found.doc_id, found.class_id)) == classes(rows)
    assert found.groupby("class_id").keep.sum().eq(1).all() and len(found) == len(rows)
    assert dart_minhash.near_duplicates(none).count() == 0


def test_dart_signatures_estimate_weighted_similarity():
    a, b = [b"a b c d e f g h i j " * 3 + b"k l m n o p q"], [b"a b c d e f g h i j " * 2 + b"k l m n o p q"]
    codes, sizes = common.shingles(a + b)
    found = dart_minhash.signatures(*dart_minhash.weighted(codes, sizes), sizes, 4096)
    want = len(runs(a[0].decode()) & runs(b[0].decode())) / len(runs(a[0].decode()) | runs(b[0].decode()))
    assert (found[0] == found[1]).mean() == pytest.approx(want, abs=0.04)


def test_repeated_paragraphs(spark, none):
    rng = random.Random(9)
    shared = words(rng, 60)
    close = " ".join([*shared.split()[:-1], "changed"])
    rows = [(1, f"{words(rng, 30)}\n{shared}"), (2, f"{shared}\n{words(rng, 30)}"), (3, close), (4, words(rng, 60)), (5, "\n".join([words(rng, 40)] * 3)), (6, None), (7, "")]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["line"], r["keep"]) for r in found) == [(1, 1, True), (2, 0, False), (3, 0, False)]
    assert {r["class_docs"] for r in found} == {3}
    assert paragraphs.repeated_paragraphs(none).count() == 0


def test_passages_inside_long_lines(spark):
    """Every passage of 50 words that two otherwise different lines share is found, and nothing else."""
    rng = random.Random(12)
    rows, places = [], {}
    for k in range(40):
        passage = words(rng, 50 + k % 3 * 30)
        for i in (2 * k, 2 * k + 1):
            before = rng.randrange(0, 150)
            rows.append((i, f"{words(rng, 5)}\n{words(rng, before)} {passage.title() if i % 2 else passage} {words(rng, 200 - before)}"))
            places[i] = (before, before + len(passage.split()))
    rows += [(100 + i, words(rng, 300)) for i in range(20)] + [(200, "again " * 500), (201, None), (None, rows[0][1])]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r["doc_id"] for r in found} == set(places)
    for i, (start, end) in places.items():
        own = sorted(r["first_word"] for r in found if r["doc_id"] == i)
        assert all(start <= a and a + paragraphs.PIECE <= end for a in own)
        # pieces follow each other without gaps of more than a word; the last one lies in the last 50 words
        assert all(b - a <= paragraphs.PIECE + 1 for a, b in zip([start, *own], own)) and end - own[-1] <= paragraphs.PASSAGE
        assert {r["keep"] for r in found if r["doc_id"] == i} == {i % 2 == 0} and {r["line"] for r in found if r["doc_id"] == i} == {1}


def test_passages_with_changed_words_or_line_breaks(spark):
    """Passages inside different texts, with every 20th word changed or other line breaks; 40 common words are too few."""
    rng = random.Random(15)
    rows = []
    for k in range(20):
        passage = words(rng, 100 if k < 15 else 40).split()
        other = list(passage)
        if k % 2:
            other[10::20] = words(rng, len(other[10::20])).split()
        else:
            passage[9::10] = [w + "\n" for w in passage[9::10]]
            other[4::10] = [w + "\n" for w in other[4::10]]
        for i, part in ((2 * k, passage), (2 * k + 1, other)):
            rows.append((i, f"{words(rng, 5)}\n\n{words(rng, 70)} {' '.join(part)} {words(rng, 70)}"))
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r["doc_id"] for r in found} == set(range(30))
    assert {(r["class_docs"], r["keep"]) for r in found} == {(2, True), (2, False)}
    piece = collections.defaultdict(set)
    for r in found:
        lines = dict(rows)[r["doc_id"]].split("\n")
        text = " ".join(lines[r["line"] :]).split()
        piece[r["class_id"]].add(" ".join(text[r["first_word"] : r["first_word"] + r["n_words"]]))
    assert all(len(texts) == 1 for texts in piece.values())


def test_repeated_paragraphs_equal_brute_force(spark):
    rng = random.Random(14)
    base = [words(rng, rng.randrange(10, 48)).split() for _ in range(12)]
    rows = []
    for i in range(60):
        lines = []
        for words_of in rng.sample(base, 3):
            line = list(words_of)
            for _ in range(rng.randrange(3)):
                line[rng.choice([0, -1, rng.randrange(len(line))])] = words(rng, 1)
            lines.append(" ".join(line))
        rows.append((i, "\n".join(lines)))
    lines = {(i, k): runs(line) for i, t in rows for k, line in enumerate(t.split("\n"))}
    label = {x: x for x in lines}
    for a, b in itertools.combinations(lines, 2):
        one, other = {x[0] for x in lines[a]}, {x[0] for x in lines[b]}
        if len(one & other) >= 0.8 * len(one | other) and label[a] != label[b]:
            low, high = sorted((label[a], label[b]))
            label = {x: low if y == high else y for x, y in label.items()}
    docs_of = collections.defaultdict(set)
    for x, y in label.items():
        docs_of[y].add(x[0])
    want = {(*x, len(docs_of[y]), x == y) for x, y in label.items() if len(docs_of[y]) > 1}
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["line"], r["class_docs"], r["keep"]) for r in found} == want


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(9)] + [(20, 21)], "a long, b long")
    assert {r["node"]: r["label"] for r in near.components(links).collect()} == {i: 0 for i in range(10)} | {20: 20, 21: 20}


def test_near_copies_among_many_forms(spark):
    """Forms of 40 fields with two values each: every run is frequent, and all forms are in one bucket."""
    rng = np.random.default_rng(6)
    forms = rng.integers(0, 2, (4000, 40))
    forms[2000:2006] = forms[:6]
    forms[range(2000, 2006), range(6)] ^= 1
    runs = common.mixed(forms + 2 * np.arange(40))
    sizes = np.full(len(runs), 40)
    marks = near.marks(paragraphs.minhash(runs.reshape(-1), sizes)).to_pylist()
    items = spark.createDataFrame([(i, i, [1], m) for i, m in enumerate(marks)], "content long, at long, buckets array<long>, mark binary")
    held = spark.createDataFrame([(i, r) for i, r in enumerate(runs.astype(np.int64).tolist())], "content long, runs array<long>")
    found = {r["content"]: r["label"] for r in near.similar(items, lambda wanted: held.join(wanted, "content").select("content", "runs"), 0.9).collect()}
    assert all(found.get(i) == found.get(2000 + i) is not None for i in range(6))


def test_mix_meets_targets(docs, rows, none):
    weight = F.when(F.col("source") == "a", 3).otherwise(1)
    found = mixing.mix(docs, weight).toPandas()
    size = {r[0]: len((r[1] or "").split()) for r in rows}
    assert dict(zip(found.doc_id, found["size"])) == size and (found.taken <= 3 * found["size"]).all()
    per = found.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "max"), size=("size", "sum"))
    assert (per.target - per.taken).between(0, 1).all() and (per.target <= 3 * per["size"] + 1e-6).all()
    assert per.target.sum() == pytest.approx(sum(size.values()))
    assert mixing.mix(none, weight).count() == 0


def test_sketches(spark):
    rng = random.Random(4)
    long = words(rng, 3000)
    rows = [(1, long, " ".join(long.split()[:1500])), (2, long, words(rng, 3000)), (3, None, ""), (4, long, long)]
    df = spark.createDataFrame(rows, "i int, a string, b string").withColumns({"x": sketches.sketch(F.col("a")), "y": sketches.sketch(F.col("b"))})
    found = {r["i"]: r["c"] for r in df.select("i", sketches.containment(F.col("x"), F.col("y")).alias("c")).collect()}
    assert found == {1: pytest.approx(1, abs=0.02), 2: pytest.approx(0, abs=0.02), 3: 0, 4: 1}


def test_sketches_of_short_texts(spark):
    rng = random.Random(7)
    rows = [(a, " ".join([*a.split()[:9], *words(rng, 6).split()])) for a in (words(rng, 15) for _ in range(60))]
    df = spark.createDataFrame(rows, "a string, b string").withColumns({"x": sketches.sketch(F.col("a")), "y": sketches.sketch(F.col("b"))})
    found = df.select("a", "b", "x", sketches.containment(F.col("x"), F.col("y")).alias("c")).collect()
    assert len({tuple(r["x"]) for r in found}) == 60 and all(r["x"] for r in found)
    assert all(r["c"] == pytest.approx(len(runs(r["a"]) & runs(r["b"])) / 11) and r["c"] >= 5 / 11 - 1e-9 for r in found)


def test_pseudonyms_keep_form_and_link(spark):
    # All values are made up for the test.
    rows = ["4699858775519183", "x 4699858775519183.", "4699858775519184", "+1 (377) 555-0271", "10.20.30.40", "300.1.2.3", "an.16@mail.example.com", "2001-02-28", "31.02.1980", "version 3.14", None, ""]
    found = [r["text"] for r in pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(rows)), "i int, text string"), "k").orderBy("i").collect()]
    assert found[1] == f"x {found[0]}." and found[0] != rows[0] and len(found[0]) == 16
    digits = [int(c) for c in found[0]][::-1]
    assert sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    for i in (2, 5, 8, 9, 10, 11):
        assert found[i] == rows[i]
    for i in (3, 4, 6, 7):
        assert found[i] != rows[i]
    assert found[3].startswith("+1 (") and found[6].endswith("@mail.example.com")


def test_dates_written_month_first(spark):
    days = [datetime.date(1900, 1, 1) + datetime.timedelta(i) for i in range(74_000)]
    late = {d.strftime("%m/%d/%Y") for d in days if d.day > 12 and d <= datetime.date(2099, 11, 20)}
    rows = [(d,) for d in sorted(late)]
    found = [r[0] for r in spark.createDataFrame(rows, "d string").repartition(8).select(pseudonyms.pseudonym(F.col("d"), "k")).collect()]
    assert len(found) == len(late) == 220 * 201 and set(found) == late
    # All values are made up for the test.
    texts = ["born 12/25/1980.", "born 25/12/1980.", "born 13/25/1980.", "born 02/30/1980."]
    after = [r["text"] for r in pseudonyms.pseudonymize(spark.createDataFrame(list(enumerate(texts)), "i int, text string"), "k").orderBy("i").collect()]
    assert [a == b for a, b in zip(after, texts)] == [False, False, True, True]


def test_social_security_numbers_stay_valid_and_different(spark):
    # All values are made up for the test.
    rng = random.Random(8)
    made = {f"{rng.choice([1, 665, 667, 899, rng.randrange(1, 666)]):03}-{rng.randrange(1, 100):02}-{rng.randrange(1, 10_000):04}" for _ in range(4000)}
    after = [r[0] for r in spark.createDataFrame([(m,) for m in sorted(made)], "v string").select(pseudonyms.pseudonym(F.col("v"), "k")).collect()]
    assert len(set(after)) == len(made)
    for value in after:
        area, group, serial = map(int, value.split("-"))
        assert len(value) == 11 and 0 < area < 900 and area != 666 and group and serial


def test_phone_numbers_with_and_without_country_and_old_dates(spark):
    # All values are made up for the test.
    rows = ["+1 377-555-0271", "377-555-0271", "1712-03-01", "2100-01-01", "9999-12-31"]
    after = [r[1] for r in spark.createDataFrame(list(enumerate(rows)), "i int, v string").select("i", pseudonyms.pseudonym(F.col("v"), "k")).orderBy("i").collect()]
    assert after[0] == f"+1 {after[1]}" and after[1] != rows[1]
    assert after[2] != rows[2] and "1700" < after[2] < "1900" and after[3] != rows[3] and "2099-11-12" < after[3] < "2300" and after[4] == rows[4]


def test_feistel_is_a_permutation(spark):
    pairs = spark.range(60).select(pseudonyms.feistel(F.floor(F.col("id") / 10), F.col("id") % 10, F.lit(6), F.lit(10), "k", F.lit("t")).alias("p"))
    assert {(r["p"]["l"], r["p"]["r"]) for r in pairs.collect()} == {(a, b) for a in range(6) for b in range(10)}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    v = rng.standard_normal((1500, 8)) * rng.uniform(0.5, 2, (1500, 1))
    v[100:160] = v[100]
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(v)] + [(2000, None), (2001, [0.0] * 8), (2002, [float("nan")] * 8), (2003, [None] * 8)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=10).toPandas()
    hits = 0
    for q, own in found.groupby("query_id"):
        score = v @ v[q]
        score[q] = -np.inf
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(1500), -np.round(score, 12)))[:10]))
    assert found.query_id.nunique() == 30 and hits >= 0.95 * 300


def test_languages_of_held_out_and_mixed_texts(spark, none):
    rng = random.Random(3)
    one, two = ("the", "and", "ing", "sh"), ("que", "ión", "los", "ar")
    rows = [(i, words(rng, 40, (one, two)[i % 2]), ("xx", "yy")[i % 2]) for i in range(80)]
    rows += [(100, words(rng, 40, one) + " " + words(rng, 30, two), None), (101, None, "xx"), (102, "12 !", "xx"), (103, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in languages.label(docs, languages.train(docs, F.col("doc_id") < 40)).collect()}
    assert all(found[i]["lang_pred"] == ("xx", "yy")[i % 2] for i in range(80))
    assert [(s["lang"], s["start"], s["words"]) for s in found[100]["spans"]] == [("xx", 0, 40), ("yy", 40, 30)]
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (101, 102, 103)] == [("und", 0)] * 3
    assert languages.label(docs, languages.train(none)).where("lang_pred != 'und'").count() == 0


def test_edited_texts_take_the_next_document(spark, rows, tmp_path):
    spark.createDataFrame(rows, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in queries.fingerprints(spark, str(tmp_path)).collect()}
    texts = {r[0]: r[1] or "" for r in rows}
    order = sorted(texts, reverse=True)
    for a, b in zip(order, order[1:] + order[:1]):
        half = len(texts[a]) // 2
        edited = texts[a][: len(texts[a]) - half] + texts[b][:half]
        assert found[a]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and found[a]["n_chars"] == len(texts[a])


def test_stages_keep_rows_whose_ids_are_null_or_repeat(spark):
    rng = random.Random(8)
    texts = [words(rng, 60) for _ in range(8)]
    rows = [(i, t, "xx", "a", None, "more") for i, t in enumerate(texts[:4])]
    rows += [rows[0], rows[0], (1, texts[4], None, None, 1, None), (None, texts[5], "xx", "b", 2, ""), (None, texts[6], None, None, None, None)]
    rows += [(9, texts[2] + " end", "xx", "b", 0, ""), (10, None, "xx", "a", 0, ""), (11, "12 !", "xx", "a", 0, "")]
    docs = spark.createDataFrame(rows, DOCS + ", row string")
    stages = dict(corpus_pipeline.STAGES)

    def after(name, docs):
        found = stages[name](spark, docs, "")
        assert found.columns == docs.columns
        return spark.createDataFrame(found.collect(), docs.schema)

    named = after("language identification", docs)
    assert sorted(r["text"] for r in named.collect()) == sorted(r[1] for r in rows[:-2])
    assert {r["lang"] for r in named.collect()} == {"xx"}
    single = after("near-duplicate removal", named)
    left = sorted(r["text"].removesuffix(" end") for r in single.collect())
    assert left == sorted(texts[:7])
    cleaned = after("personal data", named)
    assert cleaned.count() == named.count()
    mixed = stages["source mix"](spark, cleaned, "")
    size = cleaned.agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert abs(mixed.agg(F.sum(F.size(F.split("text", " ")))).first()[0] - size) <= 3 * 61
    assert stages["packing"](spark, single, "").where("start = 0").count() == 7
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_a_corpus_without_languages_is_kept(spark):
    rows = [(1, "some text", None, "a", 0), (2, "другой текст", None, "a", 0), (3, None, None, "a", 0), (4, "12 !", None, "a", 0), (5, None, "xx", "a", 0)]
    found = dict(corpus_pipeline.STAGES)["language identification"](spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted((r["doc_id"], r["lang"]) for r in found.collect()) == [(1, None), (2, None)]


@pytest.mark.parametrize("ids", [[-6 * 10**18, 6 * 10**18, 5, 7, 9], list(range(500)), [3], random.Random(1).sample(range(-(10**18), 10**18), 700)])
def test_next_document_is_found_for_ids_of_any_spread(spark, ids):
    docs = spark.createDataFrame([(i, f"text {i}") for i in ids], "doc_id long, text string")
    order = sorted(ids, reverse=True)
    found = queries._with_next(docs, "text", rows=20).collect()
    assert {r["doc_id"]: r["next_text"] for r in found} == {a: f"text {b}" for a, b in zip(order, order[1:] + order[:1])} and len(found) == len(ids)


def test_stages_keep_extra_columns_of_any_name(spark, monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    extra = ["copies", "copy", "row", "n_replaced", "__found", "lang_pred", "score", "doc"]
    rows = [(i, f"some words number {i} and mail a{i}@example.org here", "xx", "ab"[i % 2], 0, *[i] * len(extra)) for i in range(8)]  # invented addresses
    docs = spark.createDataFrame(rows, DOCS + "".join(f", {name} long" for name in extra))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "").collect()
        assert found and all(r[name] == r["doc_id"] for r in found for name in extra)
