"""Token alignment, the count-vector join and whitening against brute-force versions on texts and vectors made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from nestloom.llm import count_vectors, token_alignment, whitening

VOCABULARY, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


# ------------------------------------------------------------------ token alignment

def _cut(text: str, tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]] | None:
    """(id, start, end) in bytes of each token, or None if they don't give the text."""
    if b"".join(t for _, t in tokens) != (" " + text).encode():
        return None
    found, at = [], 0
    for i, t in tokens:
        found.append((i, at, at + len(t)))
        at += len(t)
    return found


def _aligned_by_hand(texts: list[str | None]) -> list[tuple]:
    a, b = Tokenizer.from_file(VOCABULARY), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    byte_of = token_alignment._byte_of()
    assert decoders.ByteLevel().decode(["".join(c for c, v in byte_of.items() if 32 <= v < 127)]) == "".join(chr(v) for v in byte_of.values() if 32 <= v < 127)
    rows = []
    for text in texts:
        one = text and _cut(text, [(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids])
        other = text and _cut(text, [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]])
        rows.append((one, other) if one and other else ([], []))
    links = [[(i, j) for i, s, e in one for j, t, f in other if s < f and t < e] for one, other in rows]
    times = Counter(pair for found in links for pair in found)
    most = defaultdict(int)
    for (_, j), n in times.items():
        most[j] = max(most[j], n)
    out = []
    for (one, other), found in zip(rows, links):
        groups, start = [], 0
        for end in sorted({e for *_, e in one} & {e for *_, e in other}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (one, other)))
            start = end
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        out.append((len(one), len(other), len(groups), len(found), sum(times[p] == most[p[1]] for p in found), sum(times[p] for p in found), digest))
    return out


def test_aligned_tokens_equal_brute_force(spark):
    rng = random.Random(1)
    signs = list("ab \n\t.,'▁é日😀 <>1\xa0\x85\x01")
    texts = [None, "", " ", "a ", "\n", "<|endoftext|> </s> <0x0A>", "a" * 700, "x▁y", "日本語 テキスト", "The same text", "The same text"]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 25))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_a int")
    found = token_alignment.align(docs, VOCABULARY, PIECES).collect()
    assert [tuple(r)[1:] for r in sorted(found)] == _aligned_by_hand(texts)


def test_alignment_of_repeated_and_null_ids_and_of_no_rows(spark):
    docs = spark.createDataFrame([(1, "two words"), (1, "two words"), (None, "two words")], "doc_id long, text string")
    rows = token_alignment.align(docs, VOCABULARY, PIECES).collect()
    assert len(rows) == 3 and len({tuple(r)[1:] for r in rows}) == 1
    assert token_alignment.align(docs.limit(0), VOCABULARY, PIECES).collect() == []


@pytest.mark.parametrize("steps", [1, 3, 7, 1000])
def test_pieces_of_the_merge_path_find_every_overlap(steps):
    rng = np.random.default_rng(steps)
    a, b = (np.append(np.sort(rng.choice(np.arange(1, 200), n, replace=False)), 200) for n in (60, 90))
    i, j, cut_a, cut_b = token_alignment.overlaps(a, b, steps)
    before_a, before_b = np.append(0, a[:-1]), np.append(0, b[:-1])
    assert list(zip(i, j)) == [(x, y) for x in range(len(a)) for y in range(len(b)) if max(before_a[x], before_b[y]) < min(a[x], b[y])]
    common = np.intersect1d(a, b)
    assert cut_a.tolist() == [np.searchsorted(a, c) + 1 for c in common] and cut_b.tolist() == [np.searchsorted(b, c) + 1 for c in common]


# ------------------------------------------------------------------ count-vector join

def _linked_by_hand(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()
    least = {key: key for key in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return {key: (len(s), least[key]) for key, s in sets.items()}


def _copies(rng: random.Random) -> list[tuple]:
    """Texts of made-up words, some with many slightly changed copies, and some without words."""
    words, rows = [f"w{i}" for i in range(60)], []
    for _ in range(30):
        base = rng.choices(words, k=rng.choice([3, 8, 40, 120]))
        for _ in range(rng.choice([1, 3, 25])):
            own = list(base)
            for _ in range(rng.randint(0, 4)):
                own[rng.randrange(len(own))] = rng.choice(words)
            rows.append((len(rows) * 7 - 50, " ".join(own)))
    return rows + [(10**15, None), (-6 * 10**17, ""), (5 * 10**17, " \n"), (5 * 10**17 + 1, "One\ttwo"), (5 * 10**17 + 2, "one TWO ")]


def _forms(rng: random.Random) -> list[tuple]:
    """Made-up forms that share all their rare runs with many others, so they meet in large units."""
    return [(i, " ".join(f"field{j} is {rng.choice(['yes', 'no'])} here and" for j in range(30))) for i in range(400)] + [(400, "lone")]


@pytest.mark.parametrize("make", [_copies, _forms])
def test_linked_texts_equal_brute_force(spark, make, monkeypatch):
    monkeypatch.setattr(count_vectors, "BLOCK", 100)  # so that units are dealt into blocks
    rows = make(random.Random(5))
    docs = spark.createDataFrame([(k, t, 0) for k, t in rows], "doc_id long, text string, label int")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in count_vectors.similar_sets(docs).collect()}
    assert found == _linked_by_hand(rows)


def test_links_of_repeated_and_null_ids_and_of_no_rows(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(4, text), (4, "other"), (None, text), (9, text), (None, "lone"), (None, None)], "doc_id long, text string")
    found = Counter(tuple(r) for r in count_vectors.similar_sets(docs).collect())
    assert found == Counter([(4, 3, 4), (4, 1, 4), (None, 3, 4), (9, 3, 4), (None, 1, None), (None, 0, None)])
    assert count_vectors.similar_sets(docs.limit(0)).collect() == []


def test_tree_join_loses_no_pair_that_counts_allow():
    rng = np.random.default_rng(2)
    points = rng.poisson(1.0, (300, count_vectors.GROUPS)).astype(np.uint8)
    points[100:200] = points[:100]
    points[100:200, :9] = 0
    unit, label, size = np.repeat([1, 2, 5], 100), np.arange(300) // 2, points.sum(axis=1, dtype=np.int64)
    unit[100:200] = 1
    a, b = count_vectors.tree_join(unit, points, size, label)
    wanted = {(i, j) for i in range(300) for j in range(i + 1, 300) if unit[i] == unit[j] and label[i] != label[j]
              and 185 * int(np.minimum(points[i], points[j]).sum()) >= 85 * int(size[i] + size[j])}
    assert len(wanted) > 50 and wanted == set(zip(a.tolist(), b.tolist())) and len(a) == len(wanted)


# ------------------------------------------------------------------ whitening

@pytest.mark.parametrize("size", [1, 2, 9, 40])
def test_rank_one_updates_and_merging_keep_the_decomposition(size):
    rng = np.random.default_rng(size)
    x = np.floor(rng.normal(size=(150, size)) * rng.uniform(0.1, 30, size) + 1000)
    x[20:40] = x[5]  # repeated vectors leave equal and zero eigenvalues
    one, other = whitening.Spectrum.empty(size), whitening.Spectrum.empty(size)
    for i, row in enumerate(x):
        (one if i < 90 else other).add(row)
    one.merge(other)
    scatter = (x - x.mean(axis=0)).T @ (x - x.mean(axis=0))
    assert one.n == 150 and np.allclose(one.mean, x.mean(axis=0))
    assert np.abs(one.vectors.T @ one.vectors - np.eye(size)).max() < 1e-12
    assert np.abs(one.vectors * one.values @ one.vectors.T - scatter).max() < 1e-7 * np.abs(scatter).max()


def test_whitened_vectors_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "VECTORS", 40)  # so that several spectra are combined
    rng = np.random.default_rng(4)
    v = rng.normal(size=(500, 6)) * [1, 2, 3, 4, 5, 6] + 100
    v[300:] = v[7]  # a third and more of all rows are one vector
    bad = [(1000, None), (1001, [1.0, None, 3.0, 4.0, 5.0, 6.0]), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1004, [1.0])]
    rows = [(i, row.tolist()) for i, row in enumerate(v)] + bad
    table = spark.createDataFrame([(i, e, 1) for i, e in rows], "vec_id long, embedding array<double>, component int")
    found = whitening.whiten(table).toPandas()
    x = np.floor(256 * v)
    fit = np.unique(x, axis=0)
    n, centre = len(fit), fit.mean(axis=0)
    values, vectors = np.linalg.eigh((fit - centre).T @ (fit - centre) / n)
    assert len(found) == 4 * 500 and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    for k in range(1, 5):
        own = found[found["component"] == k].sort_values("vec_id")
        wanted = (x - centre) @ vectors[:, -k] / np.sqrt(values[-k])
        assert np.allclose(own["whitened"] * np.sign(own["whitened"].iloc[0]), wanted * np.sign(wanted[0]), atol=1e-9)
        assert np.allclose(own["explained"], values[-k] / values.sum(), rtol=1e-9)
        assert own["deviation"].tolist() == ((n * x - fit.sum(axis=0)).astype(int) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance_or_room_for_the_deviation(spark):
    schema = "vec_id long, embedding array<double>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])], [(1, [])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).collect() == []
    wide = whitening.whiten(spark.createDataFrame([(1, [1e15, 2.0]), (None, [-1e15, 3.0]), (None, [-1e15, 3.0])], schema)).collect()
    assert [(r["component"], r["n"], r["deviation"]) for r in wide] == [(1, 2, None)] * 3
