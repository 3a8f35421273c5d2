"""Finds licence statements in texts and names the licence family of each.

A paragraph classifier, trained here on example sentences, on variations of
them and on ordinary paragraphs of the corpus, reads sparse one- and two-word
features. Its probabilities are calibrated on examples that it was not trained
on. A prediction counts only if the paragraph also shares enough of its words'
runs with an example of the family, and has the family's name where the example
has it; other licence language is ``unknown``.
Lines are classified alone, and neighbouring ones together where a notice is
wrapped, also in comments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Short statements by which works name their licence, by family.
EXAMPLES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.", "This project is released under the Apache 2.0 license."],
    "mit": ["Released under the MIT License.", "This software is licensed under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.", "Licensed under the GPL, version 2 or later."],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1.", "This library is distributed under the terms of the GNU Lesser General Public License."],
    "bsd": ["Released under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.", "Licensed under the BSD 2-Clause License."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License, version 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3.", "Licensed under the AGPL, version 3 or later."],
    "epl": ["Licensed under the Eclipse Public License, version 2.0.", "This program is made available under the terms of the Eclipse Public License 2.0."],
    "cc0": ["Dedicated to the public domain under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0."],
    "unknown": ["All rights reserved.", "Licensed under the terms of the vendor agreement.", "Use of this work is subject to the license terms of its owner.", "This software is proprietary and licensed, not sold.", "Licensed under the Example Community License."],
}
#: How statements name each family, as words without punctuation.
NAMES = {
    "apache-2.0": ["apache"], "mit": ["mit"], "gpl": ["gnu general", "gpl"], "lgpl": ["lesser general", "lgpl"], "agpl": ["affero", "agpl"],
    "bsd": ["bsd"], "mpl": ["mozilla", "mpl"], "epl": ["eclipse", "epl"], "cc0": ["cc0"],
    "cc-by": ["cc by", "attribution"], "cc-by-sa": ["by-sa", "attribution-sharealike"], "cc-by-nc": ["by-nc", "attribution-noncommercial"],
    "cc-by-nd": ["by-nd", "attribution-noderivatives"], "cc-by-nc-sa": ["by-nc-sa", "attribution-noncommercial-sharealike"],
    "cc-by-nc-nd": ["by-nc-nd", "attribution-noncommercial-noderivatives"],
}
#: Identifiers that source files give after this word, by their beginning.
TAG = b"spdx-license-identifier"
TAGS = {
    "apache-2.0": "apache-2", "mit": "mit", "gpl": "gpl-", "lgpl": "lgpl-", "agpl": "agpl-", "bsd": "bsd-", "mpl": "mpl-", "epl": "epl-", "cc0": "cc0-",
    "cc-by": "cc-by-4", "cc-by-sa": "cc-by-sa-", "cc-by-nc": "cc-by-nc-4", "cc-by-nd": "cc-by-nd-", "cc-by-nc-sa": "cc-by-nc-sa-", "cc-by-nc-nd": "cc-by-nc-nd-",
}
#: About so many ordinary paragraphs are trained on.
ORDINARY = 4000
CERTAIN, SHARED = 0.5, 0.5
_PLAIN = bytes.maketrans(b",.;:()/!?\"'", b" " * 11)


def _words(paragraph: bytes) -> list[bytes]:
    return paragraph.lower().translate(_PLAIN).split()


@dataclass
class Model:
    """``words``: vocabulary of the examples, from 1; ``pairs``: feature number of each pair of words (0: none)."""

    families: list[str]
    words: dict[bytes, int]
    pairs: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    sharpness: float

    def logits(self, paragraphs: list[list[bytes]]) -> np.ndarray:
        sizes = np.fromiter(map(len, paragraphs), np.int64, len(paragraphs))
        get = self.words.get
        ids = np.fromiter((get(w, 0) for p in paragraphs for w in p), np.int64, int(sizes.sum()))
        of = np.repeat(np.arange(len(sizes)), sizes)
        pair = np.zeros(len(ids), np.int64)
        pair[:-1] = np.where(of[1:] == of[:-1], self.pairs[ids[:-1], ids[1:]], 0)
        out = np.zeros((len(sizes), len(self.bias)))
        for features in (ids, pair):
            known = np.flatnonzero(features)
            np.add.at(out, of[known], self.weights[features[known]])
        return out / np.sqrt(np.maximum(sizes, 1))[:, None] + self.bias


def _varied(words: list[bytes], some: list[bytes], rng: np.random.Generator) -> list[bytes]:
    """A made-up variation: words left out, and ordinary ones put before or after."""
    kept = [w for w in words if rng.random() > 0.1] or words
    extra = [some[i] for i in rng.integers(0, len(some), rng.integers(0, 6))] if some else []
    return kept + extra if rng.random() < 0.5 else extra + kept


def train(docs: DataFrame, text: str = "text", ordinary: int = ORDINARY) -> Model:
    """Train on ``EXAMPLES`` and on about ``ordinary`` different paragraphs of the corpus that don't speak of licences.

    Those whose hash is below a threshold are taken, so about as many reach the
    driver from a corpus of any size.
    """
    lines = docs.select(F.explode(F.split(text, "\n")).alias("line")).where(~F.lower("line").rlike("licen[cs]|copyright|rights reserved|cc by|cc0") & F.col("line").rlike(r"\S"))
    hashed = lines.select("line", F.xxhash64("line").alias("h"))
    n = max(hashed.agg(F.approx_count_distinct("h", 0.02)).first()[0], 1)
    found = hashed.where(F.col("h") < int(-(2**63) + min(ordinary / n, 1) * (2**64 - 2**12))).distinct().orderBy("h", "line")
    plain = [_words(r["line"].encode()) for r in found.collect()]
    families, rng = [*EXAMPLES, ""], np.random.default_rng(3)
    examples = [(i, _words(s.encode())) for i, f in enumerate(EXAMPLES) for s in EXAMPLES[f]]
    words = {w: i for i, w in enumerate(sorted({w for _, e in examples for w in e}), 1)}
    pairs, n = np.zeros((len(words) + 1,) * 2, np.int64), len(words)
    for _, e in examples:
        for a, b in zip(e, e[1:]):
            if not pairs[words[a], words[b]]:
                n += 1
                pairs[words[a], words[b]] = n
    some = [w for p in plain[:500] for w in p[:20]]
    made = [(i, _varied(e, some, rng) if k else e) for i, e in examples for k in range(30)] + [(len(families) - 1, p) for p in plain]
    label = np.array([i for i, _ in made])
    model = Model(families, words, pairs, np.zeros((n + 1, len(families))), np.zeros(len(families)), 1.0)
    rows = np.zeros((len(made), n + 1))
    for r, (_, p) in enumerate(made):
        ids = [words.get(w, 0) for w in p]
        for f in [*ids, *(pairs[a, b] for a, b in zip(ids, ids[1:]))]:
            rows[r, f] += 1 / np.sqrt(max(len(p), 1))
    rows[:, 0] = 0
    held = rng.random(len(made)) < 0.2
    x, y = rows[~held], np.eye(len(families))[label[~held]]
    share = (1 / np.maximum(y.sum(axis=0), 1))[label[~held]][:, None] * len(y) / len(families)
    for _ in range(400):  # gradient descent on the weighted cross-entropy
        z = x @ model.weights + model.bias
        p = np.exp(z - z.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - y) * np.minimum(share, 20) / len(y)
        model.weights -= 4.0 * (x.T @ error + 1e-5 * model.weights)
        model.bias -= 4.0 * error.sum(axis=0)
    z = rows[held] @ model.weights + model.bias

    def loss(sharpness: float) -> float:
        s = z * sharpness
        s = s - s.max(axis=1, keepdims=True)
        return float((np.log(np.exp(s).sum(axis=1)) - s[np.arange(len(s)), label[held]]).mean())

    model.sharpness = min((0.25, 0.5, 1.0, 1.5, 2.0, 3.0, 4.0, 6.0), key=loss) if held.any() else 1.0
    return model


def _runs(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return {tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))}


def _named(family: str, words: list[bytes]) -> bool:
    text = b" %s " % b" ".join(words)
    return any(b" %s " % name.encode() in text for name in NAMES.get(family, ()))


def _confirmed(family: str, words: list[bytes], examples: list[tuple[set, bool]]) -> float:
    """The largest share of an example's word pairs in a statement; examples that name the family need its name there."""
    own, named = _runs(words), _named(family, words)
    return max((len(own & pairs) / len(pairs) for pairs, names in examples if named or not names), default=0.0)


def _tagged(words: list[bytes]) -> str | None:
    """The family of the identifier after ``TAG``, if the line has one; ``unknown`` if it isn't known."""
    if TAG not in words[:-1]:
        return None
    tag = words[words.index(TAG) + 1].decode() + "-"
    return next((family for family, start in TAGS.items() if tag.startswith(start)), "unknown")


def _examples(family: str) -> list[tuple[set, bool]]:
    """The word pairs of each example of a family, and whether it names the family."""
    return [(_runs(words), _named(family, words)) for words in (_words(s.encode()) for s in EXAMPLES[family])]


_PAIRS = {f: _examples(f) for f in EXAMPLES if f != "unknown"}
_KNOWN = set().union(*(pairs for known in _PAIRS.values() for pairs, _ in known))


def _uncommented(words: list[bytes]) -> list[bytes]:
    """The words of a line without the marks of a comment around them."""
    if words and not words[0][:1].isalnum():
        first = words[0].lstrip(b"#*%<>-|")
        words = [first, *words[1:]] if first else words[1:]
    return words[:-1] if words and not words[-1].strip(b"#*%<>-|") else words


def _wrapped(lines: list[list[bytes]]) -> list[tuple[int, int, str, float]]:
    """Stretches (first, end) of a paragraph's lines that together share enough with an example, its family and the share."""
    words = [w for line in lines for w in line]
    own = _KNOWN.intersection(zip(words, words[1:]))
    if len(own) < 2:
        return []
    ends = np.cumsum([len(line) for line in lines]).tolist()
    starts = [0, *ends[:-1]]
    found = []
    for family, known in _PAIRS.items():
        named = _named(family, words)
        for example, names in known:
            if names > named or len(own & example) < SHARED * len(example):
                continue
            share = lambda a, b: len(example.intersection(zip(words[starts[a] : ends[b - 1]], words[starts[a] + 1 : ends[b - 1]]))) / len(example)
            # a line counts with the word before it, so that a pair can go over the line's end
            near = [bool(example.intersection(zip(words[max(a - 1, 0) : b + 1], words[max(a, 1) : b + 1]))) for a, b in zip(starts, ends)]
            first = 0
            while first < len(lines):
                end = first + 1
                if near[first]:
                    while end < len(lines) and near[end]:
                        end += 1
                    a, b, whole = first, end, share(first, end)
                    while whole >= SHARED and b - a > 1 and share(a + 1, b) == whole:
                        a += 1
                    while whole >= SHARED and b - a > 1 and share(a, b - 1) == whole:
                        b -= 1
                    if whole >= SHARED and b - a > 1:
                        found.append((a, b, family, whole))
                first = end
    return found


def scan(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each licence statement: id, ``line`` (from 0), ``family``, ``probability``, ``shared`` and ``statement``.

    ``shared`` is the share of an example's word pairs that the statement has,
    ``probability`` that of the family among those that examples confirm.
    A statement over several lines has the number of its first one. An
    identifier after ``TAG`` names its family by itself, whatever the model says.
    Null and empty texts have no statements; repeated rows are scanned each.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)

    def chances(m: Model, lines: list[list[bytes]]) -> np.ndarray:
        z = m.logits(lines) * m.sharpness if lines else np.zeros((0, len(m.families)))
        p = np.exp(z - z.max(axis=1, keepdims=True, initial=-1e9))
        return p / p.sum(axis=1, keepdims=True)

    def with_wrapped(m: Model, where: list, lines: list[list[bytes]], rows: list[tuple]) -> list[tuple]:
        """``rows`` and the statements over several lines, which replace the unknown ones of their lines."""
        named = {(i, k) for i, k, family, *_ in rows if family != "unknown"}
        bare = [_uncommented(line) for line in lines]
        found, first = [], 0
        while first < len(lines):
            end = first + 1
            while bare[first] and end < len(lines) and bare[end] and where[end][:2] == (where[end - 1][0], where[end - 1][1] + 1):
                end += 1
            if end - first > 1:
                found += [(first + a, first + b, family, shared) for a, b, family, shared in _wrapped(bare[first:end])]
            first = end
        p = chances(m, [[w for line in bare[a:b] for w in line] for a, b, _, _ in found])
        taken, more = set(), []
        for n in sorted(range(len(found)), key=lambda n: -found[n][3]):
            a, b, family, shared = found[n]
            own, chance = {where[r][:2] for r in range(a, b)}, float(p[n, m.families.index(family)])
            if chance >= CERTAIN and not own & (named | taken):
                taken |= own
                more.append((*where[a][:2], family, chance, shared, b"\n".join(where[r][2] for r in range(a, b)).decode()))
        return sorted([r for r in rows if r[:2] not in taken] + more)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = held.value
        shown = {f: _examples(f) for f in EXAMPLES}
        none, unknown = len(m.families) - 1, m.families.index("unknown")
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.slice(at, 1000)
                where, lines = [], []
                for i, t in enumerate(some["text"].to_pylist()):
                    for k, part in enumerate((t or "").encode().split(b"\n")):
                        if part:
                            where.append((i, k, part))
                            lines.append(_words(part))
                rows = []
                p = chances(m, lines)
                tags = {r: tag for r, line in enumerate(lines) if TAG in line and (tag := _tagged(line))}
                for r in sorted({*np.flatnonzero(p[:, none] < 1 - CERTAIN).tolist(), *tags}):
                    # the model chooses between the families that an example confirms, and unknown
                    like = np.array([_confirmed(f, lines[r], shown[f]) for f in m.families[:none]])
                    may = p[r, :none] * ((like >= SHARED) | (np.arange(none) == unknown))
                    best, whole = int(may.argmax()), may.sum()
                    chance, shared = float(may[best] / whole) if whole else 0.0, float(like[best])
                    family = tags.get(r, m.families[best] if chance >= CERTAIN else "unknown")
                    if r not in tags and family == "unknown" and not {b"license", b"licensed", b"licence", b"licenced", b"copyright", b"rights"} & set(lines[r]):
                        continue
                    i, k, part = where[r]
                    rows.append((i, k, family, chance, shared, part.decode()))
                rows = with_wrapped(m, where, lines, rows)
                rows = [(some["id"][i].as_py(), *rest) for i, *rest in rows]
                if rows:
                    types = [some["id"].type, pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["id", "line", "family", "probability", "shared", "statement"])

    source = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, line long, family string, probability double, shared double, statement string"
    return source.mapInArrow(find, schema).withColumnRenamed("id", doc_id)
