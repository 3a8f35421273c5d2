"""Labels the languages of texts, also of mixed ones, span by span.

The script of a word narrows the languages that it may be of. Scores of its
letter triples, learnt from labelled texts, rate the others. Viterbi's
algorithm then finds the likeliest sequence of languages, where each switch
costs a penalty, so single odd words don't make spans of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: About so many labelled texts of each language are learnt from.
SAMPLE = 3000
FEATURES = 1 << 16
#: Natural logarithm of how much less likely a switch between two words is than none.
SWITCH = 12.0
#: A language has a script if this share of its words is written in it.
SCRIPT_SHARE = 0.02
#: First code points of Unicode ranges and the script of their letters.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"), (0x0600, "arabic"),
    (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "oriya"), (0x0B80, "tamil"),
    (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"),
    (0x0F00, "tibetan"), (0x1000, "burmese"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1780, "khmer"),
    (0x1800, "mongolian"), (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"),
    (0xFF00, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0x10000, "other"), (0x20000, "han"),
]
_NAMES = sorted({name for _, name in SCRIPTS})
#: Code points from here on are not told apart.
_KNOWN = 0x32000
#: Code points of white space.
_BLANKS = [i for i in range(0x3001) if chr(i).isspace()]


@dataclass
class Model:
    """``scores``: log-probability of each letter triple by language; ``allowed``: scripts by language."""

    languages: list[str]
    scores: np.ndarray
    allowed: np.ndarray


@lru_cache(1)
def _characters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each code point: whether it is a letter, its script, and whether it is white space."""
    letter = np.fromiter((chr(i).isalpha() for i in range(_KNOWN)), bool, _KNOWN)
    starts = [s for s, _ in SCRIPTS] + [_KNOWN]
    return letter, np.repeat([_NAMES.index(name) for _, name in SCRIPTS], np.diff(starts)), np.isin(np.arange(_KNOWN), _BLANKS)


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts: words of each text; a feature of each character (its triple, or ``FEATURES`` if it is no
    letter) and where each word's begin; letters and script of each word."""
    letter, script, white = _characters()
    points = np.frombuffer((" " + "\n".join(texts).lower() + "\n ").encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.minimum(points, _KNOWN - 1)
    is_letter = letter[points]
    shown = np.where(is_letter, points, 32).astype(np.uint64)
    code = (shown[:-2] * np.uint64(0x9E3779B1) + shown[1:-1]) * np.uint64(0x85EBCA6B) + shown[2:]
    feature = np.where(is_letter[1:-1], ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64), FEATURES)
    blank = white[points[1:-1]]
    starts = np.flatnonzero(~blank & np.append(True, blank[:-1]))
    borders = np.cumsum(np.fromiter((len(t.lower()) if not t.isascii() else len(t) for t in texts), np.int64, len(texts)) + 1)
    sizes = np.diff(np.searchsorted(starts, borders), prepend=0)
    if not len(starts):
        return sizes, feature, starts, starts, starts
    letters = np.add.reduceat(is_letter[1:-1].astype(np.int32), starts)
    scripts = np.maximum.reduceat(np.where(is_letter[1:-1], script[points[1:-1]], -1), starts)
    return sizes, feature, starts, letters, scripts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            _, feature, _, _, scripts = _features(own)
            n = np.append(np.bincount(feature, minlength=FEATURES)[:FEATURES], np.bincount(scripts[scripts >= 0], minlength=len(_NAMES)))
            at = np.flatnonzero(n)
            yield pa.record_batch({"lang": pa.array([lang] * len(at), pa.string()), "feature": at, "n": n[at]})


def train(docs: DataFrame, learn: Column | None = None, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> Model:
    """Learn from about ``sample`` texts of each language where ``learn`` holds, chosen by a hash of the text.

    Rows without text or language teach nothing.
    """
    rows = docs.where(F.lit(True) if learn is None else learn).where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    rows = rows.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return Model([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, len(_NAMES)), bool))
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, sample / n))])
    some = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))
    found = some.mapInArrow(_count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts)
    table = np.zeros((FEATURES + len(_NAMES), len(languages)))
    table[found["feature"], found["lang"].map({x: i for i, x in enumerate(languages)})] = found["n"]
    triples, scripts = table[:FEATURES] + 0.1, table[FEATURES:].T
    return Model(languages, np.log(triples / triples.sum(axis=0)).astype(np.float32), scripts > SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True))


def _scored(texts: list[str], model: Model, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and the scores by language and letters of each word."""
    sizes, feature, starts, letters, scripts = _features(texts)
    if not len(starts):
        return sizes, np.zeros((0, len(model.languages)), np.float32), letters
    found = np.add.reduceat(scores[feature], starts, axis=0)
    if not model.allowed.all(axis=0)[scripts[scripts >= 0]].all():
        allowed = model.allowed[:, scripts].T
        found = np.where(allowed | ~allowed.any(axis=1, keepdims=True), found, found.min(axis=1, keepdims=True) - 50)
    found[letters == 0] = 0
    return sizes, found, letters


def viterbi(scores: np.ndarray, sizes: np.ndarray, penalty: float = SWITCH) -> np.ndarray:
    """The likeliest language of each word; texts lie one after another in ``scores``, and go forward word by word together."""
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    starts, ends = starts[order], sizes[order]
    longest = int(ends[0]) if len(ends) else 0
    active = np.searchsorted(-ends, -np.arange(longest), side="left")  # texts longer than so many words
    switched = np.zeros(scores.shape, bool)
    best = np.zeros(len(scores), np.int64)
    now = np.zeros((len(ends), scores.shape[1]), np.float32)
    for t in range(longest):
        a = active[t]
        at, old = starts[:a] + t, now[:a]
        if t:
            top = old.argmax(axis=1)
            jump = old[np.arange(a), top][:, None] - np.float32(penalty)
            best[at - 1] = top
            switched[at] = old < jump
            old = np.maximum(old, jump)
        now[:a] = old + scores[at]
    out = np.zeros(len(scores), np.int64)
    state = now.argmax(axis=1) if scores.shape[1] else np.zeros(len(ends), np.int64)
    for t in range(longest - 1, -1, -1):
        a = active[t]
        at, own = starts[:a] + t, state[:a]
        out[at] = own
        if t:
            state[:a] = np.where(switched[at, own], best[at - 1], own)
    return out


def _ranges(texts: list[str], size: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that hold about ``size`` characters together."""
    start = held = 0
    for i, t in enumerate(texts):
        if held and held + len(t) > size:
            yield start, i
            start, held = i, 0
        held += len(t) + 1
    if start < len(texts):
        yield start, len(texts)


def label(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: the id, ``lang_pred``, ``score`` and ``spans``.

    ``doc_id`` may name a column of any type, also a struct of the whole row;
    ``text`` is then looked up in it if it is no column of ``docs``.
    ``lang_pred`` is the language with most letters and ``score`` its share of
    all letters; ``und`` and 0 if the text is null, has no letter, or nothing
    was learnt. ``spans`` lists the text's stretches in one language: ``lang``,
    ``start`` (word number from 0) and ``words``.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    names = pa.array([*model.languages, "und"], pa.string())
    n, inside = len(model.languages), text not in docs.columns

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = held.value
        scores = np.vstack([model.scores, np.zeros((1, n), np.float32)])
        for batch in batches:
            texts = [t or "" for t in (batch["id"].field(text) if inside else batch["text"]).to_pylist()]
            for start, stop in _ranges(texts, 32_000_000 // max(n, 4)):
                parts = [_scored(texts[start + a : start + b], model, scores) for a, b in _ranges(texts[start:stop], 1_000_000 // max(n, 4))]
                sizes, found, count = (np.concatenate([p[i] for p in parts]) for i in range(3))
                of = np.repeat(np.arange(len(sizes)), sizes)
                lang = viterbi(found, sizes) if n else np.zeros(len(of), np.int64)
                letters = np.bincount(of * (n or 1) + lang, count if n else np.zeros(len(of)), len(sizes) * (n or 1)).reshape(len(sizes), -1)
                total, top = letters.sum(axis=1), letters.argmax(axis=1)
                begins = np.ones(len(lang), bool)
                begins[1:] = (lang[1:] != lang[:-1]) | (of[1:] != of[:-1])
                begins = np.flatnonzero(begins)
                words = np.diff(np.append(begins, len(lang)))
                first = (np.cumsum(sizes) - sizes)[of[begins]]
                spans = pa.StructArray.from_arrays([names.take(pa.array(lang[begins])), pa.array(begins - first), pa.array(words)], ["lang", "start", "words"])
                offsets = np.searchsorted(of[begins], np.arange(len(sizes) + 1)).astype(np.int32)
                yield pa.record_batch({
                    "id": batch["id"][start:stop], "lang_pred": names.take(pa.array(np.where(total > 0, top, n))),
                    "score": np.where(total > 0, letters.max(axis=1) / np.maximum(total, 1), 0.0), "spans": pa.ListArray.from_arrays(offsets, spans),
                })
            pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(doc_id).alias("id"), *([] if inside else [F.col(text).alias("text")]))
    added = StructType.fromDDL("lang_pred string, score double, spans array<struct<lang:string,start:long,words:long>>")
    return rows.mapInArrow(find, StructType([rows.schema["id"], *added])).withColumnRenamed("id", doc_id)
