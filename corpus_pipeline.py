"""Prepares a corpus for training: every stage works on the documents that the one before has kept.

``STAGES`` lists each stage's name and function; ``run`` applies them to the
stored table ``documents`` of a data set folder.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestloom.llm import dart_minhash, languages, mixing, packing, pseudonyms
from nestloom.llm.common import stored
from nestloom.sources.tables import read_table


def _numbered(docs: DataFrame) -> tuple[DataFrame, str, list[str]]:
    """Adds a number for each row; its column's name; and the columns in which rows of one repeated document agree.

    Ids may be null or repeat, so they don't tell rows apart.
    """
    row = _unused(docs, "row")
    return docs.withColumn(row, F.xxhash64("doc_id", "source", "text")), row, [row, "doc_id", "source", "text"]


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have yet."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name += "_"
    return name


def _with_values(docs: DataFrame, columns: list[str], **values: Column) -> DataFrame:
    """The ``columns`` of the rows held in ``doc``, some of them with new values."""
    return docs.select(*((values[c] if c in values else F.col("doc")[c]).alias(c) for c in columns))


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out null texts and those without letters; set ``lang`` to the language found.

    Where no document has both a text and a language to learn from, ``lang`` stays as it is.
    """
    found = languages.label(docs.select(F.struct(*docs.columns).alias("doc")), languages.train(docs), "doc")
    named = F.col("score") > 0
    kept = found.where(named | F.col("doc.text").rlike(r"\p{L}"))
    return _with_values(kept, docs.columns, lang=F.coalesce(F.when(named, F.col("lang_pred")), F.col("doc.lang")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, and one of each repeated row."""
    rows, row, same = _numbered(docs)
    kept = dart_minhash.near_duplicates(rows, row).where("keep").select(row)
    return rows.join(kept, row, "left_semi").dropDuplicates(same).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms for personal numbers, dates and addresses.

    The key is read from ``PSEUDONYM_KEY``. Without one, each run makes its own,
    so values stay linked within the run only and nobody can undo them.
    """
    key = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
    found = pseudonyms.pseudonymize(docs.select(F.struct(*docs.columns).alias("doc"), "text"), key)
    return _with_values(found, docs.columns, text=F.col("text"), n_chars=F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to weights of 1, 2, 3, 1, 2, 3, ... in the order of their names; a document can come up to three times."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    rows, row, same = _numbered(docs)
    copies = _unused(rows, "copies")
    taken = mixing.mix(rows, (F.row_number().over(by_name) - 1) % 3 + 1, row).where("copies > 0")
    taken = taken.groupBy(row).agg(F.sum("copies").cast("int").alias(copies))
    repeated = rows.join(taken, row).dropDuplicates(same)
    return repeated.withColumn(copies, F.explode(F.sequence(F.lit(1), copies))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences of at most 1024, with the vocabulary in ``TOKENIZER_DIR``."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``data_dir``; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
