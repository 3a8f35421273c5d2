"""The text operators applied to the stored tables ``documents`` and ``embeddings`` of a data set folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestloom.llm import context_tree, count_vectors, dart_minhash, languages, licenses, mixing, neighbours, packing, paragraphs, pseudonyms, sketches, token_alignment, whitening
from nestloom.sources.tables import read_table


def _remainder(doc_id: str, parts: int) -> Column:
    """Splits documents into ``parts`` fixed folds by their id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a context tree and under word counts, learnt from six of seven folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_remainder("doc_id", 7) == 2, F.lit(False))
    model = context_tree.train(docs, learn=~held_out)
    return context_tree.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "bits_per_byte",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 1024, with the vocabulary in ``TOKENIZER_DIR``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(docs, vocabulary).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3, 1, 2, 3, ... in the order of their names."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    mixed = mixing.mix(docs, (F.row_number().over(by_name) - 1) % 3 + 1)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "finish")


def _with_next(docs: DataFrame, *columns: str, rows: int = 2000, most: int = 4096) -> DataFrame:
    """Adds ``next_<column>`` of the document with the next lower id; the lowest is followed by the highest.

    Ids are cut into ranges of about ``rows`` documents, or ``most`` ranges of
    equal size. Each border is the highest id of its range, so its document is
    known without a join; it also goes to the end of the range above, where it
    is the next one. Texts are shuffled once.
    """
    n = docs.count()
    if not n:
        return docs.select("*", *(F.col(c).alias(f"next_{c}") for c in columns))
    parts, step = min(-(-n // rows), most), 64

    def part(borders: list[int]) -> Column:
        """How many borders are below the id; it is looked up among every 64th first."""
        coarse, fine = (F.lit(found or [None]).cast("array<long>") for found in (borders[step - 1 :: step], borders))
        below = lambda found: F.size(F.filter(found, lambda border: border < F.col("doc_id")))
        return below(coarse) * step + below(F.slice(fine, below(coarse) * step + 1, step))

    # percentiles are found as doubles, so the highest id in each of their ranges is looked up
    near = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [1.0], 10 * parts)).first()[0]
    highest = docs.where("doc_id is not null").groupBy(part(sorted(set(near or []))).alias("part")).agg(F.max("doc_id").alias("id")).collect()
    borders = sorted(r["id"] for r in highest)
    docs, fine = docs.withColumn("part", part(borders)), F.lit(borders or [None]).cast("array<long>")
    follows = F.when(F.get(fine, F.col("part")) == F.col("doc_id"), (F.col("part") + 1) % max(len(borders), 1))
    placed = docs.withColumn("also", follows).withColumn("place", F.explode(F.array_compact(F.array(
        F.struct("part", F.lit(False).alias("guest")), F.when(F.col("also").isNotNull(), F.struct(F.col("also").alias("part"), F.lit(True).alias("guest")))
    ))))
    order = Window.partitionBy("place.part").orderBy("place.guest", F.desc("doc_id"))
    found = placed.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return found.where(~F.col("place.guest")).drop("place", "also", "part")


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited text, whose second half is the start of the next document."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select("doc_id", text.alias("text"))
    found = _with_next(docs.withColumn("sketch", sketches.sketch(F.col("text"))), "text", "sketch")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next_text", F.lit(1), half))
    found = found.withColumn("edited", edited).withColumn("edited_sketch", sketches.sketch(F.col("edited")))

    def likeness(other: str) -> Column:
        return F.when(F.col("sketch") == F.col(other), 1.0).otherwise(sketches.containment(F.col("sketch"), F.col(other)))

    return found.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        sketches.as_text(F.col("sketch")).alias("fingerprint"), sketches.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness("edited_sketch").alias("near_edited"), likeness("next_sketch").alias("near_next"),
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str, key: str = "demonstration key") -> DataFrame:
    """Every document with its personal numbers, dates and addresses replaced by pseudonyms."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, key)


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The paragraphs that several documents share, with the one of each class that stays."""
    return paragraphs.repeated_paragraphs(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near-duplicates and whether it is the one to keep."""
    return dart_minhash.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learnt from the labels of three of four folds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    found = languages.label(docs, languages.train(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence statements of all documents with their licence families."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return licenses.scan(docs, licenses.train(docs))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's tokens by a byte-level and a piece vocabulary in ``TOKENIZER_DIR`` fit together."""
    docs, folder = read_table(spark, data_dir, "documents").select("doc_id", "text"), os.environ["TOKENIZER_DIR"]
    return token_alignment.align(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's whitened coordinates on the four principal components."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id that links of 85 % common word runs lead to."""
    return count_vectors.similar_sets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
