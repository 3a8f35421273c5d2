"""Counterparties and their agency ratings: nesting, XML and text export, checks.

The counterparty import reads the counterparty and rating feeds by position,
nests every counterparty's valid ratings into it as a list and exports each
counterparty line as one XML record. Matching is exact: ids compare with case
and spaces, and ratings without a counterparty are dropped (see
:func:`orphan_ratings` for what that drops).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from nestloom.functions.text import PAREN, record_text
from nestloom.functions.xml import render_xml, xml_attribute_escape, xml_element
from nestloom.operators.near_keys import nearest_keys
from nestloom.operators.nest import attach, group_children, nest
from nestloom.operators.partitioning import rebalance
from nestloom.plans.common import parsed_feed, write_quarantine
from nestloom.sinks.pieces import write_markup_pieces
from nestloom.sinks.text import write_lines, write_table
from nestloom.sources.feeds import COUNTERPARTY, RATING
from nestloom.sources.tables import read_table

RATING_FIELDS = list(RATING.fields)
#: What an exported rating shows: all but the id, which its counterparty has.
SHOWN_RATING_FIELDS = RATING_FIELDS[1:]


def counterparty_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid counterparty lines as ``(line_id, id, name, type)``."""
    return parsed_feed(spark, data_dir, COUNTERPARTY)


def rating_rows(spark: SparkSession, data_dir: str, keep=("line_id",)) -> DataFrame:
    """Valid rating lines as ``(line_id, counterpartyId, type, grade, validFrom, validTill)``."""
    return parsed_feed(spark, data_dir, RATING, keep=keep)


def nest_ratings_into(counterparties: DataFrame, ratings: DataFrame, empty_if_missing: bool = True, fields: list[str] = RATING_FIELDS) -> DataFrame:
    """Nest each counterparty's ratings as ``ratings``, a list of rating records with these ``fields``.

    Ratings are sorted by the whole record; within one counterparty that is
    type, grade, validFrom, validTill in code point order.
    """
    return nest(
        counterparties,
        ratings,
        on="id",
        into="ratings",
        child_key="counterpartyId",
        value=fields,
        empty_if_missing=empty_if_missing,
    )


def nest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid counterparty line with its ratings as a list; ``[]`` when none."""
    return nest_ratings_into(counterparty_rows(spark, data_dir), rating_rows(spark, data_dir))


def left_outer_join_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparty lines left-joined to their grouped ratings; null when none."""
    return nest_ratings_into(
        counterparty_rows(spark, data_dir), rating_rows(spark, data_dir), empty_if_missing=False
    )


def nest_replaces_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nesting the ratings again into already nested records replaces each list."""
    ratings = rating_rows(spark, data_dir)
    once = nest_ratings_into(counterparty_rows(spark, data_dir), ratings)
    return nest_ratings_into(once, ratings)


def collect_ratings_per_counterparty(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid rating records of each counterparty id as one list, repeats kept."""
    return group_children(
        rating_rows(spark, data_dir),
        "counterpartyId",
        value=RATING_FIELDS,
        into="ratings",
        key_names=["counterpartyId"],
        count="n",
    )


def group_ratings_by_counterparty_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings grouped by (counterparty id, agency name upper-cased)."""
    ratings = rating_rows(spark, data_dir)
    return group_children(
        ratings,
        [ratings["counterpartyId"], F.upper(ratings["type"])],
        value=RATING_FIELDS,
        into="ratings",
        key_names=["counterpartyId", "agency"],
        count="n",
    )


# ---------------------------------------------------------------- XML export

def counterparty_xml(records: DataFrame, extra: list[Column] | None = None) -> Column:
    """One XML line per nested counterparty record.

    ``<counterparty><id/><name/><type/><ratings><rating>...</rating></ratings></counterparty>``
    with each rating's counterpartyId left out and ``<ratings/>`` for an
    empty list. ``extra`` fragments are placed after the ratings.
    """
    parts = [
        render_xml(records, F.col(name), name, {"ratings": "rating"}, hide={"counterpartyId"})
        for name in ("id", "name", "type", "ratings")
    ]
    return F.concat(F.lit("<counterparty>"), *parts, *(extra or []), F.lit("</counterparty>"))


def ratings_xml(ratings: DataFrame) -> DataFrame:
    """One row for each rated id: ``counterpartyId``, ``n_ratings`` and the element ``ratings``."""
    lists = group_children(ratings, "counterpartyId", value=SHOWN_RATING_FIELDS, into="ratings")
    return lists.select("counterpartyId", F.size("ratings").alias("n_ratings"), render_xml(lists, F.col("ratings"), "ratings", {"ratings": "rating"}).alias("ratings"))


def attach_ratings_xml(counterparties: DataFrame, elements: DataFrame) -> DataFrame:
    """Add ``n_ratings`` and the element ``ratings`` to each counterparty from the rows of :func:`ratings_xml`."""
    return attach(counterparties, elements, "id", "counterpartyId", {"n_ratings": F.lit(0), "ratings": F.lit("<ratings/>")})


def with_ratings_xml(counterparties: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``n_ratings`` and the element ``ratings`` to each counterparty.

    An id's list of ratings becomes text before it meets the counterparties: one
    id may have a large share of all ratings, and its list would be copied often.
    """
    return attach_ratings_xml(counterparties, ratings_xml(ratings))


def record_xml(*lists: str) -> Column:
    """The XML line of a counterparty whose ``lists`` are elements already."""
    fields = [xml_element(name, StringType(), name) for name in ("id", "name", "type")]
    return F.concat(F.lit("<counterparty>"), *fields, *lists, F.lit("</counterparty>"))


def finished_records(counterparties: DataFrame, elements: DataFrame) -> DataFrame:
    """The export's records from counterparties and the rows of :func:`ratings_xml`."""
    kept = [name for name in counterparties.columns if name not in ("name", "type")]
    return attach_ratings_xml(counterparties, elements).select(*kept, "n_ratings", record_xml("ratings").alias("xml"))


def export_records(counterparties: DataFrame, ratings: DataFrame) -> DataFrame:
    """The export's records: the columns of ``counterparties`` but name and type, then ``n_ratings`` and ``xml``."""
    return finished_records(counterparties, ratings_xml(ratings))


def counterparty_import_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counterparty import: ``(line_id, id, n_ratings, xml)`` per valid counterparty line."""
    return export_records(counterparty_rows(spark, data_dir), rating_rows(spark, data_dir, keep=()))


def import_counterparties(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    quarantine_dir: str | None = None,
    partitions: int | None = None,
    compression: str | None = None,
) -> None:
    """Run the counterparty import job: XML lines into ``out_dir``.

    A record is read back by one task, however long it is. With a ``compression``
    such as ``gzip`` that task reads far fewer bytes, as markup repeats itself;
    one task then reads each file.

    Malformed counterparty and rating lines go to ``quarantine_dir`` as a
    table of ``(feed, line_id, reason, line)``. Both folders are replaced on
    a rerun.
    """
    xml = counterparty_import_xml(spark, data_dir)
    write_lines(xml, "xml", out_dir, partitions=partitions, compression=compression)
    if quarantine_dir:
        write_quarantine(spark, data_dir, (COUNTERPARTY, RATING), quarantine_dir)


def counterparty_pieces(counterparties: DataFrame, ratings: DataFrame) -> DataFrame:
    """The export's records in pieces: ``line_id``, ``part``, the rating's fields and ``text``.

    Part 0 opens a record, part 1 holds one rating and part 2 closes it. No list
    of ratings is built, so a counterparty may have any number of them.
    """
    fields = [F.col(name) for name in SHOWN_RATING_FIELDS]
    head = F.concat(F.lit("<counterparty>"), *(render_xml(counterparties, F.col(name), name) for name in ("id", "name", "type")))
    rated = ratings.select(F.col("counterpartyId").alias("_rated")).distinct()
    parents = counterparties.join(rated, counterparties["id"] == rated["_rated"], "left").select("line_id", head.alias("head"), F.col("_rated").isNotNull().alias("rated"))
    none = [F.lit("").alias(name) for name in SHOWN_RATING_FIELDS]
    opening = parents.select("line_id", F.lit(0).alias("part"), *none, F.concat("head", F.when(F.col("rated"), "<ratings>").otherwise("<ratings/>")).alias("text"))
    closing = parents.select("line_id", F.lit(2).alias("part"), *none, F.concat(F.when(F.col("rated"), "</ratings>").otherwise(""), F.lit("</counterparty>")).alias("text"))
    rating = render_xml(ratings, F.struct(*SHOWN_RATING_FIELDS), "rating")
    lines = ratings.select("counterpartyId", *fields, rating.alias("text"))
    children = counterparties.select("line_id", "id").join(lines, F.col("id") == F.col("counterpartyId")).select("line_id", F.lit(1).alias("part"), *fields, "text")
    return opening.unionByName(children).unionByName(closing)


def import_counterparties_in_pieces(spark: SparkSession, data_dir: str, out_dir: str, partitions: int | None = None) -> None:
    """The counterparty import for records of any size: the same lines as :func:`import_counterparties`, written piece by piece."""
    ratings = rating_rows(spark, data_dir, keep=())
    pieces = counterparty_pieces(counterparty_rows(spark, data_dir), ratings)
    write_markup_pieces(pieces, "line_id", ["part", *SHOWN_RATING_FIELDS], "text", out_dir, partitions)


def counterparty_text_lines(spark: SparkSession, data_dir: str, label: str = "Counterparty",
                            rating_label: str = "Rating") -> DataFrame:
    """Each nested counterparty as ``Counterparty(id=.., ..., ratings=[Rating(...), ...])``."""
    records = nest_ratings(spark, data_dir)
    record = F.struct("id", "name", "type", "ratings")
    dtype = records.select(record.alias("r")).schema["r"].dataType
    line = record_text(record, dtype, label, style=PAREN, labels={"ratings": rating_label})
    return records.select("line_id", line.alias("line"))


def export_counterparty_text(spark: SparkSession, data_dir: str, out_dir: str,
                             partitions: int | None = None) -> None:
    """Write the counterparty text lines into ``out_dir``, replacing earlier output."""
    write_lines(counterparty_text_lines(spark, data_dir), "line", out_dir, partitions=partitions)


def write_nested_counterparties(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the nested counterparty records as a Parquet table."""
    write_table(nest_ratings(spark, data_dir), out_dir)


# ------------------------------------------------------------ feed checks

def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings whose counterparty id matches no valid counterparty line exactly.

    ``near_match`` tells whether an id matches after trimming white space
    and ignoring case, the usual cause of such a miss.
    """
    ratings = rating_rows(spark, data_dir, keep=("line_id", "file_name"))
    # Not made distinct first: Spark can then split the partition of a hot id.
    ids = counterparty_rows(spark, data_dir).select("id")
    orphans = ratings.join(ids, ratings["counterpartyId"] == ids["id"], "left_anti")
    near_ids = ids.select(_loose_key(F.col("id")).alias("loose")).distinct()
    with_loose = orphans.withColumn("_loose", _loose_key(F.col("counterpartyId")))
    joined = with_loose.join(near_ids, with_loose["_loose"] == near_ids["loose"], "left")
    return joined.select(
        "line_id",
        F.col("counterpartyId").alias("counterparty_id"),
        "file_name",
        F.col("loose").isNotNull().alias("near_match"),
    )


def orphan_id_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids in ratings and loans that no counterparty has, with the delivered ids that they most likely mean.

    Those are all at the smallest distance, up to two typing mistakes away. An
    id without one has a single row with null. ``ratings`` and ``loans`` count
    what would be found again.
    """
    known = counterparty_rows(spark, data_dir).select("id")
    rated = rating_rows(spark, data_dir).groupBy(F.col("counterpartyId").alias("id")).agg(F.count(F.lit(1)).alias("ratings"))
    lent = read_table(spark, data_dir, "loans").where("counterparty_id is not null")
    lent = lent.groupBy(F.col("counterparty_id").alias("id")).agg(F.count(F.lit(1)).alias("loans"))
    orphans = rated.join(lent, "id", "full").join(known, "id", "left_anti").na.fill(0, ["ratings", "loans"])
    return orphans.join(nearest_keys(orphans.select("id"), known, into="suggested_id"), "id", "left").select("id", "suggested_id", "distance", "ratings", "loans")


def _loose_key(c: Column) -> Column:
    """An id with leading and trailing white space removed, lower-cased."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def duplicate_counterparty_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counterparty ids delivered on two or more valid lines."""
    rows = counterparty_rows(spark, data_dir)
    grouped = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sort_array(F.collect_set("name")).alias("names"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )
    return grouped.where(F.col("lines") >= 2).select(
        "id", "lines", F.size("names").cast("int").alias("distinct_names"), "names",
        "first_line_id", "last_line_id",
    )


def counterparty_type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types used by valid counterparty lines against the declared type code list."""
    used = counterparty_rows(spark, data_dir).groupBy("type").agg(F.count(F.lit(1)).alias("lines"))
    # The code list is a fixed set of a few declared types.
    codes = read_table(spark, data_dir, "counterparty_types").select(
        F.col("type_key"), F.col("ordinal")
    )
    joined = used.join(codes, used["type"] == codes["type_key"], "full_outer")
    return joined.select(
        F.coalesce(F.col("type"), F.col("type_key")).alias("type"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.col("type_key").isNotNull().alias("in_list"),
        F.col("ordinal"),
    )


def type_list_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type code list as one enumeration XML document per domain."""
    codes = read_table(spark, data_dir, "counterparty_types")
    grouped = group_children(codes, "domain", value=F.struct("ordinal", "type_key"), into="keys",
                             key_names=["domain"])
    items = F.array_join(
        F.transform(
            F.col("keys"),
            lambda k: F.concat(F.lit('<enum key="'), xml_attribute_escape(k.getField("type_key")),
                               F.lit('"></enum>')),
        ),
        "",
    )
    xml = F.concat(
        F.lit('<?xml version="1.0" encoding="UTF-8"?>'),
        F.lit('<enums domain="'), xml_attribute_escape(F.col("domain")), F.lit('">'),
        items,
        F.lit("</enums>"),
    )
    return grouped.select("domain", F.size("keys").cast("int").alias("n_keys"), xml.alias("xml"))


XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'


def counterparty_document_xml(spark: SparkSession, data_dir: str, records_per_document: int = 10_000) -> DataFrame:
    """The counterparty XML records wrapped into enveloped documents, one row for each.

    Each document is ``<?xml ...?><counterparties>...</counterparties>`` on
    one line and holds the records of one band of ``records_per_document``
    consecutive line ids, in line id order, so no document grows with the
    data set and no global ordering is needed.
    """
    band = F.floor(F.col("line_id") / F.lit(records_per_document))
    grouped = counterparty_import_xml(spark, data_dir).groupBy(band).agg(F.sort_array(F.collect_list(F.struct("line_id", "xml"))).alias("records"))
    body = F.array_join(F.col("records").getField("xml"), "")
    return grouped.select(F.concat(F.lit(XML_DECLARATION + "<counterparties>"), body, F.lit("</counterparties>")).alias("xml"))


def export_counterparty_documents(spark: SparkSession, data_dir: str, out_dir: str,
                                  records_per_document: int = 10_000) -> None:
    """Write the records as XML documents into ``out_dir``, replacing it: one file each, with about ``records_per_document`` records.

    A document's records stand on lines of their own between its opening and
    closing line, so no document is built as one value.
    """
    records = counterparty_import_xml(spark, data_dir)
    files = max(1, -(-counterparty_rows(spark, data_dir).count() // records_per_document))
    file_no = F.pmod(F.xxhash64("line_id"), F.lit(files)).cast("int")
    envelope = spark.range(files).select(F.col("id").cast("int").alias("file_no"), F.explode(F.array(
        F.struct(F.lit(0).alias("part"), F.lit(XML_DECLARATION + "<counterparties>").alias("value")),
        F.struct(F.lit(2).alias("part"), F.lit("</counterparties>").alias("value")),
    )).alias("line")).select("file_no", "line.*")
    lines = records.select(file_no.alias("file_no"), F.lit(1).alias("part"), F.col("xml").alias("value")).union(envelope)
    lines.repartitionById(files, "file_no").sortWithinPartitions("file_no", "part").select("value").write.mode("overwrite").text(out_dir)


def rebalance_partitions(spark: SparkSession, data_dir: str, partitions: int = 3) -> DataFrame:
    """Parsed counterparty records spread evenly over ``partitions`` partitions."""
    return rebalance(counterparty_rows(spark, data_dir), partitions)
