"""XML and text export of counterparties and loans; writing, rerunning and reading back."""

from __future__ import annotations

import datetime as dt
import os
import time
import xml.etree.ElementTree as ET
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from nestloom.plans import counterparties
from nestloom.sources.xml_lines import parse_counterparty_xml
from tests.tables import make_data_dir

# Made-up counterparties and ratings for the tests.
COUNTERPARTIES = ["C1;Nord & Süd ;Insurance", "C2;Harbour Trust, Ltd;Corporation", "C3;People's Fund – East;n/a",
                  "C4;A <b> \"q\";Bank;legacy"]
RATINGS = [
    "C1;AgencyB;AA-;2020-03-01;2020-09-30",
    "C1;AgencyA;A1;2020-01-01;2020-06-30",
    "C2;AgencyA;B2;2021-01-01;2021-12-31",
    "C9;AgencyA;C;2021-01-01;2021-12-31",
    "c2 ;AgencyA;C;2021-01-01;2021-12-31",
]

EXPECTED_XML = {
    "C1": "<counterparty><id>C1</id><name>Nord &amp; Süd </name><type>Insurance</type><ratings>"
          "<rating><type>AgencyA</type><grade>A1</grade><validFrom>2020-01-01</validFrom><validTill>2020-06-30</validTill></rating>"
          "<rating><type>AgencyB</type><grade>AA-</grade><validFrom>2020-03-01</validFrom><validTill>2020-09-30</validTill></rating>"
          "</ratings></counterparty>",
    "C2": "<counterparty><id>C2</id><name>Harbour Trust, Ltd</name><type>Corporation</type><ratings>"
          "<rating><type>AgencyA</type><grade>B2</grade><validFrom>2021-01-01</validFrom><validTill>2021-12-31</validTill></rating>"
          "</ratings></counterparty>",
    "C3": "<counterparty><id>C3</id><name>People's Fund – East</name><type>n/a</type><ratings/></counterparty>",
    "C4": "<counterparty><id>C4</id><name>A &lt;b&gt; \"q\"</name><type>Bank</type><ratings/></counterparty>",
}


@pytest.fixture(scope="module")
def cp_data(spark, tmp_path_factory):
    return make_data_dir(spark, str(tmp_path_factory.mktemp("cp")), counterparty_lines=COUNTERPARTIES,
                         rating_lines=RATINGS)


def test_counterparty_xml_lines(spark, cp_data):
    rows = {r.id: r for r in counterparties.counterparty_import_xml(spark, cp_data).collect()}
    assert {k: r.xml for k, r in rows.items()} == EXPECTED_XML
    assert {k: r.n_ratings for k, r in rows.items()} == {"C1": 2, "C2": 1, "C3": 0, "C4": 0}


def test_xml_lines_parse_back(spark, cp_data):
    for r in counterparties.counterparty_import_xml(spark, cp_data).collect():
        root = ET.fromstring(r.xml)
        assert root.tag == "counterparty" and root.find("id").text == r.id
        assert len(root.find("ratings")) == r.n_ratings


def test_orphans_and_near_matches(spark, cp_data):
    rows = {r.counterparty_id: r.near_match for r in counterparties.orphan_ratings(spark, cp_data).collect()}
    assert rows == {"C9": False, "c2 ": True}


def test_counterparty_text_line(spark, cp_data):
    rows = {r.line_id: r.line for r in counterparties.counterparty_text_lines(spark, cp_data).collect()}
    assert rows[2] == ("Counterparty(id=C2, name=Harbour Trust, Ltd, type=Corporation, ratings=[Rating(counterpartyId=C2, "
                       "type=AgencyA, grade=B2, validFrom=2021-01-01, validTill=2021-12-31)])")
    assert rows[3] == "Counterparty(id=C3, name=People's Fund – East, type=n/a, ratings=[])"


def test_quarantine_table_written_with_the_import(spark, tmp_path):
    data = make_data_dir(spark, str(tmp_path / "d"), counterparty_lines=["C1;a;b", "C2;short"],
                         rating_lines=["C1;A;B;x;y", "C1;A;B;x;"])
    q = str(tmp_path / "q")
    counterparties.import_counterparties(spark, data, str(tmp_path / "x"), quarantine_dir=q)
    rows = sorted((r.feed, r.line_id, r.reason) for r in spark.read.parquet(q).collect())
    assert rows == [("counterparty_lines", 2, "too_few_fields"), ("rating_lines", 2, "too_few_fields")]


def test_type_list_document(spark, tmp_path):
    data = make_data_dir(spark, str(tmp_path), counterparty_types=[("Bank", "credit.PartyType", 2),
                                                                   ("n/a", "credit.PartyType", 1),
                                                                   ('A&"B">', "credit.PartyType", 3)])
    row = counterparties.type_list_xml(spark, data).first()
    assert row.n_keys == 3
    assert row.xml == ('<?xml version="1.0" encoding="UTF-8"?><enums domain="credit.PartyType"><enum key="n/a"></enum>'
                       '<enum key="Bank"></enum><enum key="A&amp;&quot;B&quot;>"></enum></enums>')


def _money(amount, currency):
    return (Decimal(amount) if amount is not None else None, currency)


def test_documents_envelope_every_record_once(spark, cp_data):
    docs = counterparties.counterparty_document_xml(spark, cp_data, records_per_document=2).collect()
    assert docs[0].asDict().keys() == {"xml"} and len(docs) == 3
    seen = []
    for d in docs:
        assert d.xml.startswith('<?xml version="1.0" encoding="UTF-8"?><counterparties>')
        root = ET.fromstring(d.xml.split("?>", 1)[1])
        assert root.tag == "counterparties" and 1 <= len(root) <= 2
        seen.extend(ET.tostring(child, encoding="unicode") for child in root)
    assert len(seen) == len(EXPECTED_XML)
    assert sorted(ET.fromstring(x).find("id").text for x in seen) == sorted(EXPECTED_XML)


def test_document_files_hold_every_record_once(spark, cp_data, tmp_path):
    out = tmp_path / "docs"
    for size in (1, 2):  # the second run replaces the first one's files
        counterparties.export_counterparty_documents(spark, cp_data, str(out), records_per_document=size)
    files = sorted(out.glob("part-*"))
    assert len(files) == 2 and not list(out.glob("*=*"))
    roots = [ET.fromstring(f.read_bytes()) for f in files]
    seen = [ET.tostring(child, encoding="unicode").strip() for root in roots for child in root]
    assert {root.tag for root in roots} == {"counterparties"}
    assert sorted(ET.fromstring(x).find("id").text for x in seen) == sorted(EXPECTED_XML)


def test_long_rating_lists_read_back_in_time(spark):
    rating = "<rating><type> A &lt;rating&gt;</type><grade></grade><validFrom>x</validFrom><validTill>\t</validTill></rating>"
    line = F.concat(F.lit("<counterparty><id>1 </id><name></name><type>t</type><ratings>"), F.expr(f"repeat('{rating}', cast(id as int))"),
                    F.lit("</ratings></counterparty>"))
    began = time.monotonic()
    found = parse_counterparty_xml(spark.createDataFrame([(1,), (250,), (300_000,)], "id long").select(line.alias("line")))
    rows = found.select("id", "name", "type", F.size("ratings").alias("n"), F.array_distinct("ratings").alias("ratings")).collect()
    assert sorted(r.n for r in rows) == [1, 250, 300_000]
    assert {(r.id, r.name, r.type, *r.ratings) for r in rows} == {("1 ", "", "t", (" A <rating>", "", "x", "\t"))}
    assert time.monotonic() - began < 40
