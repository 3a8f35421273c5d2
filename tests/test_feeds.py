"""Positional parsing of the feeds: malformed lines, extra fields, headers, quarantine."""

from __future__ import annotations

import re

from nestloom.plans import feed_checks
from nestloom.sources.feeds import COUNTERPARTY, PERSON, RATING, parse_feed, quarantine
from tests.tables import LINE_SCHEMA, line_rows, make_data_dir


def _lines(spark, texts):
    return spark.createDataFrame(line_rows(texts), LINE_SCHEMA)


def test_person_lines_by_position(spark):
    texts = ['1,"a,b",c', "1,,c", "1,a,b,extra", "+1,a,b", "01,a,b", "-5,x,y"]
    rows = parse_feed(_lines(spark, texts), PERSON).orderBy("line_id").collect()
    assert [(r.id, r.forename, r.surname) for r in rows] == [
        (1, '"a', 'b"'), (1, "", "c"), (1, "a", "b"), (1, "a", "b"), (1, "a", "b"), (-5, "x", "y"),
    ]


def test_malformed_person_lines_have_reasons(spark):
    texts = ["1,a", "1,a,", "", ",,,", " 1,a,b", "1.0,a,b", "2147483648,a,b", "id,forename,surname", "7,ok,line"]
    df = _lines(spark, texts)
    assert parse_feed(df, PERSON).count() == 1
    reasons = {r.line: r.reason for r in quarantine(df, PERSON).collect()}
    assert reasons == {
        "1,a": "too_few_fields", "1,a,": "too_few_fields", "": "too_few_fields", ",,,": "too_few_fields",
        " 1,a,b": "bad_integer", "1.0,a,b": "bad_integer", "2147483648,a,b": "bad_integer",
        "id,forename,surname": "bad_integer",
    }


def test_rating_with_empty_valid_till(spark):
    texts = ["C1;A;AA;2020-01-01;", "C1;A;AA;2020-01-01;;legacy", "C1;A;AA;31.12.2019;2019-02-30"]
    rows = parse_feed(_lines(spark, texts), RATING).orderBy("line_id").collect()
    assert [(r.line_id, r.validFrom, r.validTill) for r in rows] == [
        (2, "2020-01-01", ""), (3, "31.12.2019", "2019-02-30"),
    ]


def test_counts_apply_validation_even_when_no_field_is_used(spark, tmp_path):
    data = make_data_dir(spark, str(tmp_path), rating_lines=["a;b;c;d;e", "a;b;c;d;", "", "a;b;c;d;e;f"])
    assert parse_feed(_lines(spark, ["a;b;c;d;e", "a;b;c;d;", "", "a;b;c;d;e;f"]), RATING).count() == 2
    row = feed_checks.rating_line_counts(spark, data).first()
    assert (row.lines, row.valid, row.malformed) == (4, 2, 2)


def test_header_line_is_ordinary_counterparty_data(spark):
    rows = parse_feed(_lines(spark, ["id;name;type", "C1;Nord & Süd ;Insurance"]), COUNTERPARTY).collect()
    assert sorted((r.id, r.name, r.type) for r in rows) == [("C1", "Nord & Süd ", "Insurance"), ("id", "name", "type")]


def test_strict_check_names_first_bad_line(spark, tmp_path):
    data = make_data_dir(spark, str(tmp_path), person_lines=["1,a,b", "x,a,b", "2,c"], interest_lines=["1,Go"])
    rows = {r.feed: r for r in feed_checks.feed_strict_check(spark, data).collect()}
    assert set(rows) == {"counterparty_lines", "rating_lines", "person_lines", "knowledge_lines", "interest_lines"}
    assert (rows["person_lines"].malformed, rows["person_lines"].first_bad_line_id, rows["person_lines"].passes) == (
        2, 2, False,
    )
    assert rows["interest_lines"].passes and rows["interest_lines"].first_bad_line_id is None
    assert rows["counterparty_lines"].lines == 0 and rows["counterparty_lines"].passes


def test_validation_report_counts_repeats_across_files(spark, tmp_path):
    rows = line_rows(["1,a,b", "", "1,a,b"], file_name="persons_a.csv") + line_rows(
        ["1,a,b", ",,", "x,y,z"], file_name="persons_b.csv", first_id=10
    )
    data = make_data_dir(spark, str(tmp_path), person_lines=rows)
    report = {r.file_name: r for r in feed_checks.feed_validation_report(spark, data).collect()}
    a, b = report["persons_a.csv"], report["persons_b.csv"]
    assert (a.lines, a.valid, a.too_few_fields, a.bad_integer, a.blank, a.repeats) == (3, 2, 1, 0, 1, 1)
    assert (b.lines, b.valid, b.too_few_fields, b.bad_integer, b.blank, b.repeats) == (3, 1, 1, 1, 1, 1)


def test_validation_report_deals_first_lines_to_tasks_by_their_count(spark, tmp_path, monkeypatch):
    """Ten made-up lines at two for each task: six tasks look them up, and the counts stay right."""
    monkeypatch.setattr(feed_checks, "LINES_A_TASK", 2)
    lines = [f"C{i % 4};made up;Bank" for i in range(10)]
    data = make_data_dir(spark, str(tmp_path), counterparty_lines=line_rows(lines[:5], "a", 1) + line_rows(lines[5:], "b", 6))
    report = feed_checks.feed_validation_report(spark, data)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(feed#\d+, line_id#\d+L, 6\), REPARTITION_BY_NUM", plan)) == 2
    assert {r.file_name: (r.lines, r.repeats) for r in report.collect()} == {"a": (5, 1), "b": (5, 5)}
