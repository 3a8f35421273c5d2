"""Ratings, deliveries and exposures over time, on lines made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from nestloom.plans import counterparties, deliveries, ratings
from tests.tables import make_data_dir

D = dt.date


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def delivered(*files):
    """Line rows of files given as (name, landed, lines)."""
    found = []
    for name, landed, lines in files:
        found += [(len(found) + i + 1, name, i + 1, text, landed) for i, text in enumerate(lines)]
    return found


def test_overlapping_and_impossible_periods(spark, scratch):
    data = make_data_dir(spark, scratch, rating_lines=[
        "C1;Orbis;A;2020-01-01;2020-06-30", "C1;ORBIS;B;30.06.2020;2020-12-31", "C1;Orbis;A;2021-01-01;2021-01-31",
        "C1;Orbis;A;2021-01-01;2021-01-31", "C1;Orbis;A;2019-02-30;2019-03-01", "C1;Orbis;A;2018-02-01;2018-01-01", "c1;Orbis;A;2020-01-01;2020-06-30",
    ])
    found = rows(ratings.rating_validity_overlaps(spark, data), "line_id", "bad_date", "backwards", "overlaps")
    assert found == [(1, False, False, True), (2, False, False, True), (5, True, False, False), (6, False, True, False)]


def test_ratings_in_force_at_loan_start(spark, scratch):
    data = make_data_dir(spark, scratch, rating_lines=[
        "C1;Orbis;A;2020-01-01;9999-12-31", "C1;Orbis;B;2020-03-01;2020-03-31", "C1;Velt;C;2021-01-01;2021-12-31",
    ], loans=[(1, D(2020, 3, 31), None, "C1", None, None), (2, D(2020, 4, 1), None, "C1", None, None), (3, None, None, "C1", None, None), (4, D(2020, 4, 1), None, "c1", None, None)])
    found = rows(ratings.loan_ratings_at_start(spark, data), "loan_id", "agency", "grade")
    assert found == [(1, "ORBIS", "B"), (2, "ORBIS", "A"), (3, None, None), (4, None, None)]


def test_migrations(spark, scratch):
    data = make_data_dir(spark, scratch, rating_lines=[
        "C1;Orbis;A;2020-01-01;x", "C1;Orbis;B;2020-02-01;x", "C1;Orbis;A;2020-02-01;x", "C1;Orbis;B;01.03.2020;x", "C2;orbis;A;2020-01-01;x", "C2;orbis;B;2020-02-01;x",
    ])
    assert rows(ratings.rating_migrations(spark, data)) == [("ORBIS", "A", "A", 1, 1 / 3), ("ORBIS", "A", "B", 2, 2 / 3)]


def test_counterparty_versions(spark, scratch):
    at = dt.datetime(2021, 1, 1)
    data = make_data_dir(spark, scratch, counterparty_lines=delivered(
        ("cp_20200101.csv", at, ["C1;Old;Bank"]), ("cp_20200301.csv", at, ["C1;New;Bank"]), ("cp_20200201.csv", at, ["C1;Old;Bank"]), ("cp.csv", at, ["C1;Other;Bank"]),
    ))
    assert rows(deliveries.counterparty_history(spark, data)) == [
        ("C1", D(2020, 1, 1), D(2020, 2, 29), "Old", "Bank"), ("C1", D(2020, 3, 1), None, "New", "Bank"),
    ]


def test_export_difference_turns_one_export_into_the_other(spark, sf_small, scratch):
    def export(until):
        parts = {}
        for feed, parse in (("counterparty_lines", deliveries.COUNTERPARTY), ("rating_lines", deliveries.RATING)):
            lines = spark.read.parquet(f"{sf_small}/{feed}.parquet").where(F.col("received_at") < F.lit(until))
            parts[feed] = deliveries.parse_feed(lines, parse)
        records = counterparties.nest_ratings_into(parts["counterparty_lines"], parts["rating_lines"])
        return {r[0]: r[1] for r in records.select("line_id", counterparties.counterparty_xml(records)).collect()}

    before, after = export(deliveries.SINCE), export(deliveries.UNTIL)
    diff = deliveries.counterparty_export_diff(spark, sf_small).collect()
    assert {(r.line_id, r.change, r.xml) for r in diff} == {(k, "changed" if k in before else "added", v) for k, v in after.items() if before.get(k) != v}
    deliveries.export_counterparty_diff(spark, sf_small, scratch + "/diff")
    assert sorted(r.value for r in spark.read.text(scratch + "/diff").collect()) == sorted(r.xml for r in diff)


def test_export_difference_groups_ratings_before_they_are_shuffled(spark, sf_small):
    """A hot id's ratings then arrive as a few lists, and no task has to sort them for a join first."""
    plan = deliveries.counterparty_export_diff(spark, sf_small)._jdf.queryExecution().executedPlan().toString().splitlines()
    (whole,) = (i for i, line in enumerate(plan) if "ObjectHashAggregate" in line and "[collect_list" in line)
    assert "Exchange hashpartitioning" in plan[whole + 1] and "[partial_collect_list" in plan[whole + 2]


def test_late_files(spark, scratch):
    soon, late = dt.datetime(2020, 1, 2), dt.datetime(2020, 3, 1)
    data = make_data_dir(
        spark, scratch,
        counterparty_lines=delivered(("cp_20200101.csv", soon, ["C1;A;Bank", "C2;B;Bank"]), ("cp_20200102.csv", late, ["C3;C;Bank"])),
        rating_lines=delivered(("ra_20200101.csv", late, ["C1;Orbis;A;x;x", "C1;Orbis;A;x;x"]), ("ra_20200229.csv", late, ["C2;Orbis;A;x;x"])),
        person_lines=delivered(("pe_20200101.csv", late, ["1,A,B"])),
    )
    assert rows(deliveries.late_feed_files(spark, data)) == [
        ("counterparty_lines", "cp_20200102.csv", 59, 3, "added", "C3"),
        ("person_lines", "pe_20200101.csv", 60, None, None, None),
        ("rating_lines", "ra_20200101.csv", 60, 1, "changed", "C1"),
    ]


def test_a_rating_meets_only_the_start_days_of_its_borrower(spark, tmp_path):
    lines = ["C1;A;long;2001-01-01;2030-12-31", "C1;a;short;2001-01-01;2001-02-01", "C1;A;late;2010-01-01;2010-01-31", "C2;A;other;2001-01-01;2030-12-31"]
    starts = [dt.date(2001, 1, 15), dt.date(2010, 1, 31), dt.date(2010, 2, 1), dt.date(2031, 1, 1)]
    data = make_data_dir(spark, str(tmp_path), rating_lines=lines, loans=[(i, day, None, "C1", None, None) for i, day in enumerate(starts)])
    found = ratings.loan_ratings_at_start(spark, data)
    assert sorted((r.loan_id, r.grade) for r in found.collect()) == [(0, "long"), (1, "late"), (2, "long"), (3, None)]
    # no row for each month of a rating
    assert "sequence(" not in found._jdf.queryExecution().optimizedPlan().toString()
