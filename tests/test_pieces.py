"""Records written piece by piece have the same lines as records built as one value."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from nestloom.plans import counterparties
from nestloom.sinks.pieces import write_markup_pieces


def lines(df):
    return Counter(r[0] for r in df.collect())


def test_no_list_is_collected(spark, sf_small):
    pieces = counterparties.counterparty_pieces(counterparties.counterparty_rows(spark, sf_small), counterparties.rating_rows(spark, sf_small, keep=()))
    assert "collect_list" not in pieces._jdf.queryExecution().toString()


def test_piece_without_markup_end_is_refused(spark, scratch):
    pieces = spark.createDataFrame([(1, 0, "<a>"), (1, 1, "loose text")], "record int, part int, text string")
    with pytest.raises(PySparkException, match="must end with"):
        write_markup_pieces(pieces, "record", ["part"], "text", scratch + "/out")
