"""Writing records piece by piece, for records that are too large to be built as one value.

A record's pieces lie in one partition, in order, and the file writer puts them
behind one another. Sorting spills to disk, so a task's memory depends on the
largest piece and not on the largest record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Every piece of markup ends with this, so the writer can add it after each one.
_END = ">"
#: Rows of one partition count up from a multiple of this.
_PARTITION = 1 << 33


def write_markup_pieces(pieces: DataFrame, record: str, order: list[str], text: str, path: str, partitions: int | None = None) -> None:
    """Write each record as one text line into the folder ``path``, replacing it.

    ``pieces`` has a row for each piece: the ``record`` that it belongs to, the
    columns that ``order`` it in there, and its ``text``, which ends with ``>``.
    The first ordering column is 0 for the record's opening piece only.
    Lines are parted by ``\\n``; there is none after a file's last line.
    """
    dealt = pieces.repartition(partitions, record) if partitions else pieces.repartition(record)
    placed = dealt.sortWithinPartitions(record, *order).select(record, text, F.monotonically_increasing_id().alias("__at"), (F.col(order[0]) == 0).alias("__first"))
    begins = F.when(F.col("__first") & (F.col("__at") % _PARTITION > 0), F.lit("\n")).otherwise(F.lit(""))
    ends_well = F.when(F.endswith(text, F.lit(_END)), F.expr(f"left(`{text}`, length(`{text}`) - 1)")).otherwise(F.raise_error(F.lit("a piece must end with >")))
    placed.select(F.concat(begins, ends_well).alias("value")).write.mode("overwrite").option("lineSep", _END).text(path)
