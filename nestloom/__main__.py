"""Command line: run a query or one of the export jobs on a data set folder.

Examples::

    python -m nestloom query counterparty_import_xml --data /data/credit --show 5
    python -m nestloom query nest_ratings --data /data/credit --out /out/nested
    python -m nestloom import-counterparties --data /data/credit --out /out/xml --quarantine /out/bad
    python -m nestloom import-files --counterparties /feeds/cp --ratings /feeds/rating --out /out/xml --quarantine /out/bad
    python -m nestloom profile-files --persons /feeds/person --knowledge /feeds/knowledge --interests /feeds/interest \\
        --out /out/profiles --quarantine /out/bad
    python -m nestloom stream-import --counterparties /landing/cp --ratings /landing/rating \\
        --state /shared/state --checkpoint /shared/ckpt --continuous '1 minute'
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from nestloom.catalog import QUERIES
from nestloom.plans import counterparties, credit_file, from_files, loans, persons
from nestloom.plans.common import write_quarantine
from nestloom.sinks.text import write_table
from nestloom.sources.feeds import COUNTERPARTY, RATING
from nestloom.streaming import start_incremental_import


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="nestloom", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)

    q = sub.add_parser("query", help="run a named query")
    q.add_argument("name", choices=sorted(QUERIES))
    q.add_argument("--data", required=True, help="folder holding the tables")
    q.add_argument("--out", help="write the result as a Parquet table here")
    q.add_argument("--show", type=int, default=0, help="print this many rows")

    for name, help_text in (
        ("import-counterparties", "counterparty XML lines (and quarantine)"),
        ("export-counterparty-text", "counterparty text lines"),
        ("build-profiles", "nested person profiles as a table (and quarantine)"),
        ("export-profiles", "person profile text lines"),
        ("export-loans", "loan XML lines"),
        ("export-credit-file", "three-level credit file XML lines"),
        ("export-documents", "enveloped counterparty XML documents"),
    ):
        j = sub.add_parser(name, help=f"write {help_text}")
        j.add_argument("--data", required=True)
        j.add_argument("--out", required=True)
        j.add_argument("--partitions", type=int)
        if name in ("import-counterparties", "build-profiles", "export-credit-file"):
            j.add_argument("--quarantine")
        if name == "import-counterparties":
            j.add_argument("--pieces", action="store_true", help="write records piece by piece, for counterparties with very many ratings")

    for name, help_text, feeds in (
        ("import-files", "counterparty XML lines from folders of text files", ("--counterparties", "--ratings")),
        ("profile-files", "person profile text lines from folders of text files", ("--persons", "--knowledge", "--interests")),
    ):
        j = sub.add_parser(name, help=f"write {help_text}")
        for option in (*feeds, "--out", "--quarantine"):
            j.add_argument(option, required=True)

    s = sub.add_parser("stream-import", help="keep the counterparty XML import current as files land")
    s.add_argument("--counterparties", required=True)
    s.add_argument("--ratings", required=True)
    s.add_argument("--state", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--max-files-per-trigger", type=int)
    s.add_argument("--continuous", metavar="INTERVAL", help="keep running with this trigger interval")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"nestloom {args.command}").getOrCreate()
    if args.command == "query":
        df = QUERIES[args.name](spark, args.data)
        if args.out:
            write_table(df, args.out)
        if args.show:
            df.show(args.show, truncate=False)
    elif args.command == "import-counterparties" and args.pieces:
        counterparties.import_counterparties_in_pieces(spark, args.data, args.out, args.partitions)
        if args.quarantine:
            write_quarantine(spark, args.data, (COUNTERPARTY, RATING), args.quarantine)
    elif args.command == "import-counterparties":
        counterparties.import_counterparties(spark, args.data, args.out, args.quarantine, args.partitions)
    elif args.command == "export-counterparty-text":
        counterparties.export_counterparty_text(spark, args.data, args.out, args.partitions)
    elif args.command == "build-profiles":
        persons.build_person_profiles(spark, args.data, args.out, args.quarantine)
    elif args.command == "export-profiles":
        persons.export_profile_text(spark, args.data, args.out, args.partitions)
    elif args.command == "export-loans":
        loans.export_loan_xml(spark, args.data, args.out, args.partitions)
    elif args.command == "export-credit-file":
        credit_file.export_credit_file(spark, args.data, args.out, args.partitions, args.quarantine)
    elif args.command == "export-documents":
        counterparties.export_counterparty_documents(spark, args.data, args.out)
    elif args.command == "import-files":
        from_files.import_counterparties(spark, args.counterparties, args.ratings, args.out, args.quarantine)
    elif args.command == "profile-files":
        from_files.export_profiles(spark, args.persons, args.knowledge, args.interests, args.out, args.quarantine)
    elif args.command == "stream-import":
        query = start_incremental_import(
            spark, args.counterparties, args.ratings, args.state, args.checkpoint,
            max_files_per_trigger=args.max_files_per_trigger,
            available_now=not args.continuous, processing_time=args.continuous,
        )
        query.awaitTermination()


if __name__ == "__main__":
    main()
