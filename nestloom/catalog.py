"""Names of the library's queries, for the command line and for tests.

Each entry is a function ``(spark, data_dir) -> DataFrame`` reading the
stored tables in ``data_dir``.
"""

from __future__ import annotations

from nestloom.plans import counterparties, deliveries, feed_checks, ratings

QUERIES = {
    # feeds: scanning, parsing and quality
    "counterparty_line_parse": feed_checks.counterparty_line_parse,
    "rating_line_parse": feed_checks.rating_line_parse,
    "person_line_parse": feed_checks.person_line_parse,
    "knowledge_line_parse": feed_checks.knowledge_line_parse,
    "interest_line_parse": feed_checks.interest_line_parse,
    "line_tokenize": feed_checks.line_tokenize,
    "strict_int_parse": feed_checks.strict_int_parse,
    "rating_line_counts": feed_checks.rating_line_counts,
    "feed_line_quarantine": feed_checks.feed_line_quarantine,
    "feed_strict_check": feed_checks.feed_strict_check,
    "feed_validation_report": feed_checks.feed_validation_report,
    # counterparties and ratings
    "counterparty_import_xml": counterparties.counterparty_import_xml,
    "nest_ratings": counterparties.nest_ratings,
    "left_outer_join_grouped": counterparties.left_outer_join_grouped,
    "nest_replaces_list": counterparties.nest_replaces_list,
    "collect_ratings_per_counterparty": counterparties.collect_ratings_per_counterparty,
    "group_ratings_by_counterparty_agency": counterparties.group_ratings_by_counterparty_agency,
    "counterparty_text_lines": counterparties.counterparty_text_lines,
    "orphan_ratings": counterparties.orphan_ratings,
    "orphan_id_corrections": counterparties.orphan_id_corrections,
    "duplicate_counterparty_ids": counterparties.duplicate_counterparty_ids,
    "counterparty_type_conformance": counterparties.counterparty_type_conformance,
    "type_list_xml": counterparties.type_list_xml,
    "rebalance_partitions": counterparties.rebalance_partitions,
    "counterparty_document_xml": counterparties.counterparty_document_xml,
    # ratings and deliveries over time
    "rating_validity_overlaps": ratings.rating_validity_overlaps,
    "loan_ratings_at_start": ratings.loan_ratings_at_start,
    "rating_migrations": ratings.rating_migrations,
    "counterparty_history": deliveries.counterparty_history,
    "counterparty_export_diff": deliveries.counterparty_export_diff,
    "late_feed_files": deliveries.late_feed_files,
}
