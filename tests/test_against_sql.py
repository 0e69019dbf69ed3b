"""Every job with a SQL statement of its result, against DuckDB."""

import pytest

from cohortscan.plans import jobs
from cohortscan.plans import sql_definitions as sql
from conftest import compare_with_sql, data_dir, duck

CASES = {
    "best_marker_quad_per_month": (jobs.best_marker_quad_per_month, sql.BEST_MARKER_QUAD_PER_MONTH_SQL),
    "tag_effect_matched_users": (jobs.tag_effect_matched_users, sql.TAG_EFFECT_MATCHED_USERS_SQL),
    "user_name_count": (jobs.user_name_count, sql.USER_NAME_COUNT_SQL),
    "triple_stats": (jobs.triple_stats, sql.TRIPLE_STATS_SQL),
    "quad_stats": (jobs.quad_stats, sql.QUAD_STATS_SQL),
    "marker_quad_stats": (jobs.marker_quad_stats, sql.MARKER_QUAD_STATS_SQL),
    "combination_report": (jobs.combination_report, sql.COMBINATION_REPORT_SQL),
    "combination_scores": (jobs.combination_scores, sql.COMBINATION_SCORES_SQL),
    "tag_support": (jobs.tag_support, sql.TAG_SUPPORT_SQL),
    "expansion_workload": (jobs.expansion_workload, sql.EXPANSION_WORKLOAD_SQL),
    "best_quad_per_month": (jobs.best_quad_per_month, sql.BEST_QUAD_PER_MONTH_SQL),
    "best_triple_per_month": (jobs.best_triple_per_month, sql.BEST_TRIPLE_PER_MONTH_SQL),
    "best_quad_per_lead_tag": (jobs.best_quad_per_lead_tag, sql.BEST_QUAD_PER_LEAD_TAG_SQL),
    "min_support_best_quad": (jobs.min_support_best_quad, sql.MIN_SUPPORT_BEST_QUAD_SQL),
    "top_k_quads": (jobs.top_k_quads, sql.TOP_K_QUADS_SQL),
    "top_k_quads_per_month": (jobs.top_k_quads_per_month, sql.TOP_K_QUADS_PER_MONTH_SQL),
    "named_top_quads": (jobs.named_top_quads, sql.NAMED_TOP_QUADS_SQL),
    "best_extension_per_triple": (jobs.best_extension_per_triple, sql.BEST_EXTENSION_PER_TRIPLE_SQL),
    "best_quad_after_prefix": (jobs.best_quad_after_prefix, sql.BEST_QUAD_AFTER_PREFIX_SQL),
    "combination_cohort": (jobs.combination_cohort, sql.COMBINATION_COHORT_SQL),
    "exact_mask_match": (jobs.exact_mask_match, sql.EXACT_MASK_MATCH_SQL),
    "cohort_size": (jobs.cohort_size, sql.COHORT_SIZE_SQL),
    "candidate_triples": (jobs.candidate_triples, sql.CANDIDATE_TRIPLES_SQL),
    "combination_user_matches": (jobs.combination_user_matches, sql.COMBINATION_USER_MATCHES_SQL),
    "quad_extension_matches": (jobs.quad_extension_matches, sql.QUAD_EXTENSION_MATCHES_SQL),
    "typed_user_validation": (jobs.typed_user_validation, sql.TYPED_USER_VALIDATION_SQL),
    "normalize_user_tags": (jobs.normalize_user_tags, sql.NORMALIZE_USER_TAGS_SQL),
    "restrict_tag_universe": (jobs.restrict_tag_universe, sql.RESTRICT_TAG_UNIVERSE_SQL),
    "history_dedup": (jobs.history_dedup, sql.HISTORY_DEDUP_SQL),
    "history_month_summary": (jobs.history_month_summary, sql.HISTORY_MONTH_SUMMARY_SQL),
    "history_integrity_check": (jobs.history_integrity_check, sql.HISTORY_INTEGRITY_CHECK_SQL),
    "history_key_parse": (jobs.history_key_parse, sql.HISTORY_KEY_PARSE_SQL),
    "history_best_per_month": (jobs.history_best_per_month, sql.HISTORY_BEST_PER_MONTH_SQL),
    "result_table_readback": (jobs.result_table_readback, sql.RESULT_TABLE_READBACK_SQL),
    "stored_month_reconcile": (jobs.stored_month_reconcile, sql.STORED_MONTH_RECONCILE_SQL),
    "month_over_month_change": (jobs.month_over_month_change, sql.MONTH_OVER_MONTH_CHANGE_SQL),
    "marker_rule_audit": (jobs.marker_rule_audit, sql.MARKER_RULE_AUDIT_SQL),
    "parse_user_lines": (jobs.parse_user_lines, sql.PARSE_USER_LINES_SQL),
    "user_line_quarantine": (jobs.user_line_quarantine, sql.USER_LINE_QUARANTINE_SQL),
    "input_quality_summary": (jobs.input_quality_summary, sql.INPUT_QUALITY_SUMMARY_SQL),
    "late_line_report": (jobs.late_line_report, sql.LATE_LINE_REPORT_SQL),
    "best_quad_search": (jobs.best_quad_search, sql.BEST_QUAD_SEARCH_SQL),
    "best_quad_trail": (jobs.best_quad_trail, sql.BEST_QUAD_TRAIL_SQL),
    "users_export_by_month": (jobs.users_export_by_month, sql.USERS_EXPORT_BY_MONTH_SQL),
    "result_delimited_export": (jobs.result_delimited_export, sql.RESULT_DELIMITED_EXPORT_SQL),
}


# Jobs whose SQL statement expands combinations by self-joins run on the
# smallest folder; the others also run on the folder of odd rows (nulls,
# repeated rows and keys, malformed lines).
EXPANDING = {
    "triple_stats", "quad_stats", "marker_quad_stats", "combination_report",
    "combination_scores", "best_quad_per_month", "best_triple_per_month",
    "best_quad_per_lead_tag", "min_support_best_quad", "top_k_quads",
    "top_k_quads_per_month", "named_top_quads", "best_extension_per_triple",
    "best_quad_after_prefix", "combination_user_matches", "quad_extension_matches",
    "month_over_month_change", "marker_rule_audit", "best_quad_search", "best_quad_trail",
}
PARAMS = [(n, "sf0.001") for n in sorted(CASES)] + \
    [(n, "odd") for n in sorted(CASES) if n not in EXPANDING]


@pytest.mark.parametrize("name,sf", PARAMS)
def test_job_matches_sql(spark, name, sf):
    job, statement = CASES[name]
    df = job(spark, data_dir(sf))
    compare_with_sql(df, duck(sf), statement, f"{name}@{sf}")
