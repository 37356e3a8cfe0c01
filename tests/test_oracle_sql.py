"""Every analysis that has reference SQL must return the same rows as DuckDB on sf0.01."""

import pytest

from tablestats.plans import cars, documents, flowers, lines, manifest, passengers, roster
from tests.compare import diff

CASES = [
    (lines.line_word_count_job, lines.LINE_WORD_COUNT_JOB_SQL),
    (lines.stop_word_filter_job, lines.STOP_WORD_FILTER_JOB_SQL),
    (lines.word_count_by_file, lines.WORD_COUNT_BY_FILE_SQL),
    (lines.top_words, lines.TOP_WORDS_SQL),
    (lines.stop_word_share_by_file, lines.STOP_WORD_SHARE_BY_FILE_SQL),
    (lines.line_ingest_audit, lines.LINE_INGEST_AUDIT_SQL),
    (lines.word_count_by_day, lines.WORD_COUNT_BY_DAY_SQL),
    (lines.common_phrases, lines.COMMON_PHRASES_SQL),
    (documents.tokenize, documents.TOKENIZE_SQL),
    (documents.word_count, documents.WORD_COUNT_SQL),
    (documents.mask_stop_words, documents.MASK_STOP_WORDS_SQL),
    (documents.remove_stop_words, documents.REMOVE_STOP_WORDS_SQL),
    (documents.document_keywords, documents.DOCUMENT_KEYWORDS_SQL),
    (documents.exact_copy_groups, documents.EXACT_COPY_GROUPS_SQL),
    (documents.shingle_documents, documents.SHINGLE_DOCUMENTS_SQL),
    (documents.shingle_vocabulary, documents.SHINGLE_VOCABULARY_SQL),
    (documents.one_hot_encode, documents.ONE_HOT_ENCODE_SQL),
    (documents.minhash_vectors, documents.MINHASH_VECTORS_SQL),
    (documents.minhash_signatures, documents.MINHASH_SIGNATURES_SQL),
    (documents.lsh_bands, documents.LSH_BANDS_SQL),
    (documents.lsh_candidates, documents.LSH_CANDIDATES_SQL),
    (documents.similarity_join, documents.SIMILARITY_JOIN_SQL),
    (documents.jaccard_exact, documents.JACCARD_EXACT_SQL),
    (documents.jaccard_from_signatures, documents.JACCARD_FROM_SIGNATURES_SQL),
    (documents.similarity_report, documents.SIMILARITY_REPORT_SQL),
    (documents.document_pair_check, documents.DOCUMENT_PAIR_CHECK_SQL),
    (passengers.six_point_summary, passengers.SIX_POINT_SUMMARY_SQL),
    (passengers.cohort_rates, passengers.COHORT_RATES_SQL),
    (passengers.outcome_share, passengers.OUTCOME_SHARE_SQL),
    (passengers.rate_by_bucket, passengers.RATE_BY_BUCKET_SQL),
    (passengers.rate_by_group, passengers.RATE_BY_GROUP_SQL),
    (passengers.contingency_table, passengers.CONTINGENCY_TABLE_SQL),
    (passengers.chi_square_test, passengers.CHI_SQUARE_TEST_SQL),
    (passengers.chi_square_by_port, passengers.CHI_SQUARE_BY_PORT_SQL),
    (passengers.bucket_column, passengers.BUCKET_COLUMN_SQL),
    (passengers.filter_rows, passengers.FILTER_ROWS_SQL),
    (passengers.sample_rows, passengers.SAMPLE_ROWS_SQL),
    (passengers.count_rows, passengers.COUNT_ROWS_SQL),
    (passengers.column_mean, passengers.COLUMN_MEAN_SQL),
    (passengers.best_bucket, passengers.BEST_BUCKET_SQL),
    (passengers.extreme_groups, passengers.EXTREME_GROUPS_SQL),
    (passengers.sex_gap_by_age_bin, passengers.SEX_GAP_BY_AGE_BIN_SQL),
    (passengers.rate_by_class_and_sex, passengers.RATE_BY_CLASS_AND_SEX_SQL),
    (passengers.port_survival_named, passengers.PORT_SURVIVAL_NAMED_SQL),
    (passengers.passenger_survival_report, passengers.PASSENGER_SURVIVAL_REPORT_SQL),
    (passengers.complete_manifest, passengers.COMPLETE_MANIFEST_SQL),
    (manifest.manifest_upsert, manifest.MANIFEST_UPSERT_SQL),
    (manifest.manifest_history, manifest.MANIFEST_HISTORY_SQL),
    (flowers.group_count, flowers.GROUP_COUNT_SQL),
    (flowers.group_means, flowers.GROUP_MEANS_SQL),
    (flowers.group_bounds, flowers.GROUP_BOUNDS_SQL),
    (flowers.group_outliers, flowers.GROUP_OUTLIERS_SQL),
    (flowers.pairwise_mean_diff, flowers.PAIRWISE_MEAN_DIFF_SQL),
    (flowers.flower_variety_report, flowers.FLOWER_VARIETY_REPORT_SQL),
    (cars.rename_columns, cars.RENAME_COLUMNS_SQL),
    (cars.weighted_score, cars.WEIGHTED_SCORE_SQL),
    (cars.car_score_top, cars.CAR_SCORE_TOP_SQL),
    (cars.filter_sql, cars.FILTER_SQL_SQL),
    (cars.distinct_rows, cars.DISTINCT_ROWS_SQL),
    (cars.sort_rows, cars.SORT_ROWS_SQL),
    (cars.append_rows, cars.APPEND_ROWS_SQL),
    (cars.similar_cars, cars.SIMILAR_CARS_SQL),
    (roster.select_columns, roster.SELECT_COLUMNS_SQL),
    (roster.distinct_count, roster.DISTINCT_COUNT_SQL),
    (roster.top_rows, roster.TOP_ROWS_SQL),
    (roster.roster_birth_year_counts, roster.ROSTER_BIRTH_YEAR_COUNTS_SQL),
    (roster.roster_namesakes, roster.ROSTER_NAMESAKES_SQL),
    (roster.roster_session, roster.ROSTER_SESSION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, sf001, fn, sql):
    assert diff(fn(spark, sf001), sf001, sql) is None


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, fn, sql):
    """The same on the small copy holding NULLs, repeated rows and repeated keys."""
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert diff(fn(spark, odd), odd, sql) is None
