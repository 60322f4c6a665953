"""Jobs compared with their reference SQL on the small table set and on the odd one."""

from __future__ import annotations

import pytest

from postmood.plans import archive, audits, search, streams, topic, training
from tests.compare import assert_same_rows

CASES = [
    ("parse_keyword_config", archive.parse_keyword_config_job, archive.PARSE_KEYWORD_CONFIG_SQL),
    ("matched_keywords", archive.matched_keywords_job, archive.MATCHED_KEYWORDS_SQL),
    ("first_keyword", archive.first_keyword_job, archive.FIRST_KEYWORD_SQL),
    ("keyword_match_case_insensitive", archive.keyword_match_case_insensitive,
     archive.KEYWORD_MATCH_CASE_INSENSITIVE_SQL),
    ("country_or_default", archive.country_or_default_job, archive.COUNTRY_OR_DEFAULT_SQL),
    ("place_or_default", archive.place_or_default_job, archive.PLACE_OR_DEFAULT_SQL),
    ("retweet_flag", archive.retweet_flag_job, archive.RETWEET_FLAG_SQL),
    ("ingest_timestamp", archive.ingest_timestamp_job, archive.INGEST_TIMESTAMP_SQL),
    ("drop_unusable", archive.drop_unusable_job, archive.DROP_UNUSABLE_SQL),
    ("filter_language", archive.filter_language_job, archive.FILTER_LANGUAGE_SQL),
    ("normalize_status", archive.normalize_status_job, archive.NORMALIZE_STATUS_SQL),
    ("hourly_keyword_volume", archive.hourly_keyword_volume_job, archive.HOURLY_KEYWORD_VOLUME_SQL),
    ("keyword_cooccurrence", archive.keyword_cooccurrence_job, archive.KEYWORD_COOCCURRENCE_SQL),
    ("keyword_search", search.keyword_search_job, search.KEYWORD_SEARCH_SQL),
    ("normalize_search_hit", search.normalize_search_hit_job, search.NORMALIZE_SEARCH_HIT_SQL),
    ("count_matches", search.count_matches_job, search.COUNT_MATCHES_SQL),
    ("run_timestamp", search.run_timestamp_job, search.RUN_TIMESTAMP_SQL),
    ("search_top_n", search.search_top_n_job, search.SEARCH_TOP_N_SQL),
    ("corpus_files", training.corpus_files_job, training.CORPUS_FILES_SQL),
    ("corpus_lines", training.corpus_lines_job, training.CORPUS_LINES_SQL),
    ("union_labeled", training.union_labeled_job, training.UNION_LABELED_SQL),
    ("corpus_stats", training.corpus_stats, training.CORPUS_STATS_SQL),
    ("duplicate_corpus_files", training.duplicate_corpus_files, training.DUPLICATE_CORPUS_FILES_SQL),
    ("late_arrivals", audits.late_arrivals, audits.LATE_ARRIVALS_SQL),
    ("duplicate_deliveries", audits.duplicate_deliveries, audits.DUPLICATE_DELIVERIES_SQL),
    ("author_activity", audits.author_activity, audits.AUTHOR_ACTIVITY_SQL),
    ("language_mix", audits.language_mix, audits.LANGUAGE_MIX_SQL),
    ("viral_originals", audits.viral_originals, audits.VIRAL_ORIGINALS_SQL),
    ("live_vs_search_fields", audits.live_vs_search_fields, audits.LIVE_VS_SEARCH_FIELDS_SQL),
    ("topic_offset_ranges", topic.topic_offset_ranges, topic.TOPIC_OFFSET_RANGES_SQL),
    ("producer_retry_duplicates", topic.producer_retry_duplicates, topic.PRODUCER_RETRY_DUPLICATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


ML_CASES = [
    ("nb_train", training.nb_train, training.NB_TRAIN_SQL),
    ("nb_score", training.nb_score, training.NB_SCORE_SQL),
    ("tokenize", training.tokenize_job, training.TOKENIZE_SQL),
    ("model_roundtrip", training.model_roundtrip, training.NB_SCORE_SQL),
    ("hashing_tf", training.hashing_tf_job, training.HASHING_TF_SQL),
    ("hash_collisions", training.hash_collisions, training.HASH_COLLISIONS_SQL),
    ("informative_tokens", training.informative_tokens, training.INFORMATIVE_TOKENS_SQL),
    ("archive_sentiment", archive.archive_sentiment, archive.ARCHIVE_SENTIMENT_SQL),
    ("project_scored", archive.project_scored_job, archive.PROJECT_SCORED_SQL),
    ("scored_wide", archive.scored_wide_job, archive.SCORED_WIDE_SQL),
    ("confidence", archive.confidence_job, archive.CONFIDENCE_SQL),
    ("sentiment_summary", archive.sentiment_summary_job, archive.SENTIMENT_SUMMARY_SQL),
    ("index_upsert_state", archive.index_upsert_state, archive.INDEX_UPSERT_STATE_SQL),
    ("sentiment_trend_daily", archive.sentiment_trend_daily_job, archive.SENTIMENT_TREND_DAILY_SQL),
    ("sentiment_summary_hourly", archive.sentiment_summary_hourly, archive.SENTIMENT_SUMMARY_HOURLY_SQL),
    ("sentiment_alerts", archive.sentiment_alerts_job, archive.SENTIMENT_ALERTS_SQL),
    ("model_drift_by_day", archive.model_drift_by_day, archive.MODEL_DRIFT_BY_DAY_SQL),
    ("top_retweeted_per_keyword", archive.top_retweeted_per_keyword, archive.TOP_RETWEETED_PER_KEYWORD_SQL),
    ("retweet_share_per_keyword", archive.retweet_share_per_keyword, archive.RETWEET_SHARE_PER_KEYWORD_SQL),
    ("tfidf", training.tfidf_job, training.TFIDF_SQL),
    ("train_test_split", training.train_test_split_job, training.TRAIN_TEST_SPLIT_SQL),
    ("file_level_split", training.file_level_split_job, training.FILE_LEVEL_SPLIT_SQL),
    ("train_and_evaluate", training.train_and_evaluate, training.TRAIN_AND_EVALUATE_SQL),
    ("accuracy", training.accuracy_job, training.ACCURACY_SQL),
    ("confusion_counts", training.confusion_counts_job, training.CONFUSION_COUNTS_SQL),
    ("load_or_train", training.load_or_train, training.LOAD_OR_TRAIN_SQL),
    ("cross_validated_accuracy", training.cross_validated_accuracy, training.CROSS_VALIDATED_ACCURACY_SQL),
    ("search_export", search.search_export, search.SEARCH_EXPORT_SQL),
    ("status_stream", streams.status_stream_job, streams.STATUS_STREAM_SQL),
    ("score_and_fan_out", streams.score_and_fan_out, streams.SCORE_AND_FAN_OUT_SQL),
    ("keyword_counts_stream", streams.keyword_counts_stream, streams.KEYWORD_COUNTS_STREAM_SQL),
]


@pytest.mark.parametrize("name,job,sql", ML_CASES, ids=[c[0] for c in ML_CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_classifier_matches_reference_sql(spark, request, folder, name, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)
