"""Each library job equals its reference SQL, on sf0.01 and on the odd tables."""

import pytest

from statemood.plans import batch, datasets, geography, opinion, quality, scoring, text, upkeep
from sqlcheck import diff

CASES = [
    (geography.top_geocode_hit, geography.BEST_HIT_PER_LOCATION_SQL),
    (geography.parse_address, geography.ADDRESS_PARTS_SQL),
    (geography.geocode_join, geography.ITEM_LOCATIONS_SQL),
    (geography.filter_country, geography.US_POSTS_SQL),
    (geography.resolve_state, geography.POST_STATES_SQL),
    (geography.filter_known_states, geography.KNOWN_STATE_ROWS_SQL),
    (geography.to_local_time, geography.LOCAL_TIMES_SQL),
    (geography.geocode_coverage, geography.LOCATION_OUTCOMES_SQL),
    (geography.project_post_message, geography.US_POST_MESSAGES_SQL),
    (datasets.scan_table, datasets.REGISTRY_STATE_SQL),
    (datasets.pending_datasets, datasets.PENDING_DATASETS_SQL),
    (datasets.register_datasets, datasets.NEW_REGISTRATIONS_SQL),
    (datasets.mark_datasets_done, datasets.DONE_ROWS_SQL),
    (datasets.registry_after_ingest, datasets.REGISTRY_AFTER_INGEST_SQL),
    (datasets.flatten_post, datasets.FLAT_POSTS_SQL),
    (datasets.quarantine_bad_items, datasets.MISSING_ID_ITEMS_SQL),
    (datasets.dedup_first_seen, datasets.FIRST_SEEN_SQL),
    (datasets.new_posts, datasets.NOT_ARCHIVED_SQL),
    (datasets.cross_subject_posts, datasets.MULTI_SUBJECT_POSTS_SQL),
    (datasets.archive_duplicate_audit, datasets.ARCHIVED_TWICE_SQL),
    (text.lowercase, text.LOWERCASE_SQL),
    (text.mask_urls, text.MASK_URLS_SQL),
    (text.replace_emoticons, text.REPLACE_EMOTICONS_SQL),
    (text.mask_mentions, text.MASK_MENTIONS_SQL),
    (text.strip_symbols, text.STRIP_SYMBOLS_SQL),
    (text.tokenize, text.WORDS_SQL),
    (text.remove_stopwords, text.KEPT_WORDS_SQL),
    (text.lemmatize, text.TOKEN_LEMMAS_SQL),
    (text.normalize_text, text.NORMALIZED_TEXT_SQL),
    (scoring.fit_tfidf_vocabulary, scoring.VOCABULARY_SQL),
    (scoring.tfidf_features, scoring.ARCHIVE_TERM_WEIGHTS_SQL),
    (scoring.predict_sentiment, scoring.ARCHIVE_MARGINS_SQL),
    (scoring.score_sentiment, scoring.ITEM_SENTIMENT_SQL),
    (scoring.rescore_archive, scoring.RESCORED_ARCHIVE_SQL),
    (scoring.daily_state_sentiment, scoring.DAILY_STATE_SENTIMENT_SQL),
    (scoring.subject_state_share, scoring.SUBJECT_STATE_SHARE_SQL),
    (batch.state_sentiment_batch, batch.NEW_POST_STATE_SENTIMENT_SQL),
    (batch.csv_to_scores, batch.CSV_SCORES_SQL),
    (quality.unresolved_locations, quality.UNRESOLVED_LOCATIONS_SQL),
    (quality.redelivered_messages, quality.REDELIVERED_MESSAGES_SQL),
    (quality.late_messages, quality.LATE_MESSAGES_SQL),
    (quality.top_authors, quality.TOP_AUTHORS_SQL),
    (datasets.refresh_post_counts, datasets.REFRESHED_COUNTS_SQL),
    (opinion.sentiment_terms, opinion.SENTIMENT_TERMS_SQL),
    (opinion.state_supporters, opinion.STATE_SUPPORTERS_SQL),
    (opinion.sentiment_shifts, opinion.SENTIMENT_SHIFTS_SQL),
    (opinion.supporter_moves, opinion.SUPPORTER_MOVES_SQL),
    (upkeep.regeocode_archive, upkeep.PLACED_AGAIN_SQL),
]


def test_late_messages_do_not_depend_on_block_size(spark, sf001):
    rows = {b: sorted(tuple(r) for r in quality.late_messages(spark, sf001, b).collect())
            for b in (1, 7, 100_000)}
    assert rows[1] == rows[7] == rows[100_000] and rows[1]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, folder_name, job, sql):
    folder = f"{data_dir}/{folder_name}"
    assert diff(job(spark, folder), folder, sql) == ""


def test_approx_authors_within_five_percent(spark, sf001):
    from sqlcheck import duck
    got = {(r["name"], r["state"]): r["authors"] for r in
           geography.approx_distinct_authors_by_state(spark, sf001).collect()}
    _, rows = duck(sf001, geography.DISTINCT_AUTHORS_BY_STATE_SQL)
    exact = {(n, s): a for n, s, a in rows}
    assert set(got) == set(exact)
    for key, value in exact.items():
        assert abs(got[key] - value) <= 0.05 * value


def test_top_authors_do_not_depend_on_bucket_count(spark, sf001):
    runs = [sorted(tuple(r) for r in quality.top_authors(spark, sf001, 5, b).collect())
            for b in (1, 3, 256)]
    assert runs[0] == runs[1] == runs[2] and len(runs[0]) == 10
