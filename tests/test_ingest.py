import pytest

from tests.oracle import assert_same
from threadlens.plans import ingest as jobs

CASES = [
    ("build_comments", jobs.build_comments, jobs.BUILD_COMMENTS_SQL),
    ("drop_unrecoverable", jobs.drop_unrecoverable, jobs.DROP_UNRECOVERABLE_SQL),
    ("moderation_flags", jobs.moderation_flags, jobs.MODERATION_FLAGS_SQL),
    ("normalize_live_fields", jobs.normalize_live_fields, jobs.NORMALIZE_LIVE_FIELDS_SQL),
    ("dedupe_archive", jobs.dedupe_archive, jobs.DEDUPE_ARCHIVE_SQL),
    ("reconcile_comments", jobs.reconcile_comments, jobs.RECONCILE_COMMENTS_SQL),
    ("is_submitter", jobs.is_submitter, jobs.IS_SUBMITTER_SQL),
    ("hidden_scores", jobs.hidden_scores, jobs.HIDDEN_SCORES_SQL),
    ("valid_authors", jobs.valid_authors, jobs.VALID_AUTHORS_SQL),
    ("top_level_comments", jobs.top_level_comments, jobs.TOP_LEVEL_COMMENTS_SQL),
    ("strip_id_prefix", jobs.strip_id_prefix, jobs.STRIP_ID_PREFIX_SQL),
    ("epoch_to_timestamp", jobs.epoch_to_timestamp, jobs.EPOCH_TO_TIMESTAMP_SQL),
    ("scan_archive_comments", jobs.scan_archive_comments, jobs.SCAN_ARCHIVE_COMMENTS_SQL),
    ("archive_coverage", jobs.archive_coverage, jobs.ARCHIVE_COVERAGE_SQL),
    ("scan_live_snapshots", jobs.scan_live_snapshots, jobs.SCAN_LIVE_SNAPSHOTS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name,job,sql", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_matches_sql_at_scale(spark, sf001, name, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
