import pytest

from cadence.plans import explore_jobs as jobs
from tests.oracle import assert_same

CASES = [
    ("artist_track_counts", jobs.ARTIST_TRACK_COUNTS_SQL),
    ("tag_item_counts", jobs.TAG_ITEM_COUNTS_SQL),
    ("vocabulary_sizes", jobs.VOCABULARY_SIZES_SQL),
    ("tag_co_occurrence", jobs.TAG_CO_OCCURRENCE_SQL),
    ("playcount_describe", jobs.PLAYCOUNT_DESCRIBE_SQL),
    ("null_counts", jobs.NULL_COUNTS_SQL),
    ("extreme_values", jobs.EXTREME_VALUES_SQL),
    ("consistency_checks", jobs.CONSISTENCY_CHECKS_SQL),
    ("duplicate_report", jobs.DUPLICATE_REPORT_SQL),
    ("correlation_matrix", jobs.CORRELATION_MATRIX_SQL),
    ("playcount_histogram", jobs.PLAYCOUNT_HISTOGRAM_SQL),
    ("playcount_density", jobs.PLAYCOUNT_DENSITY_SQL),
    ("playcount_box_by_flag", jobs.PLAYCOUNT_BOX_BY_FLAG_SQL),
    ("playcount_outliers", jobs.PLAYCOUNT_OUTLIERS_SQL),
    ("tag_mean_playcount", jobs.TAG_MEAN_PLAYCOUNT_SQL),
    ("tag_track_rank_zip", jobs.TAG_TRACK_RANK_ZIP_SQL),
    ("top_artists_by_playcount", jobs.TOP_ARTISTS_BY_PLAYCOUNT_SQL),
    ("sample_tracks", jobs.SAMPLE_TRACKS_SQL),
    ("global_top_items", jobs.GLOBAL_TOP_ITEMS_SQL),
    ("artist_top_items", jobs.ARTIST_TOP_ITEMS_SQL),
    ("drop_incomplete_rows", jobs.DROP_INCOMPLETE_ROWS_SQL),
    ("catalogue_profile", jobs.CATALOGUE_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, sql)
