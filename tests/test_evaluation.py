import pytest

from cadence.plans import evaluation_jobs as jobs
from tests.oracle import assert_same

CASES = [
    ("score_errors", jobs.SCORE_ERRORS_SQL),
    ("cosine_score", jobs.COSINE_SCORE_SQL),
    ("loss_accuracy", jobs.LOSS_ACCURACY_SQL),
    ("weighted_prf", jobs.WEIGHTED_PRF_SQL),
    ("ndcg", jobs.NDCG_SQL),
    ("map_at_k", jobs.MAP_AT_K_SQL),
    ("prf_at_k", jobs.PRF_AT_K_SQL),
    ("exact_match_accuracy", jobs.EXACT_MATCH_ACCURACY_SQL),
    ("top_k_labels", jobs.TOP_K_LABELS_SQL),
    ("label_diversity", jobs.LABEL_DIVERSITY_SQL),
    ("label_novelty", jobs.LABEL_NOVELTY_SQL),
    ("recommend_similar_tracks", jobs.RECOMMEND_SIMILAR_TRACKS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, name, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, sql)


def test_evaluation_report_has_every_run(spark, small_dir):
    report = jobs.evaluation_report(spark, small_dir)
    runs = {r[0] for r in jobs._scores(spark, small_dir).select("run_id").distinct().collect()}
    got = {r[0] for r in report.select("run_id").distinct().collect()}
    assert got == runs
    assert report.where("metric = 'ndcg'").count() == len(runs)
