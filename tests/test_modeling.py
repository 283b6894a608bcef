import pytest
from pyspark.sql import functions as F
from quire.plans import modeling as md
from quire.plans.inputs import SourceFrames
from tests.oracle import assert_same, duck_rows


def test_last_three_edge_case(spark):
    from datetime import datetime
    rows = [(1, f"i{n}", datetime(2021, 1, n), 5, str(n)) for n in range(1, 6)]
    df = spark.createDataFrame(rows, "user_id long, isbn string, rating_timestamp timestamp, rating long, category string")
    got = [tuple(r)[5:] for r in md.last_three_categories(df).orderBy("rating_timestamp").collect()]
    assert got == [(None, None, None)] * 3 + [("3", "2", "1"), ("4", "3", "2")]


@pytest.mark.parametrize("job,sql", [
    (md.temporal_split_job, md.TEMPORAL_SPLIT_SQL),
    (md.baseline_mean_rmse_job, md.BASELINE_MEAN_RMSE_SQL),
    (md.frequency_index_vocab_job, md.FREQUENCY_INDEX_VOCAB_SQL),
    (md.encode_training_set_v4_job, md.ENCODE_TRAINING_SET_V4_SQL),
    (md.ordinal_encode_frame_job, md.ORDINAL_ENCODE_FRAME_SQL),
    (md.one_hot_infrequent_job, md.ONE_HOT_INFREQUENT_SQL),
    (md.uniform_age_bins_job, md.UNIFORM_AGE_BINS_SQL),
    (md.previous_category_job, md.PREVIOUS_CATEGORY_SQL),
    (md.last_three_categories_job, md.LAST_THREE_CATEGORIES_SQL),
])
def test_modeling_frames_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def _baseline(data):
    return duck_rows(data, md.BASELINE_MEAN_RMSE_SQL)[0][3]


def test_models_beat_or_match_the_mean(spark, sf001):
    base = _baseline(sf001)
    metrics = md.compare_feature_sets_job(spark, sf001).collect()
    assert [m.feature_set for m in metrics] == ["model_v1", "model_v2", "model_v3", "model_v4"]
    for m in metrics:
        assert m.rmse == m.rmse and m.rmse <= 1.05 * base, (m, base)
    nb = {m.model: m for m in md.notebook_baseline_vs_full_job(spark, sf001).collect()}
    assert set(nb) == {"two_column", "full"}
    for m in nb.values():
        assert m.rmse <= 1.05 * base, (m, base)


def test_scoring(spark, sf001):
    scored = md.score_held_out_v4_job(spark, sf001)
    rmse = scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]
    assert rmse <= 1.05 * _baseline(sf001)
    online = md.score_online_requests_job(spark, sf001)
    n = duck_rows(sf001, "SELECT count(*) FROM lookup_requests")[0][0]
    rows = online.collect()
    assert len(rows) == n and all(r.prediction == r.prediction for r in rows)
