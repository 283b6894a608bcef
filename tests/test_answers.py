import datetime as dt

from quire.plans.inputs import SourceFrames
from quire.streaming.answers import REQUEST_SCHEMA, Answers, PublishedValues, answers_sql, feature_rows
from tests.oracle import assert_same


def test_answers_match_sql_and_are_given_once(spark, odd, tmp_path):
    src, times = SourceFrames(spark, odd), ["2021-06-01T00:00:00", "2022-09-01T12:00:00"]
    values, rows = PublishedValues(spark, str(tmp_path / "store")), feature_rows(src)
    answers = Answers(values, str(tmp_path / "answers"))
    assert answers.read().count() == 0
    for time in times + times[:1]:
        values.publish(rows, time)
    for _ in range(2):
        answers(src.lookup_requests)
    assert_same(answers.read(), odd, answers_sql(times))


def test_requests_before_the_first_version_have_no_values(spark, tmp_path):
    answers = Answers(PublishedValues(spark, str(tmp_path / "store")), str(tmp_path / "answers"))
    answers(spark.createDataFrame([(1, " 7 ", "a", dt.datetime(2022, 1, 1))], REQUEST_SCHEMA))
    row = answers.read().first().asDict()
    assert row.pop("request_id") == 1 and row.pop("user_id") == 7 and row.pop("isbn") == "a" and not any(row.values())
