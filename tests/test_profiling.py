import pytest

from quire.plans import profiling as pr
from tests.oracle import assert_same, duck_rows


@pytest.mark.parametrize("job,sql", [
    (pr.table_row_counts_job, pr.TABLE_ROW_COUNTS_SQL),
    (pr.rating_time_range_job, pr.RATING_TIME_RANGE_SQL),
    (pr.users_per_country_job, pr.USERS_PER_COUNTRY_SQL),
    (pr.duplicate_user_profile_job, pr.DUPLICATE_USER_PROFILE_SQL),
    (pr.distinct_languages_job, pr.DISTINCT_LANGUAGES_SQL),
    (pr.distinct_category_count_job, pr.DISTINCT_CATEGORY_COUNT_SQL),
    (pr.category_shares_job, pr.CATEGORY_SHARES_SQL),
    (pr.top_50_categories_job, pr.TOP_50_CATEGORIES_SQL),
    (pr.top_100_category_coverage_job, pr.TOP_100_CATEGORY_COVERAGE_SQL),
    (pr.category_long_tail_job, pr.CATEGORY_LONG_TAIL_SQL),
])
def test_profiles_match_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_long_tail_folds_rare_values(spark):
    df = spark.createDataFrame([("a",)] * 6 + [("b",)] * 3 + [("c",)] + [(None,)], "category string")
    got = {r.category: round(r.share, 9) for r in pr.long_tail(df, "category", 0.3).collect()}
    assert got == {"a": 0.6, "other": 0.4}


def test_schema_profile(spark, odd):
    rows = {(r.table_name, r.column_name): r for r in pr.schema_profile_job(spark, odd).collect()}
    assert rows[("books", "isbn")].position == 1
    assert rows[("books", "year_of_publication")].data_type == "int"
    assert rows[("users", "signup_date")].data_type == "timestamp"
    assert rows[("ratings", "rating")].data_type == "bigint"
    want = duck_rows(odd, "SELECT count(age) FROM users")[0][0]
    assert rows[("users", "age")].non_null_count == want
    assert len(rows) == 8 + 7 + 4


def test_approx_distinct_within_bounds(spark, odd):
    got = {(r.table_name, r.column_name): r.approx_distinct for r in pr.approx_distinct_profile_job(spark, odd).collect()}
    for table in ("books", "users", "ratings"):
        cols = [r[0] for r in duck_rows(odd, f"DESCRIBE {table}")]
        for c in cols:
            exact = duck_rows(odd, f'SELECT count(DISTINCT "{c}") FROM {table}')[0][0]
            est = got[(table, c)]
            if exact < 1000:
                assert est == exact, (table, c, est, exact)
            else:
                assert abs(est - exact) <= 0.05 * exact, (table, c, est, exact)


def test_approx_readers_per_book(spark, odd):
    got = {r.isbn: r.approx_readers for r in pr.approx_readers_per_book_job(spark, odd).collect()}
    exact = dict(duck_rows(odd, "SELECT isbn, count(DISTINCT user_id) FROM ratings GROUP BY isbn"))
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert (got[k] == n) if n < 100 else abs(got[k] - n) <= 0.05 * n
