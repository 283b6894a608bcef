"""Encoding, training and evaluation of rating models.

* ``temporal_split``: train at or before midnight 2022-01-01, test after.
* Frequency-ordered indexes of reader country and book language, fitted on
  the dimension tables and applied to any feature set.
* The modelling notebook's encoders: ordinal codes, one-hot with an
  infrequent bucket, uniform age bins and the previous three categories.
* Squared-error gradient-boosted trees (MLlib, seed 233) per feature set, each
  scored on held-out rows against the mean-rating baseline.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.functions.columns import ts_literal
from quire.operators import encoders
from quire.operators.lags import previous_values
from quire.plans import training
from quire.plans.inputs import SourceFrames
from quire.plans.serving import online_feature_lookup
from quire.session import ensure_checkpoint_dir

SPLIT_CUTOFF = "2022-01-01T00:00:00"
SEED = 233
ENCODED_COLUMNS = ["category", "language", "state", "city", "country", "book_author", "publisher"]
ONE_HOT_MIN_SHARE = 0.01
FILL_VALUE = -1.0
# Boosting settings: shallow trees with a minimum leaf size, so weak features do
# not overfit the held-out period. Every tree sees all training rows.
TREE_PARAMS = {"maxIter": 20, "maxDepth": 4, "stepSize": 0.1, "minInstancesPerNode": 20}


def temporal_split(rows: DataFrame, time_col: str = "rating_timestamp", cutoff: str = SPLIT_CUTOFF) -> DataFrame:
    """Label rows 'train' (time at or before the cutoff) or 'test' (after);
    rows without a time are in neither and dropped."""
    cut = ts_literal(cutoff)
    return rows.where(F.col(time_col).isNotNull()).withColumn(
        "split", F.when(F.col(time_col) <= cut, F.lit("train")).otherwise(F.lit("test")))


def baseline_mean_rmse(ratings: DataFrame) -> DataFrame:
    """RMSE on the test split of always predicting the training mean rating."""
    split = temporal_split(ratings).where(F.col("rating").isNotNull())
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    mean = train.select(F.avg("rating")).scalar()
    return test.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("rating") - mean, 2))).alias("rmse"),
    ).select(train.select(F.count(F.lit(1))).scalar().alias("n_train"), "n_test",
             mean.alias("train_mean"), "rmse")


# ---------------------------------------------------------------- indexes of the dimension tables


def dimension_vocabularies(src: SourceFrames) -> dict[str, DataFrame]:
    """Fitted frequency indexes: reader country and book language."""
    return {
        "country": encoders.frequency_vocabulary(src.clean_users, "country"),
        "language": encoders.frequency_vocabulary(src.clean_books, "language"),
    }


def frequency_index_vocab(src: SourceFrames) -> DataFrame:
    out = None
    for name, vocab in dimension_vocabularies(src).items():
        rows = vocab.select(F.lit(name).alias("column_name"), "value", "index")
        out = rows if out is None else out.unionByName(rows)
    return out


def index_dimensions(rows: DataFrame, vocabs: dict[str, DataFrame]) -> DataFrame:
    """Add ``country_idx`` and ``Language_idx`` from the fitted indexes."""
    out = encoders.apply_vocabulary(rows, "country", vocabs["country"], "country_idx")
    return encoders.apply_vocabulary(out, "Language", vocabs["language"], "Language_idx")


def encoded_training_set(src: SourceFrames, set_name: str, vocabs: dict[str, DataFrame] | None = None) -> DataFrame:
    rows = training.training_set(src, set_name)
    return index_dimensions(rows, vocabs or dimension_vocabularies(src))


# ---------------------------------------------------------------- notebook encoders


def fitted_base(frame: DataFrame) -> DataFrame:
    """The frame the encoders are fitted on, with its lineage cut once so the
    fits and the final plan do not each recompute (and re-plan) the joins."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def ordinal_encode_frame(frame: DataFrame) -> DataFrame:
    base = fitted_base(frame)
    out = base
    for c in ENCODED_COLUMNS:
        out = encoders.apply_codes(out, c, encoders.ordinal_vocabulary(base, c), f"{c}_code")
    return out.select(*training.SPINE_COLUMNS, *[f"{c}_code" for c in ENCODED_COLUMNS])


def one_hot_infrequent(frame: DataFrame, min_share: float = ONE_HOT_MIN_SHARE) -> DataFrame:
    base = fitted_base(frame)
    out = base
    for c in ENCODED_COLUMNS:
        fitted = encoders.frequent_values(base, c, min_share)
        out = encoders.one_hot_label(out, c, f"{c}_onehot", min_share, fitted)
    return out.select(*training.SPINE_COLUMNS, *[f"{c}_onehot" for c in ENCODED_COLUMNS])


def uniform_age_bins(frame: DataFrame) -> DataFrame:
    return encoders.uniform_bins(frame, "age", "age_binned").select(*training.SPINE_COLUMNS, "age", "age_binned")


ORDER_TIES = ["isbn", "rating"]


def previous_category(frame: DataFrame, value_col: str = "category") -> DataFrame:
    out = previous_values(frame, ["user_id"], "rating_timestamp", ORDER_TIES, value_col, 1,
                          [f"previous_{value_col}"])
    return out.select(*training.SPINE_COLUMNS, value_col, f"previous_{value_col}")


LAST_THREE = ["last_category", "last_2_category", "last_3_category"]


def last_three_categories(frame: DataFrame, value_col: str = "category") -> DataFrame:
    """Categories of the three previous ratings, set only when all three exist
    and are known."""
    out = previous_values(frame, ["user_id"], "rating_timestamp", ORDER_TIES, value_col, 3, LAST_THREE)
    complete = F.col(LAST_THREE[0]).isNotNull() & F.col(LAST_THREE[1]).isNotNull() & F.col(LAST_THREE[2]).isNotNull()
    return out.select(*training.SPINE_COLUMNS, value_col,
                      *[F.when(complete, F.col(c)).alias(c) for c in LAST_THREE])


# ---------------------------------------------------------------- models


def numeric_inputs(df: DataFrame, exclude: set[str]) -> list[str]:
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, numeric) and f.name not in exclude]


def fit_regressor(train: DataFrame, inputs: list[str], label: str = "rating") -> PipelineModel:
    """Squared-error gradient-boosted trees over ``inputs`` (NULLs filled)."""
    filled = prepared(train, inputs, label)
    stages = [VectorAssembler(inputCols=inputs, outputCol="features"),
              GBTRegressor(featuresCol="features", labelCol=label, lossType="squared", seed=SEED,
                           **TREE_PARAMS)]
    return Pipeline(stages=stages).fit(filled)


def prepared(rows: DataFrame, inputs: list[str], label: str | None = "rating") -> DataFrame:
    cols = {c: F.coalesce(F.col(c).cast("double"), F.lit(FILL_VALUE)) for c in inputs}
    if label:
        cols[label] = F.col(label).cast("double")
    return rows.withColumns(cols)


def rmse_of(scored: DataFrame, label: str = "rating") -> DataFrame:
    return scored.agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col("prediction"), 2))).alias("rmse"))


V4_EXCLUDE = {"rating", "rating_timestamp", "isbn"}


def split_labelled(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    split = temporal_split(rows).where(F.col("rating").isNotNull())
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def evaluate_set(src: SourceFrames, set_name: str, vocabs: dict[str, DataFrame]) -> DataFrame:
    rows = fitted_base(encoded_training_set(src, set_name, vocabs))
    train, test = split_labelled(rows)
    inputs = numeric_inputs(rows, V4_EXCLUDE)
    model = fit_regressor(train, inputs)
    scored = model.transform(prepared(test, inputs))
    result = rmse_of(scored).select(
        F.lit(set_name).alias("feature_set"),
        F.lit(train.count()).alias("n_train"),
        F.lit(test.count()).alias("n_test"),
        "rmse",
    )
    return result


def compare_feature_sets(src: SourceFrames, sets: list[str] | None = None) -> DataFrame:
    """One metrics row per feature set: rows used and held-out RMSE."""
    vocabs = dimension_vocabularies(src)
    out = None
    for name in sets or list(training.FEATURE_SETS):
        metrics = src.spark.createDataFrame(evaluate_set(src, name, vocabs).collect(),
                                            "feature_set string, n_train bigint, n_test bigint, rmse double")
        out = metrics if out is None else out.unionByName(metrics)
    return out


def v4_model(src: SourceFrames, vocabs: dict[str, DataFrame]) -> tuple[PipelineModel, list[str], DataFrame]:
    rows = fitted_base(encoded_training_set(src, "model_v4", vocabs))
    train, test = split_labelled(rows)
    inputs = numeric_inputs(rows, V4_EXCLUDE)
    return fit_regressor(train, inputs), inputs, test


def score_held_out_v4(src: SourceFrames) -> DataFrame:
    model, inputs, test = v4_model(src, dimension_vocabularies(src))
    scored = model.transform(prepared(test, inputs, label=None))
    return scored.select("user_id", "isbn", "rating_timestamp", "rating", "prediction")


def score_online_requests(src: SourceFrames) -> DataFrame:
    vocabs = dimension_vocabularies(src)
    model, inputs, _test = v4_model(src, vocabs)
    looked_up = index_dimensions(online_feature_lookup(src, src.lookup_requests), vocabs)
    scored = model.transform(prepared(looked_up, inputs, label=None))
    return scored.select("request_id", "prediction")


# ---------------------------------------------------------------- the modelling notebook


# The full notebook model leaves out reader state and city in every form.
ONE_HOT_COLUMNS = [c for c in ENCODED_COLUMNS if c not in ("state", "city")]
NOTEBOOK_EXCLUDE = {"rating", "isbn", "rating_timestamp", "age", "state_code", "city_code"}


def notebook_frame(src: SourceFrames) -> DataFrame:
    """Rating frame with ordinal codes, 0/1-ready one-hot labels, age bins and
    the previous three category codes; every encoder is fitted on the frame."""
    base = fitted_base(training.rating_feature_frame(src.ratings, src.clean_books, src.clean_users))
    out = base
    for c in ENCODED_COLUMNS:
        out = encoders.apply_codes(out, c, encoders.ordinal_vocabulary(base, c), f"{c}_code")
    for c in ONE_HOT_COLUMNS:
        fitted = encoders.frequent_values(base, c, ONE_HOT_MIN_SHARE)
        out = encoders.one_hot_label(out, c, f"{c}_onehot", ONE_HOT_MIN_SHARE, fitted)
    out = encoders.uniform_bins(out, "age", "age_binned", bounds=encoders.bin_bounds(base, "age"))
    out = previous_values(out, ["user_id"], "rating_timestamp", ORDER_TIES, "category_code", 3, LAST_THREE)
    complete = F.col(LAST_THREE[0]).isNotNull() & F.col(LAST_THREE[1]).isNotNull() & F.col(LAST_THREE[2]).isNotNull()
    return out.withColumns({c: F.when(complete, F.col(c)) for c in LAST_THREE})


def one_hot_indicators(rows: DataFrame, cols: list[str]) -> tuple[DataFrame, list[str]]:
    """0/1 columns, one per label of each ``{col}_onehot`` (at most 1/min_share + 1)."""
    names, exprs = [], {}
    for c in cols:
        labels = [r[0] for r in rows.select(f"{c}_onehot").distinct().collect()]
        for i, label in enumerate(sorted(labels, key=lambda v: (v is None, v or ""))):
            name = f"{c}_is_{i}"
            match = F.col(f"{c}_onehot").isNull() if label is None else (F.col(f"{c}_onehot") == label)
            exprs[name] = F.when(match, F.lit(1)).otherwise(F.lit(0)).cast("long")
            names.append(name)
    return rows.withColumns(exprs), names


def notebook_baseline_vs_full(src: SourceFrames) -> DataFrame:
    frame = fitted_base(notebook_frame(src))
    frame, _indicators = one_hot_indicators(frame, ONE_HOT_COLUMNS)
    train, test = split_labelled(frame)
    full_inputs = numeric_inputs(frame, NOTEBOOK_EXCLUDE)
    out = None
    for name, inputs in [("two_column", ["user_id", "age_binned"]), ("full", full_inputs)]:
        model = fit_regressor(train, inputs)
        scored = model.transform(prepared(test, inputs))
        row = rmse_of(scored).select(F.lit(name).alias("model"), F.lit(train.count()).alias("n_train"),
                                     F.lit(test.count()).alias("n_test"), "rmse").collect()
        metrics = src.spark.createDataFrame(row, "model string, n_train bigint, n_test bigint, rmse double")
        out = metrics if out is None else out.unionByName(metrics)
    return out


# ---------------------------------------------------------------- jobs


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceFrames(spark, data_dir)
    return training.rating_feature_frame(src.ratings, src.clean_books, src.clean_users)


def temporal_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return temporal_split(SourceFrames(spark, data_dir).ratings.select(*training.SPINE_COLUMNS))


def baseline_mean_rmse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baseline_mean_rmse(SourceFrames(spark, data_dir).ratings)


def frequency_index_vocab_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency_index_vocab(SourceFrames(spark, data_dir))


def encode_training_set_v4_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return encoded_training_set(SourceFrames(spark, data_dir), "model_v4")


def ordinal_encode_frame_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordinal_encode_frame(_frame(spark, data_dir))


def one_hot_infrequent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return one_hot_infrequent(_frame(spark, data_dir))


def uniform_age_bins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return uniform_age_bins(_frame(spark, data_dir))


def previous_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return previous_category(_frame(spark, data_dir))


def last_three_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return last_three_categories(_frame(spark, data_dir))


def compare_feature_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_feature_sets(SourceFrames(spark, data_dir))


def score_held_out_v4_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_held_out_v4(SourceFrames(spark, data_dir))


def score_online_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_online_requests(SourceFrames(spark, data_dir))


def notebook_baseline_vs_full_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return notebook_baseline_vs_full(SourceFrames(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CUT = "TIMESTAMPTZ '2022-01-01 00:00:00+00'"
_FRAME = f"({training.RATING_FEATURE_FRAME_SQL})"

TEMPORAL_SPLIT_SQL = f"""
SELECT user_id, isbn, rating_timestamp, rating,
       CASE WHEN rating_timestamp <= {_CUT} THEN 'train' ELSE 'test' END AS split
FROM ratings WHERE rating_timestamp IS NOT NULL
"""

BASELINE_MEAN_RMSE_SQL = f"""
WITH s AS (SELECT * FROM ({TEMPORAL_SPLIT_SQL}) WHERE rating IS NOT NULL),
m AS (SELECT count(*) AS n_train, avg(rating) AS train_mean FROM s WHERE split = 'train')
SELECT m.n_train, count(*) AS n_test, m.train_mean, sqrt(avg(pow(s.rating - m.train_mean, 2))) AS rmse
FROM s, m WHERE s.split = 'test' GROUP BY m.n_train, m.train_mean
"""


def _vocab_sql(name: str, col: str, source: str) -> str:
    return f"""
SELECT '{name}' AS column_name, value, CAST(row_number() OVER (ORDER BY n DESC, value) - 1 AS DOUBLE) AS index
FROM (SELECT {col} AS value, count(*) AS n FROM ({source}) WHERE {col} IS NOT NULL GROUP BY 1)
UNION ALL SELECT '{name}', NULL, CAST(count(DISTINCT {col}) AS DOUBLE) FROM ({source})
"""


FREQUENCY_INDEX_VOCAB_SQL = (_vocab_sql("country", "country", training.cleaning.CLEAN_USERS_SQL) + " UNION ALL "
                             + _vocab_sql("language", "language", training.cleaning.CLEAN_BOOKS_SQL))

ENCODE_TRAINING_SET_V4_SQL = f"""
WITH t AS ({training.TRAINING_SET_MODEL_V4_SQL}), v AS ({FREQUENCY_INDEX_VOCAB_SQL})
SELECT t.*,
  coalesce(vc.index, (SELECT index FROM v WHERE column_name = 'country' AND value IS NULL)) AS country_idx,
  coalesce(vl.index, (SELECT index FROM v WHERE column_name = 'language' AND value IS NULL)) AS Language_idx
FROM t
LEFT JOIN v vc ON vc.column_name = 'country' AND vc.value = t.country
LEFT JOIN v vl ON vl.column_name = 'language' AND vl.value = t.Language
"""

ORDINAL_ENCODE_FRAME_SQL = f"""
WITH f AS {_FRAME}
SELECT f.user_id, f.isbn, f.rating_timestamp, f.rating,
  {", ".join(f"c_{c}.code AS {c}_code" for c in ENCODED_COLUMNS)}
FROM f
{" ".join(f"LEFT JOIN (SELECT v, CAST(row_number() OVER (ORDER BY v) - 1 AS DOUBLE) AS code FROM "
          f"(SELECT DISTINCT {c} AS v FROM f WHERE {c} IS NOT NULL)) c_{c} ON c_{c}.v = f.{c}"
          for c in ENCODED_COLUMNS)}
"""

ONE_HOT_INFREQUENT_SQL = f"""
WITH f AS {_FRAME}
SELECT f.user_id, f.isbn, f.rating_timestamp, f.rating,
  {", ".join(f"CASE WHEN EXISTS (SELECT 1 FROM (SELECT {c} AS v FROM f GROUP BY {c} "
             f"HAVING count(*) * 100 >= (SELECT count(*) FROM f)) q WHERE q.v IS NOT DISTINCT FROM f.{c}) "
             f"THEN f.{c} ELSE 'infrequent' END AS {c}_onehot" for c in ENCODED_COLUMNS)}
FROM f
"""

UNIFORM_AGE_BINS_SQL = f"""
WITH f AS {_FRAME}, b AS (SELECT min(age) AS lo, max(age) AS hi FROM f)
SELECT f.user_id, f.isbn, f.rating_timestamp, f.rating, f.age,
  CAST(CASE WHEN f.age IS NULL THEN NULL WHEN b.hi = b.lo THEN 0
            ELSE least(greatest(floor(10 * (f.age - b.lo) / (b.hi - b.lo)), 0), 9) END AS BIGINT) AS age_binned
FROM f, b
"""

_LAG_ORDER = "PARTITION BY user_id ORDER BY rating_timestamp NULLS LAST, isbn NULLS LAST, rating NULLS LAST"

PREVIOUS_CATEGORY_SQL = f"""
SELECT user_id, isbn, rating_timestamp, rating, category, lag(category) OVER ({_LAG_ORDER}) AS previous_category
FROM {_FRAME}
"""

LAST_THREE_CATEGORIES_SQL = f"""
SELECT user_id, isbn, rating_timestamp, rating, category,
  CASE WHEN l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL THEN l1 END AS last_category,
  CASE WHEN l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL THEN l2 END AS last_2_category,
  CASE WHEN l1 IS NOT NULL AND l2 IS NOT NULL AND l3 IS NOT NULL THEN l3 END AS last_3_category
FROM (SELECT *, lag(category, 1) OVER ({_LAG_ORDER}) AS l1, lag(category, 2) OVER ({_LAG_ORDER}) AS l2,
             lag(category, 3) OVER ({_LAG_ORDER}) AS l3 FROM {_FRAME})
"""
