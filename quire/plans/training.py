"""Feature views, feature sets and point-in-time-correct training sets.

A feature view is a keyed time series ``(key, time, features...)`` with a TTL.
A feature set names the views a model reads. A training set attaches every
view of a set to a spine of labelled events (by default every rating) as of
each event's time: histories with one as-of sweep per entity (book, then reader),
views with one row per key with a plain join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.columns import MICROS_PER_DAY, trimmed_whole_number
from quire.operators.asof import AsOfSource, asof_join, join_one_row_views, one_row_values, valid_features
from quire.operators.trailing import mean_of_total, trailing_totals, trailing_windows
from quire.plans import cleaning, feature_tables as ft
from quire.plans.inputs import SourceFrames

SPINE_COLUMNS = ["user_id", "isbn", "rating_timestamp", "rating"]


@dataclass(frozen=True)
class EventWindow:
    """How a rating-derived view is computed on the rating events themselves:
    the grouping column of the events, the trailing span and the output columns."""

    key: str
    span_micros: int
    count_col: str
    mean_col: str


@dataclass(frozen=True)
class FeatureView:
    """A keyed feature time series; ``features`` maps output name to source column."""

    name: str
    key: str
    time_col: str
    features: tuple[tuple[str, str], ...]
    ttl_days: int | None
    build: Callable[[SourceFrames], DataFrame]
    rating_derived: bool = False
    event_window: EventWindow | None = None
    one_row_per_key: bool = False

    @property
    def feature_names(self) -> list[str]:
        return [out for out, _ in self.features]

    def frame(self, src: SourceFrames) -> DataFrame:
        df = self.build(src)
        return df.select(self.key, self.time_col, *[F.col(c).alias(out) for out, c in self.features])


# Column holding the rated book's category while views are swept on the events.
EVENT_CATEGORY = "_event_category"

# Views of the first feature platform: key, time column, features and TTL in days.
FEATURE_VIEWS: dict[str, FeatureView] = {
    v.name: v
    for v in [
        FeatureView("book_features", "isbn", "created_at",
                    (("Language", "language"), ("Category", "category")), 54_750,
                    lambda s: s.clean_books, one_row_per_key=True),
        FeatureView("book_agg_rating_features", "isbn", "rating_timestamp",
                    (("avg_yr_book_rating", "avg_yr_book_rating"),
                     ("count_yr_book_rating", "count_yr_book_rating")), 54_750,
                    lambda s: ft.agg_book_features(s.ratings), rating_derived=True,
                    event_window=EventWindow("isbn", ft.YEAR_MICROS, "count_yr_book_rating", "avg_yr_book_rating")),
        FeatureView("avg_book_category_rating_features", "isbn", "rating_timestamp",
                    (("avg_yr_category_rating", "avg_yr_category_rating"),
                     ("count_yr_category_rating", "count_yr_category_rating")), 1_095,
                    lambda s: ft.avg_book_category_ratings(s.ratings, s.clean_books), rating_derived=True,
                    event_window=EventWindow(EVENT_CATEGORY, ft.YEAR_MICROS, "count_yr_category_rating",
                                             "avg_yr_category_rating")),
        FeatureView("user_features", "user_id", "signup_date", (("country", "country"),), 1_095,
                    lambda s: s.clean_users, one_row_per_key=True),
        FeatureView("user_age_features", "user_id", "signup_date", (("bucketedAge", "bucketedAge"),), 1_095,
                    lambda s: ft.bucketed_age(s.clean_users), one_row_per_key=True),
        FeatureView("user_agg_rating_features", "user_id", "rating_timestamp",
                    (("avg_yr_user_rating", "avg_yr_user_rating"),
                     ("count_yr_user_rating", "count_yr_user_rating")), 1_095,
                    lambda s: ft.agg_user_features(s.ratings), rating_derived=True,
                    event_window=EventWindow("user_id", ft.YEAR_MICROS, "count_yr_user_rating", "avg_yr_user_rating")),
        FeatureView("agg_user_features_1d", "user_id", "rating_timestamp",
                    (("avg_day_user_rating", "avg_day_user_rating"),
                     ("count_day_user_rating", "count_day_user_rating")), 1_095,
                    lambda s: ft.agg_user_features_1d(s.ratings), rating_derived=True,
                    event_window=EventWindow("user_id", ft.DAY_MICROS, "count_day_user_rating", "avg_day_user_rating")),
    ]
}

# Views of each model's feature set, in output column order.
FEATURE_SETS: dict[str, list[str]] = {
    "model_v1": ["book_features", "user_features", "user_age_features"],
    "model_v2": ["book_features", "user_features", "user_age_features", "book_agg_rating_features"],
    "model_v3": ["book_features", "user_features", "user_age_features", "book_agg_rating_features",
                 "user_agg_rating_features"],
    "model_v4": ["book_features", "user_features", "book_agg_rating_features", "user_agg_rating_features",
                 "agg_user_features_1d", "avg_book_category_rating_features"],
}


def feature_columns(set_name: str) -> list[str]:
    return [c for v in FEATURE_SETS[set_name] for c in FEATURE_VIEWS[v].feature_names]


def shared_history(views: Sequence[FeatureView], src: SourceFrames) -> DataFrame:
    """The rows of several views that are windows over the same key's ratings, from one sweep.

    Such views have a row at the same times, so that one row can hold the features of all.
    """
    v = views[0]
    windows = [(w.span_micros, w.count_col, w.mean_col) for w in (view.event_window for view in views)]
    swept = trailing_windows(src.ratings, [v.key], v.time_col, "rating", windows)
    return swept.select(v.key, v.time_col, *[c for view in views for c in view.feature_names])


def view_source(group: Sequence[FeatureView], src: SourceFrames, strict_rating_views: bool = False) -> AsOfSource:
    """The rows of a view, or of several that share their history, for an as-of join."""
    v = group[0]
    return AsOfSource(
        frame=v.frame(src) if len(group) == 1 else shared_history(group, src),
        keys=(v.key,),
        time_col=v.time_col,
        features=tuple(c for g in group for c in g.feature_names),
        ttl_micros=None if v.ttl_days is None else v.ttl_days * MICROS_PER_DAY,
        strict=strict_rating_views and v.rating_derived,
        counted=src.ratings.where(F.col("rating_timestamp").isNotNull()) if v.rating_derived else None,
    )


def attach_views(spine: DataFrame, time_col: str, views: list[FeatureView], src: SourceFrames,
                 strict_rating_views: bool = False) -> DataFrame:
    """Attach ``views`` to ``spine`` as of its time: one sweep per entity key for histories,
    and plain joins for views with one row per key."""
    def source(*group: FeatureView) -> AsOfSource:
        return view_source(group, src, strict_rating_views)

    out = spine
    for key in dict.fromkeys(v.key for v in views):
        groups: dict[tuple, list[FeatureView]] = {}
        for v in views:
            if v.key == key and not v.one_row_per_key:
                on_own_events = v.event_window is not None and v.event_window.key == key
                groups.setdefault((v.ttl_days,) if on_own_events else (v.name,), []).append(v)
        if groups:
            out = asof_join(out, [key], time_col, [source(*group) for group in groups.values()],
                            plain_spine=spine)
        out = join_one_row_views(out, key, time_col, [source(v) for v in views if v.key == key and v.one_row_per_key])
    return out


def features_on_events(events: DataFrame, views: list[FeatureView], src: SourceFrames) -> DataFrame:
    """The features of ``views`` computed straight on the rating events ``src.ratings``.

    When the spine is the rating events the views are derived from, the newest
    view row at or before a rating (inclusive rule) is the rating's own frame,
    which a view has at exactly the rating's time; so the frames are swept
    onto the spine rows directly, one sweep per grouping key (window lengths
    of one key share it), instead of joining every view row as of each rating.
    Views with one row per key are joined where a sweep has brought the key's ratings together.
    Rows without a time or a key get NULL features, as the as-of rule gives.
    """
    time_col = "rating_timestamp"
    timed = events.where(F.col(time_col).isNotNull())
    untimed = events.where(F.col(time_col).isNull())
    windows = [v.event_window for v in views if v.event_window is not None]
    by_category = any(w.key == EVENT_CATEGORY for w in windows)
    categories = src.clean_books.select("isbn", F.col("category").alias(EVENT_CATEGORY))

    def sweep(rows: DataFrame, key: str, **options) -> DataFrame:
        own = [(w.span_micros, w.count_col, w.mean_col) for w in windows if w.key == key]
        return trailing_totals(rows, [key], time_col, "rating", own, **options)

    for key in dict.fromkeys(v.key for v in views):
        sources = {f"_row_{v.name}": view_source([v], src) for v in views if v.key == key and v.one_row_per_key}
        if any(w.key == key for w in windows):
            attached = [one_row_values(source, key, row) for row, source in sources.items()]
            if key == "isbn" and by_category:
                attached.append(categories)
            timed = sweep(timed, key, counted=src.ratings, attached=attached)
            for row, source in sources.items():
                timed = timed.withColumns(valid_features(source, row, time_col)).drop(row)
        else:
            timed = join_one_row_views(timed, key, time_col, list(sources.values()))
        if key == "isbn" and by_category:
            if EVENT_CATEGORY not in timed.columns:
                timed = timed.join(categories, "isbn", "left")
            # Most ratings are in a busy category, so all are swept in time buckets without counting them first.
            timed = sweep(timed, EVENT_CATEGORY, counted=src.ratings.join(categories, "isbn", "left"),
                          busy_rows=0).drop(EVENT_CATEGORY)
    masks = {}
    for v in views:
        if v.event_window is not None:
            owner, w = F.col(v.key).isNotNull(), v.event_window
            masks |= {w.count_col: F.when(owner, F.col(w.count_col)),
                      w.mean_col: F.when(owner, mean_of_total(w.count_col, w.mean_col))}
    return timed.withColumns(masks).unionByName(untimed, allowMissingColumns=True)


def training_set(src: SourceFrames, set_name: str, spine: DataFrame | None = None,
                 strict_rating_views: bool = False) -> DataFrame:
    """Every spine row with the set's features as of its ``rating_timestamp``.

    ``strict_rating_views=True`` takes rating-derived features only from rows
    strictly before the spine time, so a rating never sees its own label.
    With the default spine (every rating) and the inclusive rule, the
    features are computed on the ratings directly
    (:func:`features_on_events`); other spines use the as-of join throughout.
    """
    views = [FEATURE_VIEWS[v] for v in FEATURE_SETS[set_name]]
    if spine is None and not strict_rating_views:
        spine = src.ratings.select(*SPINE_COLUMNS)
        out = features_on_events(spine, views, src)
        return out.select(*spine.columns, *feature_columns(set_name))
    spine = src.ratings.select(*SPINE_COLUMNS) if spine is None else spine
    out = attach_views(spine, "rating_timestamp", views, src, strict_rating_views)
    return out.select(*spine.columns, *feature_columns(set_name))


def request_spine(requests: DataFrame) -> DataFrame:
    """Lookup requests as a spine: reader id read from the trimmed text."""
    return requests.select("request_id", trimmed_whole_number("user_id").alias("user_id"), "isbn", "requested_at")


def point_in_time_features(src: SourceFrames, requests: DataFrame, set_name: str = "model_v4") -> DataFrame:
    """Every request with the set's features as of its requested time: what a
    training-time retrieval returns for the request, unlike the latest values."""
    spine = request_spine(requests)
    views = [FEATURE_VIEWS[v] for v in FEATURE_SETS[set_name]]
    out = attach_views(spine, "requested_at", views, src)
    return out.select(*spine.columns, *feature_columns(set_name))


def requests_point_in_time_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceFrames(spark, data_dir)
    return point_in_time_features(src, src.lookup_requests)


def rating_feature_frame(ratings: DataFrame, clean_books: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Every rating with its book's and reader's attributes; misses give NULLs."""
    books = clean_books.select("isbn", "category", "language", "book_author", "publisher")
    users = clean_users.select("user_id", "state", "city", "country", "age")
    return (
        ratings.select(*SPINE_COLUMNS)
        .join(books, "isbn", "left")
        .join(users, "user_id", "left")
        .select(*SPINE_COLUMNS, "category", "language", "book_author", "publisher",
                "state", "city", "country", "age")
    )


def training_set_job(set_name: str, strict: bool = False) -> Callable[[SparkSession, str], DataFrame]:
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return training_set(SourceFrames(spark, data_dir), set_name, strict_rating_views=strict)

    suffix = "_strict" if strict else ""
    job.__name__ = f"training_set_{set_name}{suffix}_job"
    job.__doc__ = f"Training rows of {set_name}{' without label leakage' if strict else ''}."
    return job


training_set_model_v1_job = training_set_job("model_v1")
training_set_model_v2_job = training_set_job("model_v2")
training_set_model_v3_job = training_set_job("model_v3")
training_set_model_v4_job = training_set_job("model_v4")
training_set_model_v3_strict_job = training_set_job("model_v3", strict=True)
training_set_model_v4_strict_job = training_set_job("model_v4", strict=True)


def rating_feature_frame_job(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceFrames(spark, data_dir)
    return rating_feature_frame(src.ratings, src.clean_books, src.clean_users)


# ---------------------------------------------------------------- reference SQL (DuckDB)

VIEW_SQL = {
    "book_features": f"SELECT isbn, created_at AS f, language AS Language, category AS Category "
                     f"FROM ({cleaning.CLEAN_BOOKS_SQL})",
    "user_features": f"SELECT user_id, signup_date AS f, country FROM ({cleaning.CLEAN_USERS_SQL})",
    "user_age_features": f"SELECT user_id, signup_date AS f, bucketedAge FROM ({ft.BUCKETED_AGE_SQL})",
    "book_agg_rating_features": f"SELECT isbn, rating_timestamp AS f, avg_yr_book_rating, count_yr_book_rating "
                                f"FROM ({ft.AGG_BOOK_FEATURES_SQL})",
    "user_agg_rating_features": f"SELECT user_id, rating_timestamp AS f, avg_yr_user_rating, count_yr_user_rating "
                                f"FROM ({ft.AGG_USER_FEATURES_SQL})",
    "agg_user_features_1d": f"SELECT user_id, rating_timestamp AS f, avg_day_user_rating, count_day_user_rating "
                            f"FROM ({ft.AGG_USER_FEATURES_1D_SQL})",
    "avg_book_category_rating_features": f"SELECT isbn, rating_timestamp AS f, avg_yr_category_rating, "
                                         f"count_yr_category_rating FROM ({ft.AVG_BOOK_CATEGORY_RATINGS_SQL})",
}


def training_set_sql(set_name: str, strict: bool = False,
                     spine: str = "SELECT user_id, isbn, rating_timestamp, rating FROM ratings",
                     time_col: str = "rating_timestamp") -> str:
    """DuckDB ``ASOF LEFT JOIN`` form of a training set (an independent check)."""
    joins, cols = [], []
    for i, name in enumerate(FEATURE_SETS[set_name]):
        v = FEATURE_VIEWS[name]
        op = ">" if strict and v.rating_derived else ">="
        joins.append(f"ASOF LEFT JOIN ({VIEW_SQL[name]}) v{i} "
                     f"ON s.{v.key} = v{i}.{v.key} AND s.{time_col} {op} v{i}.f")
        for c in v.feature_names:
            cols.append(f"CASE WHEN v{i}.f >= s.{time_col} - INTERVAL {v.ttl_days} DAY "
                        f"THEN v{i}.{c} END AS {c}")
    return f"SELECT s.*, {', '.join(cols)} FROM ({spine}) s {' '.join(joins)}"


TRAINING_SET_MODEL_V1_SQL = training_set_sql("model_v1")
TRAINING_SET_MODEL_V2_SQL = training_set_sql("model_v2")
TRAINING_SET_MODEL_V3_SQL = training_set_sql("model_v3")
TRAINING_SET_MODEL_V4_SQL = training_set_sql("model_v4")
TRAINING_SET_MODEL_V3_STRICT_SQL = training_set_sql("model_v3", strict=True)
TRAINING_SET_MODEL_V4_STRICT_SQL = training_set_sql("model_v4", strict=True)

RATING_FEATURE_FRAME_SQL = f"""
SELECT r.user_id, r.isbn, r.rating_timestamp, r.rating, b.category, b.language, b.book_author, b.publisher,
       u.state, u.city, u.country, u.age
FROM ratings r
LEFT JOIN ({cleaning.CLEAN_BOOKS_SQL}) b ON r.isbn = b.isbn
LEFT JOIN ({cleaning.CLEAN_USERS_SQL}) u ON r.user_id = u.user_id
"""

REQUESTS_POINT_IN_TIME_FEATURES_SQL = training_set_sql(
    "model_v4",
    spine="SELECT request_id, TRY_CAST(CASE WHEN regexp_matches(trim(user_id), '^[+-]?[0-9]+$') "
          "THEN trim(user_id) END AS BIGINT) AS user_id, isbn, requested_at FROM lookup_requests",
    time_col="requested_at",
)
