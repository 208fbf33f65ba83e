"""Model and recommendation jobs over a folder of raw tables.

Fitted state (catalog, interactions, matrix, factors) is kept per session and state of the
input files, so the list jobs of one session share one fit, the way a serving process keeps
a loaded model, and see new tables at once. Jobs that report a fit do it themselves. Every
fit is checkpointed to the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators import catalog as cat_ops
from wayfarer.operators import collaborative, content, evaluation, hybrid, interactions, preferences
from wayfarer.operators.factors import SvdResult
from wayfarer.session import scratch_path
from wayfarer.sources import store
from wayfarer.sources.tables import Tables, stamp

_FITS: dict = {}


def _key(spark: SparkSession, data_dir: str, name: str):
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), stamp(spark, data_dir), name)


def _memo(spark: SparkSession, data_dir: str, name: str, build):
    key = _key(spark, data_dir, name)
    if key not in _FITS:
        _FITS[key] = build()
    return _FITS[key]


def catalog_of(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        t = Tables(spark, data_dir)
        return cat_ops.destination_catalog(t.destinations, t.reviews).checkpoint(eager=True)
    return _memo(spark, data_dir, "catalog", build)


def interactions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    def build():
        t = Tables(spark, data_dir)
        return interactions.user_destination_interactions(t.visit_history, t.reviews).checkpoint(eager=True)
    return _memo(spark, data_dir, "interactions", build)


def matrix_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return _memo(spark, data_dir, "matrix",
                 lambda: collaborative.user_item_matrix(interactions_of(spark, data_dir)).checkpoint(eager=True))


def svd_of(spark: SparkSession, data_dir: str, exact: bool = True) -> SvdResult:
    """Exact factors come from the session's stored training bundle when one exists (the
    training job fits them from the same interactions); otherwise they are fitted here."""
    def build():
        if exact:
            from wayfarer.plans import pipeline
            stored = pipeline.stored_factors(spark, data_dir)
            if stored is not None:
                return stored
        return collaborative.factorize(matrix_of(spark, data_dir), exact=exact)
    return _memo(spark, data_dir, f"svd-{exact}", build)


def vocabulary_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return _memo(spark, data_dir, "vocabulary",
                 lambda: content.encoding_vocabulary(catalog_of(spark, data_dir)).checkpoint(eager=True))


def encoded_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return _memo(spark, data_dir, "encoded",
                 lambda: content.label_encoded_catalog(catalog_of(spark, data_dir),
                                                       vocabulary_of(spark, data_dir)).checkpoint(eager=True))


def units_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return _memo(spark, data_dir, "units",
                 lambda: content.unit_vectors(content.standardize(encoded_of(spark, data_dir)))
                 .checkpoint(eager=True))


def requests_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).trip_requests


# ---- content ---------------------------------------------------------------------------

def label_encoded_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes and the eight-value content feature vector of every destination."""
    return encoded_of(spark, data_dir)


def encoding_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code table behind the categorical encoding."""
    return vocabulary_of(spark, data_dir)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.standardize(encoded_of(spark, data_dir))


def similarity_topk_all(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every destination, its k most similar other destinations (exact)."""
    return content.similar_destinations(units_of(spark, data_dir), k)


def similarity_topk_approx(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Up to k similar destinations per destination from an inverted-file index (high recall)."""
    return content.approx_similar_destinations(units_of(spark, data_dir), k).drop("rank")


def recommend_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request with a known seed destination, the most similar other destinations."""
    return hybrid.recommend_similar(requests_of(spark, data_dir), units_of(spark, data_dir),
                                    catalog_of(spark, data_dir))


# ---- preferences -----------------------------------------------------------------------

def recommend_by_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the best catalog destinations for its season, budget, type and state."""
    return preferences.recommend_by_preferences(requests_of(spark, data_dir), catalog_of(spark, data_dir))


def preference_leg_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return hybrid.preference_leg(requests_of(spark, data_dir), catalog_of(spark, data_dir))


# ---- factors ---------------------------------------------------------------------------

def user_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored traveler-destination pairs with dense row and column indices."""
    return matrix_of(spark, data_dir)


def svd_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k leading singular values of the matrix (exact solver)."""
    return collaborative.singular_values(spark, collaborative.factorize(matrix_of(spark, data_dir), exact=True))


def svd_randomized_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k leading singular values by a few randomized subspace passes (about 1% error)."""
    return collaborative.singular_values(spark, collaborative.factorize(matrix_of(spark, data_dir), exact=False))


def svd_factor_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """User factors (rows of A.V) and item factors (rows of V), in one table."""
    res = svd_of(spark, data_dir, True)
    if res.user_factors is None:
        return spark.createDataFrame([], "side string, id bigint, idx bigint, factors array<double>")
    users = res.user_factors.select(F.lit("user").alias("side"), F.col("UserID").alias("id"),
                                    F.col("user_idx").alias("idx"), F.col("f").alias("factors"))
    items = res.item_factors.select(F.lit("item").alias("side"), F.col("DestinationID").alias("id"),
                                    F.col("item_idx").alias("idx"), F.col("v").alias("factors"))
    return users.unionByName(items)


def svd_reconstruction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return collaborative.reconstruction_error(matrix_of(spark, data_dir), svd_of(spark, data_dir, True))


def _all_user_lists(spark: SparkSession, data_dir: str, exact: bool, k: int = 10) -> DataFrame:
    res = svd_of(spark, data_dir, exact)
    tops = collaborative.collaborative_top_k(res, interactions_of(spark, data_dir), k)
    kept = tops.join(catalog_of(spark, data_dir).select("DestinationID"), "DestinationID", "left_semi")
    from pyspark.sql import Window
    w = Window.partitionBy("UserID").orderBy(F.col("rank"))
    return kept.select("UserID", F.row_number().over(w).cast("int").alias("rank"), "DestinationID", "CFScore")


def collaborative_topn_all_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best unvisited destinations for every traveler of the matrix (exact factors)."""
    return _all_user_lists(spark, data_dir, True)


def collaborative_topn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same lists from the randomized factorization."""
    return _all_user_lists(spark, data_dir, False)


def recommend_collaborative(spark: SparkSession, data_dir: str) -> DataFrame:
    return hybrid.collaborative_lists(requests_of(spark, data_dir), svd_of(spark, data_dir, True),
                                      interactions_of(spark, data_dir), catalog_of(spark, data_dir))


def collaborative_leg_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return hybrid.collaborative_leg(requests_of(spark, data_dir), svd_of(spark, data_dir, True),
                                    interactions_of(spark, data_dir), catalog_of(spark, data_dir))


def cf_leg_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return _memo(spark, data_dir, "cf-leg", lambda: collaborative_leg_scores(spark, data_dir).checkpoint(eager=True))


def cold_start_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests with no usable leg, answered with the popular list."""
    reqs = requests_of(spark, data_dir)
    cold = hybrid.cold_requests(reqs, cf_leg_of(spark, data_dir))
    return hybrid.popular_lists(cold, catalog_of(spark, data_dir))


def request_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per outcome of the preference recommender and of the hybrid recommender."""
    reqs = requests_of(spark, data_dir)
    pref = preferences.recommend_by_preferences(reqs, catalog_of(spark, data_dir))
    pref_out = (reqs.select("request_id").join(pref.select("request_id", "source").distinct(), "request_id", "left")
                .groupBy(F.lit("preferences").alias("job"), F.col("source").alias("outcome"))
                .agg(F.count(F.lit(1)).alias("requests")))
    has_cf = cf_leg_of(spark, data_dir).select("request_id").distinct().withColumn("cf", F.lit(True))
    r = reqs.select("request_id", F.col("preferences").isNotNull().alias("pref")).join(has_cf, "request_id", "left")
    cf = F.coalesce(F.col("cf"), F.lit(False))
    outcome = (F.when(F.col("pref") & cf, "both").when(F.col("pref"), "preferences_only")
               .when(cf, "collaborative_only").otherwise("popular"))
    hyb = r.groupBy(F.lit("hybrid").alias("job"), outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("requests"))
    return pref_out.unionByName(hyb)


def evaluate_recommenders(spark: SparkSession, data_dir: str, cutoff: str = "2026-01-01") -> DataFrame:
    """How well lists built from visits before the cutoff predict later visits."""
    t = Tables(spark, data_dir)
    return evaluation.evaluate_recommenders(t.visit_history, t.reviews, t.destinations, cutoff)


# ---- regressor -------------------------------------------------------------------------

def regressor_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination features, interaction count and score label of every scored pair."""
    from wayfarer.operators import boosting
    return boosting.training_set(interactions_of(spark, data_dir), catalog_of(spark, data_dir))


def boosted_regressor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits the boosted-tree regressor, stores it, and returns the reloaded model's prediction for every training row."""
    from wayfarer.operators import boosting
    training = regressor_training_set(spark, data_dir).checkpoint(eager=True)
    folder = scratch_path(spark, "regressor")
    release = store.begin(spark, folder)
    boosting.save(boosting.fit(training), release)
    release.finish()
    return boosting.predict(boosting.load(folder), training).select("UserID", "DestinationID", "label", "prediction")
