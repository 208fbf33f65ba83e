"""The production jobs and their query wrappers.

preprocess: raw tables -> destination catalog, traveler profiles, interactions, popularity cut points, metadata.
train:      processed tables only -> category codes, feature scaling, neighbour lists, factor tables,
            singular values, regressor training rows, the regressor.
refresh:    both of these, as one release.
serve:      a stored training release and a request table -> answers, with no refit.
place:      a stored training release and new destinations or travelers -> their lists, with no refit.

Each run is stored as one release (`sources/store.py`): readers see all of its tables or none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.operators import boosting, collaborative, content, hybrid
from wayfarer.operators import catalog as cat_ops
from wayfarer.operators import interactions as inter_ops
from wayfarer.operators import profiles as prof_ops
from wayfarer.operators.factors import SvdResult
from wayfarer.session import scratch_path
from wayfarer.sources import store
from wayfarer.sources.store import Release
from wayfarer.sources.tables import Tables, stamp

METADATA_SCHEMA = T.StructType([
    T.StructField("destinations_count", T.LongType()),
    T.StructField("users_count", T.LongType()),
    T.StructField("interactions_count", T.LongType()),
    T.StructField("destination_types", T.ArrayType(T.StringType())),
    T.StructField("states", T.ArrayType(T.StringType())),
    T.StructField("processing_date", T.TimestampNTZType()),
])


def _sorted_distinct(df: DataFrame, col: str) -> DataFrame:
    """One row holding the sorted distinct non-null values (a vocabulary, deduplicated first)."""
    values = df.select(col).where(F.col(col).isNotNull()).distinct()
    return values.agg(F.sort_array(F.collect_list(col)).alias(col))


def metadata_record(catalog: DataFrame, profiles: DataFrame, interactions: DataFrame) -> DataFrame:
    # Each part is a one-row result: scalar subqueries on the catalog count row.
    users = profiles.agg(F.count(F.lit(1))).scalar()
    pairs = interactions.agg(F.count(F.lit(1))).scalar()
    types = _sorted_distinct(catalog, "Type").scalar()
    states = _sorted_distinct(catalog, "State").scalar()
    return (catalog.agg(F.count(F.lit(1)).alias("destinations_count"))
            .select("destinations_count", users.alias("users_count"), pairs.alias("interactions_count"),
                    F.coalesce(types, F.array().cast("array<string>")).alias("destination_types"),
                    F.coalesce(states, F.array().cast("array<string>")).alias("states"),
                    F.localtimestamp().alias("processing_date")))


PROCESSED = ("popularity_quartiles", "destination_catalog", "user_profiles", "interactions")


def store_catalog(release: Release, destinations: DataFrame, reviews: DataFrame) -> DataFrame:
    """The destination catalog, with the popularity cut points it was made with."""
    quartiles = release.write(cat_ops.popularity_quartiles(destinations), "popularity_quartiles")
    return release.write(cat_ops.destination_catalog(destinations, reviews, quartiles), "destination_catalog")


def store_processed(release: Release, raw: Tables) -> None:
    """All processed tables and the metadata record."""
    catalog = store_catalog(release, raw.destinations, raw.reviews)
    profiles = release.write(prof_ops.user_profiles(raw.travelers, raw.visit_history, raw.destinations), "user_profiles")
    interactions = release.write(inter_ops.user_destination_interactions(raw.visit_history, raw.reviews), "interactions")
    release.write(metadata_record(catalog, profiles, interactions).coalesce(1), "metadata", fmt="json")


def preprocess(spark: SparkSession, raw_dir: str, out_dir: str) -> DataFrame:
    """Run preprocessing and store its outputs as the newest release of out_dir.
    Returns the one-row summary computed from the stored tables."""
    release = store.begin(spark, out_dir)
    store_processed(release, Tables(spark, raw_dir))
    release.finish()
    c = release.table("destination_catalog").agg(F.count(F.lit(1)).alias("destinations"),
                                                 F.avg("AvgRating").alias("mean_rating"),
                                                 F.coalesce(F.sum("ReviewCount"), F.lit(0)).cast("bigint")
                                                 .alias("total_reviews"))
    u = release.table("user_profiles").agg(F.count(F.lit(1))).scalar()
    i = release.table("interactions").agg(F.count(F.lit(1))).scalar()
    return c.select("destinations", u.alias("users"), i.alias("interactions"), "mean_rating", "total_reviews")


def read_metadata(spark: SparkSession, out_dir: str) -> DataFrame:
    return store.release(spark, out_dir).table("metadata", METADATA_SCHEMA)


def store_features(release: Release) -> DataFrame:
    """Category codes, feature means and deviations of the release's catalog, and the vectors made with them."""
    catalog = release.table("destination_catalog")
    vocabulary = release.write(content.encoding_vocabulary(catalog), "encoding_vocabulary")
    encoded = release.write(content.label_encoded_catalog(catalog, vocabulary), "encoded_catalog")
    scaling = release.write(content.feature_scaling(encoded), "feature_scaling")
    return release.write(content.scale_features(encoded, scaling), "feature_vectors")


def store_factors(release: Release, exact: bool = True) -> None:
    """The traveler-destination matrix of the release's interactions and its factors."""
    spark = release.spark
    matrix = release.write(collaborative.user_item_matrix(release.table("interactions")), "user_item_matrix")
    res = collaborative.factorize(matrix, exact=exact)
    none = res.user_factors is None
    release.write(spark.createDataFrame([], "UserID bigint, user_idx bigint, f array<double>") if none else res.user_factors,
                  "user_factors")
    release.write(spark.createDataFrame([], "DestinationID bigint, item_idx bigint, v array<double>") if none else res.item_factors,
                  "item_factors")
    release.write(collaborative.singular_values(spark, res), "singular_values")


def store_models(release: Release, neighbours: int = 10, exact: bool = True) -> None:
    """Every model, fitted from the processed tables that the release holds."""
    units = content.unit_vectors(store_features(release))
    release.write(content.similar_destinations(units, neighbours), "similar_destinations")
    store_factors(release, exact)
    training = release.write(boosting.training_set(release.table("interactions"), release.table("destination_catalog")),
                             "regressor_training_set")
    boosting.save(boosting.fit(training), release)


def train(spark: SparkSession, processed_dir: str, model_dir: str, neighbours: int = 10,
          exact: bool = True) -> DataFrame:
    """Fit every model from the newest processed tables and store them, together with the tables that
    serving needs, as the newest release of model_dir. Returns (component, row_count)."""
    processed, release = store.release(spark, processed_dir), store.begin(spark, model_dir)
    for name in PROCESSED:
        release.write(processed.table(name), name)
    store_models(release, neighbours, exact)
    release.finish()
    return component_counts(spark, model_dir)


def refresh(raw: Tables, base: str) -> Release:
    """Preprocess and train as one release below `base`."""
    release = store.begin(raw.spark, base)
    store_processed(release, raw)
    store_models(release)
    return release.finish()


def catalog_changes(before: Release, after: Release) -> DataFrame:
    """Popularity tier and composite score of every destination in two releases, null where one lacks it."""
    old, new = (release.table("destination_catalog").select("DestinationID", F.col("PopularityTier").alias(f"{age}Tier"),
                                                            F.col("CompositeScore").alias(f"{age}Score"))
                for release, age in ((before, "Old"), (after, "New")))
    return old.join(new, "DestinationID", "full").select("DestinationID", "OldTier", "NewTier", "OldScore", "NewScore")


def place_destinations(spark: SparkSession, model_dir: str, destinations: DataFrame, reviews: DataFrame,
                       neighbours: int = 10) -> DataFrame:
    """The most similar trained destinations of destinations that arrived after training.

    Popularity cut points, category codes and feature scaling come from the newest release, so a new
    destination is placed without a refit and whatever else arrives with it."""
    release = store.release(spark, model_dir)
    catalog = cat_ops.destination_catalog(destinations, reviews, release.table("popularity_quartiles"))
    encoded = content.label_encoded_catalog(catalog, release.table("encoding_vocabulary"))
    units = content.unit_vectors(content.scale_features(encoded, release.table("feature_scaling")))
    return content.nearest_destinations(units, content.unit_vectors(release.table("feature_vectors")), neighbours)


def place_travelers(spark: SparkSession, model_dir: str, interactions: DataFrame, length: int = 10) -> DataFrame:
    """Lists of unvisited destinations for travelers who came after training, from the stored item factors.

    `interactions` are their scored pairs; nothing is fitted, and no traveler's list depends on another's."""
    release = store.release(spark, model_dir)
    res = collaborative.fold_in(interactions, load_factors(release))
    tops = collaborative.collaborative_top_k(res, interactions, length)
    kept = tops.join(release.table("destination_catalog").select("DestinationID"), "DestinationID", "left_semi")
    order = Window.partitionBy("UserID").orderBy("rank")
    return kept.select("UserID", F.row_number().over(order).alias("rank"), "DestinationID", "CFScore")


COMPONENTS = [("encoded_catalog", "encoded_catalog"), ("feature_vectors", "feature_vectors"),
              ("similar_destinations", "similar_destinations"), ("user_factors", "user_factors"),
              ("item_factors", "item_factors"), ("singular_values", "singular_values"),
              ("regressor_training_rows", "regressor_training_set")]


def component_counts(spark: SparkSession, model_dir: str) -> DataFrame:
    """Row count of every component of the newest training release (counted from the stored tables)."""
    release = store.release(spark, model_dir)
    parts = [release.table(table).select(F.lit(component).alias("component")) for component, table in COMPONENTS]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counted = union.groupBy("component").agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(c,) for c, _ in COMPONENTS], "component string")
    return names.join(counted, "component", "left").select(
        "component", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


def load_factors(release: Release) -> SvdResult:
    """Factor tables and singular values of a training release."""
    users, items = release.table("user_factors"), release.table("item_factors")
    sigma = [r.singular_value for r in release.table("singular_values").orderBy("i").collect()]
    sizes = release.table("user_item_matrix").agg(F.max("user_idx").alias("u"), F.max("item_idx").alias("i")).first()
    n_users = 0 if sizes["u"] is None else int(sizes["u"]) + 1
    n_items = 0 if sizes["i"] is None else int(sizes["i"]) + 1
    if not sigma:
        return SvdResult(0, n_users, n_items, [], None, None, 0)
    return SvdResult(len(sigma), n_users, n_items, sigma, items, users, 0)


def stored_factors(spark: SparkSession, data_dir: str) -> SvdResult | None:
    """The exact factors of this session's bundle for data_dir, if it has been trained."""
    key = _bundle_key(spark, data_dir)
    if key not in _BUNDLES:
        return None
    return load_factors(store.release(spark, _BUNDLES[key][1]))


def serve(spark: SparkSession, model_dir: str, requests: DataFrame, out_path: str) -> DataFrame:
    """Answer every request from the newest training release, with no refit.

    Stores two tables as one release and returns the first: `answers`, the hybrid list of every request,
    and `similar`, the destinations most like the request's seed."""
    release = store.release(spark, model_dir)
    catalog = release.table("destination_catalog")
    pref = hybrid.preference_leg(requests, catalog)
    cf = hybrid.collaborative_leg(requests, load_factors(release), release.table("interactions"), catalog).checkpoint(eager=True)
    answers = store.begin(spark, out_path)
    answers.write(hybrid.hybrid(requests, catalog, pref, cf), "answers")
    answers.write(hybrid.recommend_similar(requests, content.unit_vectors(release.table("feature_vectors")), catalog), "similar")
    return answers.finish().table("answers")


# ---- query wrappers ---------------------------------------------------------------------

_BUNDLES: dict = {}


def _bundle_key(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    return spark.sparkContext.applicationId, data_dir.rstrip("/"), stamp(spark, data_dir)


def new_bundle(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Preprocess and train anew; returns the processed and model folders, which later jobs of the session restore."""
    key = _bundle_key(spark, data_dir)
    processed, models = scratch_path(spark, "processed"), scratch_path(spark, "models")
    preprocess(spark, data_dir, processed).collect()
    train(spark, processed, models)
    _BUNDLES[key] = (processed, models)
    return _BUNDLES[key]


def bundle(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Processed and model folders for the tables as they are now, trained only if the session has none yet."""
    return _BUNDLES.get(_bundle_key(spark, data_dir)) or new_bundle(spark, data_dir)


def preprocess_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the raw tables into a fresh folder and return the run summary."""
    return preprocess(spark, data_dir, scratch_path(spark, "processed"))


def dataset_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata record written by a preprocessing run."""
    out = scratch_path(spark, "processed")
    preprocess(spark, data_dir, out).collect()
    return read_metadata(spark, out)


def train_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess, then train from the processed tables only; component row counts.
    The stored bundle is the one later serving jobs of this session restore."""
    _, models = new_bundle(spark, data_dir)
    return component_counts(spark, models)


def serve_hybrid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid answers for every trip request, from the stored model tables."""
    _, models = bundle(spark, data_dir)
    return serve(spark, models, Tables(spark, data_dir).trip_requests, scratch_path(spark, "answers"))
