"""Releases: whole or not at all, and fitted state that serves destinations which came later."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfarer.operators import catalog as cat_ops
from wayfarer.plans import pipeline
from wayfarer.session import scratch_path
from wayfarer.sources import store
from wayfarer.sources.tables import Tables


def test_readers_see_whole_releases_only(spark):
    base = scratch_path(spark, "releases-test")
    with pytest.raises(FileNotFoundError):
        store.release(spark, base)
    runs = []
    for value in (1, 2):
        release = store.begin(spark, base)
        release.write(spark.range(30).withColumn("value", F.lit(value)), "one")
        release.write(spark.range(5).withColumn("value", F.lit(value)), "two")
        runs.append(release.finish().run)
    stopped = store.begin(spark, base)
    stopped.write(spark.range(99).withColumn("value", F.lit(3)), "one")

    newest = store.release(spark, base)
    assert newest.run == runs[1] and set(newest.tables) == {"one", "two"}
    for run, value in zip(runs, (1, 2)):
        release = store.release(spark, base, run)
        assert [tuple(r) for r in release.table("one").groupBy("value").count().collect()] == [(value, 30)]
        assert spark.read.parquet(release.path("one")).count() == 30
    assert store.releases(spark, base).count() == 2
    with pytest.raises(FileNotFoundError):
        store.release(spark, base, stopped.run)
    with pytest.raises(FileNotFoundError):
        newest.path("three")


def test_a_stopped_preprocessing_run_changes_nothing(spark, sf0001, monkeypatch):
    out = scratch_path(spark, "stopped-run")
    before = pipeline.preprocess(spark, sf0001, out).first()
    finished = store.release(spark, out).run

    def stop(*_):
        raise RuntimeError("stopped half-way")
    monkeypatch.setattr(pipeline.inter_ops, "user_destination_interactions", stop)
    with pytest.raises(RuntimeError):
        pipeline.preprocess(spark, sf0001, out)
    assert store.release(spark, out).run == finished
    assert store.read_stored(spark, out, "destination_catalog").count() == before.destinations


@pytest.fixture(scope="module")
def trained(spark, sf0001):
    t, base = Tables(spark, sf0001), scratch_path(spark, "placing")
    known = t.destinations.where("DestinationID % 10 <> 0")
    release = store.begin(spark, base)
    pipeline.store_catalog(release, known, t.reviews)
    pipeline.store_features(release)
    release.finish()
    return base, t.destinations.where("DestinationID % 10 = 0"), t.reviews


def test_new_destinations_are_placed_by_stored_state(spark, trained):
    base, new, reviews = trained
    new = new.withColumn("Type", F.when(F.col("DestinationID") == new.agg(F.min("DestinationID")).scalar(), "Unheard of").otherwise(F.col("Type")))
    release = store.release(spark, base)
    catalog = release.table("destination_catalog").toPandas()
    coded = ["Type", "State", "Season", "PopularityTier", "BudgetLevel"]
    numbers = ["Popularity", "AvgRating", "CompositeScore"]
    codes = {c: {v: i for i, v in enumerate(sorted(set(catalog[c].fillna("Unknown")), key=lambda v: v.encode()))} for c in coded}

    def features(rows):
        return np.column_stack([rows[c].fillna("Unknown").map(codes[c]).astype(float) for c in coded] + [rows[c].fillna(0.0) for c in numbers])
    known = features(catalog)
    mean, deviation = known.mean(0), known.std(0)

    def unit(rows):
        x = np.nan_to_num((rows - mean) / np.where(deviation == 0, np.inf, deviation))
        return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)
    arrived = cat_ops.destination_catalog(new, reviews, release.table("popularity_quartiles")).toPandas()
    scores = unit(features(arrived)) @ unit(known).T
    expected = {}
    for row, one in enumerate(arrived.DestinationID):
        best = sorted(range(len(known)), key=lambda i: (-round(scores[row, i], 9), catalog.DestinationID[i]))[:10]
        expected |= {(one, rank): (catalog.DestinationID[i], pytest.approx(scores[row, i], abs=1e-9)) for rank, i in enumerate(best, 1)}
    found = {(r.NewDestinationID, r.rank): (r.DestinationID, r.SimilarityScore) for r in pipeline.place_destinations(spark, base, new, reviews).collect()}
    assert found == expected


def test_a_new_destination_changes_no_other(spark, trained):
    base, new, reviews = trained
    rows = lambda df: {tuple(r) for r in df.collect()}
    every = rows(pipeline.place_destinations(spark, base, new, reviews))
    alone = rows(pipeline.place_destinations(spark, base, new.where("DestinationID % 20 = 0"), reviews))
    assert alone and alone == {r for r in every if r[0] % 20 == 0}


def test_catalog_changes_of_equal_releases(spark, sf0001):
    t, base = Tables(spark, sf0001), scratch_path(spark, "changes")
    made = []
    for rows in (t.destinations.where("DestinationID % 3 <> 0"), t.destinations, t.destinations):
        release = store.begin(spark, base)
        pipeline.store_catalog(release, rows, t.reviews)
        made.append(release.finish())
    same = pipeline.catalog_changes(made[1], made[2])
    assert same.where("not (OldTier <=> NewTier) or not (OldScore <=> NewScore)").count() == 0
    added = pipeline.catalog_changes(made[0], made[1]).where("OldTier is null")
    assert added.count() == t.destinations.where("DestinationID % 3 = 0").count() > 0
