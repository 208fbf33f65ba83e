"""Content, preference and matrix jobs agree with their brute-force reference SQL."""

import pytest

from tests.compare import assert_same
from wayfarer.plans import models as jobs
from wayfarer.plans import models_sql as sql

CASES = [
    ("encoding_vocabulary", sql.ENCODING_VOCABULARY_SQL),
    ("label_encoded_catalog", sql.LABEL_ENCODED_CATALOG_SQL),
    ("standardized_features", sql.STANDARDIZED_FEATURES_SQL),
    ("similarity_topk_all", sql.SIMILARITY_TOPK_ALL_SQL),
    ("recommend_similar", sql.RECOMMEND_SIMILAR_SQL),
    ("recommend_by_preferences", sql.RECOMMEND_BY_PREFERENCES_SQL),
    ("preference_leg_scores", sql.PREFERENCE_LEG_SCORES_SQL),
    ("user_item_matrix", sql.USER_ITEM_MATRIX_SQL),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, sf001, odd_dir, name, query, which):
    data_dir = sf001 if which == "sf0.01" else odd_dir
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, query)
