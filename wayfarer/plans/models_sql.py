"""Check SQL (DuckDB dialect) for the content, preference and matrix jobs of
`models.py`. These compare every request with every catalog row and every destination
with every other one, which is what the distributed jobs avoid doing."""

from wayfarer.plans.catalog_sql import _CATALOG, _INTERACTIONS

_ENCODED = r"""
voc AS (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code FROM (
          SELECT DISTINCT 'Type' AS column_name, coalesce(Type, 'Unknown') AS value FROM catalog
          UNION SELECT DISTINCT 'State', coalesce(State, 'Unknown') FROM catalog
          UNION SELECT DISTINCT 'Season', coalesce(Season, 'Unknown') FROM catalog
          UNION SELECT DISTINCT 'PopularityTier', coalesce(PopularityTier, 'Unknown') FROM catalog
          UNION SELECT DISTINCT 'BudgetLevel', coalesce(BudgetLevel, 'Unknown') FROM catalog)),
enc AS (SELECT c.DestinationID, t.code AS Type_encoded, s.code AS State_encoded, se.code AS Season_encoded,
               p.code AS PopularityTier_encoded, b.code AS BudgetLevel_encoded,
               coalesce(c.Popularity, 0.0) AS f6, coalesce(c.AvgRating, 0.0) AS f7, coalesce(c.CompositeScore, 0.0) AS f8
        FROM catalog c
        JOIN voc t ON t.column_name = 'Type' AND t.value = coalesce(c.Type, 'Unknown')
        JOIN voc s ON s.column_name = 'State' AND s.value = coalesce(c.State, 'Unknown')
        JOIN voc se ON se.column_name = 'Season' AND se.value = coalesce(c.Season, 'Unknown')
        JOIN voc p ON p.column_name = 'PopularityTier' AND p.value = coalesce(c.PopularityTier, 'Unknown')
        JOIN voc b ON b.column_name = 'BudgetLevel' AND b.value = coalesce(c.BudgetLevel, 'Unknown')),
st AS (SELECT avg(Type_encoded) m1, stddev_pop(Type_encoded) s1, avg(State_encoded) m2, stddev_pop(State_encoded) s2,
              avg(Season_encoded) m3, stddev_pop(Season_encoded) s3, avg(PopularityTier_encoded) m4,
              stddev_pop(PopularityTier_encoded) s4, avg(BudgetLevel_encoded) m5, stddev_pop(BudgetLevel_encoded) s5,
              avg(f6) m6, stddev_pop(f6) s6, avg(f7) m7, stddev_pop(f7) s7, avg(f8) m8, stddev_pop(f8) s8 FROM enc),
sc AS (SELECT e.DestinationID, [
          CASE WHEN s1 = 0 THEN 0.0 ELSE (Type_encoded - m1) / s1 END,
          CASE WHEN s2 = 0 THEN 0.0 ELSE (State_encoded - m2) / s2 END,
          CASE WHEN s3 = 0 THEN 0.0 ELSE (Season_encoded - m3) / s3 END,
          CASE WHEN s4 = 0 THEN 0.0 ELSE (PopularityTier_encoded - m4) / s4 END,
          CASE WHEN s5 = 0 THEN 0.0 ELSE (BudgetLevel_encoded - m5) / s5 END,
          CASE WHEN s6 = 0 THEN 0.0 ELSE (f6 - m6) / s6 END,
          CASE WHEN s7 = 0 THEN 0.0 ELSE (f7 - m7) / s7 END,
          CASE WHEN s8 = 0 THEN 0.0 ELSE (f8 - m8) / s8 END] AS scaled_features
       FROM enc e, st),
pairs AS (SELECT a.DestinationID AS SeedID, b.DestinationID,
                 CASE WHEN list_inner_product(a.scaled_features, a.scaled_features) = 0
                        OR list_inner_product(b.scaled_features, b.scaled_features) = 0 THEN 0.0
                      ELSE list_inner_product(a.scaled_features, b.scaled_features)
                           / (sqrt(list_inner_product(a.scaled_features, a.scaled_features))
                              * sqrt(list_inner_product(b.scaled_features, b.scaled_features))) END AS SimilarityScore
          FROM sc a JOIN sc b ON a.DestinationID <> b.DestinationID),
ranked_pairs AS (SELECT *, row_number() OVER (PARTITION BY SeedID ORDER BY round(SimilarityScore, 9) DESC, DestinationID) AS r
                 FROM pairs)
"""

ENCODING_VOCABULARY_SQL = f"WITH {_CATALOG}, {_ENCODED} SELECT column_name, value, code FROM voc"

LABEL_ENCODED_CATALOG_SQL = f"""WITH {_CATALOG}, {_ENCODED}
SELECT DestinationID, Type_encoded, State_encoded, Season_encoded, PopularityTier_encoded, BudgetLevel_encoded,
       [CAST(Type_encoded AS DOUBLE), State_encoded, Season_encoded, PopularityTier_encoded, BudgetLevel_encoded,
        f6, f7, f8] AS features FROM enc"""

STANDARDIZED_FEATURES_SQL = f"WITH {_CATALOG}, {_ENCODED} SELECT DestinationID, scaled_features FROM sc"

SIMILARITY_TOPK_ALL_SQL = f"""WITH {_CATALOG}, {_ENCODED}
SELECT SeedID, CAST(r AS INTEGER) AS rank, DestinationID, SimilarityScore FROM ranked_pairs WHERE r <= 10"""

RECOMMEND_SIMILAR_SQL = f"""WITH {_CATALOG}, {_ENCODED}
SELECT q.request_id, CAST(p.r AS INTEGER) AS rank, p.DestinationID, p.SimilarityScore
FROM trip_requests q JOIN ranked_pairs p ON p.SeedID = q.seed_destination_id
WHERE p.r <= coalesce(q.top_n, 10)"""

_REQUESTS = r"""
rq AS (SELECT request_id, coalesce(top_n, 10) * {factor} AS n,
              CASE WHEN preferences.season IS NULL OR preferences.season IN ('', 'Any') THEN NULL ELSE preferences.season END AS fs,
              CASE WHEN preferences.budget IS NULL OR preferences.budget IN ('', 'Any') THEN NULL ELSE preferences.budget END AS fb,
              CASE WHEN preferences.interests IS NULL OR preferences.interests IN ('', 'Any') THEN NULL ELSE preferences.interests END AS ft,
              CASE WHEN preferences.state IS NULL OR preferences.state IN ('', 'Any') THEN NULL ELSE preferences.state END AS fst
       FROM trip_requests {where}),
mt AS (SELECT rq.request_id, rq.n, c.DestinationID, c.CompositeScore FROM rq JOIN catalog c ON
         (rq.fs IS NULL OR c.Season = rq.fs OR c.Season = 'Year-round')
         AND (rq.fb IS NULL OR rq.fb NOT IN ('Budget', 'Moderate') OR c.BudgetLevel = 'Budget'
              OR (rq.fb = 'Moderate' AND c.BudgetLevel = 'Moderate'))
         AND (rq.ft IS NULL OR c.Type = rq.ft) AND (rq.fst IS NULL OR c.State = rq.fst)),
cand AS (SELECT *, 'matched' AS source FROM mt
         UNION ALL
         SELECT rq.request_id, rq.n, c.DestinationID, c.CompositeScore, 'relaxed' FROM rq, catalog c
         WHERE rq.request_id NOT IN (SELECT request_id FROM mt)),
lists AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(CompositeScore, 9) DESC,
                                                       DestinationID) AS r FROM cand) WHERE r <= n)
"""

RECOMMEND_BY_PREFERENCES_SQL = f"""WITH {_CATALOG}, {_REQUESTS.format(factor=1, where='')}
SELECT request_id, CAST(r AS INTEGER) AS rank, DestinationID, CompositeScore, 100 AS MatchScore, source FROM lists"""

PREFERENCE_LEG_SCORES_SQL = f"""WITH {_CATALOG}, {_REQUESTS.format(factor=2, where='WHERE preferences IS NOT NULL')}
SELECT request_id, CAST(r AS INTEGER) AS rank, DestinationID,
       CASE WHEN count(*) OVER (PARTITION BY request_id) <= 1 THEN 1.0
            ELSE 1.0 - 0.5 * (r - 1) / (count(*) OVER (PARTITION BY request_id) - 1) END AS PrefScore
FROM lists"""

USER_ITEM_MATRIX_SQL = f"""WITH {_INTERACTIONS}
SELECT UserID, DestinationID, InteractionScore, dense_rank() OVER (ORDER BY UserID) - 1 AS user_idx,
       dense_rank() OVER (ORDER BY DestinationID) - 1 AS item_idx
FROM inter WHERE InteractionScore IS NOT NULL"""
