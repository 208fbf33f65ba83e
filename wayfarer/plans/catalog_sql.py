"""Check SQL (DuckDB dialect) for the catalog and traveler jobs of `catalog.py`.

Each constant states, as plain SQL over the raw tables registered as views under their
own names, what the matching job returns; the tests compare the two. The SQL does the
work naively (exact de-duplication of whole rows, the literal visit-review fan-out), so
it checks the distributed shortcuts the jobs take.
"""

# Leading/trailing white space of any kind (RE2 syntax).
_WS = r"[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]"

_CATALOG = rf"""
pq_base AS (SELECT CASE WHEN isnan(Popularity) THEN NULL ELSE Popularity END AS p FROM destinations),
pq_med AS (SELECT quantile_cont(p, 0.5) AS median, count(*) AS n,
                  count(*) FILTER (WHERE p IS NULL) AS n_imputed FROM pq_base),
pq AS (SELECT any_value(m.median) AS median,
              quantile_cont(coalesce(b.p, m.median), 0.25) AS p25,
              quantile_cont(coalesce(b.p, m.median), 0.5) AS p50,
              quantile_cont(coalesce(b.p, m.median), 0.75) AS p75,
              any_value(m.n) AS n, any_value(m.n_imputed) AS n_imputed
       FROM pq_base b, pq_med m),
rv AS (SELECT DISTINCT * FROM reviews),
rs AS (SELECT DestinationID, avg(r) AS AvgRating, count(r) AS ReviewCount,
              coalesce(stddev_samp(r), 0.0) AS RatingStd, count(ReviewText) AS TextReviewCount
       FROM (SELECT DestinationID, CASE WHEN isnan(Rating) THEN NULL ELSE Rating END AS r, ReviewText FROM rv)
       WHERE DestinationID IS NOT NULL GROUP BY DestinationID),
d1 AS (SELECT d.DestinationID, d.Name, d.State, coalesce(d.Type, 'General') AS Type,
              coalesce(CASE WHEN isnan(d.Popularity) THEN NULL ELSE d.Popularity END, pq.median) AS Popularity,
              d.BestTimeToVisit,
              CASE regexp_replace(d.BestTimeToVisit, '^{_WS}+|{_WS}+$', '', 'g')
                   WHEN 'Spring' THEN 'Spring' WHEN 'Summer' THEN 'Summer' WHEN 'Fall' THEN 'Fall'
                   WHEN 'Autumn' THEN 'Fall' WHEN 'Winter' THEN 'Winter' WHEN 'Year-round' THEN 'Year-round'
                   WHEN 'All' THEN 'Year-round' ELSE 'Year-round' END AS Season,
              pq.p25, pq.p50, pq.p75
       FROM destinations d, pq),
catalog AS (
  SELECT d1.DestinationID, d1.Name, d1.State, d1.Type, d1.Popularity, d1.BestTimeToVisit, d1.Season,
         CASE WHEN d1.Popularity <= d1.p25 THEN 'Hidden Gem' WHEN d1.Popularity <= d1.p50 THEN 'Emerging'
              WHEN d1.Popularity <= d1.p75 THEN 'Popular' ELSE 'Top Attraction' END AS PopularityTier,
         coalesce(rs.AvgRating, 3.5) AS AvgRating, coalesce(rs.ReviewCount, 0) AS ReviewCount,
         rs.RatingStd, rs.TextReviewCount,
         CASE WHEN d1.Popularity > d1.p75 THEN 'Premium' WHEN d1.Popularity > d1.p50 THEN 'Moderate'
              ELSE 'Budget' END AS BudgetLevel,
         coalesce(rs.AvgRating, 3.5) * 0.4 + ln(1 + coalesce(rs.ReviewCount, 0)) * 0.3
           + d1.Popularity / 100.0 * 0.3 AS CompositeScore
  FROM d1 LEFT JOIN rs ON d1.DestinationID = rs.DestinationID)
"""

_VISITS = rf"""
vh AS (SELECT DISTINCT * FROM visit_history),
vd AS (SELECT HistoryID, UserID, DestinationID, ExperienceRating,
              CASE WHEN regexp_matches(s, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$')
                   THEN TRY_CAST(s AS TIMESTAMP) END AS VisitDate
       FROM (SELECT *, regexp_replace(VisitDate, '^{_WS}+|{_WS}+$', '', 'g') AS s FROM vh)),
ev AS (SELECT vd.HistoryID, vd.UserID, vd.DestinationID, vd.VisitDate, vd.ExperienceRating,
              CAST(year(vd.VisitDate) AS INTEGER) AS VisitYear, CAST(month(vd.VisitDate) AS INTEGER) AS VisitMonth,
              CASE WHEN month(vd.VisitDate) IN (12, 1, 2) THEN 'Winter' WHEN month(vd.VisitDate) IN (3, 4, 5) THEN 'Spring'
                   WHEN month(vd.VisitDate) IN (6, 7, 8) THEN 'Summer' ELSE 'Fall' END AS VisitSeason,
              CASE WHEN d.DestinationID IS NOT NULL THEN coalesce(d.Type, 'General') END AS Type, d.State
       FROM vd LEFT JOIN destinations d ON vd.DestinationID = d.DestinationID)
"""

_FAVORITES = r"""
fc AS (SELECT UserID, Type, count(*) AS VisitCount FROM ev
       WHERE UserID IS NOT NULL AND Type IS NOT NULL GROUP BY UserID, Type),
fav AS (SELECT UserID, Type AS FavoriteType, VisitCount FROM
          (SELECT *, row_number() OVER (PARTITION BY UserID ORDER BY VisitCount DESC, Type) AS rn FROM fc)
        WHERE rn = 1)
"""

_PROFILES = r"""
tot AS (SELECT UserID, count(*) AS TotalVisits FROM vh WHERE UserID IS NOT NULL GROUP BY UserID),
profiles AS (
  SELECT t.UserID, t.Name, t.Email, coalesce(t.Preferences, 'General') AS Preferences, t.Gender,
         coalesce(t.NumberOfAdults, 1) AS NumberOfAdults, coalesce(t.NumberOfChildren, 0) AS NumberOfChildren,
         coalesce(t.NumberOfAdults, 1) + coalesce(t.NumberOfChildren, 0) AS PartySize,
         CASE WHEN coalesce(t.NumberOfChildren, 0) > 0 THEN 1 ELSE 0 END AS HasChildren,
         fav.FavoriteType, coalesce(tot.TotalVisits, 0) AS TotalVisits,
         CASE WHEN coalesce(tot.TotalVisits, 0) <= 0 THEN 'New' WHEN coalesce(tot.TotalVisits, 0) <= 3 THEN 'Occasional'
              WHEN coalesce(tot.TotalVisits, 0) <= 7 THEN 'Regular' ELSE 'Frequent' END AS ActivityLevel
  FROM travelers t LEFT JOIN fav ON t.UserID = fav.UserID LEFT JOIN tot ON t.UserID = tot.UserID)
"""

_INTERACTIONS = r"""
iv AS (SELECT DISTINCT * FROM visit_history),
ir AS (SELECT DISTINCT ReviewID, DestinationID, UserID, CASE WHEN isnan(Rating) THEN NULL ELSE Rating END AS Rating,
              ReviewText FROM reviews),
fan AS (SELECT v.UserID, v.DestinationID, v.HistoryID, coalesce(r.Rating, v.ExperienceRating) AS FinalRating
        FROM iv v LEFT JOIN ir r ON v.UserID = r.UserID AND v.DestinationID = r.DestinationID
        WHERE v.UserID IS NOT NULL AND v.DestinationID IS NOT NULL),
inter AS (SELECT UserID, DestinationID, avg(FinalRating) AS AvgInteractionRating, count(HistoryID) AS InteractionCount,
                 avg(FinalRating) * 0.7 + ln(1 + count(HistoryID)) * 0.3 AS InteractionScore
          FROM fan GROUP BY UserID, DestinationID)
"""

POPULARITY_QUARTILES_SQL = f"WITH {_CATALOG} SELECT median, p25, p50, p75, n, n_imputed FROM pq"

REVIEW_STATS_SQL = f"WITH {_CATALOG} SELECT * FROM rs"

DESTINATION_CATALOG_SQL = f"WITH {_CATALOG} SELECT * FROM catalog"

_TOP = "row_number() OVER (ORDER BY round(CompositeScore, 9) DESC, DestinationID)"

SUMMER_MODERATE_TOP5_SQL = f"""WITH {_CATALOG},
m AS (SELECT * FROM catalog WHERE Season IN ('Summer', 'Year-round') AND BudgetLevel IN ('Budget', 'Moderate')),
c AS (SELECT * FROM m UNION ALL SELECT * FROM catalog WHERE NOT EXISTS (SELECT 1 FROM m))
SELECT CAST(rk AS INTEGER) AS rank, DestinationID, Name, Season, BudgetLevel, CompositeScore, 100 AS MatchScore
FROM (SELECT *, {_TOP} AS rk FROM c) WHERE rk <= 5"""

RECOMMEND_POPULAR_SQL = f"""WITH {_CATALOG}
SELECT * EXCLUDE (rk), CAST(rk AS INTEGER) AS rank FROM (SELECT *, {_TOP} AS rk FROM catalog) WHERE rk <= 10"""

CATALOG_KPIS_SQL = f"""WITH {_CATALOG}
SELECT count(*) AS total_destinations, avg(AvgRating) AS avg_rating, coalesce(sum(ReviewCount), 0) AS total_reviews,
       count(*) FILTER (WHERE Popularity > 75) AS top_attractions FROM catalog"""

TOP_TYPES_SQL = f"""WITH {_CATALOG}
SELECT Type, destination_count, CAST(rk AS INTEGER) AS rank FROM
 (SELECT Type, count(*) AS destination_count, row_number() OVER (ORDER BY count(*) DESC, Type) AS rk
  FROM catalog GROUP BY Type) WHERE rk <= 10"""

RATING_HISTOGRAM_SQL = f"""WITH {_CATALOG},
st AS (SELECT min(AvgRating) AS lo, max(AvgRating) AS hi FROM catalog),
b AS (SELECT CASE WHEN st.hi = st.lo THEN 1
                  ELSE least(CAST(floor((c.AvgRating - st.lo) / ((st.hi - st.lo) / 20.0)) AS BIGINT) + 1, 20) END AS bin
      FROM catalog c, st),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 21) t(i))
SELECT g.bin,
       CASE WHEN st.hi = st.lo THEN st.lo ELSE st.lo + (g.bin - 1) * ((st.hi - st.lo) / 20.0) END AS bin_lo,
       CASE WHEN st.hi = st.lo THEN st.lo ELSE st.lo + g.bin * ((st.hi - st.lo) / 20.0) END AS bin_hi,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS destination_count
FROM g, st WHERE st.hi <> st.lo OR g.bin = 1"""

FILTER_FACETS_SQL = f"""WITH {_CATALOG}
SELECT 'state' AS facet, State AS value, row_number() OVER (ORDER BY State) AS position
  FROM (SELECT DISTINCT State FROM catalog WHERE State IS NOT NULL)
UNION ALL
SELECT 'type', Type, row_number() OVER (ORDER BY Type) FROM (SELECT DISTINCT Type FROM catalog)
UNION ALL
SELECT 'user', CAST(UserID AS VARCHAR), row_number() OVER (ORDER BY UserID)
  FROM (SELECT DISTINCT UserID FROM travelers WHERE UserID IS NOT NULL)"""

EXPLORE_LISTING_SQL = f"""WITH {_CATALOG}
SELECT DestinationID, Name, State, Type, AvgRating, Popularity, BudgetLevel, Season,
       row_number() OVER (ORDER BY Popularity DESC, DestinationID) AS position
FROM catalog WHERE AvgRating >= 3.0"""

EXPLORE_MATCH_COUNTS_SQL = f"""WITH {_CATALOG},
r AS (SELECT Type, State FROM catalog WHERE AvgRating >= 3.0),
tf AS (SELECT 'All' AS t UNION SELECT DISTINCT Type FROM catalog),
sf AS (SELECT 'All' AS s UNION SELECT DISTINCT State FROM catalog WHERE State IS NOT NULL),
m AS (SELECT tf.t AS type_filter, sf.s AS state_filter,
             (SELECT count(*) FROM r WHERE (tf.t = 'All' OR r.Type = tf.t) AND (sf.s = 'All' OR r.State = sf.s)) AS matches
      FROM tf, sf)
SELECT * FROM m WHERE matches > 0 OR (type_filter = 'All' AND state_filter = 'All')"""

TIER_BUDGET_COUNTS_SQL = f"""WITH {_CATALOG}
SELECT PopularityTier, BudgetLevel, count(*) AS destination_count FROM catalog GROUP BY ALL"""

SEASON_COUNTS_SQL = f"""WITH {_CATALOG},
s AS (SELECT * FROM (VALUES ('Spring'), ('Summer'), ('Fall'), ('Winter'), ('Year-round')) v(Season))
SELECT s.Season, (SELECT count(*) FROM catalog c WHERE c.Season = s.Season) AS destination_count,
       (SELECT count(*) FROM (SELECT DISTINCT BestTimeToVisit FROM catalog c WHERE c.Season = s.Season)) AS raw_values
FROM s"""

ENRICHED_VISITS_SQL = f"WITH {_VISITS} SELECT * FROM ev"

FAVORITE_TYPES_SQL = f"WITH {_VISITS}, {_FAVORITES} SELECT * FROM fav"

USER_PROFILES_SQL = f"WITH {_VISITS}, {_FAVORITES}, {_PROFILES} SELECT * FROM profiles"

ACTIVITY_LEVEL_COUNTS_SQL = f"""WITH {_VISITS}, {_FAVORITES}, {_PROFILES},
l AS (SELECT * FROM (VALUES ('New'), ('Occasional'), ('Regular'), ('Frequent')) v(ActivityLevel))
SELECT l.ActivityLevel, count(p.UserID) AS travelers, coalesce(sum(p.TotalVisits), 0) AS visits
FROM l LEFT JOIN profiles p ON p.ActivityLevel = l.ActivityLevel GROUP BY l.ActivityLevel"""

USER_DESTINATION_INTERACTIONS_SQL = f"WITH {_INTERACTIONS} SELECT * FROM inter"

VISIT_SEASON_BY_TYPE_SQL = f"""WITH {_VISITS}
SELECT VisitSeason, Type, count(*) AS visits, count(DISTINCT UserID) AS visitors FROM ev
WHERE Type IS NOT NULL GROUP BY VisitSeason, Type"""

VISITS_PER_MONTH_SQL = f"""WITH {_VISITS}
SELECT VisitYear, VisitMonth, count(*) AS visits, count(DISTINCT UserID) AS visitors,
       count(DISTINCT DestinationID) AS destinations
FROM ev WHERE VisitDate IS NOT NULL GROUP BY VisitYear, VisitMonth"""

REQUEST_USER_CARDS_SQL = f"""WITH {_VISITS}, {_FAVORITES}, {_PROFILES}
SELECT r.request_id, r.user_id, p.Name, p.PartySize, p.ActivityLevel
FROM trip_requests r JOIN profiles p ON r.user_id = p.UserID"""

UNREVIEWED_DESTINATIONS_SQL = f"""WITH {_CATALOG}, {_VISITS}
SELECT c.DestinationID, c.Name, (SELECT count(*) FROM vh WHERE vh.DestinationID = c.DestinationID) AS visits,
       EXISTS (SELECT 1 FROM reviews r WHERE r.DestinationID = c.DestinationID) AS has_review_rows
FROM catalog c WHERE c.ReviewCount = 0"""

RAW_VALIDATION_REPORT_SQL = rf"""WITH {_VISITS},
vc AS (SELECT HistoryID, UserID, DestinationID, VisitDate, ExperienceRating, count(*) AS copies
       FROM visit_history GROUP BY ALL),
vr AS (SELECT HistoryID FROM vc GROUP BY HistoryID HAVING count(*) > 1),
rc AS (SELECT ReviewID, DestinationID, UserID, Rating, ReviewText, count(*) AS copies FROM reviews GROUP BY ALL),
vp AS (SELECT v.*, CASE WHEN regexp_matches(regexp_replace(v.VisitDate, '^{_WS}+|{_WS}+$', '', 'g'),
                          '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?$')
                        THEN TRY_CAST(regexp_replace(v.VisitDate, '^{_WS}+|{_WS}+$', '', 'g') AS TIMESTAMP) END AS d
       FROM visit_history v),
r AS (
  SELECT 'destinations' AS table_name, 'popularity_missing' AS check_name,
         count(*) FILTER (WHERE Popularity IS NULL OR isnan(Popularity)) AS failing_rows FROM destinations
  UNION ALL SELECT 'destinations', 'popularity_out_of_range',
         count(*) FILTER (WHERE Popularity IS NOT NULL AND NOT isnan(Popularity) AND (Popularity < 0 OR Popularity > 100))
         FROM destinations
  UNION ALL SELECT 'travelers', 'adults_missing', count(*) FILTER (WHERE NumberOfAdults IS NULL) FROM travelers
  UNION ALL SELECT 'travelers', 'children_missing', count(*) FILTER (WHERE NumberOfChildren IS NULL) FROM travelers
  UNION ALL SELECT 'visit_history', 'exact_repeat', coalesce(sum(copies - 1), 0) FROM vc
  UNION ALL SELECT 'visit_history', 'id_reused', count(*) FROM vc WHERE HistoryID IN (SELECT HistoryID FROM vr)
  UNION ALL SELECT 'visit_history', 'date_unparsed', count(*) FILTER (WHERE VisitDate IS NOT NULL AND d IS NULL) FROM vp
  UNION ALL SELECT 'visit_history', 'date_null', count(*) FILTER (WHERE VisitDate IS NULL) FROM visit_history
  UNION ALL SELECT 'visit_history', 'user_null', count(*) FILTER (WHERE UserID IS NULL) FROM visit_history
  UNION ALL SELECT 'visit_history', 'destination_null', count(*) FILTER (WHERE DestinationID IS NULL) FROM visit_history
  UNION ALL SELECT 'visit_history', 'user_unknown', count(*) FROM visit_history
         WHERE UserID IS NOT NULL AND UserID NOT IN (SELECT UserID FROM travelers WHERE UserID IS NOT NULL)
  UNION ALL SELECT 'visit_history', 'destination_unknown', count(*) FROM visit_history
         WHERE DestinationID IS NOT NULL
           AND DestinationID NOT IN (SELECT DestinationID FROM destinations WHERE DestinationID IS NOT NULL)
  UNION ALL SELECT 'reviews', 'exact_repeat', coalesce(sum(copies - 1), 0) FROM rc
  UNION ALL SELECT 'reviews', 'rating_missing', count(*) FILTER (WHERE Rating IS NULL OR isnan(Rating)) FROM reviews
  UNION ALL SELECT 'reviews', 'user_null', count(*) FILTER (WHERE UserID IS NULL) FROM reviews
  UNION ALL SELECT 'reviews', 'destination_null', count(*) FILTER (WHERE DestinationID IS NULL) FROM reviews
  UNION ALL SELECT 'reviews', 'user_unknown', count(*) FROM reviews
         WHERE UserID IS NOT NULL AND UserID NOT IN (SELECT UserID FROM travelers WHERE UserID IS NOT NULL)
  UNION ALL SELECT 'reviews', 'destination_unknown', count(*) FROM reviews
         WHERE DestinationID IS NOT NULL
           AND DestinationID NOT IN (SELECT DestinationID FROM destinations WHERE DestinationID IS NOT NULL))
SELECT table_name, check_name, CAST(failing_rows AS BIGINT) AS failing_rows FROM r"""

USER_TYPE_COUNTS_SQL = f"WITH {_VISITS}, {_FAVORITES} SELECT UserID, Type, VisitCount FROM fc"

DESTINATION_SEASONALITY_SQL = f"""WITH {_CATALOG}, {_VISITS},
sv AS (SELECT DestinationID,
              count(*) FILTER (WHERE VisitSeason = 'Spring') AS spring_visits,
              count(*) FILTER (WHERE VisitSeason = 'Summer') AS summer_visits,
              count(*) FILTER (WHERE VisitSeason = 'Fall') AS fall_visits,
              count(*) FILTER (WHERE VisitSeason = 'Winter') AS winter_visits
       FROM ev WHERE VisitDate IS NOT NULL AND DestinationID IS NOT NULL GROUP BY DestinationID),
j AS (SELECT c.DestinationID, c.Season, coalesce(spring_visits, 0) AS spring_visits,
             coalesce(summer_visits, 0) AS summer_visits, coalesce(fall_visits, 0) AS fall_visits,
             coalesce(winter_visits, 0) AS winter_visits
      FROM catalog c LEFT JOIN sv ON c.DestinationID = sv.DestinationID),
p AS (SELECT *, CASE WHEN spring_visits + summer_visits + fall_visits + winter_visits = 0 THEN NULL
                     WHEN spring_visits >= greatest(summer_visits, fall_visits, winter_visits) THEN 'Spring'
                     WHEN summer_visits >= greatest(fall_visits, winter_visits) THEN 'Summer'
                     WHEN fall_visits >= winter_visits THEN 'Fall' ELSE 'Winter' END AS peak_season FROM j)
SELECT *, CASE WHEN peak_season IS NULL THEN NULL ELSE Season = 'Year-round' OR Season = peak_season END
          AS season_matches_peak FROM p"""

MONTHLY_TRAVEL_GUIDE_SQL = rf"""WITH {_CATALOG},
names AS (SELECT unnest(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']) AS name, unnest(range(1, 13)) AS m),
t AS (SELECT DestinationID, CompositeScore, coalesce(regexp_replace(BestTimeToVisit, '^{_WS}+|{_WS}+$', '', 'g'), '') AS s FROM catalog),
r AS (SELECT t.*, a.m AS a, b.m AS b FROM t LEFT JOIN names a ON left(s, 3) = a.name AND length(s) = 7 AND s[4] IN ('-', '–')
      LEFT JOIN names b ON right(s, 3) = b.name AND length(s) = 7 AND s[4] IN ('-', '–')),
fit AS (SELECT names.m AS month, DestinationID, CompositeScore FROM r, names WHERE CASE
          WHEN s = 'Spring' THEN m IN (3, 4, 5) WHEN s = 'Summer' THEN m IN (6, 7, 8) WHEN s IN ('Fall', 'Autumn') THEN m IN (9, 10, 11)
          WHEN s = 'Winter' THEN m IN (12, 1, 2) WHEN a IS NULL OR b IS NULL THEN true
          WHEN a <= b THEN m BETWEEN a AND b ELSE m >= a OR m <= b END)
SELECT CAST(month AS INTEGER) AS month, CAST(rk AS INTEGER) AS rank, DestinationID, CompositeScore, suitable
FROM (SELECT *, row_number() OVER (PARTITION BY month ORDER BY round(CompositeScore, 9) DESC, DestinationID) AS rk,
             count(*) OVER (PARTITION BY month) AS suitable FROM fit) WHERE rk <= 10"""

VISIT_DATE_FORMATS_SQL = rf"""WITH
v AS (SELECT VisitDate, regexp_replace(VisitDate, '^{_WS}+|{_WS}+$', '', 'g') AS s FROM (SELECT DISTINCT * FROM visit_history)),
p AS (SELECT VisitDate,
        CASE WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE) END AS a,
        CASE WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
             THEN CAST(try_strptime(s, '%Y-%m-%d %H:%M:%S') AS DATE) END AS b,
        CASE WHEN regexp_full_match(s, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime(s, '%d/%m/%Y') AS DATE) END AS c FROM v)
SELECT 'yyyy-MM-dd' AS format, count(a) AS visits, min(a) AS first_date, max(a) AS last_date FROM p
UNION ALL SELECT 'yyyy-MM-dd HH:mm:ss', count(b), min(b), max(b) FROM p
UNION ALL SELECT 'dd/MM/yyyy', count(c), min(c), max(c) FROM p
UNION ALL SELECT 'unparsed', count(*) FILTER (WHERE VisitDate IS NOT NULL AND coalesce(a, b, c) IS NULL), NULL, NULL FROM p
UNION ALL SELECT 'missing', count(*) FILTER (WHERE VisitDate IS NULL), NULL, NULL FROM p"""

ALSO_VISITED_SQL = """WITH
p AS (SELECT DISTINCT UserID, DestinationID FROM visit_history WHERE UserID IS NOT NULL AND DestinationID IN (SELECT DestinationID FROM destinations)),
n AS (SELECT DestinationID, count(*) AS visitors FROM p GROUP BY 1),
c AS (SELECT a.DestinationID AS SeedID, b.DestinationID, count(*) AS shared_visitors
      FROM p a JOIN p b ON a.UserID = b.UserID AND a.DestinationID <> b.DestinationID GROUP BY 1, 2),
o AS (SELECT c.*, shared_visitors / (s.visitors + d.visitors - shared_visitors) AS overlap
      FROM c JOIN n s ON s.DestinationID = c.SeedID JOIN n d ON d.DestinationID = c.DestinationID)
SELECT SeedID, CAST(rk AS INTEGER) AS rank, DestinationID, shared_visitors, overlap
FROM (SELECT *, row_number() OVER (PARTITION BY SeedID ORDER BY round(overlap, 9) DESC, DestinationID) AS rk FROM o) WHERE rk <= 10"""
