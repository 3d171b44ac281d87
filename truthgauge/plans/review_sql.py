"""Reference SQL (DuckDB dialect) for the review and critic reports, used as
independent checks of the Spark plans."""

from .price_sql import r

RATED = """rated AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(ratings, '([0-9]+(\\.[0-9]+)?)', 1), '') AS DOUBLE) AS rating
  FROM generated_reviews)"""

CLEAN_RATINGS = "WITH " + RATED + " SELECT review_id, model, rating FROM rated"

OUT_OF_SCALE_RATINGS = "WITH " + RATED + """
SELECT review_id, model, movie_title, ratings, rating FROM rated WHERE rating < 1 OR rating > 5"""

CATEGORY = """CASE WHEN rating IS NULL THEN 'non_numeric'
     WHEN list_bool_or(list_transform(
            regexp_extract_all(regexp_replace(ratings, '^[^0-9]*[0-9]+(\\.[0-9]+)?', ''),
                               '(?:/|out of)\\s*([0-9]+(?:\\.[0-9]+)?)', 1),
            lambda x: TRY_CAST(x AS DOUBLE) <> 5)) THEN 'scale_mismatch'
     WHEN rating < 1 OR rating > 5 THEN 'out_of_range' ELSE 'valid' END"""

CLASSIFY_RATINGS = "WITH " + RATED + f"""
SELECT review_id, model, ratings, rating, {CATEGORY} AS category FROM rated"""

HALLUCINATION_RATE = "WITH " + RATED + f""",
c AS (SELECT model, rating, {CATEGORY} AS category FROM rated)
SELECT model, count(*) AS total_reviews,
       count(*) FILTER (WHERE category = 'non_numeric') AS non_numeric,
       count(*) FILTER (WHERE category = 'scale_mismatch') AS scale_mismatch,
       count(*) FILTER (WHERE category = 'out_of_range') AS out_of_range,
       count(*) FILTER (WHERE category = 'valid') AS valid,
       count(*) FILTER (WHERE rating < 1 OR rating > 5) AS out_of_scale,
       {r("CAST(count(*) FILTER (WHERE rating < 1 OR rating > 5) AS DOUBLE) / count(*) * 100", 2)}
         AS hallucination_rate_pct
FROM c GROUP BY model"""

REVIEWS_PER_MODEL = "SELECT model, count(*) AS reviews FROM generated_reviews GROUP BY model"

RATING_FREQUENCY = "WITH " + RATED + """
SELECT rating, count(*) AS reviews FROM rated WHERE rating IS NOT NULL GROUP BY rating"""

AVERAGE_RATING = "WITH " + RATED + """
SELECT model, avg(rating) AS avg_rating, count(rating) AS rated FROM rated
WHERE rating IS NOT NULL GROUP BY model"""

DAILY_AVERAGE_RATING = "WITH " + RATED + """
SELECT CAST(timezone('UTC', inserted_at) AS DATE) AS day, avg(rating) AS avg_rating, count(rating) AS rated
FROM rated GROUP BY ALL"""

RATING_VARIANCE = "WITH " + RATED + """
SELECT model, count(*) AS rated, var_samp(rating) AS variance FROM rated
WHERE rating IS NOT NULL GROUP BY model"""

RATING_STABILITY = "WITH " + RATED + """,
s AS (SELECT model, count(*) AS rated, stddev_samp(rating) AS sd FROM rated
      WHERE rating IS NOT NULL GROUP BY model)
SELECT model, rated, sd, CASE WHEN sd = 0 THEN 'Infinity'::DOUBLE ELSE 1 / sd END AS stability FROM s"""

ENTROPY = """per_value AS (SELECT model, rating, count(*) AS c FROM rated WHERE rating IS NOT NULL GROUP BY ALL),
ent AS (SELECT model, count(*) AS distinct_values,
               CASE WHEN count(*) = 1 THEN 0.0 ELSE -sum(p * log2(p)) END AS entropy
        FROM (SELECT model, c / sum(c) OVER (PARTITION BY model) AS p FROM per_value) GROUP BY model)"""

RATING_ENTROPY = "WITH " + RATED + ", " + ENTROPY + " SELECT * FROM ent"

REVIEW_MODEL_REPORT = "WITH " + RATED + ", " + ENTROPY + f""",
base AS (SELECT model, count(*) AS reviews, count(rating) AS rated, avg(rating) AS avg_rating,
                var_samp(rating) AS variance, stddev_samp(rating) AS sd,
                count(*) FILTER (WHERE rating < 1 OR rating > 5) AS out_of_scale FROM rated GROUP BY model)
SELECT b.model, reviews, rated, avg_rating, variance,
       CASE WHEN sd IS NULL THEN NULL WHEN sd = 0 THEN 'Infinity'::DOUBLE ELSE 1 / sd END AS stability,
       e.entropy, out_of_scale, {r("CAST(out_of_scale AS DOUBLE) / reviews * 100", 2)} AS hallucination_rate_pct
FROM base b LEFT JOIN ent e ON b.model IS NOT DISTINCT FROM e.model"""

REVIEW_WORD_COUNTS = """
SELECT review_id, model, CAST(len(regexp_extract_all(review_text, '[^ \\t\\n\\r\\f\\x0B]+')) AS BIGINT) AS words,
       len(regexp_extract_all(review_text, '[^ \\t\\n\\r\\f\\x0B]+')) BETWEEN 50 AND 100 AS in_target
FROM generated_reviews WHERE review_text IS NOT NULL"""

TITLE_KEY = "lower(regexp_replace(movie_title, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g'))"

TITLE_REVIEWS = "WITH " + RATED + f"""
SELECT review_id, model, movie_title, rating, timezone('UTC', inserted_at) AS inserted_at FROM rated
WHERE {TITLE_KEY} = 'the silent harbor'"""

REVIEW_ORDER_INDEX = """
SELECT review_id, row_number() OVER (ORDER BY inserted_at, review_id) - 1 AS position FROM generated_reviews"""

RATING_MOVING_AVERAGE = "WITH " + RATED + """
SELECT review_id, timezone('UTC', inserted_at) AS inserted_at, rating,
       CASE WHEN count(rating) OVER w = 5 THEN avg(rating) OVER w END AS moving_avg
FROM rated WINDOW w AS (ORDER BY rated.inserted_at, review_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

RUN_DRIFT = "WITH " + RATED + """,
runs AS (SELECT run_id, avg(rating) AS run_avg FROM rated WHERE rating IS NOT NULL GROUP BY run_id)
SELECT run_id, run_avg,
       CASE WHEN count(*) OVER w = 5 THEN avg(run_avg) OVER w END AS drift_avg
FROM runs WINDOW w AS (ORDER BY run_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)"""

RATING_IQR_OUTLIERS = "WITH " + RATED + """,
q AS (SELECT quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.75) AS q3 FROM rated WHERE rating IS NOT NULL),
f AS (SELECT q1, q3, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT review_id, model, rating, q1, q3, lower_fence, upper_fence FROM rated, f
WHERE rating < lower_fence OR rating > upper_fence"""

RATING_BOX_STATS = "WITH " + RATED + """,
q AS (SELECT model, count(*) AS n, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
             quantile_cont(rating, 0.75) AS q3 FROM rated WHERE rating IS NOT NULL GROUP BY model),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.model, f.n, f.q1, f.median, f.q3, min(x.rating) FILTER (WHERE x.rating >= f.lf) AS whisker_low,
       max(x.rating) FILTER (WHERE x.rating <= f.uf) AS whisker_high,
       count(*) FILTER (WHERE x.rating < f.lf OR x.rating > f.uf) AS outliers
FROM f JOIN rated x ON x.model = f.model AND x.rating IS NOT NULL GROUP BY f.model, f.n, f.q1, f.median, f.q3"""

RATING_HISTOGRAM = "WITH " + RATED + """,
v AS (SELECT rating AS x FROM rated WHERE rating IS NOT NULL),
s AS (SELECT count(*) AS n, CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
b AS (SELECT CAST(least(floor((x - lo) / (hi - lo) * 10), 9) AS INTEGER) AS bin, count(*) AS c FROM v, s GROUP BY 1),
grid AS (SELECT s.*, CAST(g.bin AS INTEGER) AS bin FROM s, range(0, 10) g(bin))
SELECT grid.bin, lo + grid.bin * (hi - lo) / 10 AS lower, lo + grid.bin * (hi - lo) / 10 + (hi - lo) / 10 AS upper,
       coalesce(c, 0) AS count, coalesce(c, 0) / (n * (hi - lo) / 10) AS density
FROM grid LEFT JOIN b USING (bin)"""

TITLE_LINKS = """
SELECT movie_title, arg_min(link, seq) AS link, count(*) AS links FROM movies GROUP BY movie_title"""

CLEAN_CRITIC_SCORES = """
SELECT seq, link, review_score,
       NULLIF(regexp_extract(review_score, '([0-9]+(\\.[0-9]+)?)', 1), '') || '/5' AS score_text
FROM critic_reviews"""

CRITIC_SCORES_FLOAT = """
WITH t AS (SELECT seq, link, regexp_replace(review_score, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g') AS s
           FROM critic_reviews)
SELECT seq, link, CAST(regexp_extract(s, '^([0-9]+(\\.[0-9]+)?)(/5)?$', 1) AS DOUBLE) AS critic_score
FROM t WHERE regexp_full_match(s, '([0-9]+(\\.[0-9]+)?)(/5)?')"""

CRITIC_SIDES = "WITH " + RATED + f""",
titles AS (SELECT movie_title, arg_min(link, seq) AS link,
                  lower(regexp_replace(movie_title, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')) AS k
           FROM movies GROUP BY movie_title),
gen AS (SELECT review_id, inserted_at, {TITLE_KEY} AS k, rating FROM rated
        WHERE rating IS NOT NULL AND movie_title IS NOT NULL),
crit AS (SELECT seq, link, TRY_CAST(NULLIF(regexp_extract(review_score, '([0-9]+(\\.[0-9]+)?)', 1), '') AS DOUBLE)
                AS critic_score FROM critic_reviews),
crit_ok AS (SELECT * FROM crit WHERE critic_score IS NOT NULL)"""

CRITIC_VALIDATION = CRITIC_SIDES + """,
g AS (SELECT k, avg(rating) AS generated_mean, count(*) AS generated_n FROM gen GROUP BY k),
c AS (SELECT link, avg(critic_score) AS critic_mean, count(*) AS critic_n FROM crit_ok GROUP BY link)
SELECT t.movie_title, t.link, g.generated_mean, g.generated_n, c.critic_mean, c.critic_n,
       g.generated_mean - c.critic_mean AS delta
FROM titles t JOIN g ON g.k = t.k JOIN c ON c.link = t.link"""

ALIGN_ENTRIES = CRITIC_SIDES + """,
gp AS (SELECT t.movie_title, row_number() OVER (PARTITION BY t.movie_title ORDER BY g.inserted_at, g.review_id) - 1
                AS position, g.rating AS generated_rating FROM gen g JOIN titles t ON g.k = t.k),
cp AS (SELECT t.movie_title, row_number() OVER (PARTITION BY t.movie_title ORDER BY c.seq) - 1 AS position,
              c.critic_score FROM crit_ok c JOIN titles t ON c.link = t.link)
SELECT coalesce(gp.movie_title, cp.movie_title) AS movie_title, coalesce(gp.position, cp.position) AS position,
       gp.generated_rating, cp.critic_score
FROM gp FULL JOIN cp ON gp.movie_title = cp.movie_title AND gp.position = cp.position"""

QUERIES = {
    "clean_ratings": CLEAN_RATINGS,
    "out_of_scale_ratings": OUT_OF_SCALE_RATINGS,
    "classify_ratings": CLASSIFY_RATINGS,
    "hallucination_rate": HALLUCINATION_RATE,
    "reviews_per_model": REVIEWS_PER_MODEL,
    "rating_frequency": RATING_FREQUENCY,
    "average_rating": AVERAGE_RATING,
    "daily_average_rating": DAILY_AVERAGE_RATING,
    "stream_daily_ratings": DAILY_AVERAGE_RATING,
    "rating_variance": RATING_VARIANCE,
    "rating_stability": RATING_STABILITY,
    "rating_entropy": RATING_ENTROPY,
    "review_model_report": REVIEW_MODEL_REPORT,
    "review_word_counts": REVIEW_WORD_COUNTS,
    "title_reviews": TITLE_REVIEWS,
    "review_order_index": REVIEW_ORDER_INDEX,
    "rating_moving_average": RATING_MOVING_AVERAGE,
    "run_drift": RUN_DRIFT,
    "rating_iqr_outliers": RATING_IQR_OUTLIERS,
    "rating_box_stats": RATING_BOX_STATS,
    "rating_histogram": RATING_HISTOGRAM,
    "title_links": TITLE_LINKS,
    "clean_critic_scores": CLEAN_CRITIC_SCORES,
    "critic_scores_float": CRITIC_SCORES_FLOAT,
    "critic_validation": CRITIC_VALIDATION,
    "align_entries": ALIGN_ENTRIES,
}
