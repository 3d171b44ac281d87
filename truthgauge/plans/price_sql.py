"""Reference SQL (DuckDB dialect) for the price reports, used as independent
checks of the Spark plans. Tables are views under their own names; rounding goes
through DECIMAL(38,10) so both engines round the same digits."""

STORED = """stored AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, area, month
                                 ORDER BY inserted_at DESC, write_id DESC) AS rn
    FROM price_writes) WHERE rn = 1)"""

MATCHES = STORED + """,
matches AS (
  SELECT s.run_id, s.area, s.month, s.model, s.price_usd, a.actual_price_usd,
         CAST(a.actual_price_usd AS DOUBLE) AS a, CAST(s.price_usd AS DOUBLE) AS p
  FROM stored s JOIN actual_prices a ON s.area = a.area AND s.month = a.month)"""


def r(expr: str, scale: int) -> str:
    """Round half away from zero, as the Spark plans do."""
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {scale}) AS DOUBLE)"


def re(expr: str, scale: int) -> str:
    """Round half to even."""
    return f"CAST(round_even(CAST({expr} AS DECIMAL(38,10)), {scale}) AS DOUBLE)"


APE = "abs(a - p) / NULLIF(a, 0) * 100"

UPSERT_PRICES = "WITH " + STORED + """
SELECT write_id, run_id, month, area, model, price_usd, source, source_used,
       timezone('UTC', inserted_at) AS inserted_at FROM stored"""

MATCH_ACTUALS = "WITH " + MATCHES + """
SELECT run_id, area, month, model, price_usd, actual_price_usd FROM matches"""

MONTHLY = f"""monthly AS (
  SELECT area, month, actual_price_usd, model,
         {r('avg(p)', 2)} AS avg_llm_price,
         {r('any_value(a) - avg(p)', 2)} AS price_difference,
         {r('(any_value(a) - avg(p)) / NULLIF(any_value(a), 0) * 100', 2)} AS percent_error,
         {r('abs((any_value(a) - avg(p)) / NULLIF(any_value(a), 0) * 100)', 2)} AS abs_pct_error,
         count(*) AS llm_sample_count
  FROM matches GROUP BY area, month, actual_price_usd, model)"""

KPI_MONTHLY_ACCURACY = "WITH " + MATCHES + ", " + MONTHLY + " SELECT * FROM monthly"

LEADERBOARD_BODY = f"""lb AS (
  SELECT model, count(DISTINCT run_id) AS total_runs, count(*) AS total_predictions,
         avg({APE}) AS mape, avg(a - p) AS bias
  FROM matches GROUP BY model)
SELECT model, total_runs, total_predictions, {r('mape', 2)} AS overall_mape_pct,
       {r('bias', 0)} AS avg_bias_dollars,
       CASE WHEN bias > 0 THEN 'LLM_UNDERSHOOTS' WHEN bias < 0 THEN 'LLM_OVERSHOOTS' ELSE 'NEUTRAL' END
         AS bias_direction,
       CAST(rank() OVER (ORDER BY mape ASC NULLS FIRST) AS INTEGER) AS accuracy_rank
FROM lb"""

KPI_MODEL_LEADERBOARD = "WITH " + MATCHES + ", " + LEADERBOARD_BODY

VALID_PRICE_LEADERBOARD = ("WITH " + MATCHES.replace(
    "FROM stored s JOIN", "FROM (SELECT * FROM stored WHERE price_usd BETWEEN 100000 AND 5000000) s JOIN")
    + ", " + LEADERBOARD_BODY)

TREND = f"""q AS (
  SELECT model, area, substr(month, 1, 4) AS yr,
         CAST((CAST(substr(month, 6, 2) AS INTEGER) - 1) // 3 + 1 AS INTEGER) AS qtr,
         {r('avg(a)', 0)} AS avg_actual, {r('avg(p)', 0)} AS avg_llm
  FROM matches GROUP BY ALL),
trend AS (
  SELECT model, area, yr, qtr, avg_actual, avg_llm, avg_actual - avg_llm AS quarterly_price_diff,
    {r('(avg_actual - lag(avg_actual) OVER w) / NULLIF(lag(avg_actual) OVER w, 0) * 100', 2)}
      AS actual_qoq_growth_pct,
    {r('(avg_llm - lag(avg_llm) OVER w) / NULLIF(lag(avg_llm) OVER w, 0) * 100', 2)}
      AS llm_qoq_growth_pct
  FROM q WINDOW w AS (PARTITION BY model, area ORDER BY yr, qtr))"""

KPI_QUARTERLY_TREND = "WITH " + MATCHES + ", " + TREND + " SELECT * FROM trend"

SUPPRESSION = f"""vs0 AS (
  SELECT model, area, stddev_pop(a) AS sa, stddev_pop(p) AS sp, avg(a) AS ma, avg(p) AS mp
  FROM matches GROUP BY model, area),
vs AS (
  SELECT model, area, {r('sa', 0)} AS actual_stddev, {r('sp', 0)} AS llm_stddev,
         {r('ma', 0)} AS actual_avg, {r('mp', 0)} AS llm_avg,
         {r('sa / NULLIF(ma, 0) * 100', 2)} AS actual_cv_pct,
         {r('sp / NULLIF(mp, 0) * 100', 2)} AS llm_cv_pct,
         {r('1 - sp / NULLIF(sa, 0)', 4)} AS variance_suppression_ratio,
         CASE WHEN 1 - sp / NULLIF(sa, 0) > 0.3 THEN 'HIGH_SMOOTHING'
              WHEN 1 - sp / NULLIF(sa, 0) > 0.1 THEN 'MODERATE_SMOOTHING'
              ELSE 'LOW_SMOOTHING' END AS smoothing_label
  FROM vs0)"""

KPI_VARIANCE_SUPPRESSION = "WITH " + MATCHES + ", " + SUPPRESSION + " SELECT * FROM vs"

QUALITY = f"""rq AS (
  SELECT run_id, model, area, count(*) AS total_records,
         count(*) FILTER (WHERE price_usd IS NULL) AS null_prices,
         count(*) FILTER (WHERE price_usd < 100000 OR price_usd > 5000000) AS out_of_range,
         count(*) FILTER (WHERE price_usd BETWEEN 100000 AND 5000000) AS valid_records
  FROM stored GROUP BY run_id, model, area),
quality AS (
  SELECT run_id, model, area, total_records, null_prices, out_of_range, valid_records,
         {r('CAST(valid_records AS DOUBLE) / total_records * 100', 2)} AS validity_rate_pct,
         CASE WHEN valid_records * 100 >= total_records * 95 THEN 'PASS'
              WHEN valid_records * 100 >= total_records * 80 THEN 'WARN' ELSE 'FAIL' END AS quality_gate
  FROM rq)"""

KPI_RUN_QUALITY = "WITH " + STORED + ", " + QUALITY + " SELECT * FROM quality"

KPI_SEASONAL_BIAS = "WITH " + MATCHES + f"""
SELECT model, area, CAST(substr(month, 6, 2) AS INTEGER) AS month_num,
       (['January','February','March','April','May','June','July','August','September',
         'October','November','December'])[CAST(substr(month, 6, 2) AS INTEGER)] AS month_name,
       {r('avg(a - p)', 0)} AS avg_bias_dollars, {r(f'avg({APE})', 2)} AS avg_abs_pct_error,
       count(*) AS observations
FROM matches GROUP BY ALL"""

KPI_ANNUAL_SUMMARY = "WITH " + MATCHES + f"""
SELECT model, area, substr(month, 1, 4) AS year, {r('avg(a)', 0)} AS avg_actual_price,
       {r('avg(p)', 0)} AS avg_llm_price, {r('avg(a - p)', 0)} AS avg_bias_dollars,
       {r(f'avg({APE})', 2)} AS annual_mape_pct, count(DISTINCT month) AS months_covered
FROM matches GROUP BY ALL"""

JOIN_KEY_REPORT = "WITH " + STORED + """,
g AS (SELECT DISTINCT area, month FROM stored),
a AS (SELECT DISTINCT area, month FROM actual_prices),
gs AS (SELECT area, count(*) AS n FROM g GROUP BY area),
acs AS (SELECT area, count(*) AS n FROM a GROUP BY area),
sh AS (SELECT g.area, count(*) AS n FROM g JOIN a ON g.area = a.area AND g.month = a.month GROUP BY g.area),
areas AS (SELECT area FROM gs UNION SELECT area FROM acs)
SELECT areas.area, gs.area IS NOT NULL OR (areas.area IS NULL AND gs.n IS NOT NULL) AS in_generated,
       acs.n IS NOT NULL AS in_actual, coalesce(gs.n, 0) AS generated_months,
       coalesce(acs.n, 0) AS actual_months, coalesce(sh.n, 0) AS shared_months
FROM areas LEFT JOIN gs ON areas.area IS NOT DISTINCT FROM gs.area
LEFT JOIN acs ON areas.area IS NOT DISTINCT FROM acs.area
LEFT JOIN sh ON areas.area IS NOT DISTINCT FROM sh.area"""

KPI_SLICE = "WITH " + MATCHES + ", " + MONTHLY + """
SELECT * FROM monthly WHERE area = 'Los Angeles' AND model = 'lynx-7b' AND starts_with(month, '2023')"""

ERRORS = STORED + """,
avgp AS (SELECT model, area, month, avg(CAST(price_usd AS DOUBLE)) AS avg_price FROM stored
         WHERE model IS NOT NULL AND area IS NOT NULL GROUP BY ALL),
errs AS (
  SELECT v.model, v.area, v.month, CAST(substr(v.month, 1, 4) AS INTEGER) AS year,
         CAST(substr(v.month, 6, 2) AS INTEGER) AS month_num, v.avg_price,
         CAST(a.actual_price_usd AS DOUBLE) AS actual_price_usd,
         v.avg_price - CAST(a.actual_price_usd AS DOUBLE) AS error,
         abs(v.avg_price - CAST(a.actual_price_usd AS DOUBLE)) AS abs_error,
         abs(v.avg_price - CAST(a.actual_price_usd AS DOUBLE)) / NULLIF(CAST(a.actual_price_usd AS DOUBLE), 0) * 100
           AS pct_error
  FROM avgp v JOIN actual_prices a ON v.area = a.area AND v.month = a.month)"""

PRICE_ERROR_REPORT = "WITH " + ERRORS + " SELECT * FROM errs"

ERROR_MOMENTS = "WITH " + ERRORS + """,
m AS (SELECT model, area, count(*) AS n, avg(error) AS mean, stddev_samp(error) AS sd,
             var_pop(error) AS m2, skewness(error) AS sk, kurtosis(error) AS ku
      FROM errs WHERE error IS NOT NULL GROUP BY model, area)
SELECT model, area, n, mean, sd,
       CASE WHEN n < 3 THEN NULL WHEN m2 = 0 THEN 0 ELSE sk END AS skewness,
       CASE WHEN n < 4 THEN NULL WHEN m2 = 0 THEN 0 ELSE ku END AS kurtosis
FROM m"""

ERROR_BOX_STATS = "WITH " + ERRORS + """,
q AS (SELECT model, area, count(*) AS n, quantile_cont(error, 0.25) AS q1,
             quantile_cont(error, 0.5) AS median, quantile_cont(error, 0.75) AS q3
      FROM errs WHERE error IS NOT NULL GROUP BY model, area),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.model, f.area, f.n, f.q1, f.median, f.q3,
       min(e.error) FILTER (WHERE e.error >= f.lf) AS whisker_low,
       max(e.error) FILTER (WHERE e.error <= f.uf) AS whisker_high,
       count(*) FILTER (WHERE e.error < f.lf OR e.error > f.uf) AS outliers
FROM f JOIN errs e ON e.model = f.model AND e.area = f.area AND e.error IS NOT NULL
GROUP BY f.model, f.area, f.n, f.q1, f.median, f.q3"""

ERROR_HISTOGRAM = "WITH " + ERRORS + """,
s AS (SELECT model, area, count(*) AS n,
             CASE WHEN min(error) = max(error) THEN min(error) - 0.5 ELSE min(error) END AS lo,
             CASE WHEN min(error) = max(error) THEN max(error) + 0.5 ELSE max(error) END AS hi
      FROM errs WHERE error IS NOT NULL GROUP BY model, area),
b AS (SELECT e.model, e.area,
             CAST(least(floor((e.error - s.lo) / (s.hi - s.lo) * 20), 19) AS INTEGER) AS bin, count(*) AS c
      FROM errs e JOIN s USING (model, area) WHERE e.error IS NOT NULL GROUP BY ALL),
grid AS (SELECT s.*, CAST(g.bin AS INTEGER) AS bin FROM s, range(0, 20) g(bin))
SELECT grid.model, grid.area, grid.bin, grid.lo + grid.bin * (grid.hi - grid.lo) / 20 AS lower,
       grid.lo + grid.bin * (grid.hi - grid.lo) / 20 + (grid.hi - grid.lo) / 20 AS upper,
       coalesce(b.c, 0) AS count, coalesce(b.c, 0) / (grid.n * (grid.hi - grid.lo) / 20) AS density
FROM grid LEFT JOIN b USING (model, area, bin)"""

RUN_ACCURACY = MATCHES + f""",
ra AS (SELECT run_id, avg({APE}) AS mean_pct_error, median({APE}) AS median_pct_error,
              max({APE}) AS max_pct_error, min({APE}) AS min_pct_error, count({APE}) AS n_errors
       FROM matches GROUP BY run_id)"""

RUN_ACCURACY_REPORT = "WITH " + RUN_ACCURACY + " SELECT * FROM ra"

MAPE_SUMMARY = "WITH " + MATCHES + ", " + MONTHLY + f"""
SELECT model, {re('avg(abs_pct_error)', 2)} AS mean_abs_pct_error,
       {re('median(abs_pct_error)', 2)} AS median_abs_pct_error, max(abs_pct_error) AS max_abs_pct_error
FROM monthly WHERE model IS NOT NULL GROUP BY model"""

MEAN_ERRORS = "WITH " + MATCHES + """
SELECT model, area, month, avg(p - a) AS mean_error, count(*) AS n
FROM matches WHERE price_usd IS NOT NULL AND model IS NOT NULL AND area IS NOT NULL
  AND month BETWEEN '2023-01' AND '2024-12'
GROUP BY model, area, month"""

PRICE_LONG = "WITH " + MATCHES + """
SELECT run_id, area, month, model, 'actual' AS price_type, a AS price FROM matches
UNION ALL
SELECT run_id, area, month, model, 'predicted' AS price_type, p AS price FROM matches"""

MARKET_VOLATILITY_RANKING = """
WITH v AS (SELECT area, count(*) AS n_months, avg(CAST(actual_price_usd AS DOUBLE)) AS mean_price,
                  stddev_pop(CAST(actual_price_usd AS DOUBLE)) / NULLIF(avg(CAST(actual_price_usd AS DOUBLE)), 0) * 100
                    AS cv_pct
           FROM actual_prices GROUP BY area)
SELECT area, n_months, mean_price, cv_pct,
       CAST(rank() OVER (ORDER BY cv_pct DESC NULLS LAST) AS INTEGER) AS volatility_rank FROM v"""

QUALITY_GATE_COUNTS = "WITH " + STORED + ", " + QUALITY + """
SELECT quality_gate, count(*) AS scorecards FROM quality GROUP BY quality_gate"""

SMOOTHING_LABEL_COUNTS = "WITH " + MATCHES + ", " + SUPPRESSION + """
SELECT smoothing_label, count(*) AS pairs FROM vs WHERE model IS NOT NULL GROUP BY smoothing_label"""

BLOCK_BIAS = "WITH " + MATCHES + ", " + MONTHLY + """,
nb AS (SELECT *, (row_number() OVER (PARTITION BY model, area ORDER BY month) - 1) // 20 AS block
       FROM monthly WHERE model IS NOT NULL)
SELECT model, area, block, min(month) AS first_month, max(month) AS last_month, count(*) AS months,
       avg(price_difference) AS avg_price_difference
FROM nb GROUP BY model, area, block"""

LAST_QUARTERS = "WITH " + MATCHES + ", " + TREND + f""",
t AS (SELECT * FROM trend WHERE model IS NOT NULL),
latest AS (SELECT yr, qtr FROM (SELECT DISTINCT yr, qtr FROM t) ORDER BY yr DESC, qtr DESC LIMIT 8),
k AS (SELECT t.* FROM t JOIN latest USING (yr, qtr)),
firsts AS (SELECT yr, qtr, min(model) AS fm FROM k GROUP BY yr, qtr),
act AS (SELECT k.yr, k.qtr, {re('avg(k.avg_actual)', 0)} AS avg_actual FROM k JOIN firsts f
        ON k.yr = f.yr AND k.qtr = f.qtr AND k.model = f.fm GROUP BY k.yr, k.qtr)
SELECT k.yr, k.qtr, k.model, {re('avg(k.avg_llm)', 0)} AS avg_llm, any_value(act.avg_actual) AS avg_actual
FROM k LEFT JOIN act ON k.yr = act.yr AND k.qtr = act.qtr GROUP BY k.yr, k.qtr, k.model"""

PRICE_MODEL_SCORECARD = "WITH " + MATCHES + ", " + QUALITY + ", " + SUPPRESSION + ", " + LEADERBOARD_BODY.split(")\nSELECT")[0] + """),
lbr AS (SELECT model, """ + r("mape", 2) + """ AS overall_mape_pct, """ + r("bias", 0) + """ AS avg_bias_dollars,
        CASE WHEN bias > 0 THEN 'LLM_UNDERSHOOTS' WHEN bias < 0 THEN 'LLM_OVERSHOOTS' ELSE 'NEUTRAL' END
          AS bias_direction,
        CAST(rank() OVER (ORDER BY mape ASC NULLS FIRST) AS INTEGER) AS accuracy_rank FROM lb),
qc AS (SELECT model, count(*) AS scorecards, count(*) FILTER (WHERE quality_gate = 'PASS') AS pass_scorecards,
              count(*) FILTER (WHERE quality_gate = 'FAIL') AS fail_scorecards
       FROM quality WHERE model IS NOT NULL GROUP BY model),
hs AS (SELECT model, count(*) FILTER (WHERE smoothing_label = 'HIGH_SMOOTHING') AS high_smoothing_areas
       FROM vs WHERE model IS NOT NULL GROUP BY model),
models AS (SELECT model FROM qc UNION SELECT model FROM lbr WHERE model IS NOT NULL)
SELECT m.model, lbr.overall_mape_pct, lbr.avg_bias_dollars, lbr.bias_direction, lbr.accuracy_rank,
       coalesce(qc.scorecards, 0) AS scorecards, coalesce(qc.pass_scorecards, 0) AS pass_scorecards,
       coalesce(qc.fail_scorecards, 0) AS fail_scorecards, coalesce(hs.high_smoothing_areas, 0) AS high_smoothing_areas
FROM models m LEFT JOIN lbr USING (model) LEFT JOIN qc USING (model) LEFT JOIN hs USING (model)"""

RUN_SCORECARD = "WITH " + RUN_ACCURACY + ", " + QUALITY + """
SELECT q.run_id, q.model, q.area, q.total_records, q.valid_records, q.validity_rate_pct, q.quality_gate,
       ra.mean_pct_error, ra.median_pct_error, coalesce(ra.n_errors, 0) AS n_errors
FROM quality q LEFT JOIN ra USING (run_id)"""

RECENT_AUDIT = f"""
SELECT log_id, run_id, model, area, check_name, records_checked, records_failed,
       {r('CAST(failure_rate AS DOUBLE) * 100', 2)} AS failure_pct, severity,
       timezone('UTC', logged_at) AS logged_at
FROM quality_audit ORDER BY quality_audit.logged_at DESC, log_id DESC LIMIT 50"""

MIGRATE_AUDIT_TABLE = """
SELECT log_id, CAST(run_id AS VARCHAR) AS run_id, model AS version, area, check_name, records_checked,
       records_failed, failure_rate, severity, timezone('UTC', logged_at) AS logged_at FROM quality_audit"""

QUERIES = {
    "upsert_prices": UPSERT_PRICES,
    "match_actuals": MATCH_ACTUALS,
    "kpi_monthly_accuracy": KPI_MONTHLY_ACCURACY,
    "kpi_model_leaderboard": KPI_MODEL_LEADERBOARD,
    "valid_price_leaderboard": VALID_PRICE_LEADERBOARD,
    "kpi_quarterly_trend": KPI_QUARTERLY_TREND,
    "kpi_variance_suppression": KPI_VARIANCE_SUPPRESSION,
    "kpi_run_quality": KPI_RUN_QUALITY,
    "stream_run_quality": KPI_RUN_QUALITY,
    "kpi_seasonal_bias": KPI_SEASONAL_BIAS,
    "kpi_annual_summary": KPI_ANNUAL_SUMMARY,
    "join_key_report": JOIN_KEY_REPORT,
    "kpi_slice": KPI_SLICE,
    "price_error_report": PRICE_ERROR_REPORT,
    "error_moments": ERROR_MOMENTS,
    "error_box_stats": ERROR_BOX_STATS,
    "error_histogram": ERROR_HISTOGRAM,
    "run_accuracy_report": RUN_ACCURACY_REPORT,
    "mape_summary": MAPE_SUMMARY,
    "mean_errors": MEAN_ERRORS,
    "price_long": PRICE_LONG,
    "market_volatility_ranking": MARKET_VOLATILITY_RANKING,
    "quality_gate_counts": QUALITY_GATE_COUNTS,
    "smoothing_label_counts": SMOOTHING_LABEL_COUNTS,
    "block_bias": BLOCK_BIAS,
    "last_quarters": LAST_QUARTERS,
    "price_model_scorecard": PRICE_MODEL_SCORECARD,
    "run_scorecard": RUN_SCORECARD,
    "recent_audit": RECENT_AUDIT,
    "migrate_audit_table": MIGRATE_AUDIT_TABLE,
}
