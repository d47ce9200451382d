"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the input tables registered as
views under their own names (price_bars, symbol_map, world_events,
quote_batches).  The tests run it next to the Spark job and compare the
results; it is an independent statement of the rules, not the way the jobs
are computed.
"""

# Cleaned candidate bars and the curated table, shared by the queries below.
CURATED_CTE = """
clean AS (
  SELECT snapshot, fetched_at, symbol,
         CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) AS date,
         open, high, low, close,
         CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
         CAST(trunc(volume) AS BIGINT) AS volume, category
  FROM price_bars
  WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL
    AND symbol IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
    AND volume IS NOT NULL AND NOT isnan(volume)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY symbol, date
    ORDER BY snapshot DESC, close ASC NULLS FIRST, open ASC NULLS FIRST, high ASC NULLS FIRST,
             low ASC NULLS FIRST, adj_close ASC NULLS FIRST, volume ASC NULLS FIRST,
             category ASC NULLS FIRST) AS rn
  FROM clean
),
curated AS (
  SELECT symbol, date, open, high, low, close, adj_close, volume,
         coalesce(category, 'uncategorized') AS category,
         CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(day(date) AS INTEGER) AS day
  FROM ranked WHERE rn = 1
)"""

# The keyed catalog (valid catalogs only).
CATALOG_ONLY_CTE = """
catalog AS (
  SELECT regexp_replace(lower(name), '[^a-z0-9_-]', '-', 'g') AS slug, name,
         CAST(anchor_date AS DATE) AS anchor_date,
         CAST(coalesce(window_days, 60) AS INTEGER) AS window_days,
         CASE WHEN end_date IS NULL OR end_date = '' THEN CAST(anchor_date AS DATE)
              ELSE CAST(end_date AS DATE) END AS end_date
  FROM world_events
)"""

# The catalog, its phase ranges and the window rows.
CATALOG_CTE = CATALOG_ONLY_CTE + """,
bounds AS (
  SELECT slug, 'pre' AS phase, anchor_date, window_days,
         CAST(anchor_date - window_days AS DATE) AS start_date, CAST(anchor_date - 1 AS DATE) AS end_date
  FROM catalog
  UNION ALL
  SELECT slug, 'during', anchor_date, window_days, anchor_date, end_date FROM catalog
  UNION ALL
  SELECT slug, 'post', anchor_date, window_days,
         CAST(anchor_date + 1 AS DATE), CAST(anchor_date + window_days AS DATE)
  FROM catalog
),
windows AS (
  SELECT b.slug, b.phase, b.anchor_date, c.*, c.adj_close AS price
  FROM curated c JOIN bounds b ON c.date BETWEEN b.start_date AND b.end_date
)"""

CURATE_PRICES_SQL = f"WITH {CURATED_CTE} SELECT * FROM curated"

DEDUPE_BARS_SQL = f"""WITH {CURATED_CTE}
SELECT symbol, date, max(snapshot) AS snapshot, count(*) AS candidates,
       count(DISTINCT snapshot) AS snapshots
FROM clean GROUP BY symbol, date"""

EVENT_CATALOG_SQL = f"WITH {CATALOG_ONLY_CTE} SELECT * FROM catalog"

EVENT_PHASE_BOUNDS_SQL = f"""WITH {CURATED_CTE}, {CATALOG_CTE}
SELECT slug, phase, start_date, end_date, start_date > end_date AS empty FROM bounds"""

BUILD_EVENT_WINDOWS_SQL = f"""WITH {CURATED_CTE}, {CATALOG_CTE}
SELECT slug, phase, symbol, date, open, high, low, close, adj_close, volume, category,
       year, month, day
FROM windows"""

EVENT_INDEX_SQL = f"""WITH {CURATED_CTE}, {CATALOG_CTE},
base AS (
  SELECT slug, category,
         arg_min_null(price, (date <> anchor_date, date, symbol)) AS baseline
  FROM windows GROUP BY slug, category
)
SELECT w.slug, w.category, w.date,
       avg(CASE WHEN b.baseline <> 0 THEN w.price / b.baseline * 100 END) AS mean_index
FROM windows w JOIN base b USING (slug, category)
GROUP BY w.slug, w.category, w.date"""

EVENT_BASELINES_SQL = f"""WITH {CURATED_CTE}, {CATALOG_CTE},
pick AS (
  SELECT slug, category,
         min((date <> anchor_date, date, symbol, price)) AS b
  FROM windows GROUP BY slug, category
)
SELECT slug, category, b[2] AS baseline_date, b[3] AS baseline_symbol, b[4] AS baseline,
       NOT b[1] AS on_anchor
FROM pick"""

PHASE_INDEX_SQL = f"""WITH {CURATED_CTE}, {CATALOG_CTE},
flags AS (
  SELECT slug, phase, bool_or(date = anchor_date) AS has_anchor FROM windows GROUP BY slug, phase
),
cats AS (SELECT DISTINCT slug, phase, category FROM windows),
anchor_rows AS (
  SELECT slug, phase, category, min((symbol, price)) AS r
  FROM windows WHERE date = anchor_date GROUP BY slug, phase, category
),
first_rows AS (
  SELECT slug, phase, category, min((date, symbol, price)) AS r
  FROM windows GROUP BY slug, phase, category
),
base AS (
  SELECT c.slug, c.phase, c.category,
         CASE WHEN f.has_anchor THEN a.r[2] ELSE fr.r[3] END AS baseline
  FROM cats c JOIN flags f USING (slug, phase)
  LEFT JOIN anchor_rows a USING (slug, phase, category)
  JOIN first_rows fr USING (slug, phase, category)
),
per_phase AS (
  SELECT w.slug, w.phase, w.category, w.date,
         avg(CASE WHEN b.baseline <> 0 THEN w.price / b.baseline * 100 END) AS mean_index
  FROM windows w JOIN base b USING (slug, phase, category)
  GROUP BY w.slug, w.phase, w.category, w.date
)
SELECT slug, category, date,
       arg_min_null(mean_index, CASE phase WHEN 'pre' THEN 1 WHEN 'during' THEN 2 ELSE 3 END) AS mean_index
FROM (
  SELECT *, row_number() OVER (PARTITION BY slug, category, date
           ORDER BY CASE phase WHEN 'pre' THEN 1 WHEN 'during' THEN 2 ELSE 3 END) AS k
  FROM per_phase
) WHERE k = 1
GROUP BY slug, category, date"""

DAILY_RETURNS_SQL = f"""WITH {CURATED_CTE}
SELECT symbol, date, category, prev_date,
       CASE WHEN prev_price <> 0 THEN adj_close / prev_price - 1 END AS ret
FROM (
  SELECT symbol, date, category, adj_close,
         lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date,
         lag(adj_close) OVER (PARTITION BY symbol ORDER BY date) AS prev_price
  FROM curated
) WHERE prev_date IS NOT NULL"""

MONTHLY_BARS_SQL = f"""WITH {CURATED_CTE}
SELECT symbol, year, month, arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) AS close, arg_max_null(adj_close, date) AS adj_close,
       sum(volume) AS volume, count(*) AS days
FROM curated GROUP BY symbol, year, month"""

SYMBOL_CATEGORIES_SQL = """
SELECT symbol, arg_max(category, position) AS category, count(*) AS listings,
       min(position) AS first_position
FROM symbol_map GROUP BY symbol"""

LATE_BARS_SQL = f"""WITH {CURATED_CTE}
SELECT symbol, date, first_seen, lag_days FROM (
  SELECT symbol, date, min(fetched_at) AS first_seen,
         CAST(CAST(timezone('UTC', min(fetched_at)) AS DATE) - date AS INTEGER) AS lag_days
  FROM clean GROUP BY symbol, date
) WHERE lag_days > 5"""

EVENT_REPORT_RANGES_SQL = f"""WITH {CATALOG_ONLY_CTE}
SELECT slug,
       CAST(date_trunc('month', anchor_date)
            - INTERVAL (CASE WHEN day(anchor_date) = 1 THEN 2 ELSE 1 END) MONTH AS DATE) AS range_start,
       CAST(last_day(end_date
            + INTERVAL (CASE WHEN end_date = last_day(end_date) THEN 2 ELSE 1 END) MONTH) AS DATE) AS range_end
FROM catalog"""

SYMBOL_PHASE_RETURNS_SQL = f"""WITH {CURATED_CTE}, {CATALOG_CTE}
SELECT slug, phase, symbol, arg_max(category, date) AS category, count(*) AS bars,
       min(date) AS first_date, max(date) AS last_date,
       arg_min_null(adj_close, date) AS first_price, arg_max_null(adj_close, date) AS last_price,
       CASE WHEN arg_min_null(adj_close, date) <> 0
            THEN arg_max_null(adj_close, date) / arg_min_null(adj_close, date) - 1 END AS ret
FROM windows GROUP BY slug, phase, symbol"""

BAR_COVERAGE_SQL = f"""WITH {CURATED_CTE},
agg AS (
  SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
         count(*) FILTER (WHERE isodow(date) <= 5) AS weekday_bars,
         count(*) FILTER (WHERE isodow(date) > 5) AS weekend_bars,
         count(*) FILTER (WHERE adj_close IS NULL) AS null_adj_close
  FROM curated GROUP BY symbol
),
span AS (
  SELECT a.symbol, count(*) AS weekdays
  FROM agg a, generate_series(a.first_date, a.last_date, INTERVAL 1 DAY) AS g(d)
  WHERE isodow(g.d) <= 5 GROUP BY a.symbol
)
SELECT a.symbol, a.first_date, a.last_date, a.bars, coalesce(s.weekdays, 0) AS weekdays,
       coalesce(s.weekdays, 0) - a.weekday_bars AS missing, a.weekend_bars, a.null_adj_close
FROM agg a LEFT JOIN span s USING (symbol)"""

REFERENCE_SQL = {
    "curate_prices": CURATE_PRICES_SQL,
    "dedupe_bars": DEDUPE_BARS_SQL,
    "event_catalog": EVENT_CATALOG_SQL,
    "event_phase_bounds": EVENT_PHASE_BOUNDS_SQL,
    "build_event_windows": BUILD_EVENT_WINDOWS_SQL,
    "event_index": EVENT_INDEX_SQL,
    "event_baselines": EVENT_BASELINES_SQL,
    "phase_index": PHASE_INDEX_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "monthly_bars": MONTHLY_BARS_SQL,
    "symbol_categories": SYMBOL_CATEGORIES_SQL,
    "late_bars": LATE_BARS_SQL,
    "event_report_ranges": EVENT_REPORT_RANGES_SQL,
    "symbol_phase_returns": SYMBOL_PHASE_RETURNS_SQL,
    "bar_coverage": BAR_COVERAGE_SQL,
}


def _with(*parts: str) -> str:
    return "WITH " + ", ".join(parts)


RETURNS_CTE = """
returns AS (
  SELECT symbol, date, category, prev_date,
         CASE WHEN prev_price <> 0 THEN adj_close / prev_price - 1 END AS ret
  FROM (
    SELECT symbol, date, category, adj_close,
           lag(date) OVER (PARTITION BY symbol ORDER BY date) AS prev_date,
           lag(adj_close) OVER (PARTITION BY symbol ORDER BY date) AS prev_price
    FROM curated
  ) WHERE prev_date IS NOT NULL
)"""

ROLLING_VOLATILITY_SQL = _with(CURATED_CTE, RETURNS_CTE) + """
SELECT symbol, date, CAST(n_ret AS INTEGER) AS n_returns,
       CASE WHEN n_rows >= 20 AND n_ret >= 2 THEN sd END AS vol_20
FROM (
  SELECT symbol, date,
         count(*) OVER w AS n_rows, count(ret) OVER w AS n_ret, stddev_samp(ret) OVER w AS sd
  FROM returns
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)"""

CATEGORY_DAILY_RETURNS_SQL = _with(CURATED_CTE, RETURNS_CTE) + """
SELECT category, date, count(ret) AS symbols, avg(ret) AS mean_ret FROM returns GROUP BY category, date"""

EVENT_CATEGORIES_SQL = _with(CURATED_CTE, CATALOG_CTE) + """
SELECT slug, category, count(DISTINCT symbol) AS symbols,
       count(DISTINCT (symbol, date)) AS bars, min(date) AS first_date, max(date) AS last_date
FROM windows GROUP BY slug, category"""

ANCHOR_DAY_COVERAGE_SQL = _with(CURATED_CTE, CATALOG_CTE) + """
SELECT slug, category, count(DISTINCT symbol) AS symbols,
       count(DISTINCT symbol) FILTER (WHERE date = anchor_date) AS anchor_symbols,
       count(DISTINCT symbol) FILTER (WHERE date = anchor_date AND price IS NOT NULL) AS anchor_priced,
       count(DISTINCT symbol) FILTER (WHERE date = anchor_date) = 0 AS fallback
FROM windows GROUP BY slug, category"""

WINDOW_COUNT_ROLLUP_SQL = _with(CURATED_CTE, CATALOG_CTE) + """
SELECT CAST(CASE grouping(slug, phase, category) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER)
         AS level,
       slug, phase, category, count(*) AS rows, count(DISTINCT symbol) AS symbols
FROM windows GROUP BY ROLLUP (slug, phase, category)"""

PHASE_BASELINES_SQL = _with(CURATED_CTE, CATALOG_CTE) + """,
flags AS (SELECT slug, phase, bool_or(date = anchor_date) AS has_anchor FROM windows GROUP BY slug, phase),
per_cat AS (
  SELECT slug, phase, category,
         min((symbol, price)) FILTER (WHERE date = anchor_date) AS a,
         min((date, symbol, price)) AS f,
         min(date) FILTER (WHERE date = anchor_date) AS a_date
  FROM windows GROUP BY slug, phase, category
)
SELECT p.slug, p.phase, p.category, f.has_anchor,
       CASE WHEN f.has_anchor THEN p.a_date ELSE p.f[1] END AS baseline_date,
       CASE WHEN f.has_anchor THEN p.a[1] ELSE p.f[2] END AS baseline_symbol,
       CASE WHEN f.has_anchor THEN p.a[2] ELSE p.f[3] END AS baseline
FROM per_cat p JOIN flags f USING (slug, phase)"""

SYMBOL_EVENT_INDEX_SQL = _with(CURATED_CTE, CATALOG_CTE) + """,
base AS (
  SELECT slug, symbol, arg_min_null(price, (date <> anchor_date, date)) AS baseline
  FROM windows GROUP BY slug, symbol
)
SELECT w.slug, w.category, w.date,
       avg(CASE WHEN b.baseline <> 0 THEN w.price / b.baseline * 100 END) AS mean_index
FROM windows w JOIN base b USING (slug, symbol)
GROUP BY w.slug, w.category, w.date"""

ASOF_ANCHOR_PRICES_SQL = _with(CURATED_CTE, CATALOG_ONLY_CTE) + """
SELECT c.slug, p.symbol, arg_max(p.category, p.date) AS category, max(p.date) AS asof_date,
       arg_max_null(p.adj_close, p.date) AS asof_adj_close,
       CAST(c.anchor_date - max(p.date) AS INTEGER) AS gap_days
FROM catalog c JOIN curated p ON p.date BETWEEN c.anchor_date - 10 AND c.anchor_date
GROUP BY c.slug, c.anchor_date, p.symbol"""

EVENT_HORIZON_RETURNS_SQL = _with(CURATED_CTE, CATALOG_ONLY_CTE) + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS seq FROM curated),
base AS (
  SELECT c.slug, p.symbol, arg_max(p.category, p.date) AS category, max(p.date) AS base_date,
         arg_max_null(p.adj_close, p.date) AS base_price, arg_max(p.seq, p.date) AS seq
  FROM catalog c JOIN numbered p ON p.date BETWEEN c.anchor_date - 10 AND c.anchor_date - 1
  GROUP BY c.slug, p.symbol
)
SELECT b.slug, b.symbol, b.category, b.base_date,
       CASE WHEN b.base_price <> 0 THEN n1.adj_close / b.base_price - 1 END AS ret_1,
       CASE WHEN b.base_price <> 0 THEN n5.adj_close / b.base_price - 1 END AS ret_5,
       CASE WHEN b.base_price <> 0 THEN n20.adj_close / b.base_price - 1 END AS ret_20
FROM base b
LEFT JOIN numbered n1 ON n1.symbol = b.symbol AND n1.seq = b.seq + 1
LEFT JOIN numbered n5 ON n5.symbol = b.symbol AND n5.seq = b.seq + 5
LEFT JOIN numbered n20 ON n20.symbol = b.symbol AND n20.seq = b.seq + 20"""

SPR_CTE = """
spr AS (
  SELECT slug, phase, symbol, arg_max(category, date) AS category,
         CASE WHEN arg_min_null(adj_close, date) <> 0
              THEN arg_max_null(adj_close, date) / arg_min_null(adj_close, date) - 1 END AS ret
  FROM windows GROUP BY slug, phase, symbol
)"""

CATEGORY_PHASE_RETURNS_SQL = _with(CURATED_CTE, CATALOG_CTE, SPR_CTE) + """
SELECT slug, phase, category, count(ret) AS symbols, avg(ret) AS mean_ret, min(ret) AS min_ret,
       max(ret) AS max_ret
FROM spr GROUP BY slug, phase, category"""

TOP_MOVERS_BY_EVENT_SQL = _with(CURATED_CTE, CATALOG_CTE, SPR_CTE) + """,
post AS (SELECT * FROM spr WHERE phase = 'post' AND ret IS NOT NULL)
SELECT * FROM (
  SELECT slug, 'up' AS direction,
         CAST(row_number() OVER (PARTITION BY slug ORDER BY ret DESC, symbol) AS INTEGER) AS rank,
         symbol, category, ret FROM post
  UNION ALL
  SELECT slug, 'down', CAST(row_number() OVER (PARTITION BY slug ORDER BY ret ASC, symbol) AS INTEGER),
         symbol, category, ret FROM post
) WHERE rank <= 5"""

VOLATILITY_SHIFT_SQL = _with(CURATED_CTE, RETURNS_CTE, CATALOG_ONLY_CTE) + """,
rows AS (
  SELECT c.slug, r.symbol, r.date, r.category, r.ret,
         r.date < c.anchor_date AS is_pre
  FROM catalog c JOIN returns r
    ON (r.date BETWEEN c.anchor_date - c.window_days AND c.anchor_date - 1)
    OR (r.date BETWEEN c.anchor_date + 1 AND c.anchor_date + c.window_days)
),
agg AS (
  SELECT slug, symbol, arg_max(category, date) AS category,
         count(ret) FILTER (WHERE is_pre) AS n_pre, stddev_samp(ret) FILTER (WHERE is_pre) AS pre_vol,
         count(ret) FILTER (WHERE NOT is_pre) AS n_post, stddev_samp(ret) FILTER (WHERE NOT is_pre) AS post_vol
  FROM rows GROUP BY slug, symbol
)
SELECT slug, symbol, category, n_pre, pre_vol, n_post, post_vol,
       CASE WHEN pre_vol <> 0 THEN post_vol / pre_vol END AS ratio
FROM agg WHERE n_pre >= 5 AND n_post >= 5"""

EVENT_VOLUME_SHIFT_SQL = _with(CURATED_CTE, CATALOG_ONLY_CTE) + """,
rows AS (
  SELECT c.slug, p.symbol, p.volume, p.date < c.anchor_date AS is_pre
  FROM catalog c JOIN curated p
    ON (p.date BETWEEN c.anchor_date - c.window_days AND c.anchor_date - 1)
    OR (p.date BETWEEN c.anchor_date + 1 AND c.anchor_date + c.window_days)
),
agg AS (
  SELECT slug, symbol, count(*) FILTER (WHERE is_pre) AS n_pre, avg(volume) FILTER (WHERE is_pre) AS pre_avg,
         count(*) FILTER (WHERE NOT is_pre) AS n_post, avg(volume) FILTER (WHERE NOT is_pre) AS post_avg
  FROM rows GROUP BY slug, symbol
)
SELECT slug, symbol, n_pre, pre_avg, n_post, post_avg,
       CASE WHEN pre_avg <> 0 THEN post_avg / pre_avg END AS ratio FROM agg"""

ABNORMAL_CTE = """
market AS (SELECT date, avg(ret) AS market_ret FROM returns WHERE ret IS NOT NULL GROUP BY date),
event_dates AS (SELECT DISTINCT slug, anchor_date, window_days, start_date, end_date FROM bounds
                WHERE start_date <= end_date),
abn AS (
  SELECT DISTINCT e.slug, r.symbol, r.date, r.category, r.ret, m.market_ret, r.ret - m.market_ret AS ar,
         e.anchor_date, e.window_days
  FROM event_dates e JOIN returns r ON r.date BETWEEN e.start_date AND e.end_date
  JOIN market m ON m.date = r.date
  WHERE r.ret IS NOT NULL
)"""

ABNORMAL_RETURNS_SQL = _with(CURATED_CTE, RETURNS_CTE, CATALOG_CTE, ABNORMAL_CTE) + """
SELECT slug, symbol, date, category, ret, market_ret, ar FROM abn"""

CAR_CTE = """
car AS (
  SELECT slug, symbol, arg_max(category, date) AS category,
         count(*) FILTER (WHERE date < anchor_date) AS n_pre,
         sum(ar) FILTER (WHERE date < anchor_date) AS car_pre,
         count(*) FILTER (WHERE date > anchor_date AND date <= anchor_date + window_days) AS n_post,
         sum(ar) FILTER (WHERE date > anchor_date AND date <= anchor_date + window_days) AS car_post
  FROM abn GROUP BY slug, symbol
)"""

CUMULATIVE_ABNORMAL_RETURNS_SQL = _with(CURATED_CTE, RETURNS_CTE, CATALOG_CTE, ABNORMAL_CTE, CAR_CTE) + """
SELECT * FROM car"""

EVENT_SIGNIFICANCE_SQL = _with(CURATED_CTE, RETURNS_CTE, CATALOG_CTE, ABNORMAL_CTE, CAR_CTE) + """
SELECT slug, category, n, mean_car, sd_car,
       CASE WHEN sd_car <> 0 THEN mean_car / (sd_car / sqrt(n)) END AS t_stat
FROM (
  SELECT slug, category, count(*) AS n, avg(car_post) AS mean_car,
         CASE WHEN count(*) >= 2 THEN stddev_samp(car_post) END AS sd_car
  FROM car WHERE car_post IS NOT NULL GROUP BY slug, category
)"""

BETAS_CTE = """
betas AS (
  SELECT slug, symbol, n,
         CASE WHEN var <> 0 THEN mean_ret - cov / var * mean_mkt END AS alpha,
         CASE WHEN var <> 0 THEN cov / var END AS beta
  FROM (
    SELECT slug, symbol, count(*) AS n, avg(ret) AS mean_ret, avg(market_ret) AS mean_mkt,
           covar_samp(ret, market_ret) AS cov, var_samp(market_ret) AS var
    FROM abn WHERE date < anchor_date AND date >= anchor_date - window_days
    GROUP BY slug, symbol
  ) WHERE n >= 20
)"""

MARKET_MODEL_BETAS_SQL = _with(CURATED_CTE, RETURNS_CTE, CATALOG_CTE, ABNORMAL_CTE, BETAS_CTE) + """
SELECT * FROM betas"""

MARKET_MODEL_ABNORMAL_RETURNS_SQL = _with(CURATED_CTE, RETURNS_CTE, CATALOG_CTE, ABNORMAL_CTE, BETAS_CTE) + """
SELECT a.slug, a.symbol, count(*) AS n_post, sum(a.ret - (b.alpha + b.beta * a.market_ret)) AS car_mm
FROM abn a JOIN betas b USING (slug, symbol)
WHERE b.beta IS NOT NULL AND a.date > a.anchor_date AND a.date <= a.anchor_date + a.window_days
GROUP BY a.slug, a.symbol"""

ADJUSTMENT_CHANGES_SQL = _with(CURATED_CTE) + """
SELECT symbol, date, prev_date, change FROM (
  SELECT symbol, date, lag(date) OVER w AS prev_date,
         CASE WHEN lag(adj_close / close) OVER w <> 0
              THEN (adj_close / close) / lag(adj_close / close) OVER w END AS change
  FROM curated WHERE adj_close IS NOT NULL AND close > 0
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
) WHERE prev_date IS NOT NULL AND abs(change - 1) > 1e-6"""

VOLUME_SPIKES_SQL = _with(CURATED_CTE) + """
SELECT symbol, date, volume, avg_20, volume / avg_20 AS ratio FROM (
  SELECT symbol, date, volume, avg(volume) OVER w AS avg_20, count(*) OVER w AS n
  FROM curated
  WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
) WHERE n = 20 AND avg_20 > 0 AND volume >= 3 * avg_20"""

SUSPECT_BARS_SQL = _with(CURATED_CTE) + """
SELECT symbol, date, issues FROM (
  SELECT symbol, date, list_filter([
      CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive' END,
      CASE WHEN high < low THEN 'high_below_low' END,
      CASE WHEN open > high OR open < low THEN 'open_outside_range' END,
      CASE WHEN close > high OR close < low THEN 'close_outside_range' END,
      CASE WHEN isodow(date) > 5 THEN 'weekend' END], lambda x: x IS NOT NULL) AS issues
  FROM curated
) WHERE len(issues) > 0"""

MISSING_TRADING_DAYS_SQL = _with(CURATED_CTE) + """,
spans AS (SELECT symbol, min(date) AS s, max(date) AS e FROM curated GROUP BY symbol),
days AS (
  SELECT symbol, CAST(g.d AS DATE) AS date
  FROM spans, generate_series(spans.s, spans.e, INTERVAL 1 DAY) AS g(d)
  WHERE isodow(g.d) <= 5
),
traded AS (SELECT date, count(*) AS n FROM curated GROUP BY date)
SELECT d.symbol, d.date, coalesce(t.n, 0) AS traded_symbols
FROM days d LEFT JOIN traded t USING (date)
WHERE NOT EXISTS (SELECT 1 FROM curated c WHERE c.symbol = d.symbol AND c.date = d.date)"""

SNAPSHOT_INVENTORY_SQL = _with(CURATED_CTE) + """,
marked AS (
  SELECT p.*,
         CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS d
  FROM price_bars p
),
groups AS (
  SELECT snapshot, fetched_at, date, open, high, low, close, adj_close, volume, symbol, category,
         any_value(d) AS d, count(*) AS n
  FROM marked GROUP BY ALL
),
winners AS (SELECT snapshot, count(*) AS winning FROM ranked WHERE rn = 1 GROUP BY snapshot),
per AS (
  SELECT snapshot, min(fetched_at) AS fetched_at, sum(n) AS rows,
         sum(n) - count(*) AS repeated, count(DISTINCT symbol) AS symbols,
         min(d) AS first_date, max(d) AS last_date
  FROM groups GROUP BY snapshot
),
rej AS (
  SELECT p.snapshot, count(*) - coalesce(max(k.kept), 0) AS rejected
  FROM price_bars p LEFT JOIN (SELECT snapshot, count(*) AS kept FROM clean GROUP BY snapshot) k USING (snapshot)
  GROUP BY p.snapshot
)
SELECT per.snapshot, per.fetched_at, CAST(per.rows AS BIGINT) AS rows, rej.rejected,
       CAST(per.repeated AS BIGINT) AS repeated, per.symbols, per.first_date, per.last_date,
       coalesce(w.winning, 0) AS winning
FROM per JOIN rej USING (snapshot) LEFT JOIN winners w USING (snapshot)"""

BAR_REVISIONS_SQL = _with(CURATED_CTE) + """,
firsts AS (
  SELECT symbol, date, close, adj_close FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date
      ORDER BY snapshot ASC, close ASC NULLS FIRST, open ASC NULLS FIRST, high ASC NULLS FIRST,
               low ASC NULLS FIRST, adj_close ASC NULLS FIRST, volume ASC NULLS FIRST,
               category ASC NULLS FIRST) AS k FROM clean
  ) WHERE k = 1
),
versions AS (
  SELECT symbol, date, count(*) AS versions FROM (
    SELECT DISTINCT symbol, date, open, high, low, close, adj_close, volume FROM clean
  ) GROUP BY symbol, date
)
SELECT v.symbol, v.date, v.versions, f.close AS first_close, l.close AS last_close,
       f.adj_close AS first_adj_close, l.adj_close AS last_adj_close
FROM versions v JOIN firsts f USING (symbol, date) JOIN ranked l ON l.symbol = v.symbol AND l.date = v.date AND l.rn = 1
WHERE v.versions > 1"""

CATEGORY_MEMBERSHIP_CONFLICTS_SQL = _with(CURATED_CTE) + """,
listed AS (SELECT symbol, list_sort(list(DISTINCT category)) AS categories FROM symbol_map GROUP BY symbol),
traded AS (SELECT symbol, count(*) AS bars FROM curated GROUP BY symbol)
SELECT symbol, 'multi' AS kind, l.categories, coalesce(t.bars, 0) AS bars
FROM listed l LEFT JOIN traded t USING (symbol) WHERE len(l.categories) >= 2
UNION ALL
SELECT symbol, 'unmapped', CAST([] AS VARCHAR[]), t.bars
FROM traded t WHERE symbol NOT IN (SELECT symbol FROM listed)
UNION ALL
SELECT symbol, 'no_bars', l.categories, 0
FROM listed l WHERE symbol NOT IN (SELECT symbol FROM traded)"""

RAW_CATEGORY_MISMATCHES_SQL = _with(CURATED_CTE) + """,
mapped AS (SELECT symbol, arg_max(category, position) AS category FROM symbol_map GROUP BY symbol),
rows AS (
  SELECT c.symbol, c.date, c.category <> coalesce(m.category, 'uncategorized') AS differs,
         coalesce(m.category, 'uncategorized') AS mapped_category
  FROM curated c LEFT JOIN mapped m USING (symbol)
)
SELECT symbol, any_value(mapped_category) AS mapped_category, count(*) AS bars,
       count(*) FILTER (WHERE differs) AS mismatched,
       min(date) FILTER (WHERE differs) AS first_date, max(date) FILTER (WHERE differs) AS last_date
FROM rows GROUP BY symbol HAVING count(*) FILTER (WHERE differs) > 0"""

QUARANTINE_BAD_BARS_SQL = """
SELECT * FROM (
  SELECT *, CASE
      WHEN NOT coalesce(regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
           OR try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NULL THEN 'bad_date'
      WHEN symbol IS NULL THEN 'no_symbol'
      WHEN open IS NULL OR isnan(open) OR high IS NULL OR isnan(high) OR low IS NULL OR isnan(low)
           OR close IS NULL OR isnan(close) THEN 'no_price'
      WHEN volume IS NULL OR isnan(volume) THEN 'no_volume' END AS reason
  FROM price_bars
) WHERE reason IS NOT NULL"""

CATEGORISED_BARS_SQL = _with(CURATED_CTE) + """
SELECT c.symbol, c.date, c.open, c.high, c.low, c.close, c.adj_close, c.volume,
       coalesce(m.category, 'uncategorized') AS category, c.year, c.month, c.day
FROM curated c LEFT JOIN symbol_map m USING (symbol)"""

INDEX_CTE = """
base AS (
  SELECT slug, category, arg_min_null(price, (date <> anchor_date, date, symbol)) AS baseline
  FROM windows GROUP BY slug, category
),
idx AS (
  SELECT w.slug, w.category, w.date,
         avg(CASE WHEN b.baseline <> 0 THEN w.price / b.baseline * 100 END) AS mean_index
  FROM windows w JOIN base b USING (slug, category)
  GROUP BY w.slug, w.category, w.date
),
idx_phase AS (
  SELECT i.*, b.phase FROM idx i JOIN bounds b ON i.slug = b.slug AND i.date BETWEEN b.start_date AND b.end_date
)"""

PHASE_SUMMARY_SQL = _with(CURATED_CTE, CATALOG_CTE, INDEX_CTE) + """
SELECT slug, phase, category, count(mean_index) AS days, min(date) AS first_date, max(date) AS last_date,
       min(mean_index) AS min_index, max(mean_index) AS max_index, avg(mean_index) AS avg_index
FROM idx_phase GROUP BY slug, phase, category"""

CATEGORY_PHASE_PIVOT_SQL = _with(CURATED_CTE, CATALOG_CTE, INDEX_CTE) + """
SELECT slug, category,
       avg(mean_index) FILTER (WHERE phase = 'pre') AS pre_avg,
       avg(mean_index) FILTER (WHERE phase = 'during') AS during_avg,
       avg(mean_index) FILTER (WHERE phase = 'post') AS post_avg
FROM idx_phase GROUP BY slug, category"""

INDEX_DRAWDOWNS_SQL = _with(CURATED_CTE, CATALOG_CTE, INDEX_CTE) + """,
running AS (
  SELECT slug, category, date, mean_index,
         max(mean_index) OVER (PARTITION BY slug, category ORDER BY date) AS peak
  FROM idx WHERE mean_index IS NOT NULL
),
dd AS (SELECT *, 1 - mean_index / peak AS drawdown FROM running),
trough AS (
  SELECT slug, category, max(drawdown) AS max_drawdown,
         arg_min(date, (-drawdown, date)) AS trough_date
  FROM dd GROUP BY slug, category
)
SELECT t.slug, t.category, t.max_drawdown,
       (SELECT min(d.date) FROM dd d WHERE d.slug = t.slug AND d.category = t.category
          AND d.date <= t.trough_date
          AND d.mean_index = (SELECT peak FROM dd x WHERE x.slug = t.slug AND x.category = t.category
                              AND x.date = t.trough_date)) AS peak_date,
       t.trough_date
FROM trough t"""


REFERENCE_SQL.update({
    "rolling_volatility": ROLLING_VOLATILITY_SQL,
    "category_daily_returns": CATEGORY_DAILY_RETURNS_SQL,
    "event_categories": EVENT_CATEGORIES_SQL,
    "anchor_day_coverage": ANCHOR_DAY_COVERAGE_SQL,
    "window_count_rollup": WINDOW_COUNT_ROLLUP_SQL,
    "phase_baselines": PHASE_BASELINES_SQL,
    "symbol_event_index": SYMBOL_EVENT_INDEX_SQL,
    "asof_anchor_prices": ASOF_ANCHOR_PRICES_SQL,
    "event_horizon_returns": EVENT_HORIZON_RETURNS_SQL,
    "category_phase_returns": CATEGORY_PHASE_RETURNS_SQL,
    "top_movers_by_event": TOP_MOVERS_BY_EVENT_SQL,
    "volatility_shift": VOLATILITY_SHIFT_SQL,
    "event_volume_shift": EVENT_VOLUME_SHIFT_SQL,
    "abnormal_returns": ABNORMAL_RETURNS_SQL,
    "cumulative_abnormal_returns": CUMULATIVE_ABNORMAL_RETURNS_SQL,
    "event_significance": EVENT_SIGNIFICANCE_SQL,
    "market_model_betas": MARKET_MODEL_BETAS_SQL,
    "market_model_abnormal_returns": MARKET_MODEL_ABNORMAL_RETURNS_SQL,
    "adjustment_changes": ADJUSTMENT_CHANGES_SQL,
    "volume_spikes": VOLUME_SPIKES_SQL,
    "suspect_bars": SUSPECT_BARS_SQL,
    "missing_trading_days": MISSING_TRADING_DAYS_SQL,
    "snapshot_inventory": SNAPSHOT_INVENTORY_SQL,
    "bar_revisions": BAR_REVISIONS_SQL,
    "category_membership_conflicts": CATEGORY_MEMBERSHIP_CONFLICTS_SQL,
    "raw_category_mismatches": RAW_CATEGORY_MISMATCHES_SQL,
    "quarantine_bad_bars": QUARANTINE_BAD_BARS_SQL,
    "categorised_bars": CATEGORISED_BARS_SQL,
    "phase_summary": PHASE_SUMMARY_SQL,
    "category_phase_pivot": CATEGORY_PHASE_PIVOT_SQL,
    "index_drawdowns": INDEX_DRAWDOWNS_SQL,
})

TYPED_RAW_BARS_SQL = """
SELECT snapshot, fetched_at, date,
       CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) END AS trade_date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
       CASE WHEN isnan(volume) THEN NULL ELSE CAST(trunc(volume) AS BIGINT) END AS volume,
       symbol, category
FROM price_bars"""

CURATE_LATEST_SNAPSHOT_SQL = "WITH latest AS (SELECT arg_max(snapshot, (fetched_at, snapshot)) AS s FROM price_bars), " + (
    CURATED_CTE.replace("FROM price_bars\n  WHERE", "FROM price_bars\n  WHERE snapshot = (SELECT s FROM latest) AND")
) + " SELECT * FROM curated"

COLLECT_QUOTES_SQL = """
WITH rows AS (
  SELECT CAST(timezone('UTC', date) AS DATE) AS date,
         unnest(symbols) AS symbol, unnest(open) AS open, unnest(high) AS high, unnest(low) AS low,
         unnest(close) AS close, unnest(adj_close) AS adj_close, unnest(volume) AS volume
  FROM quote_batches
),
mapped AS (SELECT symbol, arg_max(category, position) AS category FROM symbol_map GROUP BY symbol)
SELECT r.date,
       CASE WHEN isnan(open) THEN NULL ELSE open END AS open,
       CASE WHEN isnan(high) THEN NULL ELSE high END AS high,
       CASE WHEN isnan(low) THEN NULL ELSE low END AS low,
       CASE WHEN isnan(close) THEN NULL ELSE close END AS close,
       CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END AS adj_close,
       CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume,
       r.symbol, coalesce(m.category, 'uncategorized') AS category
FROM rows r LEFT JOIN mapped m USING (symbol)"""

CATEGORY_SERIES_SQL = _with(CURATED_CTE, CATALOG_CTE, INDEX_CTE) + """
SELECT date, mean_index FROM idx
WHERE slug = 'global-lockdown-declared' AND category = 'technology' ORDER BY date"""

REPORT_RANGE_SERIES_SQL = PHASE_INDEX_SQL.replace("SELECT slug, category, date,\n       arg_min_null", """, ranges AS (
  SELECT slug,
         CAST(date_trunc('month', anchor_date)
              - INTERVAL (CASE WHEN day(anchor_date) = 1 THEN 2 ELSE 1 END) MONTH AS DATE) AS range_start,
         CAST(last_day(end_date
              + INTERVAL (CASE WHEN end_date = last_day(end_date) THEN 2 ELSE 1 END) MONTH) AS DATE) AS range_end
  FROM catalog
),
stitched AS (
SELECT slug, category, date,
       arg_min_null""") + """
)
SELECT s.slug, s.category, s.date, s.mean_index FROM stitched s JOIN ranges r USING (slug)
WHERE s.date BETWEEN r.range_start AND r.range_end ORDER BY s.slug, s.date, s.category"""

WITHIN_CATEGORY_CORRELATIONS_SQL = _with(CURATED_CTE, RETURNS_CTE) + """,
labelled AS (
  SELECT r.symbol, r.date, r.ret, l.category
  FROM returns r JOIN (SELECT symbol, arg_max(category, date) AS category FROM returns GROUP BY symbol) l
  USING (symbol)
  WHERE r.ret IS NOT NULL
)
SELECT a.category, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n_days,
       CASE WHEN stddev_samp(a.ret) > 0 AND stddev_samp(b.ret) > 0 THEN corr(a.ret, b.ret) END AS corr
FROM labelled a JOIN labelled b ON a.category = b.category AND a.date = b.date AND a.symbol < b.symbol
GROUP BY a.category, a.symbol, b.symbol HAVING count(*) >= 60"""

CATEGORY_INDEX_CORRELATIONS_SQL = _with(CURATED_CTE, CATALOG_CTE, INDEX_CTE) + """,
cats AS (SELECT DISTINCT slug, category FROM idx),
pairs AS (
  SELECT a.slug, a.category AS category_a, b.category AS category_b
  FROM cats a JOIN cats b ON a.slug = b.slug AND a.category < b.category
),
stats AS (
  SELECT x.slug, x.category AS category_a, y.category AS category_b, count(*) AS n,
         corr(x.mean_index, y.mean_index) AS c,
         stddev_samp(x.mean_index) AS sx, stddev_samp(y.mean_index) AS sy
  FROM idx x JOIN idx y ON x.slug = y.slug AND x.date = y.date AND x.category < y.category
  WHERE x.mean_index IS NOT NULL AND y.mean_index IS NOT NULL
  GROUP BY x.slug, x.category, y.category
)
SELECT p.slug, p.category_a, p.category_b, coalesce(s.n, 0) AS n_days,
       CASE WHEN s.n >= 3 AND s.sx > 0 AND s.sy > 0 THEN s.c END AS corr
FROM pairs p LEFT JOIN stats s USING (slug, category_a, category_b)"""

REFERENCE_SQL.update({
    "typed_raw_bars": TYPED_RAW_BARS_SQL,
    "curate_latest_snapshot": CURATE_LATEST_SNAPSHOT_SQL,
    "collect_quotes": COLLECT_QUOTES_SQL,
    "category_series": CATEGORY_SERIES_SQL,
    "report_range_series": REPORT_RANGE_SERIES_SQL,
    "within_category_correlations": WITHIN_CATEGORY_CORRELATIONS_SQL,
    "category_index_correlations": CATEGORY_INDEX_CORRELATIONS_SQL,
})

CATEGORY_EVENT_IMPACT_SQL = _with(CURATED_CTE, RETURNS_CTE, CATALOG_CTE, INDEX_CTE, ABNORMAL_CTE, CAR_CTE) + """,
phase_avgs AS (
  SELECT slug, category,
         avg(mean_index) FILTER (WHERE phase = 'pre') AS pre_avg,
         avg(mean_index) FILTER (WHERE phase = 'post') AS post_avg
  FROM idx_phase GROUP BY slug, category
),
cars AS (
  SELECT slug, category, count(*) AS car_symbols, avg(car_post) AS mean_car_post
  FROM car WHERE car_post IS NOT NULL GROUP BY slug, category
)
SELECT p.slug, p.category, p.pre_avg, p.post_avg, p.post_avg - p.pre_avg AS impact_points,
       coalesce(c.car_symbols, 0) AS car_symbols, c.mean_car_post
FROM phase_avgs p LEFT JOIN cars c USING (slug, category)"""

REFERENCE_SQL["category_event_impact"] = CATEGORY_EVENT_IMPACT_SQL
