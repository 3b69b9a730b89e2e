"""DuckDB reference SQL for the analysis queries that can be expressed in SQL."""

from barledger.queries.common_sql import (
    ACTIVE_SERIES,
    SERIES_WINDOW,
    BAR_KEY,
    OHLCV,
    SERIES_KEY,
    indicators_sql,
    trailing_window_sql,
    sma_sql,
    returns_sql,
    trim_sql,
    utc_date_sql,
)

_MARKET = f"""if(contains(provider_symbol, '.'),
    upper({trim_sql("string_split(provider_symbol, '.')[-1]")}), '')"""

BAR_GAPS = f"""
WITH bars AS (
    SELECT {BAR_KEY}, lag(trading_date) OVER ({SERIES_WINDOW}) AS after_date, {_MARKET} AS market
    FROM curated_bars)
SELECT {SERIES_KEY}, market, after_date, trading_date AS before_date, count(*) AS missing_days
FROM bars JOIN (SELECT DISTINCT market, trading_date AS market_day FROM bars) USING (market)
WHERE market_day > after_date AND market_day < trading_date GROUP BY ALL"""

DAILY_COVERAGE = f"""
WITH marked AS (SELECT {BAR_KEY}, close, {_MARKET} AS market FROM curated_bars),
spans AS (
    SELECT {SERIES_KEY}, market, min(trading_date) AS began, max(trading_date) AS ended
    FROM marked GROUP BY ALL)
SELECT provider, market, trading_date, count(*) AS alive, count(close) AS bars,
    count(close) / count(*) AS coverage
FROM spans JOIN (SELECT DISTINCT market, trading_date FROM marked) USING (market)
LEFT JOIN marked USING ({BAR_KEY}, market)
WHERE trading_date BETWEEN began AND ended GROUP BY ALL"""

PERIOD_BARS = f"""
SELECT *, close / lag(close) OVER (PARTITION BY {SERIES_KEY}, period ORDER BY period_start) - 1
    AS period_return
FROM (
    SELECT {SERIES_KEY}, period, date_trunc(period, trading_date)::DATE AS period_start,
        arg_min(open, trading_date) AS open, max(high) AS high, min(low) AS low,
        arg_max(close, trading_date) AS close, sum(volume) AS volume, count(*) AS bars
    FROM (SELECT *, unnest(['week', 'month']) AS period FROM curated_bars) GROUP BY ALL)"""

FILLED_CLOSES = f"""
WITH days AS (
    SELECT {SERIES_KEY}, unnest(generate_series(min(trading_date), max(trading_date), INTERVAL 1 DAY))::DATE
        AS trading_date
    FROM curated_bars GROUP BY {SERIES_KEY})
SELECT {BAR_KEY}, source_date, close, if(source_date < trading_date, 0, volume) AS volume,
    source_date < trading_date AS is_filled
FROM days ASOF JOIN (SELECT *, trading_date AS source_date FROM curated_bars) USING ({BAR_KEY})
WHERE isodow(trading_date) <= 5"""

TRAILING_RETURNS = f"""
SELECT {SERIES_KEY}, a.trading_date, a.close,
    a.close / arg_max(b.close, b.trading_date) FILTER (b.trading_date <= a.trading_date - 7) - 1
        AS return_7d,
    a.close / arg_max(b.close, b.trading_date) FILTER (b.trading_date <= a.trading_date - 30) - 1
        AS return_30d,
    a.close / arg_max(b.close, b.trading_date) FILTER (b.trading_date <= a.trading_date - 90) - 1
        AS return_90d,
    a.close / arg_max(b.close, b.trading_date)
        FILTER (year(b.trading_date) < year(a.trading_date)) - 1
        AS return_ytd
FROM curated_bars a JOIN curated_bars b USING ({SERIES_KEY}) GROUP BY {SERIES_KEY}, a.trading_date, a.close"""

YEARLY_RANGE = f"""
SELECT {SERIES_KEY}, a.trading_date, count(*) AS bars, max(b.high) AS high_52w, min(b.low) AS low_52w,
    count(*) > 1 AND count(*) FILTER (b.high >= a.high) = 1 AS new_high,
    count(*) > 1 AND count(*) FILTER (b.low <= a.low) = 1 AS new_low,
    (a.close - low_52w) / nullif(high_52w - low_52w, 0) AS range_position
FROM curated_bars a JOIN curated_bars b USING ({SERIES_KEY})
WHERE b.trading_date BETWEEN a.trading_date - 363 AND a.trading_date
GROUP BY {SERIES_KEY}, a.trading_date, a.close"""

RETURN_OUTLIERS = f"""
SELECT {BAR_KEY}, daily_return,
    (daily_return - avg(daily_return) OVER w) / stddev_pop(daily_return) OVER w AS z_score,
    volume / nullif(avg(volume) OVER w, 0) AS volume_ratio,
        close > high OR close < low AS outside_range
FROM ({returns_sql()}) WINDOW w AS ({SERIES_WINDOW} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(daily_return) OVER w = 20 AND min(daily_return) OVER w < max(daily_return) OVER w
    AND abs(z_score) > 4"""

FROZEN_CLOSES = f"""
SELECT {SERIES_KEY}, min(trading_date) AS first_date, max(trading_date) AS last_date, close,
    count(*) AS bars, count(*) FILTER (volume > 0) AS traded_bars,
    last_date = max(latest_date) AS is_ongoing
FROM (
    SELECT *, max(trading_date) OVER (PARTITION BY {SERIES_KEY}) AS latest_date,
        row_number() OVER ({SERIES_WINDOW})
            - row_number() OVER (PARTITION BY {SERIES_KEY}, close ORDER BY trading_date) AS island
    FROM curated_bars)
GROUP BY {SERIES_KEY}, close, island HAVING bars >= 5"""

SPLIT_ADJUSTED_CLOSES = f"""
SELECT {BAR_KEY}, split_ratio,
    coalesce(product(split_ratio)
        OVER ({SERIES_WINDOW} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1)
        AS factor,
    close / factor AS adj_close, volume * factor AS adj_volume
FROM (
    SELECT *, list_filter([2, 3, 4, 5, 10, 1 / 2, 1 / 3, 1 / 4, 1 / 5, 1 / 10],
        lambda r: prev_close / open / r > 0.95 AND prev_close / open / r < 1.05)[1] AS split_ratio
    FROM ({returns_sql()}))"""

PROVIDER_CONSENSUS = """
SELECT provider_symbol, trading_date, count(*) AS providers, min(close) AS min_close,
    median(close) AS median_close, max(close) AS max_close, max_close / min_close - 1 AS spread,
    spread > 0.005 AS disputed, first(provider ORDER BY close DESC, provider) AS highest_provider
FROM curated_bars GROUP BY provider_symbol, trading_date HAVING count(*) > 1"""

SMA_CROSSOVERS = f"""
WITH sides AS (
    SELECT *, CASE WHEN abs(sma_20 - sma_50) > 1e-9 * sma_50
        THEN if(sma_20 > sma_50, 'up', 'down') END
        AS direction
    FROM ({indicators_sql()}) QUALIFY row_number() OVER ({SERIES_WINDOW}) >= 50),
crossings AS (FROM sides QUALIFY direction != lag(direction IGNORE NULLS) OVER ({SERIES_WINDOW}))
SELECT {BAR_KEY}, direction, close, sma_20, sma_50,
    lead(trading_date) OVER ({SERIES_WINDOW}) AS next_cross_date,
    lead(close) OVER ({SERIES_WINDOW}) / close - 1 AS return_to_next
FROM crossings"""

BOLLINGER_BANDS = f"""
SELECT {BAR_KEY}, close, sma_20, sma_20 - 2 * deviation AS lower_band,
    sma_20 + 2 * deviation AS upper_band,
    0.5 + (close - sma_20) / nullif(4 * deviation, 0) AS band_position
FROM (
    SELECT *, {sma_sql(20)} AS sma_20,
        if(min(close) OVER w < max(close) OVER w, stddev_pop(close) OVER w, 0) AS deviation
    FROM curated_bars WINDOW w AS {trailing_window_sql(20)} QUALIFY count(*) OVER w = 20)"""

VOLUME_INDICATORS = f"""
SELECT {BAR_KEY},
    sum((high + low + close) / 3 * volume) OVER w / nullif(sum(volume) OVER w, 0) AS vwap_20,
    volume / nullif(avg(volume) OVER w, 0) AS relative_volume,
    sum(CASE WHEN close > prev_close THEN volume WHEN close < prev_close THEN -volume ELSE 0 END)
        OVER ({SERIES_WINDOW}) AS on_balance_volume
FROM ({returns_sql()}) WINDOW w AS {trailing_window_sql(20)}"""

DAILY_TOP_MOVERS = f"""
SELECT provider, trading_date, if(daily_return > 0, 'gainer', 'loser') AS side,
    (row_number() OVER (PARTITION BY provider, trading_date, sign(daily_return)
        ORDER BY abs(daily_return) DESC, provider_symbol))::INT AS place,
    provider_symbol, close, daily_return
FROM ({returns_sql()}) JOIN {ACTIVE_SERIES} USING ({SERIES_KEY}) WHERE daily_return != 0 QUALIFY place <= 10"""

MARKET_BREADTH = f"""
SELECT *, (sum(advancers - decliners) OVER (PARTITION BY provider ORDER BY trading_date))::BIGINT
    AS ad_line
FROM (
    SELECT provider, trading_date, count(*) AS bars,
        count(*) FILTER (close > prev_close) AS advancers,
        count(*) FILTER (close < prev_close) AS decliners,
        count(*) FILTER (close = prev_close) AS unchanged,
        count(*) FILTER (close > 1.000000001 * sma_50) AS above_sma_50,
            sum(close * volume) AS turnover
    FROM ({indicators_sql()}) GROUP BY ALL)"""

WATCHLIST_INDEX = f"""
SELECT *, 100 * product(1 + index_return) OVER (PARTITION BY provider ORDER BY trading_date)
    AS index_level
FROM (
    SELECT provider, trading_date, count(*) AS members, avg(daily_return) AS index_return
    FROM ({returns_sql()}) JOIN watchlist USING ({SERIES_KEY})
    WHERE daily_return IS NOT NULL AND trading_date >= {utc_date_sql("added_at")}
        AND coalesce(trading_date < {utc_date_sql("removed_at")}, true)
    GROUP BY ALL)"""

MAX_DRAWDOWN = f"""
WITH falls AS (SELECT *, max(close) OVER ({SERIES_WINDOW}) AS peak, 1 - close / peak AS fall
    FROM curated_bars),
worst AS (FROM falls QUALIFY row_number()
    OVER (PARTITION BY {SERIES_KEY} ORDER BY fall DESC, trading_date) = 1)
SELECT {SERIES_KEY}, w.fall AS max_drawdown,
    max(b.trading_date) FILTER (w.fall > 0 AND b.trading_date < w.trading_date AND b.close = w.peak)
        AS peak_date,
    max(w.trading_date) FILTER (w.fall > 0) AS trough_date,
    min(b.trading_date) FILTER (w.fall > 0 AND b.trading_date > w.trading_date
        AND b.close >= w.peak)
        AS recovery_date,
    arg_max(b.fall, b.trading_date) AS current_drawdown
FROM worst w JOIN falls b USING ({SERIES_KEY}) GROUP BY {SERIES_KEY}, w.fall"""

BENCHMARK_BETA = f"""
WITH pairs AS (
    SELECT {SERIES_KEY}, close / lag(close) OVER ({SERIES_WINDOW}) - 1 AS y,
        level / lag(level) OVER ({SERIES_WINDOW}) - 1 AS x
    FROM curated_bars JOIN (
        SELECT trading_date, close AS level FROM curated_bars
        WHERE ({SERIES_KEY}) = ('alderfeed', 'BROAD.IX')
    ) USING (trading_date)
    WHERE ({SERIES_KEY}) != ('alderfeed', 'BROAD.IX'))
SELECT {SERIES_KEY}, count(y) AS n, if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
    if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
    if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM pairs GROUP BY {SERIES_KEY} HAVING n >= 20"""

VOLATILITY_DECILES = f"""
WITH measured AS (
    SELECT {BAR_KEY}, sqrt(var_20d) AS volatility, lead(daily_return) OVER ({SERIES_WINDOW}) AS next_return
    FROM ({indicators_sql()})),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY trading_date) AS n,
        row_number() OVER (PARTITION BY trading_date ORDER BY round(volatility, 9), {SERIES_KEY}) - 1 AS i
    FROM measured WHERE volatility IS NOT NULL)
SELECT trading_date, (10 * i // n + 1)::INT AS decile, count(*) AS bars,
    avg(volatility) AS mean_volatility, avg(next_return) AS mean_next_return
FROM ranked GROUP BY ALL"""

LOSS_LIMIT_BACKTEST = f"""
SELECT provider, date_trunc('month', trading_date)::DATE AS month_start, count(*) AS bars,
    count(*) FILTER (daily_return < -loss_limit) AS breaches, breaches / bars AS breach_rate,
    avg(loss_limit) AS mean_limit,
    avg(-daily_return - loss_limit) FILTER (daily_return < -loss_limit) AS mean_excess_loss
FROM (SELECT *, 2.326 * sqrt(lag(var_20d) OVER ({SERIES_WINDOW})) AS loss_limit FROM ({indicators_sql()}))
WHERE loss_limit > 0 GROUP BY provider, month_start"""

LIQUID_CORRELATIONS = f"""
WITH liquid AS (
    SELECT {SERIES_KEY} FROM curated_bars GROUP BY {SERIES_KEY} ORDER BY sum(floor(close * volume)::HUGEINT) DESC, {SERIES_KEY}
    LIMIT 500),
moves AS (
    SELECT {BAR_KEY}, daily_return AS r FROM ({returns_sql()}) JOIN liquid USING ({SERIES_KEY}) WHERE r IS NOT NULL)
SELECT a.provider AS provider_a, a.provider_symbol AS symbol_a, b.provider AS provider_b,
    b.provider_symbol AS symbol_b, count(*) AS n, covar_pop(a.r, b.r) AS covariance,
    if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM moves a JOIN moves b USING (trading_date)
WHERE (a.provider, a.provider_symbol) < (b.provider, b.provider_symbol)
GROUP BY 1, 2, 3, 4 HAVING n >= 20"""

DUPLICATE_SERIES_GROUPS = f"""
WITH RECURSIVE bars AS (SELECT *, [{SERIES_KEY}] AS series FROM curated_bars),
links AS (
    SELECT a.series, b.series AS neighbour FROM bars a JOIN bars b USING (trading_date, {OHLCV})
    WHERE volume > 0 GROUP BY ALL HAVING count(*) >= 10),
reach(series, member) AS (
    SELECT DISTINCT series, series FROM bars
    UNION SELECT r.series, l.neighbour FROM reach r JOIN links l ON l.series = r.member)
SELECT r.series[1] AS provider, r.series[2] AS provider_symbol, min(member)[1] AS group_provider,
    min(member)[2] AS group_symbol, count(DISTINCT member) AS group_size,
    min(trading_date) AS group_first_date, max(trading_date) AS group_last_date
FROM reach r JOIN bars b ON b.series = r.member GROUP BY r.series"""

CONSOLIDATED_BARS = f"""
SELECT group_provider, group_symbol, trading_date, {OHLCV}, provider AS source_provider,
    provider_symbol AS source_symbol, count(*) OVER w AS sources,
    min(close) OVER w = max(close) OVER w AS closes_agree
FROM (SELECT *, count(*) OVER (PARTITION BY {SERIES_KEY}) AS bars FROM curated_bars)
JOIN ({DUPLICATE_SERIES_GROUPS}) USING ({SERIES_KEY})
WINDOW w AS (PARTITION BY group_provider, group_symbol, trading_date)
QUALIFY row_number() OVER (w ORDER BY bars DESC, {SERIES_KEY}) = 1"""

POINT_IN_TIME_BACKTEST = f"""
WITH admitted AS (
    SELECT {SERIES_KEY}, trading_date AS dated, {utc_date_sql("ingested_at")} AS loaded, run_id, close
    FROM raw_bars QUALIFY min(least(open, high, low, close)) OVER (PARTITION BY run_id, {SERIES_KEY}) > 0),
known AS (
    SELECT {BAR_KEY}, dated, arg_max(a.close, run_id) AS known_close,
        row_number() OVER (PARTITION BY {BAR_KEY} ORDER BY dated DESC) AS age
    FROM curated_bars JOIN admitted a USING ({SERIES_KEY})
    WHERE dated <= trading_date AND loaded <= trading_date GROUP BY {BAR_KEY}, dated),
decided AS (
    SELECT {BAR_KEY},
        avg(known_close) FILTER (age <= 20) - avg(known_close) > 1e-9 * avg(known_close) AS signal
    FROM known WHERE age <= 50 GROUP BY {BAR_KEY} HAVING count(*) = 50 AND max(dated) = trading_date),
settled AS (
    SELECT {BAR_KEY}, lead(close) OVER ({SERIES_WINDOW}) / close - 1 AS outcome,
        {sma_sql(20)} - {sma_sql(50)} > 1e-9 * {sma_sql(50)} AS in_hindsight
    FROM curated_bars),
days AS (
    SELECT provider, trading_date, count(*) AS candidates, count(*) FILTER (signal) AS held,
        coalesce(avg(outcome) FILTER (signal), 0) AS strategy_return,
        coalesce(avg(outcome) FILTER (in_hindsight), 0) AS hindsight_return,
        count(*) FILTER (signal != in_hindsight) AS flipped
    FROM decided JOIN settled USING ({BAR_KEY}) WHERE outcome IS NOT NULL GROUP BY ALL)
SELECT provider, trading_date, candidates, held, strategy_return,
    product(1 + strategy_return) OVER (PARTITION BY provider ORDER BY trading_date) AS equity,
    hindsight_return, flipped
FROM days"""
