-- Trading on each symbol's 50- and 200-day moving averages, beside holding it.
WITH clean AS (
    SELECT * FROM adjusted_prices
    WHERE symbol = upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AND close > 0 AND isfinite(close)
      AND NOT (coalesce(high < low, false) OR (high IS NOT NULL AND low IS NOT NULL AND (close < low OR close > high)))
), closes AS (
    SELECT symbol, CAST(date AS DATE) AS day, max(struct_pack(d := date, c := close)).c AS close FROM clean GROUP BY 1, 2
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY day) AS place FROM closes
), means AS (
    -- a plain join of each day with the 200 days up to it
    SELECT a.symbol, a.place, a.close, avg(b.close) FILTER (b.place > a.place - 50) AS short, avg(b.close) AS long
    FROM numbered a JOIN numbered b ON b.symbol = a.symbol AND b.place BETWEEN a.place - 199 AND a.place
    WHERE a.place >= 200 GROUP BY ALL
), signals AS (
    SELECT *, short - long > long * 1e-9 AS is_in FROM means
), days AS (
    SELECT a.symbol, a.place, a.close, a.is_in, n.close AS next_close, n.is_in AS next_in,
           a.is_in AND NOT coalesce(p.is_in, false) AS buys
    FROM signals a JOIN signals n ON n.symbol = a.symbol AND n.place = a.place + 1
    LEFT JOIN signals p ON p.symbol = a.symbol AND p.place = a.place - 1
)
SELECT symbol, count(*) AS n_days, count(*) FILTER (buys) AS n_buys,
       coalesce(product(next_close / close) FILTER (is_in), 1) - 1 AS trend_return,
       arg_max(next_close, place) / arg_min(close, place) - 1 AS hold_return,
       CASE WHEN arg_max(next_in, place) THEN 'in' ELSE 'out' END AS signal
FROM days GROUP BY symbol
