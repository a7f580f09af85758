-- Mean excess return on the market days around the day on which a changed factor became known.
WITH clean AS (
    SELECT * FROM adjusted_prices
    WHERE symbol = upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AND close > 0 AND isfinite(close)
      AND NOT (coalesce(high < low, false) OR (high IS NOT NULL AND low IS NOT NULL AND (close < low OR close > high)))
), closes AS (
    SELECT symbol, CAST(date AS DATE) AS day, max(struct_pack(d := date, c := close)).c AS close FROM clean GROUP BY 1, 2
), market AS (
    SELECT day, close, row_number() OVER (ORDER BY day) AS m FROM closes WHERE symbol = 'QZ'
), filed AS (
    SELECT f.*, r.loaded_at, CAST(try_strptime(regexp_replace(period_ending, '^\s+|\s+$', '', 'g'), '%m/%d/%Y') AS DATE) AS period
    FROM fundamentals f JOIN filing_receipts r USING (filing_id)
    WHERE regexp_full_match(regexp_replace(period_ending, '^\s+|\s+$', '', 'g'), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
), known AS (
    SELECT * FROM filed WHERE period IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, period ORDER BY loaded_at, filing_id) = 1
), pairs AS (
    SELECT a.symbol, a.period, a.loaded_at, a.cash_ratio, a.after_tax_roe, b.cash_ratio AS old_cash, b.after_tax_roe AS old_roe
    FROM known a JOIN known b ON b.symbol = a.symbol AND b.period < a.period AND b.loaded_at <= a.loaded_at
    QUALIFY row_number() OVER (PARTITION BY a.symbol, a.period ORDER BY b.period DESC) = 1
), figures AS (
    SELECT symbol, loaded_at, 'cash_ratio' AS factor, cash_ratio AS new, old_cash AS old FROM pairs
    UNION ALL SELECT symbol, loaded_at, 'after_tax_roe', after_tax_roe, old_roe FROM pairs
), changes AS (
    SELECT symbol, factor, CASE WHEN new > old THEN 'up' WHEN new < old THEN 'down' ELSE 'same' END AS change,
           (SELECT min(m) FROM market WHERE day >= CAST(loaded_at AS DATE)) AS day_0
    FROM figures WHERE NOT isnan(new) AND NOT isnan(old) AND CAST(loaded_at AS DATE) >= (SELECT min(day) FROM market)
), means AS (
    SELECT factor, change, CAST(d AS INTEGER) AS day, count(*) AS n_filings,
           avg(s1.close / s0.close - m1.close / m0.close) AS mean_excess
    FROM changes, generate_series(-5, 20) g(d)
    JOIN market m1 ON m1.m = day_0 + d JOIN market m0 ON m0.m = m1.m - 1
    JOIN closes s1 ON s1.symbol = changes.symbol AND s1.day = m1.day
    JOIN closes s0 ON s0.symbol = changes.symbol AND s0.day = m0.day
    GROUP BY ALL
)
SELECT *, sum(mean_excess) OVER (PARTITION BY factor, change ORDER BY day) AS cum_excess FROM means
