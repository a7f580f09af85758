-- Quarantined price rows with the first failing reason.
SELECT symbol, date, close, loaded_at, reason FROM (
    SELECT *, CASE
        WHEN symbol <> upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) THEN 'bad_symbol'
        WHEN close IS NULL THEN 'null_close'
        WHEN close <= 0 THEN 'nonpositive_close'
        WHEN high IS NOT NULL AND low IS NOT NULL AND high < low THEN 'high_below_low'
        WHEN high IS NOT NULL AND low IS NOT NULL AND (close < low OR close > high) THEN 'close_outside_range'
    END AS reason FROM adjusted_prices
) WHERE reason IS NOT NULL
