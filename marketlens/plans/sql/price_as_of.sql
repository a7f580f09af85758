-- The merged price table from rows loaded up to 2014-01-01 00:00.
SELECT symbol, date, open, close, low, high, volume, loaded_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date
                                 ORDER BY loaded_at DESC, close DESC NULLS LAST, open DESC NULLS LAST,
                                          low DESC NULLS LAST, high DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM adjusted_prices WHERE loaded_at <= TIMESTAMP '2014-01-01 00:00:00'
) WHERE rn = 1
