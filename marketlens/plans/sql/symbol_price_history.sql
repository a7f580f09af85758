-- Every symbol's series numbered in date order, train before the cutoff.
SELECT symbol, date, max(close) AS close,
       row_number() OVER (PARTITION BY symbol ORDER BY date) AS pos,
       CASE WHEN date < TIMESTAMP '2016-12-15 00:00:00' THEN 'train' ELSE 'test' END AS part
FROM adjusted_prices WHERE close IS NOT NULL GROUP BY symbol, date
