"""marketlens: equity analytics on Spark DataFrames.

From a daily price feed, annual company filings and a listed-company register the
library derives forward annual returns, the sector make-up of each year's best
performers, long/short portfolios picked on Cash Ratio or After Tax ROE, and
per-symbol price forecasts. Every analysis is a plain function from DataFrames to
a DataFrame, so Catalyst plans the whole job and the work spreads over the cluster.

Layout:
  sources    declared-schema readers and writers (Parquet lake, CSV edges, stage tables)
  functions  column expressions (date parsing, returns, delays)
  operators  DataFrame building blocks (prices, returns, filings, ranking, portfolios, series, forecasts)
  plans      the batch jobs and reports, each taking a SparkSession and a data folder
  streaming  Structured Streaming versions of the price-maintenance jobs
"""

__version__ = "0.1.0"
