"""Declared schemas of the raw tables.

Readers pass these to Spark instead of inferring types, so a changed file fails
fast and no extra pass over the data is spent on inference. Parquet column pruning
skips the columns that a query doesn't use.
"""

from pyspark.sql import types as T

PRICES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Filed figures in file order: statement lines, then ratios and margins in percent.
FILED_FIGURES = (
    "total_revenue",
    "gross_profit",
    "operating_income",
    "net_income",
    "total_assets",
    "total_liabilities",
    "total_equity",
    "cash_and_equivalents",
    "short_term_investments",
    "total_current_assets",
    "total_current_liabilities",
    "long_term_debt",
    "capital_expenditures",
    "estimated_shares_outstanding",
    "earnings_per_share",
    "current_ratio",
    "quick_ratio",
    "cash_ratio",
    "gross_margin",
    "operating_margin",
    "profit_margin",
    "pre_tax_roe",
    "after_tax_roe",
)

FUNDAMENTALS = T.StructType(
    [
        T.StructField("filing_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("period_ending", T.StringType()),
        T.StructField("for_year", T.IntegerType()),
        *[T.StructField(name, T.DoubleType()) for name in FILED_FIGURES],
    ]
)

FILING_RECEIPTS = T.StructType(
    [T.StructField("filing_id", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType())]
)

SECURITIES = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("security_name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("sub_industry", T.StringType()),
        T.StructField("hq_address", T.StringType()),
        T.StructField("date_first_added", T.DateType()),
        T.StructField("cik", T.LongType()),
    ]
)

TABLES = {
    "adjusted_prices": PRICES,
    "fundamentals": FUNDAMENTALS,
    "filing_receipts": FILING_RECEIPTS,
    "securities": SECURITIES,
}
