"""CSV exchange of the raw tables: exports with the original headers, and readers that match columns by header.

Cells are quoted where they need it, so white space, quotes, commas and line breaks inside them survive, and an
unquoted empty cell (null) stays apart from a quoted one (empty text). Numbers and times are written in full.

Readers don't spend a pass on inferring types. They find a column by its original header or by its own name, in any
case and with any separators ('After Tax ROE' is after_tax_roe), so reordered and extra columns in the files don't
matter. All files of one folder share their header. A cell that should hold a number or a time but doesn't reads as
null, and its row stays.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.dates import US_DATE_FORMAT
from marketlens.sources import schemas
from marketlens.sources.stages import write_mode

#: Headers of the exports that differ from the column names.
HEADERS = {
    "adjusted_prices": {},
    "securities": {"symbol": "Ticker symbol", "sector": "GICS Sector"},
    "fundamentals": {
        "symbol": "Ticker Symbol",
        "period_ending": "Period Ending",
        "cash_ratio": "Cash Ratio",
        "after_tax_roe": "After Tax ROE",
    },
}
#: Columns without which a file can't be the table.
REQUIRED = {
    "adjusted_prices": ("symbol", "date", "close"),
    "securities": ("symbol", "sector"),
    "fundamentals": ("symbol", "period_ending", "cash_ratio", "after_tax_roe"),
}
# U+FFFF is no character, so no cell has it.
NO_TEXT = "\uffff"
# A doubled quote stands for a quote, as in RFC 4180; a backslash is an ordinary character.
DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": NO_TEXT,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
#: Rows of one file. A file with line breaks in its cells can't be split, so files are what tasks share out.
FILE_ROWS = 1_000_000
NUMBER = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"


def _plain(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def write_cells(df: DataFrame, path: str, headers: dict[str, str] | None = None, replace: bool = False) -> None:
    """Write a table as CSV files with a header line, at most FILE_ROWS rows each.

    ``headers`` renames columns. Times keep their microseconds and numbers all their digits.
    """
    headers = headers or {}
    cells = [_quoted(c).cast("string").alias(headers.get(c, c)) for c in df.columns]
    writer = df.select(*cells).write.mode(write_mode(replace)).options(**DIALECT)
    writer.option("maxRecordsPerFile", FILE_ROWS).csv(path)


def write_table_csv(df: DataFrame, path: str, table: str, replace: bool = False) -> None:
    """Write one of the raw tables with its original headers."""
    write_cells(df, path, HEADERS[table], replace)


def _typed(cell: Column, dtype: T.DataType, date_format: str) -> Column:
    if isinstance(dtype, T.StringType):
        return cell
    if isinstance(dtype, (T.TimestampNTZType, T.DateType)):
        # ISO first, then the day format of the files.
        return F.coalesce(cell.try_cast(dtype), F.try_to_timestamp(cell, F.lit(date_format)).cast(dtype))
    return F.when(cell.rlike(NUMBER), cell.try_cast(dtype))


def read_cells(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    headers: dict[str, str] | None = None,
    required: tuple[str, ...] = (),
    multiline: bool = True,
    date_format: str = US_DATE_FORMAT,
) -> DataFrame:
    """Read CSV files into the columns of ``schema``, matched by header; columns that the files lack are null.

    Cells may run over several lines, so a file is read by one task. For single huge files without such cells
    ``multiline=False`` lets Spark split them.
    """
    # Only an unquoted empty cell is null: no text stands for null.
    raw = spark.read.options(**DIALECT, nullValue=NO_TEXT, multiLine=str(multiline).lower()).csv(path)
    by_plain_name: dict[str, str] = {}
    for name in raw.columns:
        by_plain_name.setdefault(_plain(name), name)

    def found(column: str) -> str | None:
        header = (headers or {}).get(column, column)
        if header in raw.columns:
            return header
        return by_plain_name.get(_plain(header)) or by_plain_name.get(column)

    missing = [c for c in required if found(c) is None]
    if missing:
        raise ValueError(f"{path} has no column for {', '.join(missing)}; its header is {raw.columns}")
    return raw.select(
        *[
            _typed(_quoted(name) if (name := found(f.name)) else F.lit(None).cast("string"), f.dataType, date_format)
            .cast(f.dataType)
            .alias(f.name)
            for f in schema
        ]
    )


def _read_table(spark: SparkSession, path: str, table: str, multiline: bool, date_format: str) -> DataFrame:
    return read_cells(
        spark, path, schemas.TABLES[table], HEADERS[table], REQUIRED[table], multiline, date_format
    )


def read_prices_csv(
    spark: SparkSession, path: str, date_format: str = US_DATE_FORMAT, multiline: bool = True
) -> DataFrame:
    """The price feed. Times are ISO, to the microsecond, or days in ``date_format``. Files that don't say when a row
    was loaded count as loaded at the quote time."""
    rows = _read_table(spark, path, "adjusted_prices", multiline, date_format)
    return rows.withColumn("loaded_at", F.coalesce("loaded_at", "date"))


def read_fundamentals_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The filings, with all filed figures that the files have.

    ``period_ending`` stays text; :func:`marketlens.operators.filings.load_fundamentals` parses it. A filing without
    a number gets one made from its cells and, among filings alike in all cells, its turn, so it is the same however
    the rows are dealt over files.
    """
    rows = _read_table(spark, path, "fundamentals", multiline, US_DATE_FORMAT)
    cells = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rows.columns if c != "filing_id"])
    unnumbered = rows.where("filing_id is null").withColumn("cells", cells)
    alike = unnumbered.groupBy(*[c for c in unnumbered.columns if c != "filing_id"]).agg(F.count("*").alias("times"))
    turn = alike.withColumn("turn", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    made = turn.withColumn("filing_id", F.xxhash64("cells", "turn").bitwiseAND(F.lit((1 << 63) - 1)))
    return rows.where("filing_id is not null").unionByName(made.select(*rows.columns))


def read_securities_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """The register of listed companies."""
    return _read_table(spark, path, "securities", multiline, US_DATE_FORMAT)
