"""Filtering and flagging rows by watchlist membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketmood.operators.lookup import join_lookup, estimate_size_bytes
from marketmood.sources.tables import read_table


class Watchlist:
    """The tickers to collect. Matching is exact: no trimming, case folding or splitting on commas."""

    def __init__(self, tickers: DataFrame) -> None:
        tickers_df = tickers.select("ticker")
        self.tickers = tickers_df.distinct()
        self._bytes = estimate_size_bytes(tickers_df)

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> Watchlist:
        """Load the ``watchlist`` table."""
        return cls(read_table(spark, data_dir, "watchlist"))

    @property
    def is_empty(self) -> bool:
        return self._bytes == 0

    def keep(self, df: DataFrame, ticker_col: str = "ticker") -> DataFrame:
        """Filter to rows whose ``ticker_col`` is in the watchlist."""
        return join_lookup(
            df, self.tickers.toDF(ticker_col), ticker_col, "left_semi", self._bytes
        ).select(*df.columns)

    def mark(self, df: DataFrame, ticker_col: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether ``ticker_col`` is in the watchlist."""
        flagged = self.tickers.toDF(ticker_col).withColumn(output_col, lit(True))
        return join_lookup(df, flagged, ticker_col, "left", self._bytes).fillna(
            False, [output_col]
        )
