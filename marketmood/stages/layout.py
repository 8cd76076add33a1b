"""Output directory layout for the pipeline stages."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketmood.sources.tables import table_path, write_table
from marketmood.workspace import make_unique_path, run_concurrently


@dataclass(frozen=True)
class OutputLayout:
    """Output paths under a common root directory."""

    root: str

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str | None) -> OutputLayout:
        """Create a layout rooted at ``output_dir``, defaulting to a unique path in the shared workspace."""
        return cls(output_dir or make_unique_path(spark, "output"))

    def collected(self, dataset: str) -> str:
        return f"{self.root}/collected/{dataset}"

    @property
    def salvaged(self) -> str:
        """The directory of tables recovered from malformed files, usable as input for other jobs."""
        return f"{self.root}/salvaged"

    def damaged_lines(self, dataset: str) -> str:
        return f"{self.root}/damaged/{dataset}"

    def report(self, name: str) -> str:
        return table_path(f"{self.root}/reports", name)

    @property
    def news_array(self) -> str:
        return f"{self.root}/news.json"

    @property
    def scored_news(self) -> str:
        return f"{self.root}/scored_news"

    @property
    def combined(self) -> str:
        return f"{self.root}/combined"

    @property
    def sentiment_model(self) -> str:
        return f"{self.root}/models/sentiment"

    @property
    def return_model(self) -> str:
        return f"{self.root}/models/returns"

    @property
    def forecasts(self) -> str:
        return f"{self.root}/forecasts"

    @property
    def ledger(self) -> str:
        return f"{self.root}/ledger"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"


def write_reports(
    spark: SparkSession, layout: OutputLayout, reports: Mapping[str, DataFrame]
) -> None:
    """Write the named report tables concurrently."""
    run_concurrently(
        spark, lambda name: write_table(reports[name], layout.report(name)), reports
    )
