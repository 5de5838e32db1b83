"""Time-based train/test split for evaluating the predictive models."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

TEST_DAYS = 7


@dataclass(frozen=True)
class Holdout:
    """A split that uses the fact table's last seven calendar days for testing and all earlier days for training."""

    first_day: date
    test_start: date

    @classmethod
    def of(cls, fact_df: DataFrame) -> Holdout:
        first_day, last_day = fact_df.selectExpr(
            "min(event_date)", "max(event_date)"
        ).first()
        test_start = (last_day or date.today()) - timedelta(days=TEST_DAYS - 1)
        return cls(first_day or test_start, test_start)

    @property
    def training_days(self) -> int:
        return max(0, (self.test_start - self.first_day).days)

    def is_test(self, timestamp_col: str) -> str:
        return f"({timestamp_col} >= TIMESTAMP_NTZ '{self.test_start} 00:00:00')"
