"""Global auction settings, stored in the single-row ``threshold`` table."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.money import money
from lotwise.functions.timestamps import at


@dataclass(frozen=True)
class Settings:
    """Persisted auction settings with their install defaults, plus two flags that are not persisted.

    ``clamp_expiry`` caps a new listing's expiry at the campaign end. ``accept_explicit_first_bid``
    allows an auction's first bid to have an explicit amount; otherwise it must be an automatic bid.
    """

    threshold_id: int = 1
    min_increase: Decimal = Decimal("0.05")
    max_price_ratio: float = 1.0
    campaign_start: datetime = datetime(2023, 11, 13, 0, 0, 0)
    campaign_end: datetime = datetime(2023, 11, 26, 23, 59, 59)
    clamp_expiry: bool = False
    accept_explicit_first_bid: bool = False

    @classmethod
    def read(cls, threshold: DataFrame) -> Settings:
        """Collect the settings for use as literals in query plans. Requires exactly one row with no nulls."""
        rows = threshold.take(2)
        if len(rows) != 1:
            raise ValueError(
                f"threshold must have exactly one row, but has {'several' if rows else 'none'}"
            )
        values = rows[0].asDict()
        null_columns = [name for name, value in values.items() if value is None]
        if null_columns:
            raise ValueError(f"threshold has no value for {', '.join(null_columns)}")
        return cls(**values)

    def changed(
        self,
        min_increase: Decimal | None = None,
        max_price_ratio: float | None = None,
        campaign_start: datetime | None = None,
        campaign_end: datetime | None = None,
    ) -> Settings:
        """Return a copy with the given overrides. Rejects a ratio outside (0, 1] or an end before the start."""
        if max_price_ratio is not None and not 0 < max_price_ratio <= 1:
            raise ValueError(
                f"max_price_ratio must be above 0 and at most 1, not {max_price_ratio}"
            )
        start = campaign_start or self.campaign_start
        end = campaign_end or self.campaign_end
        if (campaign_start or campaign_end) and end < start:
            raise ValueError(
                f"the campaign would end at {end}, before its start at {start}"
            )
        return replace(
            self,
            min_increase=self.min_increase if min_increase is None else min_increase,
            max_price_ratio=max_price_ratio or self.max_price_ratio,
            campaign_start=start,
            campaign_end=end,
        )

    def as_documented(self) -> Settings:
        """Return a copy with both flags enabled, matching the documented campaign rules."""
        return replace(self, clamp_expiry=True, accept_explicit_first_bid=True)


def with_threshold_settings(df: DataFrame, settings: Settings) -> DataFrame:
    """Add the persisted settings as literal columns."""
    return df.withColumns(
        {
            "threshold_id": F.lit(settings.threshold_id).cast("long"),
            "min_increase": money(F.lit(settings.min_increase)),
            "max_price_ratio": F.lit(settings.max_price_ratio).cast("double"),
            "campaign_start": at(settings.campaign_start),
            "campaign_end": at(settings.campaign_end),
        }
    )
