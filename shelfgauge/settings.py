"""Constants for the listing and index feeds, and data quality thresholds."""

from dataclasses import dataclass

# Feed identifiers used in the run log and the baseline history.
LISTING_SOURCE = "KOSTAT"
LISTING_ENDPOINT = "getPriceInfo"
INDEX_SOURCE = "ECOS"
INDEX_ENDPOINT = "StatisticSearch"

# The consumer price index series. It shares its item codes with the listings.
CPI_SERIES = "901Y009"

# A catalog item is active (still collected) while its edition text reads "after <date>".
ACTIVE_MARKER = "이후"

# The longest date range that the listing feed serves in one request.
MAX_REQUEST_DAYS = 30


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the data quality checks. A metric equal to its threshold passes."""

    max_listing_age_days: int = 21
    max_index_age_days: int = 45
    expected_items: int = 124
    min_coverage_pct: float = 90.0
    max_null_pct: float = 10.0
    index_low: float = 30.0
    index_high: float = 250.0
    iqr_multiplier: float = 2.0

    def __post_init__(self) -> None:
        if self.expected_items <= 0:
            raise ValueError("expected_items must be above 0")
        if self.index_low > self.index_high:
            raise ValueError("index_low must not exceed index_high")
        if self.iqr_multiplier < 0:
            raise ValueError("iqr_multiplier must not be negative")


DEFAULT_THRESHOLDS = Thresholds()
