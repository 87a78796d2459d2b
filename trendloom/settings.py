"""Settings for a trend run."""

import math
from dataclasses import dataclass

from trendloom.stop_words import STOP_WORDS

# Formatted with ngrams_n, lookback_hours and top_k, by Python or by Spark's format_string.
TABLE_NAME_FORMAT = "trends_%dgrams_%dh_top%d"

# The settings recorded in the run log, in validation order.
RUN_SETTINGS = ("ngrams_n", "lookback_hours", "top_k", "top_k_display")
MULTIPLIERS = ("click_out_multiplier", "saved_item_multiplier", "image_area_multiplier")


@dataclass(frozen=True)
class TrendSettings:
    """Configuration for a trend table and its digest. Invalid values raise ``ValueError``.

    Attributes:
        ngrams_n: Number of words per phrase.
        lookback_hours: Lookback window for searches, in hours before the run time.
        top_k: Number of rows kept in the table.
        top_k_display: Number of rows shown in the digest.
        attribution_lookback_hours: Lookback window for conversions, in hours before the run time.
        click_out_multiplier: Weight of a click-out.
        saved_item_multiplier: Weight of a save.
        image_area_multiplier: Multiplier on both weights for a search on a selected image area.
        minimum_token_length: Tokens must be strictly longer than this.
        stop_words: Tokens that are dropped before phrases are formed.
        title: Title shown in the digest header.
    """

    ngrams_n: int = 2
    lookback_hours: int = 24
    top_k: int = 100
    top_k_display: int = 10
    attribution_lookback_hours: int = 48
    click_out_multiplier: float = 1.0
    saved_item_multiplier: float = 3.0
    image_area_multiplier: float = 2.0
    minimum_token_length: int = 2
    stop_words: tuple[str, ...] = STOP_WORDS
    title: str = "Search Trends"

    def __post_init__(self) -> None:
        for name in (*RUN_SETTINGS, "attribution_lookback_hours"):
            self._require_integer(name, at_least=1)
        self._require_integer("minimum_token_length", at_least=0)
        for name in MULTIPLIERS:
            value = getattr(self, name)
            if not isinstance(value, int | float) or not math.isfinite(value):
                raise ValueError(f"{name} must be a finite number, not {value!r}")
        if isinstance(self.stop_words, str):
            raise ValueError("stop_words must be a sequence of words, not one string")
        object.__setattr__(self, "stop_words", tuple(sorted(set(self.stop_words))))

    def _require_integer(self, name: str, at_least: int) -> None:
        value = getattr(self, name)
        if type(value) is not int or value < at_least:
            raise ValueError(
                f"{name} must be an integer of at least {at_least}, not {value!r}"
            )

    @property
    def table_name(self) -> str:
        """The output table name. Runs that differ only in weights share the same table."""
        return TABLE_NAME_FORMAT % (self.ngrams_n, self.lookback_hours, self.top_k)


DEFAULT_SETTINGS = TrendSettings()
