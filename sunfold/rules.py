"""Comfort rules: thresholds, weights and season labels in one frozen object.

Every job that says "cleaned" applies these rules. The defaults are the
project's published rule set; pass another ``ComfortRules`` to score with
different thresholds without touching any query.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ComfortRules:
    # Mean temperature range (degrees C, both ends included) that counts as ideal.
    ideal_temp_min: float = 20.0
    ideal_temp_max: float = 30.0
    # Strict upper bounds for "little wind" and "little rain", strict lower bound for visibility.
    wind_below: float = 20.0
    rain_below: float = 5.0
    visibility_above: float = 5.0
    # Score weights; they sum to 100 so that score 100 means every flag holds.
    weight_temp: int = 30
    weight_rain: int = 30
    weight_wind: int = 20
    weight_visibility: int = 20
    # Season label per calendar month: winter Dec-Feb, spring Mar-May, summer Jun-Aug, autumn otherwise.
    season_winter: str = "Hiver"
    season_spring: str = "Printemps"
    season_summer: str = "Été"
    season_autumn: str = "Automne"
    # Multiplier applied to forecast wind speeds before scoring (1.0 keeps them as delivered).
    wind_factor: float = 1.0

    def season_order(self) -> list[str]:
        """Seasons in report order, winter first."""
        return [self.season_winter, self.season_spring, self.season_summer, self.season_autumn]


DEFAULT_RULES = ComfortRules()
