"""Default parameters of the analyses.

Years, months, thresholds and name patterns are parameters of every analysis;
the values here are their defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

# Norwegian month names, January to December, as used in report headers.
MONTH_NAMES_NO = (
    "januar", "februar", "mars", "april", "mai", "juni",
    "juli", "august", "september", "oktober", "november", "desember",
)
# Short labels are the first three letters of the month name.
MONTH_SHORT_NO = tuple(name[:3] for name in MONTH_NAMES_NO)

SUMMER_MONTHS = (6, 7, 8)

# Road codes removed from point names on tourist roads, applied in this order.
ROAD_NAME_STRIP = ("E10 ", " (Fv27)", " (Fv51)", "Fv82 ")
# Road code removed from names of the hand-picked points on other holiday roads.
CURATED_NAME_STRIP = (" E69",)

# Area tags of the summer selection export.
AREA_TYPE_ROAD = "Nasjonal turistveg"
AREA_TYPE_CURATED = "Annen ferieveg"

# Caption prefix of the per-road report sections.
SECTION_CAPTION_PREFIX = "Endring i trafikkmengde (%) på Nasjonal turistveg "

# Hourly volumes at or above this value are detector overflow.
VOLUME_OVERFLOW = 65535


@dataclass(frozen=True)
class Defaults:
    """Default years and thresholds of the analyses."""

    series_years: tuple[int, ...] = (2018, 2019, 2020, 2021, 2022)
    index_years: tuple[int, ...] = (2019, 2020, 2021, 2022)
    curated_years: tuple[int, ...] = (2020, 2021, 2022)
    compare_years: tuple[int, int] = (2021, 2022)
    min_coverage: float = 50.0
    pick_year: int = 2022
    pick_month: int = 7


DEFAULTS = Defaults()
