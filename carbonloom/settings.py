"""Job parameters and their production defaults."""

from dataclasses import dataclass

SOURCE_SYSTEM_CODE = "upstream"
UNKNOWN_COUNTRY = "Unknown"

# The sectors in the service's catalog, in extraction order.
SECTORS = (
    "Agriculture/Hunting/Forestry/Fishing",
    "Buildings and Infrastructure",
    "Consumer Goods and Services",
    "Education",
    "Energy",
    "Equipment",
    "Health and Social Care",
    "Information and Communication",
    "Insurance and Financial Services",
    "Land Use",
    "Materials and Manufacturing",
    "Organizational Activities",
    "Refrigerants and Fugitive Gases",
    "Restaurants and Accommodation",
    "Transport",
    "Waste",
    "Water",
)


@dataclass(frozen=True)
class ExtractOptions:
    """API request options for an extraction.

    ``record_cap``, if set, is a soft limit per sector: the page that reaches it is not truncated.
    Every energy factor is estimated for the same ``energy``, which makes regions comparable.
    """

    data_version: str = "20.20"
    access_type: str = "public"
    page_size: int = 50
    record_cap: int | None = None
    total_field: str = "total_results"
    energy: int = 1000
    energy_unit: str = "kWh"
    chunk_size: int = 100

    def __post_init__(self) -> None:
        sizes = (self.page_size, self.record_cap, self.chunk_size)
        if any(size is not None and size < 1 for size in sizes):
            raise ValueError("page_size, record_cap and chunk_size must be positive")


@dataclass(frozen=True)
class Selection:
    """Dashboard filter values."""

    countries: tuple[str, ...] = (
        "United States",
        "Germany",
        "France",
        "Canada",
        "Belgium",
    )
    sector: str = "Energy"
    year: int = 2021


DEFAULT_OPTIONS = ExtractOptions()
DEFAULT_SELECTION = Selection()

# The predefined queries replay saved runs with the record cap those runs originally used.
REPLAY_OPTIONS = ExtractOptions(record_cap=9_999_999)
