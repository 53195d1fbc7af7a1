"""Where feed rows come from: landed tables, CSV files and relational databases."""

from salesmart.sources.landing import Landing

__all__ = ["Landing"]
