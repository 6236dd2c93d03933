"""Writers for query results: text part files and KML documents."""

__all__ = []
