"""Exceptions that callers are expected to handle."""


class SchemaMismatch(ValueError):
    """Raised when a table is missing a column required by its declared schema."""


class InvalidSelection(ValueError):
    """Raised when a rank selection cannot be parsed or matches no existing rank."""
