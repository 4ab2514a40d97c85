"""Monitor partners' daily data deliveries, send notices for late ones and audit those notices."""

from duewatch.params import RunParams

__all__ = ["RunParams"]
