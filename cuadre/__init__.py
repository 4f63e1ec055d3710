"""Accounting and tax analytics on PySpark for firms that keep the books of many companies."""

from cuadre.session import create_session
from cuadre.sources.books import Books

__all__ = ["Books", "create_session"]
