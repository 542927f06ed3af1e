"""Reusable DataFrame operators."""

from casebook.operators import quality, relational

__all__ = ["quality", "relational"]
