"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from granary.session import stored

__all__ = ["stored"]
