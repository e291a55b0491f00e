"""Connected components of links between documents or vectors."""

from __future__ import annotations

from granary.operators.components import connected_components

__all__ = ["connected_components"]
