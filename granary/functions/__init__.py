"""Column functions and user-function plumbing (scalar, aggregate, table functions)."""
