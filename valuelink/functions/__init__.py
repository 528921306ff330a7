"""Column expressions for text, numbers, dates and name similarity, plus Arrow helpers for similarity matching."""
