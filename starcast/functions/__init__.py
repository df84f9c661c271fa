"""Column expressions for rating scales, rounding and text field parsing."""
