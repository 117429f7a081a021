"""Column expressions: pure, native and independent of the session time zone."""
