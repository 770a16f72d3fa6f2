"""Column-level helpers: tick arithmetic and payload tests, all built-in expressions."""
