"""Column -> Column rules. All are built-in expressions except accent folding."""
