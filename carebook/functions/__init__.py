"""Column expressions.  Each function returns a ``Column``; none runs Python per row."""
