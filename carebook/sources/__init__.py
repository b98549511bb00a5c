"""Reading source tables and writing reports."""
