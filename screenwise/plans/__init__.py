"""Jobs: each composes operators over the input tables and returns a DataFrame."""
