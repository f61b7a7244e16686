"""Column functions: metrics, message decoding and encoding."""
