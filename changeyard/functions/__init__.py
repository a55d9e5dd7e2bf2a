"""Column-level functions: line decoding and text handling."""
