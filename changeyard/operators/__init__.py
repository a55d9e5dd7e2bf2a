"""Relational operators of the change pipeline, as DataFrame compositions."""
