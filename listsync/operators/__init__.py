"""Table-level operators of the export, each a plain DataFrame function."""
