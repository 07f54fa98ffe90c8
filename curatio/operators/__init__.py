"""General DataFrame operators: row and group checks, joins, sequences, graphs, set similarity."""
