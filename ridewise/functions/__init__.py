"""Column expressions: cleaning clauses, flags, UTC calendar parts, grid cells, distances."""
