"""Column-expression building blocks: JSON field rules, instants and keys."""
