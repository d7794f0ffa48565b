"""Table-level operators: cleaning, dimensions, ids, checks and sampling."""
