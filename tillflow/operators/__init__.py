"""Table-level operators: typing, unnesting, relations, quality checks and mutations."""
