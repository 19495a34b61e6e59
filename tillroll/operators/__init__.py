"""Table-level operators of the sales job, each a DataFrame transformation."""
