"""Table operators: each takes and returns a DataFrame and never drops a roster row
unless it is a selection step."""
