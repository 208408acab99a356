"""Column expressions: the linkage's string rules and scores."""
