"""Row-level steps, each a function from DataFrame to DataFrame."""
