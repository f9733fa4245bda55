"""Column expressions for email text, headers, dates and addresses."""
