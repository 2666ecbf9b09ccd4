"""Bronze, silver and gold table definitions and their dependencies."""
