"""DataFrame → DataFrame operators: extraction, staging, translation, warehouse and reports."""
