"""Table loading, CSV edges, saved HTTP responses and saved HTML pages."""
