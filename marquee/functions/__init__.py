"""Column helpers (native Spark expressions) and the HTML page pass."""
