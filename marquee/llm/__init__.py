"""Jobs that turn crawled text, pages and vectors into training data.

Each module holds one operator that takes and returns DataFrames; `jobs`
applies them to the shared tables. Nothing outside this package imports it.
"""
