"""Jobs over a folder of input tables.

Every public job takes `(spark, base_dir)`, reads the tables it needs from
`base_dir` with declared schemas, and returns its result as a DataFrame.
Jobs whose definition includes writing files write them under the session's
shared work folder (`spark.checkpoint.dir`).  Most jobs have a DuckDB SQL
statement of the same result beside them (`*_SQL`), used as an independent
check in the tests.
"""
