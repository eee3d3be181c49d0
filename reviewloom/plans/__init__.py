"""Named queries of the form `query(spark, data_dir)` over a directory of `<table>.parquet` tables.

Writes go to a scratch store overlaid on `data_dir`, so the input data is never modified.
Each module has a `*_sql` counterpart with equivalent DuckDB SQL, used as a reference in tests.
"""
