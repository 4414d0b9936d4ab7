"""Entry points for all reports and jobs: each ``query(spark, data_dir)`` returns a DataFrame.

``data_dir`` is a directory of tables and is never modified. Queries that write run the real job on a scratch copy
in the session's shared directory and return the stored output. Each query whose result can be specified exactly
has a simple reference implementation in an adjacent ``.sql`` file; the tests compare the two.
"""
