"""Named jobs: each takes a session and a folder of input tables and returns a DataFrame.

The jobs read the stored Parquet tables of that folder, so their work grows
with the tables.  Jobs that keep a reference SQL text beside them state the
same result for an independent engine over views of the same names.
"""
