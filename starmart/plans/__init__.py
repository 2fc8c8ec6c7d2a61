"""Ready-made queries over a folder of source tables.

Every query is a function ``(spark, data_dir) -> DataFrame`` that reads the tables it needs
from ``data_dir`` (one Parquet folder or file per table, named as the table) and returns a lazy
result. Queries that publish tables write them below a fresh folder under the session's
checkpoint folder and return what they wrote, read back. Constants named ``*_SQL`` state the
same result in plain SQL over the tables as views; the tests compare the two.
"""
