"""Named jobs over a table folder.

Each function takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir``
and returns a DataFrame. Modules group them by area; the ``*_SQL`` constants beside a
job state the same result in plain SQL over the same tables, for cross-checking.
"""
