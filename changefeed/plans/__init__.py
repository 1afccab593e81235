"""Named jobs over a folder of lake tables: each takes ``(spark, data_dir)``.

Every job reads the tables it needs from ``data_dir`` and returns a
DataFrame; streaming jobs run their stream to completion and return what it
wrote.
"""
