"""Jobs: read the tables from a folder, run the operators, publish the results.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<table>.parquet`` per table, and returns a DataFrame. Jobs that change a
table write the new snapshot and the per-request outcomes to a fresh folder
under ``spark.checkpoint.dir`` and return the new table read back from there.
"""
