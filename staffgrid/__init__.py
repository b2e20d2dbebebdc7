"""staffgrid: workforce data jobs on Spark.

Staff accounts, departments, shift templates, daily plans, attendance and
leave, with the request logs that change them, handled as whole tables and
streams: ``operators`` hold the DataFrame operators, ``plans`` the jobs that
read a folder of tables and publish results, ``streaming`` the Structured
Streaming jobs, ``sources`` the readers and writers, ``functions`` the shared
column expressions.
"""
