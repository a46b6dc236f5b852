"""Ready-made queries, each a function of a session and the folder that holds the tables.

Queries that write do so in a new folder under ``spark.checkpoint.dir``. Where SQL can state a
query's result, a file of the query's name beside its code does, and the tests compare the two.
"""
