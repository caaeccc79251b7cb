"""Film catalogue and soundtrack analytics on Spark.

The package turns landed music-search answers into an album collection, flattens
albums into soundtrack rows, matches them to films by title and answers per-genre
questions for every genre at once. Everything is a lazy DataFrame plan; nothing is
collected to the driver except small, size-checked lookup sets.

Sub-packages:

* ``sources``   declared table schemas, readers and writers (append, snapshot, upsert)
* ``functions`` column expressions shared by the jobs
* ``operators`` reusable relational building blocks (top-k, positions, graphs, stats)
* ``plans``     the batch queries and jobs
* ``streaming`` Structured Streaming versions of the ingest and monitoring jobs
* ``jobs``      one ``(spark, root)`` function per query
* ``steps``     each building block of the queries as its own ``(spark, root)`` job
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
