"""Runnable queries: functions of (spark, folder) that read the tables in
``folder`` and return the result as a DataFrame.

Batch queries return a lazy DataFrame.  Streaming queries run their job to
completion on the folder's current contents (``availableNow``), keeping state
and outputs in a fresh run folder under ``spark.checkpoint.dir``, and return
what the job wrote, read back as a batch DataFrame.

Where a result can be stated in SQL, a ``*_SQL`` constant beside the query
holds it, written for DuckDB over views named after the tables; the tests
compare the two.
"""
