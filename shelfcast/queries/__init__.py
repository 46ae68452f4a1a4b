"""Named queries: each is a function of a session and a data folder, and returns one DataFrame.

The folder holds ``raw_sales``, ``sales_csv_lines``, ``predict_requests`` and ``model_releases`` as Parquet.
A query that stands for a job really runs it, writing to a new scratch folder; to keep a job's tables, call it
in ``shelfcast.plans`` or from the command line with a path of your own.
"""
