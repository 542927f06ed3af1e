"""The business jobs, one module per domain.

Most jobs take ``(spark, data_dir, **parameters)``, read whole tables from
``data_dir`` and return a DataFrame; jobs that maintain a table write it under
the session's output folder and return the stored rows.  The loyalty jobs take
DataFrames of sales and members.
"""
