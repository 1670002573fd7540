"""Extract typed tables from stored pages, election sheets and export files.

For pages, a single Arrow pass extracts raw strings, which Spark expressions then cast and validate.
Invalid input rows are kept and flagged with a ``reject_reason`` instead of failing the job.
"""
