"""Batch job entry points that read paths or tables, transform the data and write the results."""
