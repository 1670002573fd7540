"""End-to-end jobs. Each takes its inputs and writes named tables to an output directory.

A job returns its main table, read back from storage. Rejected records are written to a separate
table alongside it, with the rejection reason.
"""
