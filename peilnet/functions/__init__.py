"""Column expressions: quality codes, censoring, local time text, dates, keys and JSON documents.

Every function takes and returns ``Column`` objects built from Spark's own functions, so they run inside
whole-stage code generation and never call back into Python.
"""
