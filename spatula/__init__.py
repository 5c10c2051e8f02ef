"""spatula: Spark jobs that find and mend faults in tables of mapped things and load them into a register.

Features are rows of a DataFrame whose geometry lives in one struct column
(see :mod:`spatula.schema`).  Every operator takes DataFrames and returns
DataFrames, so Catalyst plans a whole cleansing run as one job: profiling,
validation, repair, reprojection, span-to-duct matching, routing into
outcome tables, staging, upserts and an audit trail.
"""

__version__ = "0.1.0"
