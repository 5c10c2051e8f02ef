"""Ready-made jobs over a folder of tables.

Each job takes a SparkSession and the folder holding the input tables (one
``<name>.parquet`` each) and returns its result DataFrame.  Jobs that must also
write (outcome tables, stages, audit rows) write under a fresh run folder in
the session's shared checkpoint folder, never next to their inputs.
"""
