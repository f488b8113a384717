"""End-to-end jobs.

Each job takes a ``SparkSession`` and the folder that holds the input
tables, reads what it needs with fixed schemas, runs the operators and
returns the result as a DataFrame.  Jobs whose output is a stored table
write it below the session's shared folder and return the stored copy.
"""
