"""End-to-end jobs over a folder of input tables.

Every job takes the session and the folder holding the input parquet tables,
runs its work as Spark jobs, writes what it is meant to write under the shared
output root (see ``cinerank.storage``) and returns its result as a DataFrame.
"""
