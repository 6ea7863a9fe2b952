"""Queries that apply the operators to the tables in an input directory, using default parameters.

Each query takes `(spark, data_dir)`, plus `as_of` if it is time-dependent. Queries do not write output.
"""
