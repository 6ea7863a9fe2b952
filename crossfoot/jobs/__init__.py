"""Jobs that read an input directory and write tables to an output directory.

Each takes `(spark, data_dir, output_dir, as_of)` and returns its result or a summary of what it wrote.
Without an output directory, a job performs a dry run that writes to the shared scratch directory.
"""
