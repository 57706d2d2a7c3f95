"""Jobs: each function takes (spark, data_folder) and returns a DataFrame.

A job reads the stored tables of one data folder, derives what it needs
(current rows, staging, catalog) and runs the operators.  Nothing is collected;
the caller decides whether to write, count or show the result.
"""
