"""Jobs: bind operators to the tables of a dataset folder and write results.

Every job takes ``(spark, data_dir)`` and returns a DataFrame.  Jobs that
persist a table write it below :func:`patronage.session.output_root` and
return the table as read back from storage.
"""
