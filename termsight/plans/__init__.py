"""Job definitions. Each job opens its input tables, composes operators, and returns a DataFrame.

Every job is called as ``job(spark, data_dir)``. Jobs that write tables also accept ``output_dir``;
see ``termsight.sources.store.TableStore`` for the default output location.
"""
