"""Jobs: each reads the trait tables under a data folder and returns a result.

Every job is a function ``(spark, data_dir, output_dir=None)``.  It builds a
lazy plan; when ``output_dir`` is given it also writes its outputs there,
replacing earlier output.
"""
