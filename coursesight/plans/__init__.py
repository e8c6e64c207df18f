"""End-to-end jobs.

Each job has the signature ``job(spark, data_dir, out_dir=None, ...)``: it reads
the raw tables it needs from ``data_dir``, writes the tables it produces under
``out_dir`` (see ``coursesight.session.output_root``), and returns its result as
a DataFrame.
"""
