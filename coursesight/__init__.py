"""Review and course-catalogue text analytics on Apache Spark.

The package turns raw review, catalogue, enrolment and saved-response tables
into per-course aspect scorecards, keyword tags, word frequencies, review
sentiment and user interest profiles.  Every job is a composition of
DataFrame transformations, so Catalyst plans it and the cluster runs it.

Layout:

* ``functions``  -- column expressions (text cleaning, number parsing, scores)
* ``sources``    -- table loading, CSV edges, saved HTTP responses and HTML
* ``operators``  -- reusable DataFrame operators (tagging, TF-IDF, vectors ...)
* ``plans``      -- end-to-end jobs, each ``job(spark, data_dir, out_dir=None)``
* ``streaming``  -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
