"""sitemigrate: move a scholarship site's content store into a blog-style schema with Spark.

The package is a set of DataFrame operators (latest revision, code decoding, key/value
reshaping, taxonomy and bridge building, key assignment, text clean-up) and the jobs that
compose them into a full site migration, its audits and its reports.
"""

__version__ = "0.1.0"
