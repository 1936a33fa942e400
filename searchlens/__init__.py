"""Search-quality analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``models`` machine learning models
and ``sources`` all I/O. ``plans`` and ``streaming`` combine them into jobs that run over directories of tables.
"""

__version__ = "0.1.0"
