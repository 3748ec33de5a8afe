"""Rating prediction for local businesses on Apache Spark.

Subpackages, in dependency order:

* ``functions``: column expressions.
* ``storage``: shared directories and tables that are updated in place.
* ``operators``: domain-independent DataFrame operations.
* ``sources``: schemas, readers and writers.
* ``features``, ``evaluation`` and ``models``: feature engineering, metrics, training and scoring.
* ``plans`` and ``streaming``: batch and streaming jobs that read inputs and persist outputs.
"""

__version__ = "0.1.0"
