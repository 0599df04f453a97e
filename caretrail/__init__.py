"""Cohort analytics for a digital mental-health programme, on PySpark.

* ``functions``: column expressions for payloads, text, time and vocabularies.
* ``sources``: readers, the table store and guarded exports.
* ``operators``: DataFrame transformations.
* ``plans``: predefined jobs that take a SparkSession and a source folder.
* ``streaming``: streaming jobs that consume the change logs.
"""

__version__ = "0.1.0"
