"""fleetlens: fleet analytics for managed Windows computers on Spark.

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark's
own functions. Operators compute for the whole fleet at once; where an
administrator's script would change a machine or a server, fleetlens returns a
table of findings or planned actions instead and changes nothing.

Layout:

* ``fleetlens.sources``   - table loaders with explicit schemas, document and log readers, writers
* ``fleetlens.functions`` - shared column expressions (case-insensitive keys, versions, DNs, GUIDs)
* ``fleetlens.operators`` - the operators, grouped by subject
* ``fleetlens.plans``     - whole jobs of the form ``job(spark, tables_dir) -> DataFrame``
* ``fleetlens.streaming`` - Structured Streaming jobs
"""

__version__ = "0.1.0"
