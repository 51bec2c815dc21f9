"""tracklink: reconcile carrier parcel manifests with marketplace orders on Spark.

The library reads the carrier's ``;``-separated manifest exports and the
marketplace order tables, gives every open order item a tracking number,
builds the ordered shipment-confirmation requests, and joins the
marketplace's answers into per-shop reports.  Everything is expressed as
DataFrame operations so that one plan covers all shops and scales with the
input.

Sub-packages:

* ``functions`` - column expressions (reference parsing, JSON fields, CSV fields)
* ``sources``   - readers and writers (manifest folders, tables, JDBC, sinks)
* ``operators`` - DataFrame -> DataFrame steps of the reconciliation
* ``plans``     - complete jobs over a folder of tables
* ``streaming`` - incremental versions of the jobs with Structured Streaming
"""

__version__ = "0.1.0"
