"""scanprep: turn eye-scan DICOM archives into labelled image datasets, on Spark.

The package is a set of plain DataFrame -> DataFrame and Column -> Column
functions:

* ``sources``    declared-schema readers for the archive listing, label sheet,
                 manifests, split tables and image listings, plus file scans.
* ``functions``  column expressions (paths, patient ids, label parsing,
                 pixel layout, softmax and friends).
* ``operators``  the data jobs: catalog, labelling, splitting, balance reports,
                 audits, export, sampling and model evaluation.
* ``plans``      one function per named job taking ``(spark, root)`` where
                 ``root`` is the folder holding the Parquet tables.
* ``streaming``  Structured Streaming versions of the catalog, counts,
                 labelling and export jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
