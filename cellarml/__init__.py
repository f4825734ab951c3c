"""cellarml: train, tune, apply and evaluate wine-grading models on Spark tables.

The package is organised the way a Spark job is written:

* ``sources``   -- reading the stored tables, delivered delimited lines and saved models;
* ``functions`` -- column expressions (feature arrays, split buckets, margins, grade text);
* ``operators`` -- DataFrame-to-DataFrame steps (dedup, label dictionaries, splits, scoring,
  metrics, model fitting, tuning, tree profiles);
* ``plans``     -- end-to-end batch jobs over a folder of tables, one function per report;
* ``streaming`` -- Structured Streaming jobs over arriving requests, logs and files.
"""

from cellarml.layout import MEASUREMENTS, TARGET

__all__ = ["MEASUREMENTS", "TARGET"]
