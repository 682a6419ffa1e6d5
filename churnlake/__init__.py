"""churnlake: tabular churn prediction as distributed Spark jobs.

The package ingests and cleans a customer export, derives service features,
keeps them in keyed feature tables, assembles and splits training sets, fits
and tunes gradient-boosted classifiers with Spark ML, scores in batch and in
streams, gates models on accuracy and explains predictions with Shapley
values. Every step is a DataFrame or Spark ML operation that keeps the rows
distributed; only fitted statistics, vocabularies, trees and metrics come
back to the driver.

Layout:

* ``sources``   - reading the raw tables, catalog DDL and writes, feature tables
* ``functions`` - column expressions: cleaning rules, service features,
  portable hashing, the closed-form scorer
* ``operators`` - reusable DataFrame operators: profiling, key quality,
  joins and lookups, sampling and splitting, metrics, preprocessing stages,
  boosted models, tuning, model bundles and explanations
* ``streaming`` - Structured Streaming jobs: live feature upserts and
  exactly-once request scoring
* ``plans``     - the churn jobs themselves, each a function of
  ``(spark, data_dir)`` returning a DataFrame
"""

__version__ = "0.1.0"
