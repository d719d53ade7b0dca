"""fitloom: supervised-learning data jobs on Spark DataFrames.

The package turns raw delivered tables (LIBSVM text lines, digit images and
their annotator labels, tokenised documents, hyperparameter trial logs and
deployed-model prediction logs) into labelled samples, reproducible splits,
indexed and hashed features, fitted ``pyspark.ml`` models, metrics and
tuning reports.  Every job is a DataFrame plan that Spark distributes; only
model parameters and one score per tuning trial reach the driver.

Subpackages:

* ``sources``   -- table readers and the LIBSVM line parser.
* ``functions`` -- column expressions: key hashing, JSON canonicalisation,
  vector construction, array reshaping.
* ``operators`` -- reusable DataFrame operators: global positions, splits,
  blocks, feature indexes, model fitting, metrics and tuning.
* ``plans``     -- the jobs, one function per report or model, each taking a
  SparkSession and the folder that holds the tables.
* ``streaming`` -- Structured Streaming versions of the ingest, upsert and
  metric jobs.
"""

__version__ = "0.1.0"
