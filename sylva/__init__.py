"""sylva: tabular multiclass classification of land-cover survey data on Spark.

The package turns raw survey lines and labelled parcel samples into clean
training tables, makes repeatable stratified splits, trains and tunes decision
trees with Spark ML, stores trees as node tables, scores batches and streams of
new parcels with a stored tree, explains its predictions and keeps the history
of tuning runs and model stages as plain tables.

Sub-packages:

* ``sylva.functions``  -- column expressions (seeded draws, one-hot decoding,
  tree routing) that stay inside Spark's code generation.
* ``sylva.sources``    -- readers for the project tables and the raw CSV feed.
* ``sylva.operators``  -- DataFrame-to-DataFrame building blocks (cleaning,
  splitting, features, training, scoring, metrics, tuning, registry).
* ``sylva.plans``      -- end-to-end jobs over a folder of tables.
* ``sylva.streaming``  -- Structured Streaming scorer for the parcel feed.
"""

__version__ = "0.1.0"
