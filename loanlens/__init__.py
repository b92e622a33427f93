"""loanlens: propensity modelling on Spark.

Profiles labelled customer extracts, derives and prunes features, replays the
learned preparation on new data, trains and compares binary classifiers, picks a
champion, scores batches and streams, and reports AUC, KS, lift, confusion counts
and decile tables.  Every step is a DataFrame operator or a ``pyspark.ml`` stage,
so the work is partitioned and shuffled by Spark rather than run on one machine.
"""

__all__ = ["presets"]
