"""screenwise: train binary screening classifiers on Spark tables and score topic streams.

The library splits a labelled table into exact, seed-reproducible stratified sets,
tunes class-weighted MLlib models by cross-validated class-1 F1, saves the winner
with its feature order, and scores batch tables or JSON topic records with it,
as a batch or as a checkpointed Structured Streaming query.
"""

__version__ = "0.1.0"
