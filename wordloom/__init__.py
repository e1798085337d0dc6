"""wordloom: skip-gram word embeddings trained and queried with Spark DataFrames.

The package turns raw corpus lines into a vocabulary and word-id sequences,
generates skip-gram training pairs with negative samples, trains input and
output embedding matrices with distributed stochastic gradient descent, and
answers similarity, neighbour and analogy lookups in bulk.

Layout:

* ``functions``  column expressions: tokenizer, keyed random draws, vector maths
* ``sources``    reading and writing tables: corpus lines, runs, snapshots, checkpoints
* ``operators``  DataFrame-in, DataFrame-out building blocks
* ``plans``      end-to-end jobs over a folder of tables, one per published query
* ``streaming``  Structured Streaming jobs over arriving corpus lines
"""

__version__ = "0.1.0"
