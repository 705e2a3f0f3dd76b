"""quire: batch and streaming jobs over text corpora and fixed-width weather records on Spark.

The package is organised as plain DataFrame code:

* ``quire.functions``  Column builders (tokens, weather fields, Avro datums, code points).
* ``quire.operators``  DataFrame-to-DataFrame steps (tokenize, keyed aggregates, top-k, positions).
* ``quire.sources``    readers and writers (text, compressed text, SequenceFile, Avro, listings).
* ``quire.plans``      end-to-end jobs and the queries built from them.
* ``quire.streaming``  Structured Streaming versions of the jobs.
"""

__version__ = "0.1.0"
