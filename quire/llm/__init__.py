"""Jobs that prepare web text for language-model training.

Each module holds one operator: a function on DataFrames with a general interface, and a
``*_query(spark, tables_dir)`` function that applies it to a whole table. Nothing else in
``quire`` imports this package.

* ``templates``   main text of web pages, without the templates that a site repeats
* ``packing``     documents packed into training sequences of several permitted lengths
* ``urls``        allow and block rules and a weighted vocabulary for page addresses
* ``neighbours``  near-duplicate vectors by an exact metric range join
* ``sharding``    balanced shards that keep linked documents together
* ``secrets``     credentials and random-looking strings in text
* ``archives``    WARC archives with an index, read back by byte ranges
* ``contamination``  benchmark passages in documents
* ``quality``     a trained text-quality classifier
* ``near_duplicates``  documents that share most of their five-word shingles
* ``manifests``  a Merkle manifest of a dataset, with a proof for each row
* ``languages``  the language of a text, by its words and letters
* ``collocations``  phrases that are used more often than their parts suggest

``words``, ``components`` and ``blocks`` hold what several of them share.
"""
