"""topicloom: group large collections of news articles by topic on Spark.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``    reading and writing article tables, the working-set table and
                 word-vector models (Parquet, JDBC, JSON lines).
* ``functions``  column expressions shared by the operators (sentence pieces,
                 letter runs, hashing, vector distance).
* ``operators``  the building blocks: sentence splitting, tokenising against a
                 lexicon, term frequency, training corpora, word2vec, document
                 vectors, seeding and the representative-member clustering.
* ``plans``      end-to-end jobs over a folder of tables (build the working
                 set, learn word vectors, cluster documents, ...).
* ``streaming``  the same per-article work driven by Structured Streaming.
"""

__version__ = "0.1.0"
