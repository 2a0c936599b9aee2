"""newsprism: classification and clustering of news-article corpora on Spark.

The package turns a paged feed of posts, a hand-labelled set and cached
embedding vectors into a cleaned article table, text and vector features,
a self-trained category classifier, k-means clusterings and evaluation
reports.  Every step is a DataFrame -> DataFrame function; fitted state
(scalers, centres, vocabularies, tree models) is saved and reloaded with
Spark writers.
"""

__version__ = "0.1.0"
