"""Preparation of text corpora and embeddings for model training, on Spark.

Each module holds one operation as a function from DataFrame to DataFrame:

* ``ngram_join``         - exact similarity join of documents on word shingles.
* ``line_dedup``         - near-duplicate lines, one kept of each group.
* ``decontamination``    - documents that contain benchmark items.
* ``mixing``             - repeat or thin out sources to reach target weights.
* ``embedding_dedup``    - vectors within a cosine distance of each other.
* ``secret_scan``        - credentials in text.
* ``language_id``        - the languages of a text and their shares.
* ``repeated_bytes``     - byte strings that occur more than once in a corpus.
* ``sharding``           - cut a corpus into shards of near equal size.
* ``repeated_passages``  - word passages that occurred earlier in a corpus.
* ``neighbour_graph``    - approximate nearest neighbours of vectors.
* ``merkle``             - a hash tree over a dataset, and audits against it.
* ``importance_sampling`` - draw documents that resemble a target corpus.

``queries`` applies them to a folder of tables with production parameters.
"""
