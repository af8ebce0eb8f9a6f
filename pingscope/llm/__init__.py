"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents (or pages) and works
on a table of any size:

* ``toxicity``, ``quality``, ``url_filter``  Scores and verdicts learned from labelled or weakly labelled rows.
* ``exact_dedup``, ``near_dedup``  Copies and near copies.
* ``decontaminate``  Passages of benchmark items inside documents.
* ``lm_score``  Log probabilities under an n-gram model of the corpus.
* ``mixing``, ``sharding``  How often, in which order and in which shard documents are used.
* ``token_records``  Token ids in checksummed binary record files.

``queries`` applies them to a folder of tables.
"""
