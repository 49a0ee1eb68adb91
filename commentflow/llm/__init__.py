"""Preparing text collections for training language models.

Each module holds one operator (DataFrame in, DataFrame out) and the job that
applies it to a stored table.  Text work runs on executors in Arrow batches;
models are trained here from labelled rows.

* ``language_id``      family first, then one-versus-one linear machines
* ``html_text``        article text from web pages, block by block
* ``secret_scan``      credentials, by one combined automaton
* ``toxicity``         classifier that ignores which group a text mentions
* ``decontaminate``    benchmark passages inside documents
* ``packing``          token sequences of several lengths without padding
* ``quality``          pairwise-ranked document quality
* ``embedding_dedup``  near-equal vectors
* ``license_scan``     licences of files and the folders above them
* ``simhash_dedup``    documents with nearly equal fingerprints
* ``exact_dedup``      equal documents, told apart step by step
* ``whitening``        uncorrelated vector components of variance one
* ``vector_codes``     vectors as a few bytes
"""
