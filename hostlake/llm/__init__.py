"""Prepare text corpora for training language models. Nothing else in the library depends on this package.

``language``         language identification
``toxicity``         toxicity scoring
``near_duplicates``  near-duplicate document clustering
``repeats``          deduplication of long repeated passages
``fingerprints``     compact sketches for estimating text similarity
``surrogates``       PII replacement with synthetic values
``mixing``           source resampling to target weights
``packing``          token packing into fixed-capacity sequences
``neighbours``       nearest neighbour search over embeddings
``whitening``        PCA whitening of embeddings
``token_links``      token alignment between vocabularies
``url_rules``        URL allow and block rules by host and path
``warc``             web archive writing and recovery
``queries``          built-in jobs that run each of these on a tables directory

The remaining modules provide supporting utilities.
"""
