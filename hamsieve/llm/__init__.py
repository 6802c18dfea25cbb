"""Preparation of text corpora for language-model training.

``token_counts``    greedy word-piece counts from a longest-match automaton
``token_files``     token ids as Parquet list columns that can be read selectively
``language_id``     nearest-centroid language identification with rejection
``learned_index``   approximate nearest neighbours through learned graph partitions
``simhash``         near-duplicate clusters from a grid join of SimHash popcounts
``mixing``          source mixes apportioned in equal blocks by Sainte-Laguë quotients
``byte_bpe``        byte-level BPE that encodes each distinct word once, and its decoder
``inner_products``  exact top-k inner products with norm and residual pruning
``secrets``         credential detection using patterns and sliding-window entropy
``chat``            chat logs reduced to their final messages and rendered with a loss mask
``queries``         these operators as functions of ``(spark, data_dir)``

Nothing else in hamsieve depends on this package.
"""
