"""Text corpus preprocessing for language model training.

=================== ==========================================================================
``toxicity``        Score texts with calibrated boosted trees over dense features
``near_duplicates`` Cluster near-duplicates with fast similarity sketches, LSH and exact checks
``decontamination`` Find benchmark passages by q-gram filtering and banded alignment
``packing``         Pack training sequences with the BM25 neighbours of a seed document
``url_filter``      Filter URLs by rules and by trust/distrust propagation over the host graph
``licenses``        Detect license notices by diagonal voting
``fingerprints``    Compute compact one-permutation MinHash fingerprints and their similarity
``warc``            Write WARC files and read them in parallel by byte range
``token_store``     Store raw token files with a minimal perfect hash index
``chat``            Aggregate chat event logs into messages and render them with a loss mask
``jobs``            Run the operators on a directory of input tables
=================== ==========================================================================

The rest of the library does not depend on this package.
"""
