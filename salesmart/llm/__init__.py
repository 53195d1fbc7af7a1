"""Operators that prepare text for training language models.

Each module holds one operator over tables of documents or conversations; text
work runs in Arrow batches inside Spark tasks, and Spark partitions, shuffles
and joins everything that crosses documents.

    decontaminate  find and remove passages of benchmark items
    toxicity       class-conditional Kneser-Ney models of toxic and ordinary text
    lm_score       language-model scores from a compact n-gram trie
    bpe            byte-pair encoding and decoding
    simhash        near-duplicate groups by fingerprint distance
    sharding       shards that each match the mixture of sources
    chat           conversations as training text with a loss mask
    repetition     quality rules on repeated words and lines
    token_files    token ids as fixed-length sequences in Arrow files
    language_id    the language of each document
    whitening      uncorrelated components of embedding vectors
    lexical_search the documents that match a query text best
    url_rules      pages allowed or blocked by host and path

`components` (connected components), `trie`, `bidiagonal` (singular values) and
`batches` are helpers.
"""
