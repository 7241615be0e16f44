"""Preparation of text corpora for language-model training.

Every module is one operator: it takes DataFrames and returns DataFrames, states in its docstring
what it does with nulls, empty and very long texts and repeated rows, and ends with the job that
applies it to a folder of tables.

  quality         rule bitmask per document, versioned policies, ablations
  ngram_join      documents that share 80% of their word 5-grams, as components
  secret_scan     credentials, also inside URL-, Unicode-, base64- and zlib-encoded layers
  packing         token sequences of fixed length with almost no padding
  fingerprints    sketches of paragraphs that tell two versions of a text apart
  chat            conversations as budgeted training windows with a loss mask
  word_tokens     subword ids through a table of distinct words
  lattice         text probability summed over all subword segmentations
  url_filter      host and path rules as a cascade of Bloom filters
  pseudonyms      format-preserving replacement of personal numbers and dates
"""
