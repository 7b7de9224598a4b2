"""Preparing text corpora for language-model training.

Each module holds one operator (DataFrame in, DataFrame out) and a short job that
applies it to a folder of tables:

  chat_tree         conversations as a prefix tree with positions and attention spans
  vector_search     exact top-k inner products
  quality           compression-based text quality classifier
  decontamination   finds benchmark passages inside documents
  line_dedup        removes repeated and nearly repeated lines
  url_filter        allows or blocks page addresses
  near_dedup        groups nearly equal documents
  licenses          finds licence texts inside documents
  bpe               byte-pair encoding and decoding
  sharding          assigns rows to shards by a lookup table
  collocations      phrases whose words stand together more often than by chance
  resampling        draws documents that resemble a target collection
  hash_forest       approximate nearest neighbours from a forest of hash prefixes
"""
