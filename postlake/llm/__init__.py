"""Preparing text corpora for language-model training: duplicate removal,
filtering, mixing, sharding and packing of documents."""
