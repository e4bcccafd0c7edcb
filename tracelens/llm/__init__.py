"""Operators that prepare text corpora for training language models:
near-duplicate and repeated-passage removal, tokenising, packing, language,
quality and URL filters, secret scans and sharding."""
