"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on a corpus of documents (or web pages) and the
job that applies it to a folder of stored tables: web archives with an index,
personal-data and secret detection, language identification, quality scoring,
line, exact and near deduplication, benchmark decontamination and sequence
packing. Nothing outside this subpackage imports it.
"""
