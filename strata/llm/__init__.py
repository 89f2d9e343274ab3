"""Corpus operators for building language-model training data.

Each module holds one operator: near duplicates by SimHash, mixing sources to
target weights, packing documents into training sequences, toxicity and
language classifiers, exact vector search, document fingerprints, token files,
resharding and licence scans.  :mod:`strata.llm.queries` applies them to the
corpus tables with production parameters.
"""
