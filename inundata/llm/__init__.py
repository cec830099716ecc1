"""Preparation of text corpora for language-model training: scans, filters, packing and file output."""
