"""Preparation of text corpora: filtering, deduplication, formatting and mixing of documents and pages."""
