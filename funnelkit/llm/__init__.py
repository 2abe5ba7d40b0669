"""Corpus preparation for language-model training: de-duplication, classification, scanning, mixing and sharding.

Every operator takes a DataFrame with the columns ``doc_id`` and ``text`` (others are ignored unless named) and
returns a DataFrame. ``jobs`` applies them to the tables of one folder.
"""
