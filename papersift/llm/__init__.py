"""Operators that prepare text for language-model training: de-duplication, scoring, filtering, tokens, packing, shards."""
