"""Preparation of text for language-model training: extraction, near-duplicate
removal, quality and URL rules, personal data, licences, mixing, packing,
sharding and nearest-neighbour search. Nothing else in the library imports it."""
