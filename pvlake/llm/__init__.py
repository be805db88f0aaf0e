"""Preparation of language-model training text: cleaning, de-duplication, filtering and mixing."""
