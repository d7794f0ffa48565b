"""Preparing text collections for language-model training: filtering, de-duplication, mixing, encoding."""
