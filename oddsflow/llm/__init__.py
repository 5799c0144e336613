"""Preparing text for language-model training: filtering, de-duplication, mixing, formatting."""
