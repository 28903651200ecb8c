"""Operators that turn raw web archives and documents into language-model training data."""
