"""Operators for preparing language-model training text: language, quality and
toxicity scores, URL and licence filters, duplicate removal, benchmark
decontamination, vector search and packing. Nothing outside this subpackage
imports it."""
