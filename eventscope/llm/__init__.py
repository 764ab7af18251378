"""Operators for preparing text corpora: filtering, de-duplication,
decontamination, extraction, archiving and packing."""
