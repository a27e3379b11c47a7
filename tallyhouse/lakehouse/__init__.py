"""Medallion pipeline that loads transaction batches from source files through Bronze, Silver and Gold."""
