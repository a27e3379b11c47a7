"""Lightweight machine learning models for warehouse and lakehouse data, all trained on the cluster."""
