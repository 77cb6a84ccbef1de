"""Spark ML stages, class-weighted training, cross-validation and random forest tuning."""
