"""Preprocessing, two default-risk models and hyperparameter tuning, built on MLlib."""
