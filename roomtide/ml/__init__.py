"""Profiling, feature engineering, training and scoring for the energy and congestion models."""
