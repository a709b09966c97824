"""Anomaly detection models, their explanations, and models trained on past investigations."""
