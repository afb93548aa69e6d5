"""Fraud and anomaly detection for transactions, cards, customers and merchants."""
