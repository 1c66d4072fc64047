"""Supervised models that classify individual readings and predict device limit breaches."""
