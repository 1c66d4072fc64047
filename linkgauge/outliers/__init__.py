"""Outlier detection with isolation forests (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008)."""
