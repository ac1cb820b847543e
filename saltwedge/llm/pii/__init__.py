"""Detect PII in text using exact patterns, with a character-level BiLSTM-CRF for the cases they miss."""
