"""Preparation of training text: sharding, mixing, scans, de-duplication, search and filtering."""
