"""Reusable query patterns that keep tasks balanced under data skew."""
