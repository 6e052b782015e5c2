"""Brute-force reference implementations of the operators, and helpers to build and compare tables."""
