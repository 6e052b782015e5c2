"""Tests for the flockmap library."""
