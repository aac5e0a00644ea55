"""Tests for the address repair library."""
