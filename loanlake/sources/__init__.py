"""Readers and writers for the input tables and data lake layers."""
