"""Readers and cleaners for the raw inputs, and writers for run outputs and models."""
