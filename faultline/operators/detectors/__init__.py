"""Detectors: exact k nearest neighbours, local outlier factor, isolation forest and a
dense autoencoder, all fitted and scored per group as Spark jobs."""
