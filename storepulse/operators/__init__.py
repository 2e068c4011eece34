"""Operators: DataFrame -> DataFrame steps shared by batch and streaming jobs."""
